-- Statistics of each model input over usable rows.
WITH t AS (SELECT DISTINCT ON (txn_id) * FROM card_txns),
u AS (
    SELECT txn_id, fold, card_id, event_ts, ingest_ts, amount, "class",
           CASE WHEN "class" = 1 THEN 1 ELSE -1 END AS y,
           [v1, v2, v3, v4, v5, v6, v7, v8, v9, v10, v11, v12, v13, v14, v15, v16, v17, v18, v19, v20, v21, v22, v23, v24, v25, v26, v27, v28, amount / 100.0] AS x
    FROM t
    WHERE "class" IS NOT NULL AND isfinite(v1) AND isfinite(v2) AND isfinite(v3) AND isfinite(v4) AND isfinite(v5) AND isfinite(v6) AND isfinite(v7) AND isfinite(v8) AND isfinite(v9) AND isfinite(v10) AND isfinite(v11) AND isfinite(v12) AND isfinite(v13) AND isfinite(v14) AND isfinite(v15) AND isfinite(v16) AND isfinite(v17) AND isfinite(v18) AND isfinite(v19) AND isfinite(v20) AND isfinite(v21) AND isfinite(v22) AND isfinite(v23) AND isfinite(v24) AND isfinite(v25) AND isfinite(v26) AND isfinite(v27) AND isfinite(v28) AND isfinite(amount)
)
SELECT 1 AS pos, 'v1' AS name, avg(x[1]) AS mean, stddev_samp(x[1]) AS stddev, min(x[1]) AS min, max(x[1]) AS max, sum(x[1] * x[1]) AS sum_sq, count(*)::BIGINT AS n FROM u
UNION ALL
SELECT 2 AS pos, 'v2' AS name, avg(x[2]) AS mean, stddev_samp(x[2]) AS stddev, min(x[2]) AS min, max(x[2]) AS max, sum(x[2] * x[2]) AS sum_sq, count(*)::BIGINT AS n FROM u
UNION ALL
SELECT 3 AS pos, 'v3' AS name, avg(x[3]) AS mean, stddev_samp(x[3]) AS stddev, min(x[3]) AS min, max(x[3]) AS max, sum(x[3] * x[3]) AS sum_sq, count(*)::BIGINT AS n FROM u
UNION ALL
SELECT 4 AS pos, 'v4' AS name, avg(x[4]) AS mean, stddev_samp(x[4]) AS stddev, min(x[4]) AS min, max(x[4]) AS max, sum(x[4] * x[4]) AS sum_sq, count(*)::BIGINT AS n FROM u
UNION ALL
SELECT 5 AS pos, 'v5' AS name, avg(x[5]) AS mean, stddev_samp(x[5]) AS stddev, min(x[5]) AS min, max(x[5]) AS max, sum(x[5] * x[5]) AS sum_sq, count(*)::BIGINT AS n FROM u
UNION ALL
SELECT 6 AS pos, 'v6' AS name, avg(x[6]) AS mean, stddev_samp(x[6]) AS stddev, min(x[6]) AS min, max(x[6]) AS max, sum(x[6] * x[6]) AS sum_sq, count(*)::BIGINT AS n FROM u
UNION ALL
SELECT 7 AS pos, 'v7' AS name, avg(x[7]) AS mean, stddev_samp(x[7]) AS stddev, min(x[7]) AS min, max(x[7]) AS max, sum(x[7] * x[7]) AS sum_sq, count(*)::BIGINT AS n FROM u
UNION ALL
SELECT 8 AS pos, 'v8' AS name, avg(x[8]) AS mean, stddev_samp(x[8]) AS stddev, min(x[8]) AS min, max(x[8]) AS max, sum(x[8] * x[8]) AS sum_sq, count(*)::BIGINT AS n FROM u
UNION ALL
SELECT 9 AS pos, 'v9' AS name, avg(x[9]) AS mean, stddev_samp(x[9]) AS stddev, min(x[9]) AS min, max(x[9]) AS max, sum(x[9] * x[9]) AS sum_sq, count(*)::BIGINT AS n FROM u
UNION ALL
SELECT 10 AS pos, 'v10' AS name, avg(x[10]) AS mean, stddev_samp(x[10]) AS stddev, min(x[10]) AS min, max(x[10]) AS max, sum(x[10] * x[10]) AS sum_sq, count(*)::BIGINT AS n FROM u
UNION ALL
SELECT 11 AS pos, 'v11' AS name, avg(x[11]) AS mean, stddev_samp(x[11]) AS stddev, min(x[11]) AS min, max(x[11]) AS max, sum(x[11] * x[11]) AS sum_sq, count(*)::BIGINT AS n FROM u
UNION ALL
SELECT 12 AS pos, 'v12' AS name, avg(x[12]) AS mean, stddev_samp(x[12]) AS stddev, min(x[12]) AS min, max(x[12]) AS max, sum(x[12] * x[12]) AS sum_sq, count(*)::BIGINT AS n FROM u
UNION ALL
SELECT 13 AS pos, 'v13' AS name, avg(x[13]) AS mean, stddev_samp(x[13]) AS stddev, min(x[13]) AS min, max(x[13]) AS max, sum(x[13] * x[13]) AS sum_sq, count(*)::BIGINT AS n FROM u
UNION ALL
SELECT 14 AS pos, 'v14' AS name, avg(x[14]) AS mean, stddev_samp(x[14]) AS stddev, min(x[14]) AS min, max(x[14]) AS max, sum(x[14] * x[14]) AS sum_sq, count(*)::BIGINT AS n FROM u
UNION ALL
SELECT 15 AS pos, 'v15' AS name, avg(x[15]) AS mean, stddev_samp(x[15]) AS stddev, min(x[15]) AS min, max(x[15]) AS max, sum(x[15] * x[15]) AS sum_sq, count(*)::BIGINT AS n FROM u
UNION ALL
SELECT 16 AS pos, 'v16' AS name, avg(x[16]) AS mean, stddev_samp(x[16]) AS stddev, min(x[16]) AS min, max(x[16]) AS max, sum(x[16] * x[16]) AS sum_sq, count(*)::BIGINT AS n FROM u
UNION ALL
SELECT 17 AS pos, 'v17' AS name, avg(x[17]) AS mean, stddev_samp(x[17]) AS stddev, min(x[17]) AS min, max(x[17]) AS max, sum(x[17] * x[17]) AS sum_sq, count(*)::BIGINT AS n FROM u
UNION ALL
SELECT 18 AS pos, 'v18' AS name, avg(x[18]) AS mean, stddev_samp(x[18]) AS stddev, min(x[18]) AS min, max(x[18]) AS max, sum(x[18] * x[18]) AS sum_sq, count(*)::BIGINT AS n FROM u
UNION ALL
SELECT 19 AS pos, 'v19' AS name, avg(x[19]) AS mean, stddev_samp(x[19]) AS stddev, min(x[19]) AS min, max(x[19]) AS max, sum(x[19] * x[19]) AS sum_sq, count(*)::BIGINT AS n FROM u
UNION ALL
SELECT 20 AS pos, 'v20' AS name, avg(x[20]) AS mean, stddev_samp(x[20]) AS stddev, min(x[20]) AS min, max(x[20]) AS max, sum(x[20] * x[20]) AS sum_sq, count(*)::BIGINT AS n FROM u
UNION ALL
SELECT 21 AS pos, 'v21' AS name, avg(x[21]) AS mean, stddev_samp(x[21]) AS stddev, min(x[21]) AS min, max(x[21]) AS max, sum(x[21] * x[21]) AS sum_sq, count(*)::BIGINT AS n FROM u
UNION ALL
SELECT 22 AS pos, 'v22' AS name, avg(x[22]) AS mean, stddev_samp(x[22]) AS stddev, min(x[22]) AS min, max(x[22]) AS max, sum(x[22] * x[22]) AS sum_sq, count(*)::BIGINT AS n FROM u
UNION ALL
SELECT 23 AS pos, 'v23' AS name, avg(x[23]) AS mean, stddev_samp(x[23]) AS stddev, min(x[23]) AS min, max(x[23]) AS max, sum(x[23] * x[23]) AS sum_sq, count(*)::BIGINT AS n FROM u
UNION ALL
SELECT 24 AS pos, 'v24' AS name, avg(x[24]) AS mean, stddev_samp(x[24]) AS stddev, min(x[24]) AS min, max(x[24]) AS max, sum(x[24] * x[24]) AS sum_sq, count(*)::BIGINT AS n FROM u
UNION ALL
SELECT 25 AS pos, 'v25' AS name, avg(x[25]) AS mean, stddev_samp(x[25]) AS stddev, min(x[25]) AS min, max(x[25]) AS max, sum(x[25] * x[25]) AS sum_sq, count(*)::BIGINT AS n FROM u
UNION ALL
SELECT 26 AS pos, 'v26' AS name, avg(x[26]) AS mean, stddev_samp(x[26]) AS stddev, min(x[26]) AS min, max(x[26]) AS max, sum(x[26] * x[26]) AS sum_sq, count(*)::BIGINT AS n FROM u
UNION ALL
SELECT 27 AS pos, 'v27' AS name, avg(x[27]) AS mean, stddev_samp(x[27]) AS stddev, min(x[27]) AS min, max(x[27]) AS max, sum(x[27] * x[27]) AS sum_sq, count(*)::BIGINT AS n FROM u
UNION ALL
SELECT 28 AS pos, 'v28' AS name, avg(x[28]) AS mean, stddev_samp(x[28]) AS stddev, min(x[28]) AS min, max(x[28]) AS max, sum(x[28] * x[28]) AS sum_sq, count(*)::BIGINT AS n FROM u
UNION ALL
SELECT 29 AS pos, 'amount_100' AS name, avg(x[29]) AS mean, stddev_samp(x[29]) AS stddev, min(x[29]) AS min, max(x[29]) AS max, sum(x[29] * x[29]) AS sum_sq, count(*)::BIGINT AS n FROM u
