-- The clean labelled feature table.
WITH t AS (SELECT DISTINCT ON (txn_id) * FROM card_txns),
u AS (
    SELECT txn_id, fold, card_id, event_ts, ingest_ts, amount, "class",
           CASE WHEN "class" = 1 THEN 1 ELSE -1 END AS y,
           [v1, v2, v3, v4, v5, v6, v7, v8, v9, v10, v11, v12, v13, v14, v15, v16, v17, v18, v19, v20, v21, v22, v23, v24, v25, v26, v27, v28, amount / 100.0] AS x
    FROM t
    WHERE "class" IS NOT NULL AND isfinite(v1) AND isfinite(v2) AND isfinite(v3) AND isfinite(v4) AND isfinite(v5) AND isfinite(v6) AND isfinite(v7) AND isfinite(v8) AND isfinite(v9) AND isfinite(v10) AND isfinite(v11) AND isfinite(v12) AND isfinite(v13) AND isfinite(v14) AND isfinite(v15) AND isfinite(v16) AND isfinite(v17) AND isfinite(v18) AND isfinite(v19) AND isfinite(v20) AND isfinite(v21) AND isfinite(v22) AND isfinite(v23) AND isfinite(v24) AND isfinite(v25) AND isfinite(v26) AND isfinite(v27) AND isfinite(v28) AND isfinite(amount)
)
SELECT txn_id, fold::INTEGER AS fold, x AS features, y::INTEGER AS y FROM u
