-- Threshold counts of every valid model on its evaluation fold at 0.5.
WITH t AS (SELECT DISTINCT ON (txn_id) * FROM card_txns),
u AS (
    SELECT txn_id, fold, card_id, event_ts, ingest_ts, amount, "class",
           CASE WHEN "class" = 1 THEN 1 ELSE -1 END AS y,
           [v1, v2, v3, v4, v5, v6, v7, v8, v9, v10, v11, v12, v13, v14, v15, v16, v17, v18, v19, v20, v21, v22, v23, v24, v25, v26, v27, v28, amount / 100.0] AS x
    FROM t
    WHERE "class" IS NOT NULL AND isfinite(v1) AND isfinite(v2) AND isfinite(v3) AND isfinite(v4) AND isfinite(v5) AND isfinite(v6) AND isfinite(v7) AND isfinite(v8) AND isfinite(v9) AND isfinite(v10) AND isfinite(v11) AND isfinite(v12) AND isfinite(v13) AND isfinite(v14) AND isfinite(v15) AND isfinite(v16) AND isfinite(v17) AND isfinite(v18) AND isfinite(v19) AND isfinite(v20) AND isfinite(v21) AND isfinite(v22) AND isfinite(v23) AND isfinite(v24) AND isfinite(v25) AND isfinite(v26) AND isfinite(v27) AND isfinite(v28) AND isfinite(amount)
),
m AS (
    SELECT model_id, lam, held_out, origin, beta, coalesce(held_out, 4) AS eval_fold
    FROM models
    WHERE len(beta) = 29 AND list_count(beta) = 29
),
s AS (SELECT m.model_id, u.y, 1 / (1 + exp(-list_reduce(list_transform(range(1, 30), lambda i: u.x[i] * m.beta[i]), lambda a, b: a + b))) AS score FROM m JOIN u ON u.fold = m.eval_fold),
c AS (
    SELECT model_id, count(*) FILTER (WHERE score > 0.5 AND y = 1) AS tp, count(*) FILTER (WHERE score > 0.5 AND y = -1) AS fp,
           count(*) FILTER (WHERE NOT score > 0.5 AND y = -1) AS tn, count(*) FILTER (WHERE NOT score > 0.5 AND y = 1) AS fn
    FROM s GROUP BY model_id
)
SELECT m.model_id, m.eval_fold::INTEGER AS eval_fold, coalesce(tp, 0)::BIGINT AS tp, coalesce(fp, 0)::BIGINT AS fp,
       coalesce(tn, 0)::BIGINT AS tn, coalesce(fn, 0)::BIGINT AS fn
FROM m LEFT JOIN c USING (model_id)
