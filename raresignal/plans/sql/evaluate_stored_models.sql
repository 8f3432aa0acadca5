-- Exact ROC AUC and PR AUC of every valid model on its evaluation fold.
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
s AS (SELECT m.model_id, u.y, list_reduce(list_transform(range(1, 30), lambda i: u.x[i] * m.beta[i]), lambda a, b: a + b) AS margin FROM m JOIN u ON u.fold = m.eval_fold),
c AS (
    SELECT model_id, margin, sum(CASE WHEN y = 1 THEN 1 ELSE 0 END) AS p, sum(CASE WHEN y = 1 THEN 0 ELSE 1 END) AS q
    FROM s GROUP BY model_id, margin
),
r AS (
    SELECT *, coalesce(sum(q) OVER (PARTITION BY model_id ORDER BY margin ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS qb
    FROM c
),
a AS (
    SELECT model_id, sum(p)::BIGINT AS n_pos, sum(q)::BIGINT AS n_neg,
           CASE WHEN sum(p) > 0 AND sum(q) > 0 THEN sum(p * (qb + 0.5 * q)) / (sum(p)::DOUBLE * sum(q)::DOUBLE) END AS auc
    FROM r GROUP BY model_id
),
pc AS (
    SELECT model_id, margin, sum(CASE WHEN y = 1 THEN 1 ELSE 0 END) AS p, sum(CASE WHEN y = 1 THEN 0 ELSE 1 END) AS q
    FROM s GROUP BY model_id, margin
),
pt AS (
    SELECT *, sum(p) OVER (PARTITION BY model_id ORDER BY margin DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS tp,
              sum(q) OVER (PARTITION BY model_id ORDER BY margin DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS fp,
              sum(p) OVER (PARTITION BY model_id) AS np, sum(q) OVER (PARTITION BY model_id) AS nn
    FROM pc
),
pp AS (
    SELECT *, tp / (tp + fp) AS prec,
           CASE WHEN tp - p + fp - q = 0 THEN tp / (tp + fp) ELSE (tp - p) / (tp - p + fp - q) END AS prev_prec
    FROM pt
),
pa AS (
    SELECT model_id, CASE WHEN max(np) > 0 AND max(nn) > 0 THEN sum(CASE WHEN p > 0 THEN (p / np) * (prec + prev_prec) / 2 ELSE 0 END) END AS pr_auc
    FROM pp GROUP BY model_id
)
SELECT m.model_id, m.eval_fold::INTEGER AS eval_fold, coalesce(a.n_pos, 0)::BIGINT AS n_pos, coalesce(a.n_neg, 0)::BIGINT AS n_neg,
       a.auc, pa.pr_auc
FROM m LEFT JOIN a USING (model_id) LEFT JOIN pa USING (model_id)
