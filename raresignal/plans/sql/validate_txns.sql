-- Transactions failing a check, with the first failed check and their copies.
WITH c AS (SELECT txn_id, count(*) AS copies FROM card_txns GROUP BY txn_id),
t AS (SELECT DISTINCT ON (txn_id) * FROM card_txns),
r AS (
    SELECT txn_id,
           CASE WHEN v1 IS NULL OR v2 IS NULL OR v3 IS NULL OR v4 IS NULL OR v5 IS NULL OR v6 IS NULL OR v7 IS NULL OR v8 IS NULL OR v9 IS NULL OR v10 IS NULL OR v11 IS NULL OR v12 IS NULL OR v13 IS NULL OR v14 IS NULL OR v15 IS NULL OR v16 IS NULL OR v17 IS NULL OR v18 IS NULL OR v19 IS NULL OR v20 IS NULL OR v21 IS NULL OR v22 IS NULL OR v23 IS NULL OR v24 IS NULL OR v25 IS NULL OR v26 IS NULL OR v27 IS NULL OR v28 IS NULL THEN 'null_feature'
                WHEN NOT isfinite(v1) OR NOT isfinite(v2) OR NOT isfinite(v3) OR NOT isfinite(v4) OR NOT isfinite(v5) OR NOT isfinite(v6) OR NOT isfinite(v7) OR NOT isfinite(v8) OR NOT isfinite(v9) OR NOT isfinite(v10) OR NOT isfinite(v11) OR NOT isfinite(v12) OR NOT isfinite(v13) OR NOT isfinite(v14) OR NOT isfinite(v15) OR NOT isfinite(v16) OR NOT isfinite(v17) OR NOT isfinite(v18) OR NOT isfinite(v19) OR NOT isfinite(v20) OR NOT isfinite(v21) OR NOT isfinite(v22) OR NOT isfinite(v23) OR NOT isfinite(v24) OR NOT isfinite(v25) OR NOT isfinite(v26) OR NOT isfinite(v27) OR NOT isfinite(v28) THEN 'nonfinite_feature'
                WHEN amount IS NULL THEN 'null_amount'
                WHEN NOT isfinite(amount) THEN 'nonfinite_amount'
                WHEN "class" IS NULL THEN 'null_class' END AS reason
    FROM t
)
SELECT r.txn_id, r.reason, c.copies::BIGINT AS copies FROM r JOIN c USING (txn_id) WHERE r.reason IS NOT NULL
