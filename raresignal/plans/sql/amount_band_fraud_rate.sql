-- Labelled transactions, fraud and fraud rate per amount band.
WITH t AS (SELECT DISTINCT ON (txn_id) * FROM card_txns),
b AS (
    SELECT "class",
           CASE WHEN amount IS NULL OR NOT isfinite(amount) OR amount < 0 THEN 'invalid'
                WHEN amount = 0 THEN 'zero' WHEN amount <= 1 THEN '0-1' WHEN amount <= 10 THEN '1-10'
                WHEN amount <= 100 THEN '10-100' WHEN amount <= 1000 THEN '100-1000' ELSE '1000+' END AS band
    FROM t WHERE "class" IN (0, 1)
)
SELECT band, count(*)::BIGINT AS n, count(*) FILTER (WHERE "class" = 1)::BIGINT AS n_fraud,
       (count(*) FILTER (WHERE "class" = 1))::DOUBLE / count(*) AS fraud_rate
FROM b GROUP BY band
