-- The 20 cards with the most fraud transactions.
WITH t AS (SELECT DISTINCT ON (txn_id) * FROM card_txns),
c AS (
    SELECT card_id, count(*) FILTER (WHERE "class" = 1) AS n_fraud, count(*) AS n_txns,
           coalesce(sum(amount) FILTER (WHERE "class" = 1 AND isfinite(amount)), 0.0) AS fraud_amount
    FROM t GROUP BY card_id
)
SELECT (row_number() OVER (ORDER BY n_fraud DESC, card_id))::INTEGER AS rank, card_id, n_fraud::BIGINT AS n_fraud,
       n_txns::BIGINT AS n_txns, fraud_amount
FROM c WHERE n_fraud > 0 ORDER BY n_fraud DESC, card_id LIMIT 20
