-- Transactions, labels, fraud and money per event hour.
WITH t AS (SELECT DISTINCT ON (txn_id) * FROM card_txns)
SELECT date_trunc('hour', event_ts) AS hour,
       count(*)::BIGINT AS n_txns,
       count(*) FILTER (WHERE "class" IS NOT NULL)::BIGINT AS n_labelled,
       count(*) FILTER (WHERE "class" = 1)::BIGINT AS n_fraud,
       CASE WHEN count(*) FILTER (WHERE "class" IS NOT NULL) > 0
            THEN (count(*) FILTER (WHERE "class" = 1))::DOUBLE / count(*) FILTER (WHERE "class" IS NOT NULL) END AS fraud_rate,
       sum(amount) FILTER (WHERE isfinite(amount)) AS amount_total,
       sum(amount) FILTER (WHERE isfinite(amount) AND "class" = 1) AS fraud_amount
FROM t GROUP BY 1
