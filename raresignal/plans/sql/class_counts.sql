-- One row of label counts over distinct transactions.
WITH t AS (SELECT DISTINCT ON (txn_id) * FROM card_txns)
SELECT count(*) FILTER (WHERE "class" = 1) AS n_pos,
       count(*) FILTER (WHERE "class" = 0) AS n_neg,
       count(*) FILTER (WHERE "class" IS NULL) AS n_unlabelled,
       count(*) FILTER (WHERE "class" IS NOT NULL AND "class" NOT IN (0, 1)) AS n_other,
       count(*) AS n_total,
       CASE WHEN count(*) FILTER (WHERE "class" IN (0, 1)) > 0
            THEN (count(*) FILTER (WHERE "class" = 1))::DOUBLE / count(*) FILTER (WHERE "class" IN (0, 1)) END AS pos_rate
FROM t
