-- Coefficients of every valid model by named input, with their rank by magnitude.
WITH m AS (SELECT * FROM models WHERE len(beta) = 29 AND list_count(beta) = 29),
e AS (SELECT model_id, lam, held_out, origin, unnest(range(1, 30)) AS pos, unnest(beta) AS coef FROM m)
SELECT model_id, pos::INTEGER AS pos, lam, held_out::INTEGER AS held_out, origin,
       CASE WHEN pos = 29 THEN 'amount_100' ELSE 'v' || pos END AS name, coef,
       (row_number() OVER (PARTITION BY model_id ORDER BY abs(coef) DESC, pos))::INTEGER AS abs_rank
FROM e
