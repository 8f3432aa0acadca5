-- Validation verdict for every model row.
SELECT model_id, coalesce(len(beta), -1)::INTEGER AS n_coef,
       reason IS NULL AS accepted, reason
FROM (
    SELECT *, CASE WHEN beta IS NULL OR len(beta) <> 29 THEN 'width'
                   WHEN list_count(beta) <> 29 THEN 'null_coef'
                   WHEN NOT list_bool_and(list_transform(beta, lambda v: isfinite(v))) THEN 'nonfinite_coef'
                   WHEN lam IS NULL OR NOT isfinite(lam) OR lam < 0 THEN 'bad_lam' END AS reason
    FROM models
)
