-- Mean fold AUC per complete lambda and the best lambda per run.
WITH l AS (
    SELECT run_id, lam, fold, status, auc, logged_at,
           row_number() OVER (PARTITION BY run_id, lam, fold ORDER BY logged_at DESC,
                              CASE status WHEN 'done' THEN 0 WHEN 'failed' THEN 1 ELSE 2 END) AS rn,
           count(*) OVER (PARTITION BY run_id, lam, fold) AS attempts
    FROM sweep_log
),
g AS (
    SELECT run_id, k_folds, lam_start + i * lam_step AS lam
    FROM sweep_runs, range(0, 100000) r(i)
    WHERE lam_step > 0 AND lam_end >= lam_start AND i <= floor((lam_end - lam_start) / lam_step) + 1
      AND lam_start + i * lam_step <= lam_end
),
cells AS (SELECT g.run_id, g.lam, f AS fold FROM g, range(0, 5) r(f) WHERE f < g.k_folds),
st AS (SELECT c.run_id, c.lam, c.fold, l.status, l.auc FROM cells c LEFT JOIN l ON l.rn = 1 AND l.run_id = c.run_id AND l.lam = c.lam AND l.fold = c.fold),
mm AS (
    SELECT run_id, lam, CASE WHEN count(auc) = count(*) THEN list_reduce(list(auc ORDER BY fold), lambda a, b: a + b) / count(*) END AS mean_auc
    FROM st GROUP BY run_id, lam HAVING bool_and(coalesce(status = 'done', false))
)
SELECT run_id, lam, mean_auc,
       mean_auc IS NOT NULL AND row_number() OVER (PARTITION BY run_id ORDER BY round(mean_auc, 12) DESC NULLS LAST, lam) = 1 AS is_best
FROM mm
