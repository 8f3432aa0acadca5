-- Cells done, failed, running and missing per run.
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
st AS (SELECT c.run_id, c.lam, c.fold, l.status FROM cells c LEFT JOIN l ON l.rn = 1 AND l.run_id = c.run_id AND l.lam = c.lam AND l.fold = c.fold),
lc AS (SELECT run_id, lam FROM st GROUP BY run_id, lam HAVING bool_and(coalesce(status = 'done', false))),
pr AS (
    SELECT run_id, count(*) AS n_cells, count(*) FILTER (WHERE status = 'done') AS n_done,
           count(*) FILTER (WHERE status = 'failed') AS n_failed, count(*) FILTER (WHERE status = 'running') AS n_running,
           count(*) FILTER (WHERE status IS NULL) AS n_missing
    FROM st GROUP BY run_id
)
SELECT r.run_id, coalesce(n_cells, 0)::INTEGER AS n_cells, coalesce(n_done, 0)::INTEGER AS n_done,
       coalesce(n_failed, 0)::INTEGER AS n_failed, coalesce(n_running, 0)::INTEGER AS n_running,
       coalesce(n_missing, 0)::INTEGER AS n_missing,
       (SELECT count(*) FROM lc WHERE lc.run_id = r.run_id)::INTEGER AS lams_complete
FROM sweep_runs r LEFT JOIN pr USING (run_id)
