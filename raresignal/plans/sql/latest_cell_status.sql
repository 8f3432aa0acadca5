-- Current state of every logged cell.
WITH l AS (
    SELECT run_id, lam, fold, status, auc, logged_at,
           row_number() OVER (PARTITION BY run_id, lam, fold ORDER BY logged_at DESC,
                              CASE status WHEN 'done' THEN 0 WHEN 'failed' THEN 1 ELSE 2 END) AS rn,
           count(*) OVER (PARTITION BY run_id, lam, fold) AS attempts
    FROM sweep_log
)
SELECT run_id, lam, fold::INTEGER AS fold, status, auc, attempts::BIGINT AS attempts, logged_at AS last_at FROM l WHERE rn = 1
