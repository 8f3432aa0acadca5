-- Grid size, cells and the first problem of every tuning run.
WITH n AS (
    SELECT run_id, (SELECT count(*) FROM range(0, 100000) r(i)
                    WHERE s.lam_step > 0 AND s.lam_end >= s.lam_start AND i <= floor((s.lam_end - s.lam_start) / s.lam_step) + 1
                      AND s.lam_start + i * s.lam_step <= s.lam_end) AS n_lams
    FROM sweep_runs s
)
SELECT s.run_id, n.n_lams::INTEGER AS n_lams, (n.n_lams * s.k_folds)::INTEGER AS n_cells,
       CASE WHEN n.n_lams = 0 OR s.lam_step <= 0 THEN 'empty_grid' WHEN s.k_folds < 2 THEN 'too_few_folds'
            WHEN s.test_fold < s.k_folds OR s.test_fold > 4 THEN 'bad_test_fold' END AS problem,
       coalesce(s.gain, 0.001) AS gain, coalesce(s.power, 0.2) AS power, coalesce(s.eps, 0.01) AS eps,
       coalesce(s.max_iter, 100)::INTEGER AS max_iter
FROM sweep_runs s JOIN n USING (run_id)
