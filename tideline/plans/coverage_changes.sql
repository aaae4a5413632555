-- Coverages that a policy version added, dropped or altered in premium or limit against the version before.
WITH versions AS (
    SELECT policy_number, run_date, lag(run_date) OVER (PARTITION BY policy_number ORDER BY run_date) AS previous_run_date
    FROM (SELECT DISTINCT policy_number, run_date FROM policy_versions)
), held AS (
    SELECT policy_number, run_date, item_seq, cov_code, sum(cov_prem) AS premium,
           max(CASE WHEN excess_switch = 'Y' THEN limit_excess ELSE cov_limit END) AS lim
    FROM (SELECT DISTINCT * FROM coverages) GROUP BY ALL
), new AS (
    SELECT v.*, item_seq, cov_code, premium, lim, true AS x FROM versions v JOIN held USING (policy_number, run_date)
    WHERE previous_run_date IS NOT NULL
), old AS (
    SELECT v.*, item_seq, cov_code, premium, lim, true AS x FROM versions v
    JOIN held h ON h.policy_number = v.policy_number AND h.run_date = v.previous_run_date
)
SELECT policy_number, run_date, item_seq, cov_code, previous_run_date,
       CASE WHEN o.x IS NULL THEN 'ADDED' WHEN n.x IS NULL THEN 'DROPPED' ELSE 'CHANGED' END AS change,
       CAST(o.premium AS DECIMAL(28,2)) AS old_premium, CAST(n.premium AS DECIMAL(28,2)) AS new_premium,
       o.lim AS old_limit, n.lim AS new_limit
FROM new n FULL JOIN old o USING (policy_number, run_date, item_seq, cov_code, previous_run_date)
WHERE o.x IS NULL OR n.x IS NULL OR o.premium IS DISTINCT FROM n.premium OR o.lim IS DISTINCT FROM n.lim
