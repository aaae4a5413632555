-- Policies with several current versions: count, lowest version to close, newest run date minus one.
SELECT policy_number, count(DISTINCT version_id) AS current_versions,
       min(version_id) AS closed_version_id, CAST(max(run_date) - INTERVAL 1 DAY AS DATE) AS close_date
FROM policy_versions WHERE is_current
GROUP BY policy_number HAVING count(DISTINCT version_id) > 1
