-- Export verdict of the renewal response file as of 2024-06-30: requests are the policies with a version in
-- status R on the newest such run date up to then; the extract holds the current policies still in status R
-- from that run date.  Export only when the newest request day is at most six days old and both counts are
-- equal and non-zero.
WITH req AS (
    SELECT * FROM policy_versions WHERE status = 'R' AND run_date <= DATE '2024-06-30'
), n AS (
    SELECT max(run_date) AS d FROM req
), cur AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY policy_number ORDER BY run_date DESC, version_id DESC) AS r
                   FROM policy_versions WHERE is_current) WHERE r = 1
), c AS (
    SELECT n.d, (SELECT count(DISTINCT policy_number) FROM req WHERE run_date = n.d) AS requests,
           (SELECT count(*) FROM cur WHERE run_date = n.d AND status = 'R') AS extracted
    FROM n
), v AS (
    SELECT d AS newest_request, CAST(DATE '2024-06-30' - d AS INTEGER) AS age_days, requests, extracted,
           CASE WHEN d IS NULL THEN 'no requests' WHEN DATE '2024-06-30' - d > 6 THEN 'newest request too old'
                WHEN requests <> extracted THEN 'counts differ' WHEN requests = 0 THEN 'no requests' ELSE 'ok' END
               AS reason
    FROM c
)
SELECT newest_request, age_days, requests, extracted, reason = 'ok' AS export, reason FROM v
