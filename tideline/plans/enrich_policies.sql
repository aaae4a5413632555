-- Current policies enriched in order: the highest numeric driver points on the version, the account type
-- (first character of the account number), book transfer (more than one agency over the versions), upload
-- channel (WEB when the first quote event, earliest by time then user, was an upload; else AGENT) and the
-- number of distinct insureds and drivers on the version.
WITH cur AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY policy_number ORDER BY run_date DESC, version_id DESC) AS r
                   FROM policy_versions WHERE is_current) WHERE r = 1
), on_version AS (
    SELECT p.* FROM parties p JOIN cur c ON c.policy_number = p.policy_number AND c.run_date = p.run_date
), scores AS (
    SELECT policy_number, max(TRY_CAST(points AS INTEGER)) AS points_score
    FROM on_version WHERE name_type = 'DR' GROUP BY policy_number
), moved AS (
    SELECT policy_number FROM policy_versions GROUP BY policy_number HAVING count(DISTINCT agency_number) > 1
), first_quote AS (
    SELECT * FROM (SELECT policy_number, user_entered,
                          row_number() OVER (PARTITION BY policy_number
                                             ORDER BY date_entered, user_entered NULLS FIRST) AS r
                   FROM status_events WHERE status = 'Q') WHERE r = 1
), persons AS (
    SELECT policy_number, count(DISTINCT (name_type, name_seq)) AS covered_persons
    FROM on_version WHERE name_type IN ('NI', 'DR') GROUP BY policy_number
)
SELECT c.policy_number, c.run_date, c.agency_number, c.line, c.account_number, s.points_score,
       substr(c.account_number, 1, 1) AS account_type, m.policy_number IS NOT NULL AS book_transfer,
       CASE WHEN q.policy_number IS NULL THEN 'AGENT'
            WHEN q.user_entered = 'WEBUPLOAD' THEN 'WEB' ELSE 'AGENT' END AS upload_channel,
       coalesce(p.covered_persons, 0) AS covered_persons
FROM cur c
LEFT JOIN scores s ON s.policy_number = c.policy_number
LEFT JOIN moved m ON m.policy_number = c.policy_number
LEFT JOIN first_quote q ON q.policy_number = c.policy_number
LEFT JOIN persons p ON p.policy_number = c.policy_number
