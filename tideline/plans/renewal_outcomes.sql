-- What became of each policy term that ended by the newest run date, with its premium, the next one and its claims.
WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY policy_number, effective ORDER BY run_date, version_id) AS first_no,
           row_number() OVER (PARTITION BY policy_number, effective ORDER BY run_date DESC, version_id DESC) AS last_no,
           max(expiration) OVER (PARTITION BY policy_number, effective) AS ended
    FROM policy_versions
), terms AS (
    SELECT l.*, lead(f.policy_number) OVER w AS later, lead(f.total_prem) OVER w AS next_premium
    FROM ranked l JOIN ranked f ON f.policy_number = l.policy_number AND f.effective = l.effective AND f.first_no = 1
    WHERE l.last_no = 1 WINDOW w AS (PARTITION BY l.policy_number ORDER BY l.effective)
), as_of AS (SELECT max(run_date) AS d FROM policy_versions)
SELECT t.policy_number, t.effective, ended, agency_number, line,
       CASE WHEN later IS NOT NULL THEN 'RENEWED' WHEN status = 'C' THEN 'CANCELLED' ELSE 'EXPIRED' END AS outcome,
       total_prem AS premium, next_premium, count(c.claim_number) AS claims,
       CAST(coalesce(sum(c.paid_amount), 0) AS DECIMAL(28,2)) AS paid
FROM terms t LEFT JOIN claims c ON c.policy_number = t.policy_number AND c.loss_date >= t.effective AND c.loss_date < ended
    AND c.reported_date <= (SELECT d FROM as_of)
WHERE ended <= (SELECT d FROM as_of) GROUP BY ALL
