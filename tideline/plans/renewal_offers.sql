-- Coverages that each requested active policy can carry from its expiration on, and whether it has them now.
WITH current AS (
    SELECT * FROM policy_versions WHERE is_current
    QUALIFY row_number() OVER (PARTITION BY policy_number ORDER BY run_date DESC, version_id DESC) = 1
), asked AS (
    SELECT * FROM current WHERE status = 'A' AND expiration IS NOT NULL
    AND policy_number IN (SELECT rtrim(policy_number) FROM renewal_requests WHERE policy_number IS NOT NULL)
)
SELECT DISTINCT policy_number, p.expiration AS next_term, c.code,
       EXISTS (SELECT 1 FROM coverages h WHERE h.policy_number = p.policy_number AND h.run_date = p.run_date
               AND h.cov_code = c.code) AS held
FROM asked p JOIN coverage_catalog c ON c.line = p.line AND c.company = p.company AND c.state IN (p.state, 'XX')
AND c.effective <= p.expiration AND (c.expiration IS NULL OR p.expiration <= c.expiration)
