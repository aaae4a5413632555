-- Quote links in three passes; each quote takes the first pass that finds anything, then the lowest linked
-- policy.  NUMBER: the quoted number itself was issued (a version in status A or I).  ACTIVE, then
-- CANCELLED: another policy whose current version is in status A (then C), of the same agency as the quote's
-- first version, shares a vehicle and a driver licence with that first version.
WITH quotes AS (
    SELECT DISTINCT policy_number FROM status_events WHERE status = 'Q'
), first_v AS (
    SELECT * FROM (SELECT policy_number, run_date, agency_number,
                          row_number() OVER (PARTITION BY policy_number ORDER BY run_date, version_id) AS r
                   FROM policy_versions) WHERE r = 1 AND policy_number IN (SELECT policy_number FROM quotes)
), cur AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY policy_number ORDER BY run_date DESC, version_id DESC) AS r
                   FROM policy_versions WHERE is_current) WHERE r = 1
), versions AS (
    SELECT policy_number, run_date, agency_number, 0 AS pass FROM first_v
    UNION ALL
    SELECT policy_number, run_date, agency_number, CASE status WHEN 'A' THEN 1 ELSE 2 END FROM cur
    WHERE status IN ('A', 'C')
), vins AS (
    SELECT DISTINCT v.pass, v.policy_number, v.agency_number, u.vin
    FROM risk_units u JOIN versions v ON v.policy_number = u.policy_number AND v.run_date = u.run_date
    WHERE u.vin IS NOT NULL
), lics AS (
    SELECT DISTINCT v.pass, v.policy_number, v.agency_number, p.licence
    FROM parties p JOIN versions v ON v.policy_number = p.policy_number AND v.run_date = p.run_date
    WHERE p.name_type = 'DR' AND p.licence IS NOT NULL
), by_vin AS (
    SELECT DISTINCT q.policy_number, t.policy_number AS linked_policy, t.pass
    FROM vins q JOIN vins t ON q.pass = 0 AND t.pass > 0 AND q.agency_number = t.agency_number AND q.vin = t.vin
), by_lic AS (
    SELECT DISTINCT q.policy_number, t.policy_number AS linked_policy, t.pass
    FROM lics q JOIN lics t ON q.pass = 0 AND t.pass > 0 AND q.agency_number = t.agency_number
                            AND q.licence = t.licence
), candidates AS (
    SELECT policy_number, policy_number AS linked_policy, 0 AS pass FROM quotes
    WHERE policy_number IN (SELECT policy_number FROM policy_versions WHERE status IN ('A', 'I'))
    UNION ALL
    SELECT v.* FROM by_vin v
    WHERE v.linked_policy <> v.policy_number
      AND EXISTS (SELECT 1 FROM by_lic l WHERE l.policy_number = v.policy_number
                  AND l.linked_policy = v.linked_policy AND l.pass = v.pass)
), best AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY policy_number ORDER BY pass, linked_policy) AS r
                   FROM candidates) WHERE r = 1
)
SELECT q.policy_number, b.linked_policy,
       CASE b.pass WHEN 0 THEN 'NUMBER' WHEN 1 THEN 'ACTIVE' WHEN 2 THEN 'CANCELLED' END AS link_pass
FROM quotes q LEFT JOIN best b ON b.policy_number = q.policy_number
