-- Coastal NJ dwellings per agency (as of 2024-06-30, territories 001-005) beside the allotment.
WITH cur AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY policy_number ORDER BY run_date DESC, version_id DESC) AS rn_cur FROM policy_versions WHERE is_current) WHERE rn_cur = 1),
ag AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY agency_number
            ORDER BY run_date DESC, name DESC NULLS LAST, coastal_allotment DESC NULLS LAST) AS rn
        FROM agency_feed WHERE run_date <= DATE '2024-06-30') WHERE rn = 1),
d AS (SELECT c.agency_number, count(DISTINCT c.policy_number) AS n
      FROM cur c
      WHERE c.status = 'A' AND c.line IN ('22', '24') AND c.state = 'NJ'
        AND EXISTS (SELECT 1 FROM risk_units r WHERE r.policy_number = c.policy_number AND r.run_date = c.run_date
                    AND (r.wind_zone BETWEEN 1 AND 4 OR r.territory IN ('001', '002', '003', '004', '005')))
      GROUP BY c.agency_number)
SELECT ag.agency_number, ag.name, ag.coastal_allotment, coalesce(d.n, 0) AS dwellings
FROM ag LEFT JOIN d ON d.agency_number = ag.agency_number
