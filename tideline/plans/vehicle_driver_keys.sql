-- Keys 1, 2, ... for distinct (agency, vehicle, licence) triples of claims, in triple order.
WITH cur AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY policy_number ORDER BY run_date DESC, version_id DESC) AS rn_cur FROM policy_versions WHERE is_current) WHERE rn_cur = 1),
t AS (SELECT DISTINCT cur.agency_number, c.vin, c.licence
      FROM claims c JOIN cur ON cur.policy_number = c.policy_number
      WHERE cur.agency_number IS NOT NULL AND c.vin IS NOT NULL AND c.licence IS NOT NULL)
SELECT agency_number, vin, licence, row_number() OVER (ORDER BY agency_number, vin, licence) AS key_id FROM t
