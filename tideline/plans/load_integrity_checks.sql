-- Six orphan-row counts between the loaded tables; NULL keys count as orphans.
SELECT 'unit_without_version' AS check_name, count(*) AS violations FROM risk_units u
 WHERE NOT EXISTS (SELECT 1 FROM policy_versions v WHERE v.policy_number = u.policy_number AND v.run_date = u.run_date)
UNION ALL SELECT 'coverage_without_unit', count(*) FROM coverages c
 WHERE NOT EXISTS (SELECT 1 FROM risk_units u WHERE u.policy_number = c.policy_number AND u.run_date = c.run_date
                   AND u.item_seq = c.item_seq)
UNION ALL SELECT 'party_without_version', count(*) FROM parties p
 WHERE NOT EXISTS (SELECT 1 FROM policy_versions v WHERE v.policy_number = p.policy_number AND v.run_date = p.run_date)
UNION ALL SELECT 'claim_without_policy', count(*) FROM claims c
 WHERE NOT EXISTS (SELECT 1 FROM policy_versions v WHERE v.policy_number = c.policy_number)
UNION ALL SELECT 'billing_without_policy', count(*) FROM billing_txn b
 WHERE NOT EXISTS (SELECT 1 FROM policy_versions v WHERE v.policy_number = rtrim(b.policy_number))
UNION ALL SELECT 'version_without_agency', count(*) FROM policy_versions v
 WHERE NOT EXISTS (SELECT 1 FROM agency_feed a WHERE a.agency_number = v.agency_number)
