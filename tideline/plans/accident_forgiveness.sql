-- Accident-forgiveness verdict per at-fault claim (as of 2024-06-30, so versions from 2017-06-01 on).
WITH c AS (SELECT * FROM claims WHERE surcharge_type = '41' AND loss_date IS NOT NULL
                                  AND vin IS NOT NULL AND licence IS NOT NULL),
v AS (SELECT c.claim_number, p.run_date,
             row_number() OVER (PARTITION BY c.claim_number ORDER BY p.run_date DESC, p.version_id DESC) AS rn
      FROM c JOIN policy_versions p
        ON p.policy_number = c.policy_number AND p.line = '06' AND p.run_date < c.loss_date
       AND p.effective <= c.loss_date AND c.loss_date < p.expiration AND p.run_date >= DATE '2017-06-01'
       AND (p.change_date IS NULL OR p.change_date <> p.expiration)),
ver AS (SELECT claim_number, run_date FROM v WHERE rn = 1),
cov AS (SELECT policy_number, run_date, item_seq,
               count(*) FILTER (WHERE cov_code = 'COLL') AS coll, count(*) FILTER (WHERE cov_code = 'COMP') AS comp
        FROM coverages GROUP BY policy_number, run_date, item_seq),
ok AS (SELECT DISTINCT c.claim_number
       FROM c JOIN ver ON ver.claim_number = c.claim_number
       JOIN risk_units u ON u.policy_number = c.policy_number AND u.run_date = ver.run_date AND u.vin = c.vin
       JOIN parties d ON d.policy_number = c.policy_number AND d.run_date = ver.run_date
                     AND d.name_type = 'DR' AND d.licence = c.licence
       JOIN cov k ON k.policy_number = c.policy_number AND k.run_date = ver.run_date AND k.item_seq = u.item_seq
       WHERE coalesce(d.deferred <> 'Y', true) AND d.points IN ('98', '99')
         AND NOT coalesce(d.excluded_units[u.item_seq], false)
         AND k.coll >= 1 AND k.comp = 1)
SELECT c.claim_number, c.policy_number, ver.run_date AS version_run_date,
       CASE WHEN ok.claim_number IS NOT NULL THEN 'Y' ELSE 'N' END AS eligible
FROM c LEFT JOIN ver ON ver.claim_number = c.claim_number LEFT JOIN ok ON ok.claim_number = c.claim_number
