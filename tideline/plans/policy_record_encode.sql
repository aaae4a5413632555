-- Each current policy as a 101-character record of the landed policy file layout.
WITH cur AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY policy_number ORDER BY run_date DESC, version_id DESC) AS rn_cur FROM policy_versions WHERE is_current) WHERE rn_cur = 1),
ni AS (SELECT policy_number, run_date, substr(trim(name), 1, 30) AS insured_name FROM (
         SELECT *, row_number() OVER (PARTITION BY policy_number, run_date ORDER BY name_seq, name) AS rn
         FROM parties WHERE name_type = 'NI') WHERE rn = 1)
SELECT c.policy_number,
       '01' || rpad(coalesce(c.policy_number, ''), 12, ' ') || rpad(coalesce(c.agency_number, ''), 7, ' ')
       || rpad(coalesce(c.state, ''), 2, ' ') || rpad(coalesce(c.line, ''), 2, ' ')
       || rpad(coalesce(c.company, ''), 2, ' ') || rpad(coalesce(c.status, ''), 1, ' ')
       || coalesce(strftime(c.effective, '%Y%m%d'), '        ') || coalesce(strftime(c.expiration, '%Y%m%d'), '        ')
       || CASE WHEN c.total_prem >= 0 AND length(CAST(CAST(c.total_prem * 100 AS DECIMAL(38,0)) AS VARCHAR)) <= 11
               THEN lpad(CAST(CAST(c.total_prem * 100 AS DECIMAL(38,0)) AS VARCHAR), 11, '0') ELSE repeat(' ', 11) END
       || rpad(coalesce(c.pay_option, ''), 1, ' ') || rpad(coalesce(c.bill_to, ''), 1, ' ') || repeat(' ', 5)
       || coalesce(strftime(c.run_date, '%Y%m%d'), '        ') || rpad(coalesce(n.insured_name, ''), 30, ' ') || ' '
       AS record
FROM cur c LEFT JOIN ni n ON n.policy_number = c.policy_number AND n.run_date = c.run_date
