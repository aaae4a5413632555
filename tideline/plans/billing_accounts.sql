-- Billing accounts: one row per policy, process date and term start of the accepted billing rows.  The
-- version in force on the process date (newest run on or before it, then highest version_id), or else the
-- policy's first version, gives account, plan, agency and bill-to.  Policies of test agencies (X in the newest
-- snapshot) are left out.  The addressee is the bill addressee (mortgagee or payor by bill-to code, falling
-- back field by field to the insured).
WITH ok AS (
    SELECT DISTINCT batch_no FROM batch_headers WHERE success_failure = 'S'
), ranked AS (
    SELECT b.*, row_number() OVER (PARTITION BY source_seq ORDER BY batch_no) AS rn
    FROM billing_txn b WHERE b.batch_no IN (SELECT batch_no FROM ok)
), keys AS (
    SELECT DISTINCT rtrim(policy_number) AS policy_number, process_date, term_start FROM ranked WHERE rn = 1
), inforce AS (
    SELECT * FROM (
        SELECT k.*, v.account_number, v.pay_option, v.agency_number, v.bill_to,
               row_number() OVER (PARTITION BY k.policy_number, k.process_date, k.term_start
                                  ORDER BY coalesce(v.run_date <= k.process_date, false) DESC,
                                           CASE WHEN v.run_date <= k.process_date THEN v.run_date END DESC,
                                           CASE WHEN v.run_date <= k.process_date THEN v.version_id END DESC,
                                           v.run_date, v.version_id) AS r
        FROM keys k LEFT JOIN policy_versions v ON v.policy_number = k.policy_number)
    WHERE r = 1
), agencies AS (
    SELECT * FROM (SELECT agency_number, name AS agency_name, status,
                          row_number() OVER (PARTITION BY agency_number ORDER BY run_date DESC, name DESC,
                                                                                 status DESC) AS r
                   FROM agency_feed) WHERE r = 1
), cur AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY policy_number ORDER BY run_date DESC, version_id DESC) AS rn_cur
                   FROM policy_versions WHERE is_current) WHERE rn_cur = 1
), f AS (
    SELECT * FROM (SELECT p.*, row_number() OVER (PARTITION BY policy_number, run_date, name_type
              ORDER BY name_seq, name, street IS NULL, street NULLS FIRST, city NULLS FIRST, state NULLS FIRST,
                       zip1 NULLS FIRST) AS rn
          FROM parties p WHERE name_type IN ('NI', 'MT', 'AP')) WHERE rn = 1
), j AS (
    SELECT c.policy_number, c.run_date,
           CASE c.bill_to WHEN 'M' THEN 'MT' WHEN 'P' THEN 'AP' ELSE 'NI' END AS want FROM cur c
), addressee AS (
    SELECT j.policy_number, CASE WHEN ch.policy_number IS NULL THEN 'NI' ELSE ch.name_type END AS role,
           coalesce(ch.name, ni.name) AS name, coalesce(ch.street, ni.street) AS street,
           coalesce(ch.city, ni.city) AS city, coalesce(ch.state, ni.state) AS state,
           coalesce(ch.zip1, ni.zip1) AS zip1
    FROM j
    LEFT JOIN f ch ON ch.policy_number = j.policy_number AND ch.run_date = j.run_date AND ch.name_type = j.want
    LEFT JOIN f ni ON ni.policy_number = j.policy_number AND ni.run_date = j.run_date AND ni.name_type = 'NI'
)
SELECT i.policy_number, i.process_date, i.term_start, i.account_number,
       CASE substr(i.account_number, 1, 1) WHEN 'M' THEN 'MULTI_POLICY' WHEN 'S' THEN 'SINGLE_POLICY' END
           AS account_type,
       i.agency_number, trim(a.agency_name) AS agency_name, i.pay_option,
       i.bill_to,
       d.role, d.name, d.street, d.city, d.state, substr(d.zip1, 1, 5) AS zip,
       CASE WHEN d.state IN ('AB', 'BC', 'MB', 'NB', 'NL', 'NS', 'NT', 'NU', 'ON', 'PE', 'QC', 'SK', 'YT') THEN 'CAN'
            WHEN d.state IS NOT NULL THEN 'USA' END AS country,
       CASE WHEN i.pay_option = 'E' THEN 'EFT' END AS bank_instrument,
       CASE WHEN i.account_number IS NULL THEN 'UNASSIGNED' WHEN i.account_number LIKE 'M%' THEN 'SHARED_ACCOUNTS'
            ELSE 'POLICY_ACCOUNTS' END AS source_system
FROM inforce i
LEFT JOIN agencies a ON a.agency_number = i.agency_number
LEFT JOIN addressee d ON d.policy_number = i.policy_number
WHERE a.status IS NULL OR a.status <> 'X'
