-- Each policy's newest invoice (latest process date, then source_seq) reissued on the rebill form RB for what
-- is still owed: its amount due and the previous amount due, less the payments that came in after it.
WITH ok AS (
    SELECT DISTINCT batch_no FROM batch_headers WHERE success_failure = 'S'
), ranked AS (
    SELECT b.*, row_number() OVER (PARTITION BY source_seq ORDER BY batch_no) AS rn
    FROM billing_txn b WHERE b.batch_no IN (SELECT batch_no FROM ok)
), acc AS (
    SELECT * REPLACE (rtrim(policy_number) AS policy_number) FROM ranked WHERE rn = 1
), inv AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY policy_number ORDER BY process_date DESC, source_seq DESC) AS r
                   FROM acc WHERE bill_form = 'A10') WHERE r = 1
), pay AS (
    SELECT a.policy_number, sum(a.cash_amt) AS paid_since
    FROM acc a JOIN inv i ON a.policy_number = i.policy_number
    WHERE a.trans_type = 'PAYMENT' AND (a.process_date > i.process_date
                                        OR (a.process_date = i.process_date AND a.source_seq > i.source_seq))
    GROUP BY a.policy_number
), cur AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY policy_number ORDER BY run_date DESC, version_id DESC) AS rn_cur
                   FROM policy_versions WHERE is_current) WHERE rn_cur = 1
), f AS (
    SELECT * FROM (SELECT p.*, row_number() OVER (PARTITION BY policy_number, run_date, name_type
              ORDER BY name_seq, name, street IS NULL, street NULLS FIRST, city NULLS FIRST, state NULLS FIRST,
                       zip1 NULLS FIRST) AS rn
          FROM parties p WHERE name_type IN ('NI', 'MT', 'AP')) WHERE rn = 1
), addressee AS (
    SELECT c.policy_number, CASE WHEN ch.policy_number IS NULL THEN 'NI' ELSE ch.name_type END AS role,
           coalesce(ch.name, ni.name) AS name, coalesce(ch.street, ni.street) AS street,
           coalesce(ch.city, ni.city) AS city, coalesce(ch.state, ni.state) AS state, coalesce(ch.zip1, ni.zip1) AS zip1
    FROM cur c
    LEFT JOIN f ch ON ch.policy_number = c.policy_number AND ch.run_date = c.run_date
                   AND ch.name_type = CASE c.bill_to WHEN 'M' THEN 'MT' WHEN 'P' THEN 'AP' ELSE 'NI' END
    LEFT JOIN f ni ON ni.policy_number = c.policy_number AND ni.run_date = c.run_date AND ni.name_type = 'NI'
), owed AS (
    SELECT i.policy_number, i.source_seq, i.process_date,
           CAST(i.amount_due + coalesce(i.prev_amt_due, 0) - coalesce(p.paid_since, 0) AS DECIMAL(18, 2)) AS balance
    FROM inv i LEFT JOIN pay p ON p.policy_number = i.policy_number
), amounts AS (
    SELECT *, CASE WHEN balance < 0 THEN CAST(0 AS DECIMAL(18, 2)) ELSE balance END AS amount FROM owed
)
SELECT a.policy_number, a.source_seq, a.process_date, 'RB' AS bill_form, a.amount, a.balance,
       format('{:,.2f}', CAST(a.amount AS DOUBLE)) AS amount_text, d.role, d.name, d.street, d.city, d.state, d.zip1
FROM amounts a LEFT JOIN addressee d ON d.policy_number = a.policy_number
