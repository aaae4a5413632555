-- Active MA commercial auto policies due for renewal within 40 days of 2024-06-30, not blocked and not renewed in 30 days.
WITH cur AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY policy_number ORDER BY run_date DESC, version_id DESC) AS rn_cur FROM policy_versions WHERE is_current) WHERE rn_cur = 1),
ag AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY agency_number
            ORDER BY run_date DESC, status DESC NULLS LAST, license_date DESC NULLS LAST) AS rn
        FROM agency_feed WHERE run_date <= DATE '2024-06-30') WHERE rn = 1),
b AS (SELECT * REPLACE (rtrim(policy_number) AS policy_number) FROM billing_txn),
lb AS (SELECT policy_number, amount_due AS last_bill FROM (SELECT *, row_number() OVER (PARTITION BY policy_number
            ORDER BY process_date DESC, source_seq DESC, batch_no DESC) AS rn FROM b WHERE bill_form = 'A10') WHERE rn = 1),
na AS (SELECT policy_number, act_code AS next_act FROM (SELECT *, row_number() OVER (PARTITION BY policy_number
            ORDER BY process_date DESC, source_seq DESC, batch_no DESC) AS rn FROM b) WHERE rn = 1),
rr AS (SELECT DISTINCT policy_number FROM status_events WHERE status = 'R'
       AND date_entered >= TIMESTAMP '2024-05-31 00:00:00' AND date_entered < TIMESTAMP '2024-06-30 00:00:00'),
j AS (SELECT c.*, ag.status AS agency_status, ag.license_date, lb.last_bill, na.next_act
      FROM cur c JOIN ag ON ag.agency_number = c.agency_number
      LEFT JOIN lb ON lb.policy_number = c.policy_number
      LEFT JOIN na ON na.policy_number = c.policy_number)
SELECT policy_number, agency_number, expiration, total_prem, last_bill FROM j
WHERE status = 'A' AND line IN ('07', '10') AND state = 'MA' AND effective > DATE '2009-03-14' AND expiration < DATE '2024-06-30' + 40
  AND (agency_status IN ('A', 'T') OR (agency_status = 'C' AND license_date > effective + 365))
  AND act_code_02 IS NOT NULL AND act_code_02 NOT IN ('60', '61', '62', '90', '91')
  AND NOT coalesce(next_act IN ('14', '54'), false)
  AND last_bill IS NOT NULL AND last_bill <= 200
  AND policy_number NOT IN (SELECT policy_number FROM rr)
