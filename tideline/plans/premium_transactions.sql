-- Premium transactions.  The version in force is the policy's newest version loaded on or before the
-- process date (then highest version_id).  A manual (not LOADER) line-42 endorsement is an audit (A) when
-- that version is cancelled or its change date precedes the term; a change to an earlier term (term start
-- before the version's effective date) takes the pay plan of the version in force at the term start; the
-- accounting month is the month of the later of change and process date.
WITH ok AS (
    SELECT DISTINCT batch_no FROM batch_headers WHERE success_failure = 'S'
), ranked AS (
    SELECT b.*, row_number() OVER (PARTITION BY source_seq ORDER BY batch_no) AS rn
    FROM billing_txn b WHERE b.batch_no IN (SELECT batch_no FROM ok)
), tx AS (
    SELECT source_seq, rtrim(policy_number) AS policy_number, process_date, term_start, trans_type, written_prem,
           pay_option
    FROM ranked WHERE rn = 1 AND trans_type IN ('NEW', 'RENEWAL', 'ENDORSEMENT', 'CANCELLATION', 'REINSTATE')
), inforce AS (
    SELECT * FROM (
        SELECT t.source_seq, v.line, v.status, v.created_by, v.change_date, v.effective,
               row_number() OVER (PARTITION BY t.source_seq ORDER BY
                   CASE WHEN v.run_date <= t.process_date THEN v.run_date END DESC NULLS LAST,
                   CASE WHEN v.run_date <= t.process_date THEN v.version_id END DESC NULLS LAST,
                   v.run_date, v.version_id) AS r
        FROM tx t JOIN policy_versions v ON v.policy_number = t.policy_number)
    WHERE r = 1
), at_term AS (
    SELECT * FROM (
        SELECT t.source_seq, v.pay_option AS term_plan,
               row_number() OVER (PARTITION BY t.source_seq ORDER BY v.run_date DESC, v.version_id DESC) AS r
        FROM tx t JOIN policy_versions v ON v.policy_number = t.policy_number AND v.run_date <= t.term_start)
    WHERE r = 1
), j AS (
    SELECT t.*, i.line, i.status, i.created_by, i.change_date, i.effective, a.term_plan
    FROM tx t LEFT JOIN inforce i ON i.source_seq = t.source_seq LEFT JOIN at_term a ON a.source_seq = t.source_seq
)
SELECT source_seq, policy_number, process_date, term_start, trans_type,
       CASE WHEN coalesce(line = '42' AND coalesce(created_by <> 'LOADER', false) AND trans_type = 'ENDORSEMENT'
                          AND (status = 'C' OR change_date < term_start), false) THEN 'A'
            ELSE CASE trans_type WHEN 'NEW' THEN '4' WHEN 'RENEWAL' THEN 'R' WHEN 'ENDORSEMENT' THEN '2'
                                 WHEN 'CANCELLATION' THEN '6' WHEN 'REINSTATE' THEN '2' END END AS trans_code,
       written_prem,
       CASE WHEN coalesce(term_start < effective, false) THEN coalesce(term_plan, pay_option) ELSE pay_option END
           AS pay_plan,
       date_trunc('month', CASE WHEN change_date IS NULL THEN process_date
                                ELSE greatest(change_date, process_date) END)::DATE AS accounting_month
FROM j
