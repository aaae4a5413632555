-- The recap ledger: per policy and process date the sums of its transactions, the state after the newest one,
-- the newest bill and the weightiest transaction code.
WITH ok AS (
    SELECT DISTINCT batch_no FROM batch_headers WHERE success_failure = 'S'
), accepted AS (
    SELECT * REPLACE (rtrim(policy_number) AS policy_number) FROM billing_txn WHERE batch_no IN (SELECT batch_no FROM ok)
    QUALIFY row_number() OVER (PARTITION BY source_seq ORDER BY batch_no) = 1
), detail AS (
    SELECT source_seq, batch_no, policy_number, process_date, term_start, addl_key, trans_type,
           CASE WHEN trans_type IN ('BILL', 'BILL_DUE') THEN 'BILL'
                WHEN trans_type IN ('PAYMENT', 'RETURNED', 'TRANSFER', 'WRITE_OFF') THEN 'CASH'
                WHEN trans_type IN ('ENDORSEMENT', 'REINSTATE') THEN 'CHANGE'
                WHEN trans_type = 'RENEWAL' THEN 'RENEW' WHEN trans_type = 'NEW' THEN 'NEW'
                WHEN trans_type = 'CANCELLATION' THEN 'CANCEL' END AS trans_code,
           trans_code IS NULL AS code_missing, policy_status, pay_option, written_prem, amount_due, cash_amt,
           prev_amt_due, due_date, commission_amt, loaded_at,
           coalesce(billing.bill_form, CASE WHEN trans_type = 'REINSTATE' THEN 'A6' END) AS bill_form,
           CASE WHEN act_code IS NOT NULL THEN act_code
                WHEN written_prem < 0 THEN '11'
                WHEN trans_type = 'RETURNED' THEN 'CL'
                WHEN billing.bill_form IN ('A3', 'A4') THEN '14'
                WHEN trans_type IN ('NEW', 'RENEWAL', 'ENDORSEMENT', 'BILL', 'BILL_DUE')
                    THEN CASE WHEN pay_option = 'E' THEN '18' ELSE '16' END
                ELSE '50' END AS next_act,
           CASE WHEN written_prem < 0 THEN trans_type END AS refund_reason,
           CASE WHEN trans_type = 'RETURNED' THEN 'Y' ELSE 'N' END AS returned_payment
    FROM accepted AS billing WHERE trans_type IS DISTINCT FROM 'RELEASE' AND term_start IS NOT NULL
), ledger AS (
    SELECT policy_number, process_date,
           coalesce(sum(written_prem), 0) AS written_prem,
           coalesce(sum(cash_amt) FILTER (trans_type IS DISTINCT FROM 'WRITE_OFF'), 0) AS cash_amt,
           coalesce(sum(cash_amt) FILTER (trans_type = 'WRITE_OFF'), 0) AS written_off,
           coalesce(sum(commission_amt), 0) AS commission_amt,
           count(*) FILTER (trans_type = 'RETURNED') AS returned_payments, count(*) AS transactions,
           max(term_start) AS term_start, max(batch_no) AS batch_no, max(source_seq) AS last_seq,
           arg_max(next_act, source_seq) AS next_act,
           max(source_seq) FILTER (trans_code = 'BILL') AS bill_seq,
           struct_extract(arg_max({'v': bill_form}, source_seq) FILTER (trans_code = 'BILL'), 'v') AS bill_form,
           struct_extract(arg_max({'v': amount_due}, source_seq) FILTER (trans_code = 'BILL'), 'v') AS amount_due,
           struct_extract(arg_max({'v': due_date}, source_seq) FILTER (trans_code = 'BILL'), 'v') AS due_date,
           max(list_position(['BILL', 'CASH', 'CHANGE', 'RENEW', 'NEW', 'CANCEL'], trans_code)) AS trans_rank,
           ['BILL', 'CASH', 'CHANGE', 'RENEW', 'NEW', 'CANCEL'][trans_rank] AS trans_code
    FROM detail GROUP BY policy_number, process_date
)
SELECT * FROM ledger
