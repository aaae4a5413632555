-- Monthly commission per agency; a negative balance is carried to the next month, a positive one is payable.
WITH RECURSIVE ok AS (
    SELECT DISTINCT batch_no, batch_date FROM batch_headers WHERE success_failure = 'S'
), staged AS (
    SELECT rtrim(b.policy_number) AS policy_number, source_seq, process_date, commission_amt,
           CAST(date_trunc('month', greatest(process_date, batch_date)) AS DATE) AS month
    FROM billing_txn b JOIN ok USING (batch_no)
    QUALIFY row_number() OVER (PARTITION BY source_seq ORDER BY batch_date, batch_no) = 1
), booked AS (
    SELECT s.*, agency_number FROM staged s LEFT JOIN policy_versions v USING (policy_number)
    QUALIFY row_number() OVER (PARTITION BY source_seq ORDER BY coalesce(run_date <= process_date, false) DESC,
        CASE WHEN run_date <= process_date THEN run_date END DESC, CASE WHEN run_date <= process_date THEN version_id END DESC,
        run_date, version_id) = 1
), sums AS (
    SELECT agency_number, month, sum(commission_amt) AS commission FROM booked GROUP BY ALL
), months AS (
    SELECT agency_number, CAST(unnest(range(first, (SELECT max(month) FROM sums) + INTERVAL 1 DAY, INTERVAL 1 MONTH)) AS DATE) AS month,
           first FROM (SELECT agency_number, min(month) AS first FROM sums GROUP BY agency_number)
), filled AS (
    SELECT m.*, CAST(coalesce(commission, 0) AS DECIMAL(28,2)) AS commission
    FROM months m LEFT JOIN sums s ON s.agency_number IS NOT DISTINCT FROM m.agency_number AND s.month = m.month
), statements AS (
    SELECT agency_number, month, CAST(0 AS DECIMAL(28,2)) AS carried_in, commission, CAST(least(commission, 0) AS DECIMAL(28,2)) AS carried_out
    FROM filled WHERE month = first
    UNION ALL
    SELECT f.agency_number, f.month, s.carried_out, f.commission, CAST(least(s.carried_out + f.commission, 0) AS DECIMAL(28,2))
    FROM statements s JOIN filled f ON f.agency_number IS NOT DISTINCT FROM s.agency_number AND f.month = s.month + INTERVAL 1 MONTH
)
SELECT agency_number, month, carried_in, commission, CAST(greatest(carried_in + commission, 0) AS DECIMAL(28,2)) AS payable, carried_out
FROM statements
