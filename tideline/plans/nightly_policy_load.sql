-- Policy versions from the landed files: per policy, a version opens at its first run date and whenever any value
-- differs from the run date before.  Only valid records of files with at most 100 invalid ones count; of several
-- records of a policy for one run date, the last by file name and line number.
WITH raw AS (
    SELECT file_name, line_no, record, substr(record, 45, 11) AS prem, substr(record, 58, 5) AS inflation,
           [substr(record, 29, 8), substr(record, 37, 8), substr(record, 63, 8)] AS dates
    FROM policy_lines
), checked AS (
    SELECT *, list_transform(dates, lambda d: CASE WHEN regexp_full_match(d, '[0-9]{8}')
                                                   THEN CAST(try_strptime(d, '%Y%m%d') AS DATE) END) AS days,
           length(record) >= 70
           AND len(list_filter(list_zip(dates, days), lambda d: trim(d[1]) <> '' AND d[1] <> '00000000' AND d[2] IS NULL)) = 0
           AND (trim(prem) = '' OR regexp_full_match(prem, '[0-9]{11}'))
           AND (trim(inflation) = '' OR regexp_full_match(trim(inflation), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)')) AS is_valid
    FROM raw
), records AS (
    SELECT file_name, line_no, nullif(rtrim(substr(record, 3, 12)), '') AS policy_number, days[3] AS run_date,
           {agency_number: nullif(rtrim(substr(record, 15, 7)), ''), state: nullif(rtrim(substr(record, 22, 2)), ''),
            line: nullif(rtrim(substr(record, 24, 2)), ''), company: nullif(rtrim(substr(record, 26, 2)), ''),
            status: nullif(rtrim(substr(record, 28, 1)), ''), effective: days[1], expiration: days[2],
            total_prem: CAST(TRY_CAST(prem AS DECIMAL(18, 0)) / 100 AS DECIMAL(18, 2)),
            pay_option: nullif(rtrim(substr(record, 56, 1)), ''), bill_to: nullif(rtrim(substr(record, 57, 1)), ''),
            inflation_percent: TRY_CAST(trim(inflation) AS DECIMAL(5, 2)),
            insured_name: nullif(rtrim(substr(record, 71, 30)), ''),
            companion_flag: nullif(rtrim(substr(record, 101, 1)), '')} AS v
    FROM checked WHERE is_valid
    AND file_name IN (SELECT file_name FROM checked GROUP BY file_name HAVING count(*) FILTER (NOT is_valid) <= 100)
), policy_days AS (
    SELECT * FROM records WHERE policy_number IS NOT NULL AND run_date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY policy_number, run_date ORDER BY file_name DESC, line_no DESC) = 1
), opens AS (
    SELECT * FROM policy_days QUALIFY v IS DISTINCT FROM lag(v) OVER (PARTITION BY policy_number ORDER BY run_date)
)
SELECT policy_number, run_date AS valid_from,
       coalesce(lead(run_date) OVER (PARTITION BY policy_number ORDER BY run_date) - 1, DATE '2100-12-31') AS valid_to,
       lead(run_date) OVER (PARTITION BY policy_number ORDER BY run_date) IS NULL AS is_current, v.*
FROM opens
