-- Per landed file: records, loaded (zero for a refused file), rejected, and whether they balance.
WITH p AS (SELECT file_name, line_no, record,
       nullif(rtrim((CASE WHEN length(record) >= 1 THEN substr(record, 1, 2) END)), '') AS record_type,
       nullif(rtrim((CASE WHEN length(record) >= 3 THEN substr(record, 3, 12) END)), '') AS policy_number,
       nullif(rtrim((CASE WHEN length(record) >= 15 THEN substr(record, 15, 7) END)), '') AS agency_number,
       nullif(rtrim((CASE WHEN length(record) >= 22 THEN substr(record, 22, 2) END)), '') AS state,
       nullif(rtrim((CASE WHEN length(record) >= 24 THEN substr(record, 24, 2) END)), '') AS line,
       nullif(rtrim((CASE WHEN length(record) >= 26 THEN substr(record, 26, 2) END)), '') AS company,
       nullif(rtrim((CASE WHEN length(record) >= 28 THEN substr(record, 28, 1) END)), '') AS status,
       CASE WHEN NOT ((CASE WHEN length(record) >= 29 THEN substr(record, 29, 8) END) IS NULL OR rtrim((CASE WHEN length(record) >= 29 THEN substr(record, 29, 8) END)) = '') AND (CASE WHEN length(record) >= 29 THEN substr(record, 29, 8) END) <> '00000000' AND regexp_full_match((CASE WHEN length(record) >= 29 THEN substr(record, 29, 8) END), '[0-9]{8}') THEN CAST(try_strptime((CASE WHEN length(record) >= 29 THEN substr(record, 29, 8) END), '%Y%m%d') AS DATE) END AS effective,
       CASE WHEN NOT ((CASE WHEN length(record) >= 37 THEN substr(record, 37, 8) END) IS NULL OR rtrim((CASE WHEN length(record) >= 37 THEN substr(record, 37, 8) END)) = '') AND (CASE WHEN length(record) >= 37 THEN substr(record, 37, 8) END) <> '00000000' AND regexp_full_match((CASE WHEN length(record) >= 37 THEN substr(record, 37, 8) END), '[0-9]{8}') THEN CAST(try_strptime((CASE WHEN length(record) >= 37 THEN substr(record, 37, 8) END), '%Y%m%d') AS DATE) END AS expiration,
       CASE WHEN regexp_full_match((CASE WHEN length(record) >= 45 THEN substr(record, 45, 11) END), '[0-9]{11}') THEN CAST(substr((CASE WHEN length(record) >= 45 THEN substr(record, 45, 11) END), 1, 9) || '.' || substr((CASE WHEN length(record) >= 45 THEN substr(record, 45, 11) END), 10, 2) AS DECIMAL(18,2)) END AS total_prem,
       nullif(rtrim((CASE WHEN length(record) >= 56 THEN substr(record, 56, 1) END)), '') AS pay_option,
       nullif(rtrim((CASE WHEN length(record) >= 57 THEN substr(record, 57, 1) END)), '') AS bill_to,
       CASE WHEN regexp_full_match(trim((CASE WHEN length(record) >= 58 THEN substr(record, 58, 5) END)), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN TRY_CAST(trim((CASE WHEN length(record) >= 58 THEN substr(record, 58, 5) END)) AS DECIMAL(5,2)) END AS inflation_percent,
       CASE WHEN NOT ((CASE WHEN length(record) >= 63 THEN substr(record, 63, 8) END) IS NULL OR rtrim((CASE WHEN length(record) >= 63 THEN substr(record, 63, 8) END)) = '') AND (CASE WHEN length(record) >= 63 THEN substr(record, 63, 8) END) <> '00000000' AND regexp_full_match((CASE WHEN length(record) >= 63 THEN substr(record, 63, 8) END), '[0-9]{8}') THEN CAST(try_strptime((CASE WHEN length(record) >= 63 THEN substr(record, 63, 8) END), '%Y%m%d') AS DATE) END AS run_date,
       nullif(rtrim((CASE WHEN length(record) >= 71 THEN substr(record, 71, 30) END)), '') AS insured_name,
       nullif(rtrim((CASE WHEN length(record) >= 101 THEN substr(record, 101, 1) END)), '') AS companion_flag,
       CASE WHEN length(record) < 70 THEN ['record_length'] ELSE list_filter([CASE WHEN (NOT ((CASE WHEN length(record) >= 29 THEN substr(record, 29, 8) END) IS NULL OR rtrim((CASE WHEN length(record) >= 29 THEN substr(record, 29, 8) END)) = '') AND (CASE WHEN length(record) >= 29 THEN substr(record, 29, 8) END) <> '00000000' AND (CASE WHEN NOT ((CASE WHEN length(record) >= 29 THEN substr(record, 29, 8) END) IS NULL OR rtrim((CASE WHEN length(record) >= 29 THEN substr(record, 29, 8) END)) = '') AND (CASE WHEN length(record) >= 29 THEN substr(record, 29, 8) END) <> '00000000' AND regexp_full_match((CASE WHEN length(record) >= 29 THEN substr(record, 29, 8) END), '[0-9]{8}') THEN CAST(try_strptime((CASE WHEN length(record) >= 29 THEN substr(record, 29, 8) END), '%Y%m%d') AS DATE) END) IS NULL) THEN 'effective' END, CASE WHEN (NOT ((CASE WHEN length(record) >= 37 THEN substr(record, 37, 8) END) IS NULL OR rtrim((CASE WHEN length(record) >= 37 THEN substr(record, 37, 8) END)) = '') AND (CASE WHEN length(record) >= 37 THEN substr(record, 37, 8) END) <> '00000000' AND (CASE WHEN NOT ((CASE WHEN length(record) >= 37 THEN substr(record, 37, 8) END) IS NULL OR rtrim((CASE WHEN length(record) >= 37 THEN substr(record, 37, 8) END)) = '') AND (CASE WHEN length(record) >= 37 THEN substr(record, 37, 8) END) <> '00000000' AND regexp_full_match((CASE WHEN length(record) >= 37 THEN substr(record, 37, 8) END), '[0-9]{8}') THEN CAST(try_strptime((CASE WHEN length(record) >= 37 THEN substr(record, 37, 8) END), '%Y%m%d') AS DATE) END) IS NULL) THEN 'expiration' END, CASE WHEN (NOT ((CASE WHEN length(record) >= 45 THEN substr(record, 45, 11) END) IS NULL OR rtrim((CASE WHEN length(record) >= 45 THEN substr(record, 45, 11) END)) = '') AND NOT regexp_full_match((CASE WHEN length(record) >= 45 THEN substr(record, 45, 11) END), '[0-9]{11}')) THEN 'total_prem' END, CASE WHEN (NOT ((CASE WHEN length(record) >= 58 THEN substr(record, 58, 5) END) IS NULL OR rtrim((CASE WHEN length(record) >= 58 THEN substr(record, 58, 5) END)) = '') AND NOT regexp_full_match(trim((CASE WHEN length(record) >= 58 THEN substr(record, 58, 5) END)), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)')) THEN 'inflation_percent' END, CASE WHEN (NOT ((CASE WHEN length(record) >= 63 THEN substr(record, 63, 8) END) IS NULL OR rtrim((CASE WHEN length(record) >= 63 THEN substr(record, 63, 8) END)) = '') AND (CASE WHEN length(record) >= 63 THEN substr(record, 63, 8) END) <> '00000000' AND (CASE WHEN NOT ((CASE WHEN length(record) >= 63 THEN substr(record, 63, 8) END) IS NULL OR rtrim((CASE WHEN length(record) >= 63 THEN substr(record, 63, 8) END)) = '') AND (CASE WHEN length(record) >= 63 THEN substr(record, 63, 8) END) <> '00000000' AND regexp_full_match((CASE WHEN length(record) >= 63 THEN substr(record, 63, 8) END), '[0-9]{8}') THEN CAST(try_strptime((CASE WHEN length(record) >= 63 THEN substr(record, 63, 8) END), '%Y%m%d') AS DATE) END) IS NULL) THEN 'run_date' END], lambda x: x IS NOT NULL) END AS failed_fields
    FROM policy_lines),
v AS (SELECT file_name, count(*) AS records, count(*) FILTER (WHERE len(failed_fields) > 0) AS rejected FROM p GROUP BY file_name)
SELECT file_name, records, CASE WHEN rejected <= 100 THEN records - rejected ELSE 0 END AS loaded, rejected,
       records = (CASE WHEN rejected <= 100 THEN records - rejected ELSE 0 END) + rejected AS balanced
FROM v
