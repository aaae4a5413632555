-- Merged submission: a header (HDR and the file count in nine digits), every landed line in file and line
-- order, and a trailer (TRL, the line count including the header in nine digits, the header count 1 in nine
-- digits, then the first and last real run date of the records as yyyyMMdd, blanks when there is none).
WITH s AS (
    SELECT count(*) AS n, count(DISTINCT file_name) AS files,
           min(CASE WHEN length(record) >= 70 AND regexp_full_match(substr(record, 63, 8), '[0-9]{8}')
                    THEN CAST(try_strptime(substr(record, 63, 8), '%Y%m%d') AS DATE) END) AS first_day,
           max(CASE WHEN length(record) >= 70 AND regexp_full_match(substr(record, 63, 8), '[0-9]{8}')
                    THEN CAST(try_strptime(substr(record, 63, 8), '%Y%m%d') AS DATE) END) AS last_day
    FROM policy_lines
)
SELECT 0 AS section, NULL::VARCHAR AS file_name, 0::BIGINT AS line_no, 'HDR' || lpad(CAST(files AS VARCHAR), 9, '0') AS record
FROM s
UNION ALL
SELECT 1, file_name, line_no, record FROM policy_lines
UNION ALL
SELECT 2, NULL, 0, 'TRL' || lpad(CAST(n + 1 AS VARCHAR), 9, '0') || lpad('1', 9, '0')
                   || coalesce(strftime(first_day, '%Y%m%d'), '        ') || coalesce(strftime(last_day, '%Y%m%d'), '        ')
FROM s
