-- Valid, invalid and blank counts of the numeric text fields total_prem and inflation_percent.
SELECT 'total_prem' AS field, count(*) FILTER (WHERE (NOT ((CASE WHEN length(record) >= 45 THEN substr(record, 45, 11) END) IS NULL OR rtrim((CASE WHEN length(record) >= 45 THEN substr(record, 45, 11) END)) = '') AND regexp_full_match(trim((CASE WHEN length(record) >= 45 THEN substr(record, 45, 11) END)), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)'))) AS valid, count(*) FILTER (WHERE NOT ((CASE WHEN length(record) >= 45 THEN substr(record, 45, 11) END) IS NULL OR rtrim((CASE WHEN length(record) >= 45 THEN substr(record, 45, 11) END)) = '') AND NOT (NOT ((CASE WHEN length(record) >= 45 THEN substr(record, 45, 11) END) IS NULL OR rtrim((CASE WHEN length(record) >= 45 THEN substr(record, 45, 11) END)) = '') AND regexp_full_match(trim((CASE WHEN length(record) >= 45 THEN substr(record, 45, 11) END)), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)'))) AS invalid, count(*) FILTER (WHERE ((CASE WHEN length(record) >= 45 THEN substr(record, 45, 11) END) IS NULL OR rtrim((CASE WHEN length(record) >= 45 THEN substr(record, 45, 11) END)) = '')) AS blank FROM policy_lines
UNION ALL
SELECT 'inflation_percent' AS field, count(*) FILTER (WHERE (NOT ((CASE WHEN length(record) >= 58 THEN substr(record, 58, 5) END) IS NULL OR rtrim((CASE WHEN length(record) >= 58 THEN substr(record, 58, 5) END)) = '') AND regexp_full_match(trim((CASE WHEN length(record) >= 58 THEN substr(record, 58, 5) END)), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)'))) AS valid, count(*) FILTER (WHERE NOT ((CASE WHEN length(record) >= 58 THEN substr(record, 58, 5) END) IS NULL OR rtrim((CASE WHEN length(record) >= 58 THEN substr(record, 58, 5) END)) = '') AND NOT (NOT ((CASE WHEN length(record) >= 58 THEN substr(record, 58, 5) END) IS NULL OR rtrim((CASE WHEN length(record) >= 58 THEN substr(record, 58, 5) END)) = '') AND regexp_full_match(trim((CASE WHEN length(record) >= 58 THEN substr(record, 58, 5) END)), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)'))) AS invalid, count(*) FILTER (WHERE ((CASE WHEN length(record) >= 58 THEN substr(record, 58, 5) END) IS NULL OR rtrim((CASE WHEN length(record) >= 58 THEN substr(record, 58, 5) END)) = '')) AS blank FROM policy_lines
