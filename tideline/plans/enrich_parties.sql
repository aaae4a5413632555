-- Parties with driver step (1 for points 00, 3 for 98 or 99, else 2), occupation (a driver's extra line
-- without digits), away at school (a driver whose zip region, the first three digits, differs from the
-- lowest region of the version's insureds), training (a driver not deferred), tax id (the digits of an
-- alternate payor's loan number) and new payor (a payor name first seen on a run date that is not the
-- policy's first run date; every party row of that name on that date carries the flag).
WITH home AS (
    SELECT policy_number, run_date, min(substr(regexp_replace(zip1, '[^0-9]', '', 'g'), 1, 3)) AS home_region
    FROM parties WHERE name_type = 'NI' GROUP BY policy_number, run_date
), payors AS (
    SELECT DISTINCT policy_number, run_date, name FROM parties WHERE name_type = 'AP'
), first_seen AS (
    SELECT *, lag(run_date) OVER (PARTITION BY policy_number, name ORDER BY run_date) IS NULL AS first_run
    FROM payors
), days AS (
    SELECT policy_number, run_date, lag(run_date) OVER (PARTITION BY policy_number ORDER BY run_date) AS prev_run
    FROM (SELECT DISTINCT policy_number, run_date FROM parties)
), flags AS (
    SELECT f.policy_number, f.run_date, f.name, f.first_run AND d.prev_run IS NOT NULL AS new_payor
    FROM first_seen f JOIN days d ON d.policy_number = f.policy_number AND d.run_date = f.run_date
)
SELECT p.policy_number, p.run_date, p.name_type, p.name_seq, p.name,
       CASE WHEN p.name_type = 'DR' THEN CASE p.points WHEN '00' THEN 1 WHEN '98' THEN 3 WHEN '99' THEN 3 ELSE 2 END
       END AS driver_step,
       CASE WHEN p.name_type = 'DR' AND NOT coalesce(regexp_matches(p.name_addr, '[0-9]'), true) THEN p.name_addr END
           AS occupation,
       CASE WHEN p.name_type = 'DR'
            THEN coalesce(substr(regexp_replace(p.zip1, '[^0-9]', '', 'g'), 1, 3) <> h.home_region, false) END
           AS away_at_school,
       CASE WHEN p.name_type = 'DR' THEN coalesce(p.deferred <> 'Y', true) END AS training,
       CASE WHEN p.name_type = 'AP' THEN nullif(regexp_replace(p.loan_num, '[^0-9]', '', 'g'), '') END AS tax_id,
       coalesce(fl.new_payor, false) AS new_payor
FROM parties p
LEFT JOIN home h ON h.policy_number = p.policy_number AND h.run_date = p.run_date
LEFT JOIN flags fl ON fl.policy_number = p.policy_number AND fl.run_date = p.run_date AND fl.name = p.name
