-- Units of each policy's newest run: building age and era, class code from four levels (the unit's rate
-- class, the policy's lowest unit class, the line's default class, then 99), cause of loss (WIND for
-- property lines in coastal wind zones 1-4, FIRE for other property, COLL for units with collision
-- coverage, else LIAB), territory padded to three digits unless it holds a letter, and the rate deviation
-- (sum of the unit's coverage factors, zero without coverages).
WITH newest AS (
    SELECT policy_number, max(run_date) AS run_date FROM risk_units GROUP BY policy_number
), units AS (
    SELECT u.* FROM risk_units u JOIN newest n ON n.policy_number = u.policy_number AND n.run_date = u.run_date
), policy_class AS (
    SELECT policy_number, run_date, min(rate_class) AS policy_class FROM units GROUP BY policy_number, run_date
), cov AS (
    SELECT c.policy_number, c.run_date, c.item_seq, sum(CAST(c.factor AS DECIMAL(12, 6))) AS rate_deviation,
           bool_or(c.cov_code = 'COLL') AS has_coll
    FROM coverages c JOIN newest n ON n.policy_number = c.policy_number AND n.run_date = c.run_date
    GROUP BY c.policy_number, c.run_date, c.item_seq
)
SELECT u.policy_number, u.run_date, u.item_seq, u.line, u.vin, year(u.run_date) - u.year_built AS building_age,
       CASE WHEN u.year_built < 1950 THEN 'PRE1950' WHEN u.year_built < 1980 THEN '1950-1979'
            WHEN u.year_built < 2000 THEN '1980-1999' WHEN u.year_built IS NOT NULL THEN '2000+' END AS building_era,
       coalesce(u.rate_class, pc.policy_class,
                CASE u.line WHEN '01' THEN '10' WHEN '06' THEN '10' WHEN '07' THEN '31' WHEN '10' THEN '31'
                            WHEN '22' THEN '02' WHEN '24' THEN '01' WHEN '26' THEN '05' WHEN '42' THEN '80'
                            WHEN '46' THEN '90' WHEN '75' THEN '60' END, '99') AS class_code,
       CASE WHEN u.line IN ('22', '24', '26', '75') AND u.wind_zone IN (1, 2, 3, 4) THEN 'WIND'
            WHEN u.line IN ('22', '24', '26', '75') THEN 'FIRE'
            WHEN coalesce(cv.has_coll, false) THEN 'COLL' ELSE 'LIAB' END AS cause_of_loss,
       CASE WHEN regexp_matches(u.territory, '[A-Za-z]') THEN u.territory
            ELSE lpad(regexp_replace(u.territory, '[^0-9]', '', 'g'), 3, '0') END AS territory,
       coalesce(cv.rate_deviation, 0) AS rate_deviation, u.total_item_prem
FROM units u
LEFT JOIN policy_class pc ON pc.policy_number = u.policy_number AND pc.run_date = u.run_date
LEFT JOIN cov cv ON cv.policy_number = u.policy_number AND cv.run_date = u.run_date AND cv.item_seq = u.item_seq
