-- Five endorsement parameter slots per policy, run, unit and coverage code; a code without a rule gives no
-- row.  Unit attributes come from the unit's row (the smallest attributes when it repeats);
-- driver and insured counts from the run's parties; 990 passes the unit's first endorsement number.
WITH counts AS (
    SELECT policy_number, run_date, count(*) FILTER (WHERE name_type = 'DR') AS drivers,
           count(*) FILTER (WHERE name_type = 'NI') AS insureds
    FROM parties GROUP BY policy_number, run_date
), units AS (
    SELECT * FROM (SELECT policy_number, run_date, item_seq, rate_class, territory, wind_zone, year_built,
                          row_number() OVER (PARTITION BY policy_number, run_date, item_seq
                                             ORDER BY rate_class NULLS FIRST, territory NULLS FIRST,
                                                      wind_zone NULLS FIRST, year_built NULLS FIRST) AS r
                   FROM risk_units) WHERE r = 1
), first_end AS (
    SELECT policy_number, run_date, item_seq, min(end_num) AS first_end_num
    FROM coverages WHERE end_num IS NOT NULL GROUP BY policy_number, run_date, item_seq
), j AS (
    SELECT c.*, u.rate_class, u.territory, u.wind_zone, u.year_built, n.drivers, n.insureds, f.first_end_num,
           CAST(c.cov_limit AS VARCHAR) AS limit_text, CAST(c.limit_excess AS VARCHAR) AS excess_text
    FROM coverages c
    LEFT JOIN units u ON u.policy_number = c.policy_number AND u.run_date = c.run_date AND u.item_seq = c.item_seq
    LEFT JOIN counts n ON n.policy_number = c.policy_number AND n.run_date = c.run_date
    LEFT JOIN first_end f ON f.policy_number = c.policy_number AND f.run_date = c.run_date
                          AND f.item_seq = c.item_seq
    WHERE c.cov_code IN ('BI', 'PD', 'UM', 'MED', 'COLL', 'COMP', 'LIAB', 'PERS', 'DWEL', 'PRFD', 'WIND', 'ENDT', '100', '990')
)
SELECT policy_number, run_date, item_seq, cov_code,
       CAST(CASE cov_code WHEN 'BI' THEN limit_text WHEN 'PD' THEN limit_text WHEN 'UM' THEN limit_text
                          WHEN 'MED' THEN CAST(CAST(cov_limit / 100 AS DECIMAL(18, 2)) AS VARCHAR)
                          WHEN 'COLL' THEN CAST(cov_prem AS VARCHAR) WHEN 'COMP' THEN CAST(cov_prem AS VARCHAR)
                          WHEN 'LIAB' THEN limit_text WHEN 'PERS' THEN CAST(drivers AS VARCHAR)
                          WHEN 'DWEL' THEN limit_text WHEN 'PRFD' THEN limit_text WHEN 'WIND' THEN CAST(wind_zone AS VARCHAR)
                          WHEN 'ENDT' THEN substr(end_num, 1, 1) WHEN '100' THEN strftime(run_date, '%y%m')
                          WHEN '990' THEN first_end_num END AS VARCHAR) AS parm1,
       CAST(CASE cov_code WHEN 'BI' THEN excess_text
                          WHEN 'UM' THEN CASE WHEN excess_switch = 'Y' THEN CAST(limit_excess AS VARCHAR) END
                          WHEN 'COLL' THEN rate_class WHEN 'COMP' THEN rate_class
                          WHEN 'LIAB' THEN CAST(drivers AS VARCHAR) WHEN 'PERS' THEN CAST(insureds AS VARCHAR)
                          WHEN 'DWEL' THEN CAST(year_built AS VARCHAR) WHEN 'PRFD' THEN CAST(cov_prem AS VARCHAR)
                          WHEN 'WIND' THEN CASE WHEN wind_zone IS NOT NULL THEN territory END
                          WHEN 'ENDT' THEN substr(end_num, 2, 2) WHEN '100' THEN strftime(run_date, '%d')
                     END AS VARCHAR) AS parm2,
       CAST(CASE cov_code WHEN 'DWEL' THEN CAST(wind_zone AS VARCHAR) END AS VARCHAR) AS parm3,
       CAST(NULL AS VARCHAR) AS parm4,
       CAST(NULL AS VARCHAR) AS parm5
FROM j
