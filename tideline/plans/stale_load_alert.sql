-- Rows per load date of five feeds, alerting when all five equal the previous load date's counts.
WITH d AS (SELECT run_date AS load_date FROM policy_versions UNION SELECT run_date FROM parties
           UNION SELECT run_date FROM risk_units UNION SELECT run_date FROM coverages
           UNION SELECT reported_date FROM claims),
c AS (SELECT d.load_date,
             (SELECT count(*) FROM policy_versions x WHERE x.run_date = d.load_date) AS pol,
             (SELECT count(*) FROM parties x WHERE x.run_date = d.load_date) AS nam,
             (SELECT count(*) FROM risk_units x WHERE x.run_date = d.load_date) AS itm,
             (SELECT count(*) FROM coverages x WHERE x.run_date = d.load_date) AS cov,
             (SELECT count(*) FROM claims x WHERE x.reported_date = d.load_date) AS vio
      FROM d WHERE d.load_date IS NOT NULL)
SELECT *, coalesce(pol = lag(pol) OVER w AND nam = lag(nam) OVER w AND itm = lag(itm) OVER w
                   AND cov = lag(cov) OVER w AND vio = lag(vio) OVER w, false) AS alert
FROM c WINDOW w AS (ORDER BY load_date)
