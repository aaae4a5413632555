-- Whether each party's set of addresses (NULL as a space) equals the set on its previous run date.
WITH a AS (SELECT DISTINCT policy_number, name_type, name_seq, run_date,
                  coalesce(name_addr, ' ') || chr(1) || coalesce(street, ' ') || chr(1) || coalesce(city, ' ')
                  || chr(1) || coalesce(state, ' ') || chr(1) || coalesce(zip1, ' ') AS addr
           FROM parties),
s AS (SELECT policy_number, name_type, name_seq, run_date, string_agg(addr, chr(2) ORDER BY addr) AS addrs
      FROM a GROUP BY policy_number, name_type, name_seq, run_date),
l AS (SELECT *, lag(run_date) OVER w AS prev, lag(addrs) OVER w AS paddrs
      FROM s WINDOW w AS (PARTITION BY policy_number, name_type, name_seq ORDER BY run_date))
SELECT policy_number, name_type, name_seq, run_date, prev AS previous_run_date,
       CASE WHEN addrs = paddrs THEN 1 ELSE 0 END AS same
FROM l WHERE prev IS NOT NULL
