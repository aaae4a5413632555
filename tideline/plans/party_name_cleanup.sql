-- Standardized party name, digits-only zip and a digit flag for the extra name line.
SELECT policy_number, run_date, name_type, name_seq,
       upper(trim(regexp_replace(name, '\s+', ' ', 'g'))) AS clean_name,
       nullif(regexp_replace(coalesce(zip1, ''), '[^0-9]', '', 'g')
              || regexp_replace(coalesce(zip2, ''), '[^0-9]', '', 'g'), '') AS zip,
       regexp_matches(name_addr, '[0-9]') AS addr_has_digit
FROM parties
