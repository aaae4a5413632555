-- One row per non-empty trimmed reason of each referral description, numbered from 1.
SELECT policy_number, created, underwriter, unnest(l) AS reason, CAST(generate_subscripts(l, 1) AS INTEGER) AS piece_no
      FROM (SELECT *, list_filter(list_transform(regexp_split_to_array(description, '; |\. '), lambda x: trim(x)),
                                  lambda x: x <> '') AS l
            FROM referrals WHERE description IS NOT NULL)
