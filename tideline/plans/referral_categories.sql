-- Each referral reason with the keyword (LOSS, COASTAL, VEHICLE, CREDIT) starting leftmost, longer first; else OTHER.
WITH r AS (SELECT policy_number, created, underwriter, unnest(l) AS reason, CAST(generate_subscripts(l, 1) AS INTEGER) AS piece_no
      FROM (SELECT *, list_filter(list_transform(regexp_split_to_array(description, '; |\. '), lambda x: trim(x)),
                                  lambda x: x <> '') AS l
            FROM referrals WHERE description IS NOT NULL))
SELECT policy_number, created, piece_no, reason,
       coalesce(list_sort(list_filter([
           {'pos': strpos(reason, 'LOSS'), 'neg': -4, 'kw': 'LOSS'},
           {'pos': strpos(reason, 'COASTAL'), 'neg': -7, 'kw': 'COASTAL'},
           {'pos': strpos(reason, 'VEHICLE'), 'neg': -7, 'kw': 'VEHICLE'},
           {'pos': strpos(reason, 'CREDIT'), 'neg': -6, 'kw': 'CREDIT'}], lambda x: x.pos > 0))[1].kw, 'OTHER') AS category
FROM r
