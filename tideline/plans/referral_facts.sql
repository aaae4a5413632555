-- Referral facts, one per underwriting reason: feed by line, category by leftmost keyword, the policy's stage by its
-- newest status event up to the referral, and as outcome the first charge or cancellation from the referral's day on.
WITH split AS (
    SELECT policy_number, created, underwriter, line, unnest(parts) AS reason, CAST(generate_subscripts(parts, 1) AS INTEGER) AS piece_no
    FROM (SELECT *, list_filter(list_transform(regexp_split_to_array(description, '; |\. '), lambda x: trim(x)), lambda x: x <> '') AS parts
          FROM referrals WHERE description IS NOT NULL)
), ok AS (
    SELECT DISTINCT batch_no FROM batch_headers WHERE success_failure = 'S'
), accepted AS (
    SELECT rtrim(policy_number) AS policy_number, process_date, trans_type FROM billing_txn WHERE batch_no IN (SELECT batch_no FROM ok)
    QUALIFY row_number() OVER (PARTITION BY source_seq ORDER BY batch_no) = 1
)
SELECT s.*, CASE WHEN line IN ('01', '06') THEN 'AUTO' WHEN line IN ('07', '10') THEN 'FLEET' WHEN line IN ('22', '24') THEN 'PROPERTY'
                 WHEN line = '26' THEN 'FARM' WHEN line = '42' THEN 'WORKERS' WHEN line = '46' THEN 'UMBRELLA'
                 WHEN line = '75' THEN 'BUSINESS' END AS feed,
       coalesce((SELECT kw FROM (VALUES ('LOSS'), ('COASTAL'), ('VEHICLE'), ('CREDIT')) k(kw) WHERE contains(reason, kw)
                 ORDER BY strpos(reason, kw), length(kw) DESC LIMIT 1), 'OTHER') AS category,
       (SELECT CASE WHEN e.status IN ('Q', 'P') THEN 'QUOTED' WHEN e.status IN ('A', 'I') THEN 'IN FORCE'
                    WHEN e.status = 'R' THEN 'RENEWING' WHEN e.status IN ('C', 'E') THEN 'ENDED' END
        FROM status_events e WHERE e.policy_number = s.policy_number AND e.date_entered <= s.created
        ORDER BY e.date_entered DESC, e.status DESC LIMIT 1) AS stage,
       coalesce((SELECT CASE trans_type WHEN 'CANCELLATION' THEN 'ENDED' ELSE 'ACCEPTED' END
                 FROM accepted b WHERE b.policy_number = s.policy_number AND b.process_date >= CAST(s.created AS DATE)
                 AND trans_type IN ('NEW', 'RENEWAL', 'ENDORSEMENT', 'REINSTATE', 'CANCELLATION')
                 ORDER BY process_date, trans_type = 'CANCELLATION' DESC LIMIT 1), 'OPEN') AS outcome
FROM split s
