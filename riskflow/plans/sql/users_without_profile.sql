-- Users seen in events who have no current profile, with event counts.
WITH latest AS (
  SELECT * FROM profile_changelog
  QUALIFY row_number() OVER (PARTITION BY key ORDER BY "partition" DESC, "offset" DESC) = 1
), prof AS (SELECT key AS user_id FROM latest WHERE value IS NOT NULL),
t AS (SELECT user_id, count(*) AS n FROM bank_transactions GROUP BY user_id),
a AS (SELECT user_id, count(*) AS n FROM auth_events GROUP BY user_id),
u AS (SELECT user_id FROM t UNION SELECT user_id FROM a)
SELECT u.user_id, coalesce(t.n, 0) AS transactions, coalesce(a.n, 0) AS auth_events
FROM u LEFT JOIN t USING (user_id) LEFT JOIN a USING (user_id)
WHERE u.user_id NOT IN (SELECT user_id FROM prof)
