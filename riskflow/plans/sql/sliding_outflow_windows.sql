-- Every sliding 10-minute window [a, a + 600000] with a in {t - 600000, t + 1}, by a brute-force range join.
WITH tx AS (
  SELECT user_id, "timestamp" AS ts, "offset", account_id, coalesce(CAST(amount AS DECIMAL(18,2)), 0) AS c
  FROM bank_transactions
), starts AS (
  SELECT DISTINCT user_id, ts - 600000 AS a FROM tx
  UNION SELECT DISTINCT user_id, ts + 1 AS a FROM tx
)
SELECT s.user_id, s.a AS window_start, s.a + 600000 AS window_end, count(*) AS transactions,
       CAST(-sum(t.c) AS DECIMAL(18,2)) AS balance,
       max({'ts': t.ts, 'off': t."offset", 'acc': t.account_id}).acc AS last_account_id,
       max(t.ts) AS last_timestamp
FROM starts s JOIN tx t ON t.user_id = s.user_id AND t.ts BETWEEN s.a AND s.a + 600000
GROUP BY s.user_id, s.a
