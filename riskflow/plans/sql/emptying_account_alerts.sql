-- HIGH alert per sliding 10-minute window (trailing and following) with >= 3 rows and balance < -1000.
WITH tx AS (
  SELECT user_id, "timestamp" AS ts, "offset", account_id, coalesce(CAST(amount AS DECIMAL(18,2)), 0) AS c
  FROM bank_transactions
), starts AS (
  SELECT DISTINCT user_id, ts - 600000 AS a FROM tx
  UNION SELECT DISTINCT user_id, ts + 1 AS a FROM tx
), w AS (
  SELECT s.user_id, s.a, count(*) AS n, CAST(-sum(t.c) AS DECIMAL(18,2)) AS bal,
         max({'ts': t.ts, 'off': t."offset", 'acc': t.account_id}) AS last
  FROM starts s JOIN tx t ON t.user_id = s.user_id AND t.ts BETWEEN s.a AND s.a + 600000
  GROUP BY s.user_id, s.a
), hits AS (
  SELECT *, sha256(concat_ws(chr(31), 'EMPTYING_ACCOUNT', coalesce(user_id, chr(30)), CAST(a AS VARCHAR))) AS h
  FROM w WHERE n >= 3 AND bal < -1000
)
SELECT substr(h,1,8)||'-'||substr(h,9,4)||'-'||substr(h,13,4)||'-'||substr(h,17,4)||'-'||substr(h,21,12) AS alert_id,
       last.acc AS account_id, 'HIGH' AS severity, 'EMPTYING_ACCOUNT' AS alert_type, user_id,
       'Account drained: account=' || coalesce(last.acc, 'null') || ' | user=' || user_id || ' | balance=R$'
         || CAST(bal AS VARCHAR) || ' in ' || CAST(n AS VARCHAR) || ' transactions' AS description,
       last.ts AS "timestamp", CAST(NULL AS DOUBLE) AS latitude, CAST(NULL AS DOUBLE) AS longitude,
       a AS window_start, a + 600000 AS window_end
FROM hits
