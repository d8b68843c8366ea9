-- One MEDIUM alert per user and epoch-aligned 5-minute window with at least 5 transactions.
WITH w AS (
  SELECT user_id, "timestamp" - ((("timestamp" % 300000) + 300000) % 300000) AS window_start,
         count(*) AS n, max("timestamp") AS last_ts
  FROM bank_transactions GROUP BY ALL HAVING count(*) >= 5
), hits AS (
  SELECT *, sha256(concat_ws(chr(31), 'TRANSACTION_BURST', coalesce(user_id, chr(30)), CAST(window_start AS VARCHAR))) AS h FROM w
)
SELECT substr(h,1,8)||'-'||substr(h,9,4)||'-'||substr(h,13,4)||'-'||substr(h,17,4)||'-'||substr(h,21,12) AS alert_id,
       user_id AS account_id, 'MEDIUM' AS severity, 'TRANSACTION_BURST' AS alert_type, user_id,
       CAST(n AS VARCHAR) || ' transactions in 5-minute window by user ' || user_id AS description,
       last_ts AS "timestamp", CAST(NULL AS DOUBLE) AS latitude, CAST(NULL AS DOUBLE) AS longitude
FROM hits
