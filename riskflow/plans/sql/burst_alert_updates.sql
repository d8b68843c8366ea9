-- A burst alert for every window update whose running count reaches 5.
WITH u AS (
  SELECT *, "timestamp" - ((("timestamp" % 300000) + 300000) % 300000) AS window_start FROM bank_transactions
), r AS (
  SELECT *, row_number() OVER (PARTITION BY user_id, window_start ORDER BY "partition", "offset") AS running_count FROM u
), hits AS (
  SELECT *, sha256(concat_ws(chr(31), 'TRANSACTION_BURST', coalesce(user_id, chr(30)), CAST(window_start AS VARCHAR),
         CAST(running_count AS VARCHAR))) AS h
  FROM r WHERE running_count >= 5
)
SELECT substr(h,1,8)||'-'||substr(h,9,4)||'-'||substr(h,13,4)||'-'||substr(h,17,4)||'-'||substr(h,21,12) AS alert_id,
       user_id AS account_id, 'MEDIUM' AS severity, 'TRANSACTION_BURST' AS alert_type, user_id,
       CAST(running_count AS VARCHAR) || ' transactions in 5-minute window by user ' || user_id AS description,
       "timestamp", CAST(NULL AS DOUBLE) AS latitude, CAST(NULL AS DOUBLE) AS longitude, window_start, running_count
FROM hits
