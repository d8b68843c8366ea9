-- Takeover: amount >= 5000 and latest login < latest password change < transaction,
-- both taken over the user's auth events at or before the transaction's time (brute-force join).
WITH big AS (
  SELECT row_number() OVER () AS rid, * FROM bank_transactions WHERE amount >= 5000 AND NOT isnan(amount)
), s AS (
  SELECT b.rid,
         max(CASE WHEN a.event_type = 'login' THEN a."timestamp" END) AS l,
         max(CASE WHEN a.event_type = 'password_change' THEN a."timestamp" END) AS p
  FROM big b LEFT JOIN auth_events a ON a.user_id = b.user_id AND a."timestamp" <= b."timestamp"
  GROUP BY b.rid
), hits AS (
  SELECT b.*, sha256(concat_ws(chr(31), 'ACCOUNT_TAKEOVER', coalesce(CAST(b."partition" AS VARCHAR), chr(30)),
         coalesce(CAST(b."offset" AS VARCHAR), chr(30)), coalesce(b.transaction_id, chr(30)))) AS h
  FROM big b JOIN s USING (rid)
  WHERE s.l IS NOT NULL AND s.p IS NOT NULL AND s.l < s.p AND s.p < b."timestamp"
)
SELECT substr(h,1,8)||'-'||substr(h,9,4)||'-'||substr(h,13,4)||'-'||substr(h,17,4)||'-'||substr(h,21,12) AS alert_id,
       account_id, 'CRITICAL' AS severity, 'ACCOUNT_TAKEOVER' AS alert_type, user_id,
       'Account takeover: account=' || coalesce(account_id, 'null') || ' | device=' || coalesce(device_id, 'null')
         || ' | R$' || printf('%.2f', round(amount, 2)) AS description,
       "timestamp", CAST(NULL AS DOUBLE) AS latitude, CAST(NULL AS DOUBLE) AS longitude
FROM hits
