-- One LOW alert per exact 'password_change' event.
WITH hits AS (
  SELECT *, sha256(concat_ws(chr(31), 'PASSWORD_CHANGE', coalesce(CAST("partition" AS VARCHAR), chr(30)),
         coalesce(CAST("offset" AS VARCHAR), chr(30)), coalesce(event_id, chr(30)))) AS h
  FROM auth_events WHERE event_type = 'password_change'
)
SELECT substr(h,1,8)||'-'||substr(h,9,4)||'-'||substr(h,13,4)||'-'||substr(h,17,4)||'-'||substr(h,21,12) AS alert_id,
       user_id AS account_id, 'LOW' AS severity, 'PASSWORD_CHANGE' AS alert_type, user_id,
       'Password changed by user ' || user_id AS description, "timestamp",
       CAST(NULL AS DOUBLE) AS latitude, CAST(NULL AS DOUBLE) AS longitude
FROM hits
