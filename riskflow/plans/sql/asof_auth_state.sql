-- Each transaction with its user's latest login / password change at or before its time (brute force).
WITH t AS (SELECT row_number() OVER () AS rid, * FROM bank_transactions),
s AS (
  SELECT t.rid, count(a.user_id) AS seen,
         max(CASE WHEN a.event_type = 'login' THEN a."timestamp" END) AS last_login,
         max(CASE WHEN a.event_type = 'password_change' THEN a."timestamp" END) AS last_password_change
  FROM t JOIN auth_events a ON a.user_id = t.user_id AND a."timestamp" <= t."timestamp"
  GROUP BY t.rid
)
SELECT t.transaction_id, t."partition", t."offset", t.user_id, t."timestamp", t.amount, s.last_login, s.last_password_change
FROM t JOIN s USING (rid)
