-- Per user: login / password change seen (exact types) and the latest time of each.
SELECT user_id,
       coalesce(bool_or(event_type = 'login'), false) AS login_seen,
       max(CASE WHEN event_type = 'login' THEN "timestamp" END) AS last_login,
       coalesce(bool_or(event_type = 'password_change'), false) AS password_change_seen,
       max(CASE WHEN event_type = 'password_change' THEN "timestamp" END) AS last_password_change
FROM auth_events GROUP BY user_id
