-- Transactions per user and epoch-aligned 5-minute window.
SELECT user_id, "timestamp" - ((("timestamp" % 300000) + 300000) % 300000) AS window_start,
       "timestamp" - ((("timestamp" % 300000) + 300000) % 300000) + 300000 AS window_end,
       count(*) AS transactions
FROM bank_transactions GROUP BY 1, 2, 3
