-- Running count of each user's 5-minute window in arrival (partition, offset) order.
SELECT user_id, transaction_id, "partition", "offset", "timestamp",
       "timestamp" - ((("timestamp" % 300000) + 300000) % 300000) AS window_start,
       row_number() OVER (PARTITION BY user_id, "timestamp" - ((("timestamp" % 300000) + 300000) % 300000)
                          ORDER BY "partition", "offset") AS running_count
FROM bank_transactions
