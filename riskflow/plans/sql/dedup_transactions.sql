-- Each transaction id's first record by (partition, offset).
SELECT transaction_id, account_id, user_id, type, amount, device_id, ip_address, destination_account, "timestamp",
       "partition", "offset", record_time
FROM bank_transactions
QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY "partition", "offset") = 1
