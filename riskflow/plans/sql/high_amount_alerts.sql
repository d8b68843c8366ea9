-- One HIGH alert per transaction with amount above 50,000.
WITH hits AS (
  SELECT *, sha256(concat_ws(chr(31), 'HIGH_VALUE_TRANSACTION', coalesce(CAST("partition" AS VARCHAR), chr(30)),
         coalesce(CAST("offset" AS VARCHAR), chr(30)), coalesce(transaction_id, chr(30)))) AS h
  FROM bank_transactions WHERE amount > 50000 AND NOT isnan(amount)
)
SELECT substr(h,1,8)||'-'||substr(h,9,4)||'-'||substr(h,13,4)||'-'||substr(h,17,4)||'-'||substr(h,21,12) AS alert_id,
       account_id, 'HIGH' AS severity, 'HIGH_VALUE_TRANSACTION' AS alert_type, user_id,
       'Transaction of R$' || printf('%.2f', round(amount, 2)) || ' exceeds high-value threshold | device='
         || coalesce(device_id, 'null') || ' | ip=' || coalesce(ip_address, 'null') AS description,
       "timestamp", CAST(NULL AS DOUBLE) AS latitude, CAST(NULL AS DOUBLE) AS longitude
FROM hits
