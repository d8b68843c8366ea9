-- Transactions whose device is missing from the user's current trusted list.
WITH latest AS (
  SELECT * FROM profile_changelog
  QUALIFY row_number() OVER (PARTITION BY key ORDER BY "partition" DESC, "offset" DESC) = 1
), prof AS (
  SELECT key AS user_id,
         coalesce(CAST(json_extract(value, '$.trustedDevices') AS VARCHAR[]), CAST([] AS VARCHAR[])) AS trusted
  FROM latest WHERE value IS NOT NULL
)
SELECT t.transaction_id, t."partition", t."offset", t.user_id, t.account_id, t.device_id, t.amount, t."timestamp"
FROM bank_transactions t JOIN prof p ON t.user_id = p.user_id
WHERE t.device_id IS NOT NULL AND NOT list_contains(p.trusted, t.device_id)
