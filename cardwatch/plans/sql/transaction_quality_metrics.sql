SELECT * FROM (
    SELECT 'valid_transaction_id' AS rule, 'drop' AS action, count(*) AS checked_rows,
           count(*) FILTER (WHERE transaction_id IS NULL) AS failed_rows FROM txn_parsed
    UNION ALL SELECT 'valid_customer_id', 'drop', count(*), count(*) FILTER (WHERE customer_id IS NULL) FROM txn_parsed
    UNION ALL SELECT 'valid_timestamp', 'drop', count(*), count(*) FILTER (WHERE transaction_timestamp IS NULL) FROM txn_parsed
    UNION ALL SELECT 'valid_amount', 'warn', count(*), count(*) FILTER (WHERE NOT coalesce(amount > 0, false)) FROM txn_parsed
    UNION ALL SELECT 'valid_currency', 'warn', count(*), count(*) FILTER (WHERE currency IS NULL) FROM txn_parsed
)
