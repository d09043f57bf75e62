SELECT * FROM (
    SELECT 'valid_customer_id' AS rule, 'drop' AS action, count(*) AS checked_rows,
           count(*) FILTER (WHERE customer_id IS NULL) AS failed_rows FROM cust_conformed
    UNION ALL SELECT 'valid_age', 'drop', count(*), count(*) FILTER (WHERE NOT coalesce(age > 0, false)) FROM cust_conformed
    UNION ALL SELECT 'valid_email', 'warn', count(*), count(*) FILTER (WHERE email IS NULL) FROM cust_conformed
    UNION ALL SELECT 'valid_card_number', 'warn', count(*), count(*) FILTER (WHERE card_number IS NULL) FROM cust_conformed
)
