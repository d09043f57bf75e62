SELECT md5(t.transaction_id || strftime(t.transaction_timestamp AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S')
           || CASE WHEN microsecond(t.transaction_timestamp) % 1000000 = 0 THEN ''
                   ELSE rtrim('.' || lpad(CAST(microsecond(t.transaction_timestamp) % 1000000 AS VARCHAR), 6, '0'), '0') END) AS alert_id,
       t.transaction_id, t.customer_id, t.card_number AS transaction_card_number, t.amount, t.currency,
       t.transaction_timestamp, t.transaction_type, t.status AS transaction_status, t.merchant_id, t.merchant_name,
       t.merchant_category, t.city AS transaction_city, t.country AS transaction_country, t.is_international,
       t.payment_channel, t.device_id, concat_ws(' ', c.first_name, c.last_name) AS customer_full_name,
       c.first_name AS customer_first_name, c.last_name AS customer_last_name, c.email AS customer_email,
       c.city AS customer_city, c.country AS customer_country, c.card_number AS customer_card_number,
       c.risk_score AS customer_risk_score, c.transaction_limit, c.annual_income,
       t.amount - c.transaction_limit AS amount_over_limit,
       CASE WHEN c.transaction_limit <> 0 THEN t.amount / c.transaction_limit * 100 END AS percent_over_limit,
       current_timestamp AS alert_timestamp
FROM txn t JOIN cust c ON t.customer_id = c.customer_id
WHERE t.amount >= c.transaction_limit
