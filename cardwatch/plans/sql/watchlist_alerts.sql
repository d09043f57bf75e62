SELECT t.transaction_id, t.customer_id, t.card_number, t.amount, t.currency, t.merchant_name, t.merchant_category,
       t.transaction_timestamp, t.city AS transaction_city, t.country AS transaction_country, t.payment_channel,
       t.device_id, t.is_international, concat_ws(' ', c.first_name, c.last_name) AS customer_full_name,
       c.email AS customer_email, c.city AS customer_city, c.country AS customer_country, c.transaction_limit,
       c.risk_score AS customer_risk_score, w.watchlist_id, w.risk_level AS watchlist_risk_level,
       w.reason_code AS watchlist_reason_code, w.reason_description AS watchlist_reason_description,
       w.action AS watchlist_action, w.effective_from AS watchlist_effective_from, w.status AS watchlist_status,
       t.amount - c.transaction_limit AS amount_over_limit,
       CASE WHEN c.transaction_limit <> 0 THEN (t.amount - c.transaction_limit) / c.transaction_limit * 100 END AS percent_over_limit,
       current_timestamp AS alert_timestamp
FROM txn t JOIN wl w ON t.card_number = w.entity_id
LEFT JOIN cust c ON t.customer_id = c.customer_id
