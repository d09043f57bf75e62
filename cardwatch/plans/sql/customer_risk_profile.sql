, act AS (
    SELECT customer_id, count(*) AS total_transactions, sum(amount) AS total_transaction_amount,
           avg(amount) AS avg_transaction_amount, max(amount) AS max_transaction_amount,
           count(DISTINCT merchant_name) AS unique_merchants, count(DISTINCT country) AS unique_countries,
           count(*) FILTER (WHERE is_international) AS international_transaction_count
    FROM txn GROUP BY customer_id
),
h AS (
    SELECT t.customer_id, count(*) AS high_value_alert_count, sum(t.amount) AS high_value_total_amount,
           max(t.amount) AS high_value_max_amount
    FROM txn t JOIN cust c ON t.customer_id = c.customer_id WHERE t.amount >= c.transaction_limit
    GROUP BY t.customer_id
),
f AS (
    SELECT t.customer_id, count(*) AS fraud_alert_count, sum(t.amount) AS total_fraud_amount,
           count(DISTINCT w.watchlist_id) AS unique_watchlist_hits
    FROM txn t JOIN wl w ON t.card_number = w.entity_id LEFT JOIN cust c ON t.customer_id = c.customer_id
    GROUP BY t.customer_id
)
SELECT c.customer_id, concat_ws(' ', c.first_name, c.last_name) AS customer_full_name, c.email AS customer_email,
       c.customer_segment, c.age, c.gender, c.city, c.country, c.card_type,
       CAST(current_date - c.account_open_date AS INTEGER) AS account_age_days,
       c.annual_income, c.transaction_limit, c.risk_score, act.total_transactions, act.total_transaction_amount,
       act.avg_transaction_amount, act.max_transaction_amount, act.unique_merchants, act.unique_countries,
       act.international_transaction_count, h.high_value_alert_count, h.high_value_total_amount,
       h.high_value_max_amount, f.fraud_alert_count, f.total_fraud_amount, f.unique_watchlist_hits,
       CASE WHEN coalesce(c.risk_score >= 80, false) OR coalesce(f.fraud_alert_count >= 1, false) THEN 'HIGH'
            WHEN coalesce(c.risk_score >= 50, false) OR coalesce(h.high_value_alert_count > 2, false) THEN 'MEDIUM'
            ELSE 'LOW' END AS risk_tier
FROM cust c LEFT JOIN act ON c.customer_id = act.customer_id
LEFT JOIN h ON c.customer_id = h.customer_id LEFT JOIN f ON c.customer_id = f.customer_id
