, h AS (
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
SELECT coalesce(h.customer_id, f.customer_id) AS customer_id, high_value_alert_count, high_value_total_amount,
       high_value_max_amount, fraud_alert_count, total_fraud_amount, unique_watchlist_hits
FROM h FULL OUTER JOIN f ON h.customer_id = f.customer_id
