, t AS (
    SELECT CAST(transaction_timestamp AT TIME ZONE 'UTC' AS DATE) AS transaction_date, * FROM txn
),
hv AS (
    SELECT CAST(t.transaction_timestamp AT TIME ZONE 'UTC' AS DATE) AS transaction_date, t.amount
    FROM txn t JOIN cust c ON t.customer_id = c.customer_id WHERE t.amount >= c.transaction_limit
),
fa AS (
    SELECT CAST(t.transaction_timestamp AT TIME ZONE 'UTC' AS DATE) AS transaction_date, t.amount, t.customer_id
    FROM txn t JOIN wl w ON t.card_number = w.entity_id LEFT JOIN cust c ON t.customer_id = c.customer_id
),
a AS (
    SELECT transaction_date, count(*) AS total_transactions, sum(amount) AS total_volume,
           avg(amount) AS avg_transaction_amount, max(amount) AS max_transaction_amount,
           count(DISTINCT customer_id) AS unique_customers, count(DISTINCT merchant_name) AS unique_merchants,
           count(*) FILTER (WHERE is_international) AS international_transaction_count,
           coalesce(sum(amount) FILTER (WHERE is_international), 0) AS international_transaction_volume,
           count(*) FILTER (WHERE NOT is_international) AS domestic_transaction_count,
           coalesce(sum(amount) FILTER (WHERE NOT is_international), 0) AS domestic_transaction_volume,
           count(*) FILTER (WHERE status = 'completed') AS completed_transaction_count,
           count(*) FILTER (WHERE status = 'failed') AS failed_transaction_count,
           count(*) FILTER (WHERE payment_channel = 'online') AS online_transaction_count,
           count(*) FILTER (WHERE payment_channel = 'pos') AS pos_transaction_count,
           count(*) FILTER (WHERE payment_channel = 'mobile') AS mobile_transaction_count,
           count(*) FILTER (WHERE payment_channel = 'ATM') AS atm_transaction_count
    FROM t GROUP BY transaction_date
),
f AS (
    SELECT transaction_date, count(*) AS fraud_alert_count, sum(amount) AS fraud_transaction_volume,
           count(DISTINCT customer_id) AS fraud_affected_customers
    FROM fa GROUP BY transaction_date
),
h AS (
    SELECT transaction_date, count(*) AS high_value_alert_count, sum(amount) AS high_value_transaction_volume
    FROM hv GROUP BY transaction_date
)
SELECT a.*, f.fraud_alert_count, f.fraud_transaction_volume, f.fraud_affected_customers,
       h.high_value_alert_count, h.high_value_transaction_volume
FROM a LEFT JOIN f USING (transaction_date) LEFT JOIN h USING (transaction_date)
ORDER BY transaction_date
