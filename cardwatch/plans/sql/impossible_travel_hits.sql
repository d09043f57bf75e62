, seq AS (
    SELECT transaction_id, customer_id, city, transaction_timestamp,
           lag(city) OVER w AS previous_city, lag(transaction_timestamp) OVER w AS previous_timestamp
    FROM txn WINDOW w AS (PARTITION BY customer_id ORDER BY transaction_timestamp, transaction_id)
)
SELECT transaction_id, customer_id, previous_city, city, previous_timestamp, transaction_timestamp,
       (epoch_us(transaction_timestamp) - epoch_us(previous_timestamp)) / 60000000.0 AS gap_minutes
FROM seq
WHERE previous_city = 'Delhi' AND city = 'London'
  AND epoch_us(transaction_timestamp) - epoch_us(previous_timestamp) <= 1200000000
