SELECT customer_id, count(*) AS total_transactions, sum(amount) AS total_transaction_amount,
       avg(amount) AS avg_transaction_amount, max(amount) AS max_transaction_amount,
       count(DISTINCT merchant_name) AS unique_merchants, count(DISTINCT country) AS unique_countries,
       count(*) FILTER (WHERE is_international) AS international_transaction_count
FROM txn GROUP BY customer_id
