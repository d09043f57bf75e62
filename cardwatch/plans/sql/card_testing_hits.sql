, seq AS (
    SELECT transaction_id, customer_id, transaction_timestamp, amount,
           row_number() OVER (PARTITION BY customer_id ORDER BY transaction_timestamp, transaction_id) AS pos
    FROM txn
),
counted AS (
    SELECT a.transaction_id, a.customer_id, a.transaction_timestamp, a.amount,
           (SELECT count(*) FROM seq b WHERE b.customer_id = a.customer_id AND b.pos < a.pos
              AND b.transaction_timestamp >= a.transaction_timestamp - INTERVAL 60 SECOND) AS earlier_in_60s
    FROM seq a
)
SELECT transaction_id, customer_id, transaction_timestamp, amount, earlier_in_60s
FROM counted WHERE amount BETWEEN 5 AND 20 AND earlier_in_60s >= 3
