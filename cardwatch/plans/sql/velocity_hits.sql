, seq AS (
    SELECT transaction_id, customer_id, transaction_timestamp,
           row_number() OVER (PARTITION BY customer_id ORDER BY transaction_timestamp, transaction_id) AS pos
    FROM txn
),
counted AS (
    SELECT a.transaction_id, a.customer_id, a.transaction_timestamp,
           (SELECT count(*) FROM seq b WHERE b.customer_id = a.customer_id AND b.pos < a.pos
              AND b.transaction_timestamp >= a.transaction_timestamp - INTERVAL 30 SECOND) AS earlier_in_30s
    FROM seq a
)
SELECT transaction_id, customer_id, transaction_timestamp, earlier_in_30s FROM counted WHERE earlier_in_30s >= 5
