, fa AS (
    SELECT CAST(t.transaction_timestamp AT TIME ZONE 'UTC' AS DATE) AS alert_date, t.merchant_category, t.amount,
           t.customer_id, t.card_number, t.country AS transaction_country, w.risk_level,
           t.amount - c.transaction_limit AS amount_over_limit,
           CASE WHEN c.transaction_limit <> 0 THEN (t.amount - c.transaction_limit) / c.transaction_limit * 100 END AS percent_over_limit
    FROM txn t JOIN wl w ON t.card_number = w.entity_id LEFT JOIN cust c ON t.customer_id = c.customer_id
)
SELECT alert_date, merchant_category, count(*) AS fraud_alert_count, sum(amount) AS total_fraud_amount,
       avg(amount) AS avg_fraud_amount, max(amount) AS max_fraud_amount,
       count(DISTINCT customer_id) AS unique_customers_affected, count(DISTINCT card_number) AS unique_cards_flagged,
       count(DISTINCT transaction_country) AS unique_countries,
       count(*) FILTER (WHERE risk_level = 'HIGH') AS high_risk_count,
       count(*) FILTER (WHERE risk_level = 'MEDIUM') AS medium_risk_count,
       count(*) FILTER (WHERE risk_level = 'LOW') AS low_risk_count,
       sum(amount_over_limit) AS total_amount_over_limit, avg(percent_over_limit) AS avg_percent_over_limit
FROM fa GROUP BY alert_date, merchant_category
ORDER BY alert_date NULLS FIRST, merchant_category NULLS FIRST
