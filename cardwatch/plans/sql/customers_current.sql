SELECT customer_id, card_number, card_type, first_name, last_name, email, age, gender, city, country, state,
       account_open_date, annual_income, transaction_limit, risk_score, customer_segment, preferred_spending_min,
       preferred_spending_max, preferred_city, preferred_country, trusted_device_id, bronze_update_timestamp
FROM cust
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY bronze_update_timestamp DESC) = 1
