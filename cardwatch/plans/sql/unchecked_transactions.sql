SELECT * FROM (
  SELECT transaction_id, customer_id, card_number, amount, currency, transaction_timestamp,
         CASE WHEN amount IS NULL THEN 'no_amount'
              WHEN customer_id NOT IN (SELECT customer_id FROM cust) THEN 'unknown_customer'
              WHEN customer_id NOT IN (SELECT customer_id FROM cust WHERE transaction_limit IS NOT NULL) THEN 'no_limit' END AS limit_gap,
         CASE WHEN card_number IS NULL THEN 'no_card' WHEN NOT regexp_full_match(card_number, '[0-9]+') THEN 'malformed_card' END AS card_gap
  FROM txn) WHERE limit_gap IS NOT NULL OR card_gap IS NOT NULL
