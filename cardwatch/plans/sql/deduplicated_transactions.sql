SELECT transaction_id, customer_id, card_number, merchant_id, merchant_name, merchant_category, amount, currency,
       transaction_type, payment_channel, device_id, city, country, transaction_timestamp, is_international, status,
       "partition", "offset"
FROM txn
QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY broker_timestamp, "partition", "offset") = 1
