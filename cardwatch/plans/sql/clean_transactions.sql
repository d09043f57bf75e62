SELECT kafka_key, transaction_id, customer_id, card_number, merchant_id, merchant_name, merchant_category,
       amount, currency, transaction_type, payment_channel, device_id, city, country, transaction_timestamp,
       is_international, status, current_timestamp AS ingestion_timestamp
FROM txn
