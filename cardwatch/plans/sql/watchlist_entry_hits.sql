, current AS (
  SELECT watchlist_id, entity_id, watch_type, status, action FROM wl
  QUALIFY row_number() OVER (PARTITION BY watchlist_id ORDER BY source_file_modified_time DESC, source_file_path DESC) = 1
)
SELECT w.watchlist_id, any_value(w.entity_id) AS entity_id, any_value(w.watch_type) AS watch_type,
       any_value(w.status) AS status, any_value(w.action) AS action,
       count(t.transaction_id) AS hit_transactions, count(DISTINCT t.customer_id) AS hit_customers,
       sum(t.amount) AS hit_amount, min(t.transaction_timestamp) AS first_hit, max(t.transaction_timestamp) AS last_hit
FROM current w LEFT JOIN txn t ON w.entity_id = CASE upper(w.watch_type)
  WHEN 'CARD' THEN t.card_number WHEN 'ACCOUNT' THEN t.customer_id WHEN 'DEVICE' THEN t.device_id END
GROUP BY w.watchlist_id
