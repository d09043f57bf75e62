, field AS (
  SELECT name, json_type(j, '$."' || name || '"') AS kind
  FROM (SELECT j, unnest(list_distinct(json_keys(j))) AS name FROM obj WHERE j IS NOT NULL)
),
expected(name, kinds) AS (
  SELECT unnest(['transaction_id', 'customer_id', 'card_number', 'merchant_id', 'merchant_name', 'merchant_category', 'currency',
    'transaction_type', 'payment_channel', 'device_id', 'city', 'country', 'transaction_timestamp', 'status']), ['VARCHAR']
  UNION ALL SELECT 'amount', ['BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE'] UNION ALL SELECT 'is_international', ['BOOLEAN']
)
SELECT name AS field_name, count(*) AS records, count(*) FILTER (kind = 'NULL') AS null_records,
       count(*) FILTER (kind <> 'NULL' AND kinds IS NOT NULL AND NOT list_contains(kinds, kind)) AS wrong_type_records,
       bool_or(kinds IS NOT NULL) AS in_schema
FROM field LEFT JOIN expected USING (name) GROUP BY name
