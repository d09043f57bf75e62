-- Cleaned layers restated for DuckDB; times without a zone are read as UTC.
-- txn_parsed: every topic record parsed (nothing dropped); txn: records with id, customer and time.
-- cust_conformed / cust: customer records before and after the drop rules.
-- wl_landed / wl_conformed / wl: watchlist files landed, conformed, and with ids.
WITH msg AS (
    SELECT decode(key) AS kafka_key, decode(value) AS v, "partition", "offset", "timestamp" AS broker_timestamp
    FROM card_messages
),
obj AS (
    SELECT *, CASE WHEN json_valid(v) AND json_type(v) = 'OBJECT' THEN v END AS j FROM msg
),
txn_parsed AS (
    SELECT kafka_key,
        CASE WHEN json_type(j, '$.transaction_id') = 'VARCHAR' THEN j->>'$.transaction_id' END AS transaction_id,
        CASE WHEN json_type(j, '$.customer_id') = 'VARCHAR' THEN j->>'$.customer_id' END AS customer_id,
        CASE WHEN json_type(j, '$.card_number') = 'VARCHAR' THEN j->>'$.card_number' END AS card_number,
        CASE WHEN json_type(j, '$.merchant_id') = 'VARCHAR' THEN j->>'$.merchant_id' END AS merchant_id,
        CASE WHEN json_type(j, '$.merchant_name') = 'VARCHAR' THEN j->>'$.merchant_name' END AS merchant_name,
        CASE WHEN json_type(j, '$.merchant_category') = 'VARCHAR' THEN j->>'$.merchant_category' END AS merchant_category,
        CASE WHEN json_type(j, '$.amount') IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'HUGEINT')
             THEN CAST(json_extract(j, '$.amount') AS DOUBLE) END AS amount,
        CASE WHEN json_type(j, '$.currency') = 'VARCHAR' THEN j->>'$.currency' END AS currency,
        CASE WHEN json_type(j, '$.transaction_type') = 'VARCHAR' THEN j->>'$.transaction_type' END AS transaction_type,
        CASE WHEN json_type(j, '$.payment_channel') = 'VARCHAR' THEN j->>'$.payment_channel' END AS payment_channel,
        CASE WHEN json_type(j, '$.device_id') = 'VARCHAR' THEN j->>'$.device_id' END AS device_id,
        CASE WHEN json_type(j, '$.city') = 'VARCHAR' THEN j->>'$.city' END AS city,
        CASE WHEN json_type(j, '$.country') = 'VARCHAR' THEN j->>'$.country' END AS country,
        CASE WHEN json_type(j, '$.transaction_timestamp') = 'VARCHAR'
              AND regexp_matches(j->>'$.transaction_timestamp',
                  '^\s*\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}(:?\d{2})?)?\s*$')
             THEN try_cast(trim(j->>'$.transaction_timestamp')
                  || CASE WHEN regexp_matches(trim(j->>'$.transaction_timestamp'), '(Z|[+-]\d{2}(:?\d{2})?)$') THEN '' ELSE '+00:00' END
                  AS TIMESTAMPTZ) END AS transaction_timestamp,
        CASE WHEN json_type(j, '$.is_international') = 'BOOLEAN'
             THEN CAST(json_extract(j, '$.is_international') AS BOOLEAN) END AS is_international,
        CASE WHEN json_type(j, '$.status') = 'VARCHAR' THEN j->>'$.status' END AS status,
        "partition", "offset", broker_timestamp
    FROM obj
),
txn AS (
    SELECT * FROM txn_parsed
    WHERE transaction_id IS NOT NULL AND customer_id IS NOT NULL AND transaction_timestamp IS NOT NULL
),
cust_conformed AS (
    SELECT trim(customer_id, ' ') AS customer_id, trim(card_number, ' ') AS card_number,
        trim(card_type, ' ') AS card_type, trim(first_name, ' ') AS first_name,
        trim(last_name, ' ') AS last_name, trim(email, ' ') AS email, age, trim(gender, ' ') AS gender,
        trim(city, ' ') AS city, upper(trim(country, ' ')) AS country, trim(state, ' ') AS state,
        CASE WHEN regexp_matches(trim(account_open_date, ' '), '^\d{4}-\d{2}-\d{2}$')
             THEN try_cast(trim(account_open_date, ' ') AS DATE) END AS account_open_date,
        annual_income, transaction_limit, risk_score, trim(customer_segment, ' ') AS customer_segment,
        preferred_spending_min, preferred_spending_max, trim(preferred_city, ' ') AS preferred_city,
        trim(preferred_country, ' ') AS preferred_country, trim(trusted_device_id, ' ') AS trusted_device_id,
        update_timestamp AS bronze_update_timestamp
    FROM cardholders
),
cust AS (
    SELECT * FROM cust_conformed WHERE customer_id IS NOT NULL AND age IS NOT NULL AND age > 0
),
wl_obj AS (
    SELECT file_path, modified_at,
           CASE WHEN json_valid(content) AND json_type(content) = 'OBJECT' THEN content END AS j
    FROM watchlist_drops WHERE length(content) > 0
),
wl_landed AS (
    SELECT
        CASE WHEN json_type(j, '$.watchlist_id') = 'VARCHAR' THEN j->>'$.watchlist_id' WHEN json_type(j, '$.watchlist_id') <> 'NULL' THEN CAST(json_extract(j, '$.watchlist_id') AS VARCHAR) END AS watchlist_id,
        CASE WHEN json_type(j, '$.entity_id') = 'VARCHAR' THEN j->>'$.entity_id' WHEN json_type(j, '$.entity_id') <> 'NULL' THEN CAST(json_extract(j, '$.entity_id') AS VARCHAR) END AS entity_id,
        CASE WHEN json_type(j, '$.watch_type') = 'VARCHAR' THEN j->>'$.watch_type' WHEN json_type(j, '$.watch_type') <> 'NULL' THEN CAST(json_extract(j, '$.watch_type') AS VARCHAR) END AS watch_type,
        CASE WHEN json_type(j, '$.effective_from') = 'VARCHAR' THEN j->>'$.effective_from' WHEN json_type(j, '$.effective_from') <> 'NULL' THEN CAST(json_extract(j, '$.effective_from') AS VARCHAR) END AS effective_from,
        CASE WHEN json_type(j, '$.action') = 'VARCHAR' THEN j->>'$.action' WHEN json_type(j, '$.action') <> 'NULL' THEN CAST(json_extract(j, '$.action') AS VARCHAR) END AS action,
        CASE WHEN json_type(j, '$.status') = 'VARCHAR' THEN j->>'$.status' WHEN json_type(j, '$.status') <> 'NULL' THEN CAST(json_extract(j, '$.status') AS VARCHAR) END AS status,
        CASE WHEN json_type(j, '$.risk_level') = 'VARCHAR' THEN j->>'$.risk_level' WHEN json_type(j, '$.risk_level') <> 'NULL' THEN CAST(json_extract(j, '$.risk_level') AS VARCHAR) END AS risk_level,
        CASE WHEN json_type(j, '$.reason_code') = 'VARCHAR' THEN j->>'$.reason_code' WHEN json_type(j, '$.reason_code') <> 'NULL' THEN CAST(json_extract(j, '$.reason_code') AS VARCHAR) END AS reason_code,
        CASE WHEN json_type(j, '$.reason_description') = 'VARCHAR' THEN j->>'$.reason_description' WHEN json_type(j, '$.reason_description') <> 'NULL' THEN CAST(json_extract(j, '$.reason_description') AS VARCHAR) END AS reason_description,
        CASE WHEN json_type(j, '$.reported_by') = 'VARCHAR' THEN j->>'$.reported_by' WHEN json_type(j, '$.reported_by') <> 'NULL' THEN CAST(json_extract(j, '$.reported_by') AS VARCHAR) END AS reported_by,
        CASE WHEN json_type(j, '$.reported_source') = 'VARCHAR' THEN j->>'$.reported_source' WHEN json_type(j, '$.reported_source') <> 'NULL' THEN CAST(json_extract(j, '$.reported_source') AS VARCHAR) END AS reported_source,
        CASE WHEN json_type(j, '$.city') = 'VARCHAR' THEN j->>'$.city' WHEN json_type(j, '$.city') <> 'NULL' THEN CAST(json_extract(j, '$.city') AS VARCHAR) END AS city,
        CASE WHEN json_type(j, '$.country') = 'VARCHAR' THEN j->>'$.country' WHEN json_type(j, '$.country') <> 'NULL' THEN CAST(json_extract(j, '$.country') AS VARCHAR) END AS country,
        file_path AS source_file_path, modified_at AS source_file_modified_time
    FROM wl_obj
),
wl_conformed AS (
    SELECT trim(watchlist_id, ' ') AS watchlist_id, trim(entity_id, ' ') AS entity_id,
        trim(watch_type, ' ') AS watch_type,
        CASE WHEN regexp_matches(effective_from, '^\s*\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}(:?\d{2})?)?\s*$')
             THEN try_cast(trim(effective_from)
                  || CASE WHEN regexp_matches(trim(effective_from), '(Z|[+-]\d{2}(:?\d{2})?)$') THEN '' ELSE '+00:00' END
                  AS TIMESTAMPTZ) END AS effective_from,
        upper(trim(action, ' ')) AS action, trim(status, ' ') AS status, trim(risk_level, ' ') AS risk_level,
        trim(reason_code, ' ') AS reason_code, trim(reason_description, ' ') AS reason_description,
        trim(reported_by, ' ') AS reported_by, trim(reported_source, ' ') AS reported_source,
        trim(city, ' ') AS city, upper(trim(country, ' ')) AS country,
        source_file_path, source_file_modified_time
    FROM wl_landed
),
wl AS (
    SELECT * FROM wl_conformed WHERE watchlist_id IS NOT NULL AND entity_id IS NOT NULL
)
