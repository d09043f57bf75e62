SELECT watchlist_id, entity_id, watch_type, effective_from, action, status, risk_level, reason_code,
       reason_description, reported_by, reported_source, city, country, source_file_path, source_file_modified_time
FROM wl
QUALIFY row_number() OVER (PARTITION BY watchlist_id ORDER BY source_file_modified_time DESC, source_file_path DESC) = 1
