SELECT *, current_timestamp AS ingestion_timestamp, current_timestamp AS processing_timestamp FROM wl
