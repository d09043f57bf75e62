SELECT *, current_timestamp AS silver_load_timestamp FROM cust
