SELECT * FROM (
    SELECT 'valid_watchlist_id' AS rule, 'drop' AS action, count(*) AS checked_rows,
           count(*) FILTER (WHERE watchlist_id IS NULL) AS failed_rows FROM wl_conformed
    UNION ALL SELECT 'valid_entity_id', 'drop', count(*), count(*) FILTER (WHERE entity_id IS NULL) FROM wl_conformed
    UNION ALL SELECT 'valid_effective_from', 'warn', count(*), count(*) FILTER (WHERE effective_from IS NULL) FROM wl_conformed
)
