SELECT 'transactions' AS entity, (SELECT count(*) FROM txn_parsed) AS raw_rows, (SELECT count(*) FROM txn) AS clean_rows,
       (SELECT count(*) FROM txn_parsed) - (SELECT count(*) FROM txn) AS dropped_rows
UNION ALL
SELECT 'watchlist', (SELECT count(*) FROM wl_landed), (SELECT count(*) FROM wl),
       (SELECT count(*) FROM wl_landed) - (SELECT count(*) FROM wl)
UNION ALL
SELECT 'customers', (SELECT count(*) FROM cust_conformed), (SELECT count(*) FROM cust),
       (SELECT count(*) FROM cust_conformed) - (SELECT count(*) FROM cust)
