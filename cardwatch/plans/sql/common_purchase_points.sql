, listing AS (SELECT entity_id, min(source_file_modified_time) AS listed_at FROM wl GROUP BY entity_id),
used AS (
  SELECT t.merchant_id, t.card_number, l.entity_id AS listed
  FROM txn t LEFT JOIN listing l ON t.card_number = l.entity_id
  WHERE t.card_number IS NOT NULL AND t.merchant_id IS NOT NULL
    AND NOT coalesce(t.transaction_timestamp >= l.listed_at, false)
)
SELECT merchant_id, count(DISTINCT card_number) AS cards, count(DISTINCT listed) AS listed_cards,
       count(DISTINCT listed) / count(DISTINCT card_number) AS listed_share,
       count(DISTINCT listed) / count(DISTINCT card_number)
         / nullif((SELECT count(DISTINCT listed) / count(DISTINCT card_number) FROM used), 0) AS lift
FROM used GROUP BY merchant_id
