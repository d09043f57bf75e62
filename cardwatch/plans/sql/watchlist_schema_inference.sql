, field AS (
  SELECT name, json_type(j, '$."' || name || '"') AS kind
  FROM (SELECT j, unnest(list_distinct(json_keys(j))) AS name FROM wl_obj WHERE j IS NOT NULL)
)
SELECT name AS field_name,
       CASE WHEN name = 'entity_id' OR bool_and(kind = 'NULL') THEN 'string'
            WHEN bool_and(kind IN ('NULL', 'BIGINT', 'UBIGINT', 'HUGEINT')) THEN 'bigint'
            WHEN bool_and(kind IN ('NULL', 'BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE')) THEN 'double'
            WHEN bool_and(kind IN ('NULL', 'BOOLEAN')) THEN 'boolean' ELSE 'string' END AS inferred_type,
       count(*) AS files_with_field
FROM field GROUP BY name
