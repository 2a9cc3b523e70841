WITH sightings AS (
    SELECT database_name, schema_name, table_name, column_name, cell_value, min(extracted_at) AS first_seen
    FROM (${landed_cells}) WHERE cell_value IS NOT NULL GROUP BY ALL
), used AS (
    SELECT database_pk, schema_pk, table_pk, pk_name_id, cell_value AS code, min(first_seen) AS first_used_at
    FROM (${current_relationships}) JOIN sightings
      ON database_name = database_fk AND schema_name = schema_fk AND table_name = table_fk AND column_name = column_fk
    GROUP BY ALL
)
SELECT used.*, first_seen AS resolved_at
FROM used LEFT JOIN sightings ON database_name = database_pk AND schema_name = schema_pk AND table_name = table_pk
 AND column_name = pk_name_id AND cell_value = code
WHERE first_seen IS NULL OR first_seen > first_used_at
