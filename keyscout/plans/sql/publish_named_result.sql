WITH merged_profile AS MATERIALIZED (${upsert_profile})
SELECT * FROM (WITH stored_profile AS (SELECT * FROM merged_profile) SELECT * FROM (${classify_lookups}))
