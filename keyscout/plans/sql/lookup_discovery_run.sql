WITH stored_profile AS MATERIALIZED (${key_profile}) SELECT * FROM (${classify_lookups})
