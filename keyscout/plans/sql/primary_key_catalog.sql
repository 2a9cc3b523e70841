SELECT * FROM (${declared_primary_keys})
WHERE lower(database_name) IN (SELECT lower(database_name) FROM (${registry_targets}))
