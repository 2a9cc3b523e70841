SELECT CASE grouping(database_name_pk, schema_name_pk) WHEN 0 THEN 'schema' WHEN 1 THEN 'database' ELSE 'all' END
           AS grain,
       database_name_pk AS database_name, schema_name_pk AS schema_name,
       count(*) FILTER (lookup_class = 'STRONG') AS strong_keys,
       count(*) FILTER (lookup_class = 'CANDIDATE') AS candidate_keys,
       count(*) FILTER (mapped) AS mapped_keys, avg(mapped::INT) AS coverage
FROM (${curated_keys}) WHERE lookup_class <> 'OTHER' GROUP BY ROLLUP (database_name_pk, schema_name_pk)
