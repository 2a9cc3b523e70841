WITH sizes AS (
    SELECT database_pk, schema_pk, table_pk, count(*) AS entries, max(row_count) AS curated_rows,
           total_rows AS current_rows
    FROM relationships JOIN (${stated_row_counts})
      ON database_name = database_pk AND schema_name = schema_pk AND table_name = table_pk
    GROUP BY ALL
)
SELECT *, if(curated_rows < 1e4, 'SMALL', 'MEDIUM') AS curated_size_class,
       if(current_rows < 1e6, 'MEDIUM', 'LARGE') AS current_size_class
FROM sizes WHERE (curated_rows < 1e4 AND current_rows >= 1e4) OR (curated_rows < 1e6 AND current_rows >= 1e6)
