-- Each primary key's metrics and score, from the rows of `matches`.
WITH metrics AS (
    SELECT database_name_pk, schema_name_pk, table_name_pk, column_name_pk,
           max(total_rows_pk) AS total_rows_pk, max(distinct_values_pk) AS distinct_values_pk,
           count(DISTINCT table_name) AS pk_num_fk_columns,
           avg(m.distinct_values / m.distinct_values_pk) FILTER (m.distinct_values_pk <> 0) AS pk_avg_fk_ratio
    FROM matches m WHERE is_pk_pk = 1 GROUP BY ALL
)
SELECT *,
       CASE WHEN total_rows_pk < 1e4 THEN 'SMALL' WHEN total_rows_pk < 1e6 THEN 'MEDIUM'
            WHEN total_rows_pk >= 1e6 THEN 'LARGE' ELSE 'UNKNOWN' END AS pk_size_class,
       (regexp_matches(table_name_pk, '(Type|Code|Status|Category|Class|Reason|Method|Terms)$')
        OR regexp_matches(column_name_pk, '(TypeId|CodeId|StatusId)$'))::BIGINT AS pk_name_score,
       CASE WHEN total_rows_pk < 1e4 THEN 1 WHEN total_rows_pk < 1e5 THEN 0.6 ELSE 0 END::DOUBLE AS s_size,
       least(1, log10(1 + pk_num_fk_columns)) AS s_refs,
       least(1, coalesce(pk_avg_fk_ratio, 0)) AS s_ratio,
       0.4 * s_size + 0.3 * s_refs + 0.2 * pk_name_score::DOUBLE + 0.1 * s_ratio AS pk_lookup_score
FROM metrics
