-- Classifies a `profile` of one schema that also has the columns match_name and name_score.
WITH pairs AS (
    SELECT c.table_name, c.column_name, c.is_pk, c.total_rows, c.distinct_values,
           k.table_name AS table_name_pk, k.column_name AS column_name_pk,
           nullif(count(k.is_pk) OVER same_key, 0) AS pk_num_fk_columns,
           CASE WHEN k.total_rows < 1e4 THEN 'SMALL' WHEN k.total_rows < 1e6 THEN 'MEDIUM'
                WHEN k.total_rows >= 1e6 THEN 'LARGE' END AS pk_size_class,
           k.name_score AS pk_name_score,
           avg(c.distinct_values / nullif(k.distinct_values, 0)) OVER same_key AS pk_avg_fk_ratio,
           CASE WHEN k.total_rows < 1e4 THEN 1 WHEN k.total_rows < 1e5 THEN 0.6 ELSE 0 END::DOUBLE AS s_size
    FROM profile c LEFT JOIN profile k ON k.is_pk = 1 AND k.match_name = c.match_name
    WINDOW same_key AS (PARTITION BY k.table_name, k.column_name)
)
SELECT * EXCLUDE (s_size),
       0.4 * s_size + 0.3 * least(1, log10(1 + pk_num_fk_columns)) + 0.2 * pk_name_score::DOUBLE
           + 0.1 * least(1, coalesce(pk_avg_fk_ratio, 0)) AS pk_lookup_score,
       (pk_size_class <> 'LARGE' AND pk_lookup_score >= 0.6) IS TRUE AS is_lookup_flag,
       CASE WHEN pk_size_class <> 'LARGE' AND pk_lookup_score >= 0.5
            THEN if(pk_lookup_score >= 0.75, 'STRONG', 'CANDIDATE') ELSE 'OTHER' END AS lookup_class
FROM pairs
