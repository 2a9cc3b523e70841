WITH measured AS (
    SELECT database_name, schema_name, table_name, load_ts, max(total_rows) AS y,
           (epoch(load_ts) - epoch(TIMESTAMPTZ '2025-07-01 00:00:00+00')) / 86400 AS x
    FROM (${conform_staged_profiles}) WHERE total_rows IS NOT NULL GROUP BY ALL
), fitted AS (
    SELECT database_name, schema_name, table_name, count(*) AS points, arg_max(y, load_ts) AS last_rows,
           greatest(avg(y) - regr_slope(y, x) * avg(x), 0) AS forecast_rows
    FROM measured GROUP BY ALL HAVING count(*) >= 3
)
SELECT *, CASE WHEN round(forecast_rows) < 1e4 THEN 'SMALL' WHEN round(forecast_rows) < 1e6 THEN 'MEDIUM'
               ELSE 'LARGE' END AS forecast_size_class
FROM fitted
