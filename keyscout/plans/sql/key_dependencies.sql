WITH cells AS (${shipment_cells}),
combinations AS (
    SELECT a.column_name AS determinant, b.column_name AS dependent, a.value AS x, [b.value] AS y, count(*) AS n
    FROM cells a JOIN cells b ON a.shipment = b.shipment AND a.column_name <> b.column_name
    WHERE a.value IS NOT NULL GROUP BY ALL
)
SELECT determinant, dependent, count(DISTINCT x) AS determinant_values, count(DISTINCT y) AS dependent_values
FROM combinations GROUP BY ALL HAVING count(*) = determinant_values AND max(n) > 1 AND dependent_values > 1
