WITH cells AS (${shipment_cells}),
filled AS (
    SELECT column_name, count(*) AS total_rows, count(DISTINCT value) = count(*) AS is_unique
    FROM cells GROUP BY ALL HAVING count(value) = count(*)
), repeating AS (SELECT cells.* FROM cells JOIN filled USING (column_name) WHERE NOT is_unique)
SELECT column_name AS key_columns, 1 AS key_width, total_rows FROM filled WHERE is_unique
UNION ALL
SELECT a.column_name || ',' || b.column_name, 2, count(*)
FROM repeating a JOIN repeating b ON a.shipment = b.shipment AND a.column_name < b.column_name
GROUP BY ALL HAVING count(DISTINCT (a.value, b.value)) = count(*)
