WITH RECURSIVE reach AS (SELECT * FROM (${table_dependents})),
mutual AS (
    SELECT database_name, schema_name, table_name, table_name AS other FROM stored_profile
    UNION (
        SELECT database_name, schema_name, table_name, dependent_table FROM reach
        INTERSECT SELECT database_name, schema_name, dependent_table, table_name FROM reach
    )
), units AS (
    SELECT database_name, schema_name, table_name, min(other) AS unit_table, count(*) > 1 AS in_cycle
    FROM mutual GROUP BY ALL
), steps AS (
    SELECT DISTINCT database_name, schema_name, unit_table, later_unit
    FROM reach NATURAL JOIN units
    NATURAL JOIN (SELECT database_name, schema_name, table_name AS dependent_table, unit_table AS later_unit FROM units)
    WHERE hops = 1 AND unit_table <> later_unit
), depths AS (
    SELECT database_name, schema_name, unit_table, 0 AS depth FROM units
    UNION
    SELECT database_name, schema_name, later_unit, depth + 1 FROM depths NATURAL JOIN steps
)
SELECT units.*, max(depth) AS load_level FROM units NATURAL JOIN depths GROUP BY ALL
