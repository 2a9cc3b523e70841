WITH checks (table_name, column_name, table_name_pk, used, keys) AS (
    VALUES
    ('nation', 'n_regionkey', 'region', ARRAY(SELECT n_regionkey FROM nation), ARRAY(SELECT r_regionkey FROM region)),
    ('customer', 'c_nationkey', 'nation',
        ARRAY(SELECT c_nationkey FROM customer), ARRAY(SELECT n_nationkey FROM nation)),
    ('supplier', 's_nationkey', 'nation',
        ARRAY(SELECT s_nationkey FROM supplier), ARRAY(SELECT n_nationkey FROM nation)),
    ('orders', 'o_custkey', 'customer', ARRAY(SELECT o_custkey FROM orders), ARRAY(SELECT c_custkey FROM customer)),
    ('lineitem', 'l_orderkey', 'orders', ARRAY(SELECT l_orderkey FROM lineitem), ARRAY(SELECT o_orderkey FROM orders)),
    ('lineitem', 'l_partkey', 'part', ARRAY(SELECT l_partkey FROM lineitem), ARRAY(SELECT p_partkey FROM part)),
    ('lineitem', 'l_suppkey', 'supplier', ARRAY(SELECT l_suppkey FROM lineitem), ARRAY(SELECT s_suppkey FROM supplier)),
    ('labels', 'doc_id', 'documents', ARRAY(SELECT doc_id FROM labels), ARRAY(SELECT doc_id FROM documents)),
    ('documents', 'doc_id', 'labels', ARRAY(SELECT doc_id FROM documents), ARRAY(SELECT doc_id FROM labels))
), uses AS (SELECT table_name, column_name, unnest(used) AS value FROM checks),
known AS (SELECT table_name, column_name, unnest(keys) AS value FROM checks),
findings AS (
    SELECT *, 'filled' AS kind FROM uses
    UNION ALL SELECT *, 'orphan' FROM uses ANTI JOIN known USING (table_name, column_name, value)
    UNION ALL SELECT *, 'unused' FROM known ANTI JOIN uses USING (table_name, column_name, value)
)
SELECT table_name, column_name, table_name_pk, count(value) FILTER (kind = 'filled') AS filled_rows,
       count(value) FILTER (kind = 'orphan') AS orphan_rows,
       count(DISTINCT value) FILTER (kind = 'orphan') AS orphan_values,
       count(DISTINCT value) FILTER (kind = 'unused') AS unused_keys
FROM (SELECT table_name, column_name, table_name_pk FROM checks) LEFT JOIN findings USING (table_name, column_name)
GROUP BY ALL
