WITH counts (table_name, column_name, is_pk, total_rows, distinct_values) AS (
    SELECT 'region', 'r_regionkey', 1::BIGINT, count(*), count(DISTINCT r_regionkey) FROM region
    UNION ALL SELECT 'nation', 'n_nationkey', 1, count(*), count(DISTINCT n_nationkey) FROM nation
    UNION ALL SELECT 'nation', 'n_regionkey', 0, count(*), count(DISTINCT n_regionkey) FROM nation
    UNION ALL SELECT 'customer', 'c_custkey', 1, count(*), count(DISTINCT c_custkey) FROM customer
    UNION ALL SELECT 'customer', 'c_nationkey', 0, count(*), count(DISTINCT c_nationkey) FROM customer
    UNION ALL SELECT 'supplier', 's_suppkey', 1, count(*), count(DISTINCT s_suppkey) FROM supplier
    UNION ALL SELECT 'supplier', 's_nationkey', 0, count(*), count(DISTINCT s_nationkey) FROM supplier
    UNION ALL SELECT 'part', 'p_partkey', 1, count(*), count(DISTINCT p_partkey) FROM part
    UNION ALL SELECT 'orders', 'o_orderkey', 1, count(*), count(DISTINCT o_orderkey) FROM orders
    UNION ALL SELECT 'orders', 'o_custkey', 0, count(*), count(DISTINCT o_custkey) FROM orders
    UNION ALL SELECT 'lineitem', 'l_orderkey', 0, count(*), count(DISTINCT l_orderkey) FROM lineitem
    UNION ALL SELECT 'lineitem', 'l_partkey', 0, count(*), count(DISTINCT l_partkey) FROM lineitem
    UNION ALL SELECT 'lineitem', 'l_suppkey', 0, count(*), count(DISTINCT l_suppkey) FROM lineitem
    UNION ALL SELECT 'events', 'event_id', 1, count(*), count(DISTINCT event_id) FROM events
    UNION ALL SELECT 'events', 'user_id', 0, count(*), count(DISTINCT user_id) FROM events
    UNION ALL SELECT 'documents', 'doc_id', 1, count(*), count(DISTINCT doc_id) FROM documents
    UNION ALL SELECT 'embeddings', 'vec_id', 1, count(*), count(DISTINCT vec_id) FROM embeddings
    UNION ALL SELECT 'pages', 'page_id', 1, count(*), count(DISTINCT page_id) FROM pages
    UNION ALL SELECT 'benchmark', 'item_id', 1, count(*), count(DISTINCT item_id) FROM benchmark
    UNION ALL SELECT 'labels', 'doc_id', 1, count(*), count(DISTINCT doc_id) FROM labels
    UNION ALL SELECT 'conversations', 'conv_id', 1, count(*), count(DISTINCT conv_id) FROM conversations
), profile AS (
    SELECT *, regexp_replace(column_name, '^[a-z]_', '') AS match_name, 0::BIGINT AS name_score FROM counts
)
SELECT * FROM (${one_schema_lookups})
