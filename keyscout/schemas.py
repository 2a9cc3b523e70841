"""Input and output schemas and their key columns."""

SCHEMA_KEY = ["database_name", "schema_name"]
TABLE_KEY = [*SCHEMA_KEY, "table_name"]
COLUMN_KEY = [*TABLE_KEY, "column_name"]
NAME_KEY = [*SCHEMA_KEY, "column_name"]
PK_KEY = [f"{name}_pk" for name in COLUMN_KEY]

MEASURES = ["is_pk", "total_rows", "distinct_values"]
PROFILE_COLUMNS = [*COLUMN_KEY, *MEASURES, "load_ts"]
SCORE_COLUMNS = [
    "pk_num_fk_columns",
    "pk_size_class",
    "pk_name_score",
    "pk_avg_fk_ratio",
    "pk_lookup_score",
]
CLASS_COLUMNS = ["is_lookup_flag", "lookup_class"]

# A curated relationship maps a foreign key column to a lookup key. Its payload lists the lookup columns to add.
FK_KEY = ["database_fk", "schema_fk", "table_fk", "column_fk"]
CURATED_TABLE = ["database_pk", "schema_pk", "table_pk"]
CURATED_KEY = [*CURATED_TABLE, "pk_name_id"]
RELATIONSHIP_KEY = [*FK_KEY, *CURATED_KEY]
PAYLOAD_COLUMN = "data_to_add_into_pipeline"

TARGETS_SCHEMA = "database_name STRING, schema_name STRING, table_name STRING"
COLUMNS_SCHEMA = f"{TARGETS_SCHEMA}, column_name STRING"
PROFILE_SCHEMA = f"{COLUMNS_SCHEMA}, is_pk BIGINT, total_rows BIGINT, distinct_values BIGINT, load_ts TIMESTAMP"
SCORES_SCHEMA = (
    "pk_num_fk_columns BIGINT, pk_size_class STRING, pk_name_score BIGINT, "
    "pk_avg_fk_ratio DOUBLE, pk_lookup_score DOUBLE"
)
CLASSES_SCHEMA = "is_lookup_flag BOOLEAN, lookup_class STRING"
RECORD_HEADERS_SCHEMA = (
    f"record_id BIGINT, {TARGETS_SCHEMA}, created_at TIMESTAMP, extracted_at TIMESTAMP"
)
RECORDS_SCHEMA = (
    f"record_id BIGINT, {TARGETS_SCHEMA}, cells ARRAY<STRUCT<column_name: STRING, cell_value: STRING>>, "
    "created_at TIMESTAMP, extracted_at TIMESTAMP"
)
RELATIONSHIPS_SCHEMA = (
    "server_fk STRING, database_fk STRING, schema_fk STRING, table_fk STRING, column_fk STRING, "
    "database_pk STRING, schema_pk STRING, table_pk STRING, pk_name STRING, pk_name_id STRING, "
    f"row_count BIGINT, column_count BIGINT, columns_name STRING, comments STRING, {PAYLOAD_COLUMN} STRING, "
    "created_at TIMESTAMP, updated_at TIMESTAMP, updated_by STRING"
)

INPUT_SCHEMAS = {
    "registry": "source_type STRING, table_type STRING, source_config STRING, enabled BOOLEAN",
    "allowed_databases": "database_name STRING",
    "catalog_columns": f"{COLUMNS_SCHEMA}, ordinal INT, data_type STRING, is_nullable BOOLEAN",
    "key_constraints": f"{COLUMNS_SCHEMA}, constraint_name STRING, constraint_type STRING, key_ordinal INT",
    "partition_stats": f"{TARGETS_SCHEMA}, index_number INT, partition_number INT, row_count BIGINT",
    "source_records": RECORDS_SCHEMA,
    "stored_profile": PROFILE_SCHEMA,
    "staged_profiles": f"{COLUMNS_SCHEMA}, is_pk STRING, total_rows STRING, distinct_values STRING, load_ts TIMESTAMP",
    "relationships": RELATIONSHIPS_SCHEMA,
}
