"""Feature engineering for the model-based reports. Curated relationships are used only as labels."""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    avg,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    isnull,
    lit,
    log10,
    lower,
    regexp_extract,
    replace,
    struct,
)

from keyscout.functions.names import (
    lowercase_join_keys,
    is_key_like,
    normalized_name,
    alias_columns,
)
from keyscout.functions.scoring import name_score
from keyscout.operators.curation import distinct_links, listed_payload_columns
from keyscout.operators.joins import many_to_many_join, bloom_filter, skew_join
from keyscout.operators.matching import BARE_KEY_LENGTH
from keyscout.operators.overlap import (
    KEY_NAMES,
    PAIR_KEY,
    containment_candidates,
    key_value_sets,
    attach_pair_metadata,
    assign_column_ids,
    split_fk_and_pk_blocks,
    shared_values,
    single_column_primary_keys,
)
from keyscout.operators.review import with_curation_flags
from keyscout.schemas import (
    COLUMN_KEY,
    CURATED_KEY,
    CURATED_TABLE,
    PK_KEY,
    FK_KEY,
    TABLE_KEY,
)
from keyscout.session import run_concurrently
from keyscout.sources.scratch import materialize

SCORE_COMPONENTS = ["s_size", "s_refs", "pk_name_score", "s_ratio"]
KEY_FEATURES = [
    *SCORE_COMPONENTS,
    "log_rows",
    "is_referred_to",
    "table_word",
    "log_width",
    "key_share",
    "text_share",
]
COLUMN_FEATURES = [
    "data_type",
    "is_nullable",
    "is_key_like",
    "place",
    "plain_name",
    "column_word",
]
PAIR_FEATURES = [
    "same_name",
    "ends_alike",
    "names_table",
    "name_likeness",
    "same_schema",
    "same_table",
    "same_type",
    "lookup_name",
    "containment",
    "key_coverage",
    "log_values",
    "log_shared",
]

# Default containment threshold: a key with this fraction of a column's values is a candidate without a name match.
CANDIDATE_SHARE = Fraction(4, 5)


def _last_word(column_name: str) -> Column:
    """Extract the last word of an identifier in any naming style: 'type' for `DepotType` and `depot_type_2`."""
    return lower(regexp_extract(column_name, r"(\p{Lu}?\p{Ll}++|\p{Lu}++)\P{L}*+\z", 1))


def key_examples(
    keys: DataFrame, columns: DataFrame, relationships: DataFrame
) -> DataFrame:
    """Return classified keys with table-level `KEY_FEATURES`, labelled by whether they are curated."""
    table_stats = columns.groupBy(*alias_columns(TABLE_KEY, PK_KEY[:3])).agg(
        log10(count("*")).alias("log_width"),
        avg(is_key_like("column_name").cast("double")).alias("key_share"),
        avg(col("data_type").rlike("(?i)char|text|string").cast("double")).alias(
            "text_share"
        ),
    )
    keys_with_stats = skew_join(
        with_curation_flags(keys, relationships), table_stats, PK_KEY[:3], "left"
    )
    return keys_with_stats.fillna(
        0, ["log_width", "key_share", "text_share"]
    ).withColumns(
        {
            "log_rows": F.expr("log10(greatest(total_rows_pk, 1)) / 6"),
            "is_referred_to": col("pk_num_fk_columns") > 1,
            "table_word": _last_word("table_name_pk"),
            "label": col("curated"),
        }
    )


def column_examples(columns: DataFrame, relationships: DataFrame) -> DataFrame:
    """Return catalog columns with `COLUMN_FEATURES`, labelled by whether a curated payload lists them.

    The label is null for tables with no payload columns.
    """
    payload_columns = listed_payload_columns(relationships).select(
        *alias_columns([*CURATED_TABLE, "payload_column"], COLUMN_KEY),
        lit(True).alias("is_listed"),
    )
    payload_tables = payload_columns.select(
        *TABLE_KEY, lit(False).alias("unlisted")
    ).distinct()
    return skew_join(
        columns.join(payload_columns, COLUMN_KEY, "left"),
        payload_tables,
        TABLE_KEY,
        "left",
    ).select(
        *COLUMN_KEY,
        "data_type",
        "is_nullable",
        is_key_like("column_name").alias("is_key_like"),
        F.expr("CAST(least(ordinal, 12) AS STRING) AS place"),
        replace(lower("column_name"), lit("_")).alias("plain_name"),
        _last_word("column_name").alias("column_word"),
        coalesce("is_listed", "unlisted").alias("label"),
    )


def _name_candidates(columns: DataFrame) -> DataFrame:
    """Find same-database (column, key) pairs where the column name ends with the key name or its table name + 'id'."""
    name = normalized_name(col("table_name"), col("column_name"))
    suffixes = (
        columns.filter("refers")
        .select("database_name", "column_id", name.alias("name"))
        .withColumn(
            "start",
            F.expr(
                f"explode(sequence(1, greatest(length(name) - {BARE_KEY_LENGTH}, 1)))"
            ),
        )
        .selectExpr("database_name", "column_id", "substring(name, start) AS name")
    )
    key_names = explode(
        array_distinct(array(name, normalized_name(col("table_name"), lit("id"))))
    )
    keys = columns.filter("is_key").select(
        "database_name", col("column_id").alias("key_id"), key_names.alias("name")
    )
    join_keys = ["database_name", "name"]
    return many_to_many_join(
        materialize(bloom_filter(suffixes, keys, join_keys)), keys, join_keys
    ).select(*PAIR_KEY)


def _lowercase_key(column_names: Sequence[str]) -> Column:
    return struct(
        *(lower(name).alias(field) for name, field in zip(column_names, KEY_NAMES))
    )


def _with_linked_keys(columns: DataFrame, relationships: DataFrame) -> DataFrame:
    """Add `linked_keys`, the small set of other keys a column has curated links to (ignoring case), or null if none."""
    join_keys = lowercase_join_keys(COLUMN_KEY)
    links = (
        distinct_links(relationships)
        .filter(struct(*map(lower, FK_KEY)) != struct(*map(lower, CURATED_KEY)))
        .filter("lower(database_fk) = lower(database_pk)")
        .groupBy(*map(lower, FK_KEY))
        .agg(collect_set(_lowercase_key(CURATED_KEY[1:])))
        .toDF(*join_keys, "linked_keys")
    )
    return columns.join(
        links, [expr == col(name) for name, expr in join_keys.items()], "left"
    ).drop(*join_keys)


def with_link_labels(pairs: DataFrame) -> DataFrame:
    """Label each pair by whether its key is among its column's `linked_keys`; null if the column has none."""
    return pairs.withColumn(
        "label", array_contains("linked_keys", _lowercase_key(KEY_NAMES))
    )


def referring_and_key_columns(
    columns: DataFrame, primary_keys: DataFrame, relationships: DataFrame
) -> DataFrame:
    """Return single-column primary keys (`is_key`) and other key-like columns (`refers`), with column IDs assigned."""
    keys = materialize(single_column_primary_keys(primary_keys)).withColumn(
        "is_key", lit(True)
    )
    key_like = is_key_like("column_name")
    candidate_columns = (
        bloom_filter(
            columns.select(*COLUMN_KEY, "data_type"), keys, COLUMN_KEY, unless=key_like
        )
        .join(keys, COLUMN_KEY, "left")
        .withColumn("refers", key_like & isnull("is_key"))
        .filter("refers OR is_key")
    )
    return assign_column_ids(_with_linked_keys(candidate_columns, relationships))


def pair_examples(
    columns: DataFrame, records: DataFrame, min_containment: Fraction = CANDIDATE_SHARE
) -> DataFrame:
    """Return candidate (column, key) pairs, matched by name or by value, with `PAIR_FEATURES` and link labels.

    A low-cardinality column is contained in almost any key, so value counts are included for the model to learn
    how significant an overlap is.
    """
    value_sets = key_value_sets(records, columns.filter("is_key"))
    landed = bloom_filter(columns, records, TABLE_KEY)
    (fk_blocks, pk_blocks), name_matches = run_concurrently(
        columns.sparkSession,
        lambda: split_fk_and_pk_blocks(value_sets, landed),
        lambda: _name_candidates(columns),
    )
    value_matches = containment_candidates(fk_blocks, pk_blocks, min_containment)
    pairs = materialize(name_matches.unionByName(value_matches).distinct())

    pairs_with_overlap = pairs.join(
        shared_values(pairs, fk_blocks, pk_blocks), PAIR_KEY, "left"
    )
    pairs_with_metadata = attach_pair_metadata(
        pairs_with_overlap, columns, col("data_type").alias("key_type")
    )
    pairs_with_names = pairs_with_metadata.withColumns(
        {
            "name": normalized_name(col("table_name"), col("column_name")),
            "key_name": normalized_name(col("table_name_pk"), col("column_name_pk")),
            "table_id": normalized_name(col("table_name_pk"), lit("id")),
            "lookup_name": name_score(col("table_name_pk"), col("column_name_pk")),
        }
    )
    return with_link_labels(pairs_with_names).selectExpr(
        *COLUMN_KEY,
        *KEY_NAMES,
        "name = key_name AS same_name",
        "endswith(name, key_name) AS ends_alike",
        "endswith(name, table_id) AS names_table",
        "round(1 - levenshtein(name, key_name) / greatest(length(name), length(key_name)), 1) AS name_likeness",
        "schema_name = schema_name_pk AS same_schema",
        "schema_name = schema_name_pk AND table_name = table_name_pk AS same_table",
        "data_type = key_type AS same_type",
        "lookup_name",
        "round(coalesce(shared_values / fk_values, 0), 1) AS containment",
        "round(coalesce(shared_values / pk_values, 0), 1) AS key_coverage",
        "round(log10(1 + coalesce(fk_values, 0)), 1) AS log_values",
        "round(log10(1 + coalesce(shared_values, 0)), 1) AS log_shared",
        "label",
    )
