"""Streaming jobs that process extracted source records.

State that grows with the input (record IDs and distinct values) stays in Spark's state store, partitioned by ID or
value. The much smaller result tables are bucketed, and a batch rewrites only the affected buckets.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, struct, unix_micros
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from keyscout.functions.times import MICROS_PER_DAY, micros_between, utc_date
from keyscout.operators.curation import distinct_links
from keyscout.operators.decoding import column_roles
from keyscout.operators.joins import bloom_filter, skew_join
from keyscout.operators.records import cells, explode_key_cells
from keyscout.schemas import (
    COLUMN_KEY,
    COLUMNS_SCHEMA,
    CURATED_KEY,
    RECORDS_SCHEMA,
    TABLE_KEY,
    TARGETS_SCHEMA,
)
from keyscout.sources.buckets import BucketedTable
from keyscout.sources.scratch import materialize, collect_aggregates
from keyscout.streaming.sinks import (
    append_to_journal,
    current_batch_id,
    for_each_batch,
    read_journal,
    replace_rows,
)

COUNTS_TABLE = "key_profile"
COUNTS_SCHEMA = f"{COLUMNS_SCHEMA}, distinct_values BIGINT, last_new_value_at TIMESTAMP, newest_value_hash BIGINT, batch_id BIGINT"
ACTIVITY_TABLE = "table_activity"
ACTIVITY_SCHEMA = f"{TARGETS_SCHEMA}, created_on DATE, records BIGINT, late_records BIGINT, last_extracted_at TIMESTAMP"
ALERTS_TABLE = "unresolved_codes"
CODES_TABLE = "seen_codes"
ALERTS_SCHEMA = (
    "database_pk STRING, schema_pk STRING, table_pk STRING, pk_name_id STRING, "
    "code STRING, first_used_at TIMESTAMP, resolved_at TIMESTAMP"
)


def land_records(records: DataFrame, output_dir: str) -> DataStreamWriter:
    """Store each record exactly once under `records/zone=landing` by day, or `zone=quarantine` if it has no cells.

    Records are shuffled once, by id, and written by the task that finds them new, so even a huge day is spread evenly.
    A batch adds at most one file per state partition to each day of each zone.
    """
    return (
        records.dropDuplicates(["record_id"])
        .withColumn("zone", expr("IF(size(cells) > 0, 'landing', 'quarantine')"))
        .withColumn("extracted_on", utc_date("extracted_at"))
        .writeStream.format("parquet")
        .partitionBy("zone", "extracted_on")
        .options(
            path=f"{output_dir}/records", checkpointLocation=f"{output_dir}/progress"
        )
    )


def read_landed(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the records committed by `land_records`, including the `zone` and `extracted_on` partition columns."""
    return spark.read.schema(
        f"{RECORDS_SCHEMA}, zone STRING, extracted_on DATE"
    ).parquet(f"{output_dir}/records")


def landing_summary(landed_df: DataFrame) -> DataFrame:
    """Count landed records, quarantined records and landed cells per database and day."""
    return landed_df.groupBy("database_name", "extracted_on").agg(
        expr("count_if(zone = 'landing') AS landed_records"),
        expr("count_if(zone = 'quarantine') AS quarantined_records"),
        expr("sum(IF(zone = 'landing', size(cells.column_name), 0)) AS landed_cells"),
    )


def count_table_activity(records: DataFrame, output_dir: str) -> DataStreamWriter:
    """Maintain `table_activity`: total and late record counts per table and creation date.

    A record is late if it was extracted more than a day after it was created.
    """
    table = BucketedTable(
        f"{output_dir}/{ACTIVITY_TABLE}", ACTIVITY_SCHEMA, ["created_on"]
    )
    table.create(records.sparkSession)
    daily_counts_df = (
        records.filter("created_at IS NOT NULL")
        .drop("cells")
        .dropDuplicates(["record_id"])
        .groupBy(*TABLE_KEY, utc_date("created_at").alias("created_on"))
        .agg(
            count("*").alias("records"),
            count_if(
                micros_between("created_at", "extracted_at") > MICROS_PER_DAY
            ).alias("late_records"),
            F.max("extracted_at").alias("last_extracted_at"),
        )
    )

    def upsert_activity(batch: DataFrame, _: int) -> None:
        updates_df = materialize(batch)
        replace_rows(table, updates_df, updates_df, [*TABLE_KEY, "created_on"])

    return for_each_batch(daily_counts_df, output_dir, upsert_activity)


def watch_unresolved_codes(
    records: DataFrame, relationships: DataFrame, output_dir: str
) -> DataStreamWriter:
    """Maintain `unresolved_codes`: alerts for codes used before their lookup row was extracted.

    An alert is closed once `resolved_at` is set. `seen_codes` tracks `first_used_at` and `resolved_at` for every code.
    Each batch is aggregated to distinct codes before the join with the relationships, and writes nothing unless it
    contains a new code or an earlier timestamp.
    """
    code_key = [*CURATED_KEY, "code"]
    alerts_table, codes_table = (
        BucketedTable(f"{output_dir}/{name}", ALERTS_SCHEMA, code_key)
        for name in (ALERTS_TABLE, CODES_TABLE)
    )
    alerts_table.create(records.sparkSession)
    roles_df = materialize(column_roles(distinct_links(relationships)))

    def update_alerts_and_codes(batch: DataFrame, _: int) -> None:
        values_df = bloom_filter(
            cells(batch, "extracted_at").filter("cell_value IS NOT NULL"),
            roles_df,
            COLUMN_KEY,
        )
        first_seen_df = values_df.groupBy(
            *COLUMN_KEY, col("cell_value").alias("code")
        ).agg(F.min("extracted_at").alias("at"))
        timestamp_exprs = (
            "IF(is_key, NULL, at) AS first_used_at",
            "IF(is_key, at, NULL) AS resolved_at",
        )
        incoming_df = materialize(
            skew_join(first_seen_df, roles_df, COLUMN_KEY).selectExpr(
                *code_key, *timestamp_exprs
            )
        )
        existing_df = bloom_filter(
            codes_table.read(incoming_df), incoming_df, code_key
        ).withColumn("before", struct("first_used_at", "resolved_at"))
        changed_df = materialize(
            existing_df.unionByName(incoming_df, allowMissingColumns=True)
            .groupBy(*code_key)
            .agg(
                *(
                    F.min(name).alias(name)
                    for name in ("first_used_at", "resolved_at", "before")
                )
            )
            .filter("NOT before <=> struct(first_used_at, resolved_at)")
            .drop("before")
        )
        if not changed_df.isEmpty():
            # Write alerts first: if the job fails between the writes, the retried batch detects the same changes.
            alerts_df = changed_df.filter(
                "first_used_at IS NOT NULL AND (resolved_at IS NULL OR resolved_at > first_used_at)"
            )
            replace_rows(alerts_table, changed_df, alerts_df, code_key)
            replace_rows(codes_table, changed_df, changed_df, code_key)

    return for_each_batch(records, output_dir, update_alerts_and_codes)


def count_key_values(records: DataFrame, output_dir: str) -> DataStreamWriter:
    """Maintain `key_profile`: each key-like column's exact distinct count, and when its newest value first appeared."""
    table = BucketedTable(f"{output_dir}/{COUNTS_TABLE}", COUNTS_SCHEMA, TABLE_KEY)
    table.create(records.sparkSession)
    observations_df = (
        explode_key_cells(records, unix_micros("extracted_at").alias("micros"))
        .withColumn("batch_id", current_batch_id(records.sparkSession))
        .groupBy(*COLUMN_KEY, "cell_value")
        .agg(
            expr("min(micros) AS first_seen"),
            expr("min(batch_id) = max(batch_id) AS is_new"),
            expr("min_by(batch_id, micros) = max(batch_id) AS is_earliest"),
        )
        .filter("is_earliest")
        .drop("is_earliest")
    )
    return for_each_batch(
        observations_df,
        output_dir,
        partial(_merge_observed_values, table, f"{output_dir}/sightings"),
    )


def _merge_observed_values(
    table: BucketedTable, journal: str, batch: DataFrame, batch_id: int
) -> None:
    observations_df = append_to_journal(batch, journal, split_by="is_new")
    table.update(
        observations_df,
        partial(
            _update_distinct_counts,
            sightings=observations_df,
            journal=journal,
            batch_id=batch_id,
        ),
    )


def _update_distinct_counts(
    counts: DataFrame, sightings: DataFrame, journal: str, batch_id: int
) -> DataFrame:
    """Merge a batch's new values and backdated first-seen timestamps into the distinct counts.

    Each column's newest value is tracked by hash. A hash collision would only cause an unnecessary journal scan.
    """
    value_hash_expr = "xxhash64(cell_value) AS newest_value_hash"
    backdated_df = sightings.filter("NOT is_new AND cell_value IS NOT NULL").selectExpr(
        *COLUMN_KEY, value_hash_expr, "first_seen AS backdated_to"
    )
    existing_df = counts.join(backdated_df, [*COLUMN_KEY, "newest_value_hash"], "left")
    previous_df = existing_df.withColumn(
        "first_seen",
        expr("IF(backdated_to IS NULL, unix_micros(last_new_value_at), NULL)"),
    )
    updates_df = sightings.unionByName(
        _find_latest_value_candidates(existing_df, journal, sightings.schema),
        allowMissingColumns=True,
    ).selectExpr(
        *COLUMN_KEY,
        "is_new",
        value_hash_expr,
        "IF(cell_value IS NULL, NULL, first_seen) AS first_seen",
    )
    # Avoid double counting on retry: a row with this batch ID already includes the batch's values.
    increment_expr = f"IF(max(batch_id) >= {batch_id}, 0, count_if(is_new AND first_seen IS NOT NULL))"
    return (
        previous_df.unionByName(updates_df, allowMissingColumns=True)
        .groupBy(*COLUMN_KEY)
        .agg(
            expr(
                f"coalesce(max(distinct_values), 0) + {increment_expr} AS distinct_values"
            ),
            expr("timestamp_micros(max(first_seen)) AS last_new_value_at"),
            expr("max_by(newest_value_hash, first_seen) AS newest_value_hash"),
            expr(f"{batch_id}L AS batch_id"),
        )
    )


def _find_latest_value_candidates(
    existing_df: DataFrame, journal: str, schema: StructType
) -> DataFrame:
    """Return previously seen values that may now be the newest in columns whose newest value was backdated.

    No candidate is older than the backdated timestamp, so file statistics let the scan skip files with older
    first-seen times. The lookback is therefore bounded by how late the records arrive.
    """
    stale_df = existing_df.filter("backdated_to IS NOT NULL")
    cutoff_micros = collect_aggregates(stale_df, since="min(backdated_to)").since
    lookback_filter = (
        "false"
        if cutoff_micros is None
        else f"first_seen >= {cutoff_micros}L OR NOT is_new"
    )
    observations_df = bloom_filter(
        read_journal(existing_df.sparkSession, journal, schema).filter(lookback_filter),
        stale_df,
        COLUMN_KEY,
    )
    return observations_df.groupBy(*COLUMN_KEY, "cell_value").agg(
        F.min("first_seen").alias("first_seen")
    )
