"""Micro-batch tests for streaming jobs, covering late data, restarts and batch retries."""

import random
from functools import partial
from pathlib import Path

import pytest

from keyscout.schemas import INPUT_SCHEMAS, RECORDS_SCHEMA, RELATIONSHIPS_SCHEMA
from keyscout.session import shuffle_partitions
from keyscout.sources import buckets
from keyscout.sources.tables import scan_table
from keyscout.streaming import measurements, records
from keyscout.streaming.runner import read_parquet_stream, replay, run_available
from keyscout.streaming.sinks import for_each_batch
from tests.support import utc_day, entry, profile_row, record, collect_rows, write_rows


class StreamingJobHarness:
    """Feed a streaming job one input file at a time, restarting it for each file."""

    def __init__(self, spark, base_dir, schema, job):
        self.spark = spark
        self.inbox = base_dir / "in"
        self.output = base_dir / "out"
        self.schema = schema
        self.job = job
        self.batches = 0

    def deliver(self, *rows):
        write_rows(self.inbox / f"{self.batches}.parquet", rows, self.schema)
        self.batches += 1
        self.run()

    def run(self):
        stream = read_parquet_stream(self.spark, str(self.inbox), self.schema)
        run_available(
            self.spark,
            self.job(stream, output_dir=str(self.output)),
            state_partitions=2,
        )

    def repeat_last_batch(self):
        """Rerun the last batch, simulating a crash between writing its output and committing it."""
        commits_dir = self.output / "progress" / "commits"
        for name in (f"{self.batches - 1}", f".{self.batches - 1}.crc"):
            (commits_dir / name).unlink()
        self.run()
        assert (commits_dir / f"{self.batches - 1}").exists()

    def table(self, name, *columns):
        return sorted(
            collect_rows(scan_table(self.spark, f"{self.output}/{name}", columns))
        )


def make_staged_row(table, is_pk, total_rows, load_day):
    return profile_row(table, "TagId", str(is_pk), str(total_rows), "5", load_day)


def test_late_measurements_update_last_change_timestamp(spark, tmp_path):
    harness = StreamingJobHarness(
        spark,
        tmp_path,
        INPUT_SCHEMAS["staged_profiles"],
        measurements.keep_profile_current,
    )
    read_profile = partial(
        harness.table, measurements.PROFILE_TABLE, "table_name", "total_rows", "load_ts"
    )
    harness.deliver(
        make_staged_row("A", 0, 5, 1),
        make_staged_row("A", 0, 5, 3),
        make_staged_row("B", 0, 5, 1),
        make_staged_row("B", 0, 6, 2),
        make_staged_row("C", 0, 5, 1),
    )
    assert read_profile() == [
        ("A", 5, utc_day(1)),
        ("B", 6, utc_day(2)),
        ("C", 5, utc_day(1)),
    ]

    harness.deliver(
        make_staged_row("A", 0, 9, 2),
        make_staged_row("B", 0, 7, 2),
        make_staged_row("C", 0, 6, 1),
    )
    assert read_profile() == [("A", 5, utc_day(3)), ("B", 5, utc_day(1))]
    harness.repeat_last_batch()
    assert read_profile() == [("A", 5, utc_day(3)), ("B", 5, utc_day(1))]


def test_single_column_update_rewrites_only_affected_bucket(
    spark, tmp_path, monkeypatch
):
    harness = StreamingJobHarness(
        spark,
        tmp_path,
        INPUT_SCHEMAS["staged_profiles"],
        measurements.keep_profile_current,
    )
    rows = [profile_row("T", "Id", "1", "5", "5", database=f"db{i}") for i in range(60)]
    tables = [
        f"{harness.output}/{name}"
        for name in (measurements.PROFILE_TABLE, measurements.JOURNAL_TABLE)
    ]
    harness.deliver(*rows)
    with monkeypatch.context() as patch:
        patch.setattr(buckets, "MAX_MEAN_BUCKET_BYTES", 600)
        harness.deliver(*rows)
    files_before = [set(scan_table(spark, table).inputFiles()) for table in tables]

    harness.deliver(profile_row("T", "Id", "1", "6", "6", at=1, database="db7"))
    for table, files, expected_count in zip(tables, files_before, (60, 61)):
        updated_df = scan_table(spark, table)
        assert (
            len(files) >= 4
            and len(files ^ set(updated_df.inputFiles())) == 2
            and updated_df.count() == expected_count
        )
        assert len(list(Path(f"{table}.buckets").rglob("*.parquet"))) == len(files) + 1
    assert ("db7", 6) in harness.table(
        measurements.PROFILE_TABLE, "database_name", "total_rows"
    )


def test_keys_are_rescored_on_new_references_and_removed_when_no_longer_primary(
    spark, tmp_path
):
    harness = StreamingJobHarness(
        spark,
        tmp_path,
        INPUT_SCHEMAS["staged_profiles"],
        measurements.keep_classes_current,
    )
    read_keys = partial(
        harness.table,
        measurements.KEYS_TABLE,
        "table_name_pk",
        "pk_num_fk_columns",
        "is_lookup_flag",
    )
    harness.deliver(
        make_staged_row("Tag", 1, 5, 1), profile_row("Other", "Id", "1", "5", "5")
    )
    assert read_keys() == [("Other", 1, False), ("Tag", 1, False)]
    harness.deliver(make_staged_row("Ticket", 0, 50, 1))
    assert read_keys() == [("Other", 1, False), ("Tag", 2, True)]
    harness.deliver(make_staged_row("Tag", 0, 5, 2))
    assert read_keys() == [("Other", 1, False)]


def test_journal_colocates_column_history_in_bounded_partitions(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(measurements, "MEASUREMENTS_PER_TASK", 50)
    harness = StreamingJobHarness(
        spark,
        tmp_path,
        INPUT_SCHEMAS["staged_profiles"],
        measurements.keep_profile_current,
    )
    for load_days in ((3, 1), (4, 2)):
        harness.deliver(
            *(
                make_staged_row(f"T{i}", 0, 5, day)
                for day in load_days
                for i in range(50)
            )
        )
    files = scan_table(
        spark, f"{harness.output}/{measurements.JOURNAL_TABLE}"
    ).inputFiles()
    partitions = [
        collect_rows(spark.read.parquet(file).select("table_name", "load_ts"))
        for file in files
    ]
    assert len(partitions) == 4 and sum(map(len, partitions)) == 200
    for partition in partitions:
        assert partition == [
            (table, utc_day(day))
            for table in sorted(dict(partition))
            for day in (1, 2, 3, 4)
        ]


def test_malformed_measurements_affect_only_their_own_keys_regardless_of_bucketing(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(buckets, "MAX_MEAN_BUCKET_BYTES", 1_500)
    harness = StreamingJobHarness(
        spark,
        tmp_path,
        INPUT_SCHEMAS["staged_profiles"],
        measurements.keep_classes_current,
    )
    read_keys = partial(
        harness.table, measurements.KEYS_TABLE, "schema_name_pk", "pk_num_fk_columns"
    )
    schemas = ["", *"abcdefg"]
    tag_rows = [
        profile_row("Tag", "TagId", "1", None, str(day), day, schema)
        for schema in schemas
        for day in range(200)
    ]
    null_name_rows = [
        make_staged_row(None, 1, 5, 0),
        profile_row("Tag", "TagId", "1", "5", "5", schema=None),
    ]
    harness.deliver(
        *tag_rows, *tag_rows, *null_name_rows, make_staged_row("Tag", 1, 5, 0)
    )
    assert read_keys() == [(schema, 1) for schema in [*schemas, "sales"]]

    null_ts_row = (
        *profile_row("Ticket", "TagId", "junk", "", None, schema="a")[:-1],
        None,
    )
    harness.deliver(null_ts_row, null_ts_row, make_staged_row("Tag", 1, 6, 0))
    expected = [(schema, 2 if schema == "a" else 1) for schema in schemas]
    assert read_keys() == expected
    harness.repeat_last_batch()
    harness.deliver(*null_name_rows)
    assert read_keys() == expected
    assert harness.table(measurements.PROFILE_TABLE, "schema_name") == sorted(
        (schema,) for schema in [*schemas, "a"]
    )


def test_late_record_corrects_last_new_value_timestamp(spark, tmp_path):
    harness = StreamingJobHarness(
        spark, tmp_path, RECORDS_SCHEMA, records.count_key_values
    )
    read_counts = partial(
        harness.table,
        records.COUNTS_TABLE,
        "column_name",
        "distinct_values",
        "last_new_value_at",
    )
    harness.deliver(
        record(1, "T", {"Id": "a", "NullId": None}, at=5),
        record(2, "T", {"Id": "b"}, at=9),
    )
    assert read_counts() == [("Id", 2, utc_day(9)), ("NullId", 0, None)]

    harness.deliver(
        record(3, "T", {"Id": "b"}, at=1),
        record(4, "T", {"Id": "c"}, at=2),
        record(5, "T", {"Id": "a"}, at=30),
    )
    assert read_counts() == [("Id", 3, utc_day(5)), ("NullId", 0, None)]
    harness.repeat_last_batch()
    assert read_counts() == [("Id", 3, utc_day(5)), ("NullId", 0, None)]


def test_key_counts_are_correct_after_each_batch_with_out_of_order_records(
    spark, tmp_path
):
    harness = StreamingJobHarness(
        spark, tmp_path, RECORDS_SCHEMA, records.count_key_values
    )
    rng = random.Random(4)
    first_seen = {}
    for batch_id in range(5):
        events = [
            (f"C{rng.randrange(25)}Id", rng.choice("abcdef"), rng.randrange(12))
            for _ in range(90)
        ]
        harness.deliver(
            *(
                record(100 * batch_id + n, "T", {name: value}, day)
                for n, (name, value, day) in enumerate(events)
            )
        )
        if batch_id == 2:
            harness.repeat_last_batch()
        for name, value, day in events:
            values = first_seen.setdefault(name, {})
            values[value] = min(day, values.get(value, day))
        expected = sorted(
            (name, len(values), utc_day(max(values.values())))
            for name, values in first_seen.items()
        )
        assert (
            harness.table(
                records.COUNTS_TABLE,
                "column_name",
                "distinct_values",
                "last_new_value_at",
            )
            == expected
        )


def test_landing_deduplicates_records_regardless_of_lateness(spark, tmp_path):
    harness = StreamingJobHarness(spark, tmp_path, RECORDS_SCHEMA, records.land_records)
    valid_row = record(1, "T", {"Id": "1"})
    empty_row = record(2, "T", [])
    later_row = record(3, "T", None, at=80)
    harness.deliver(valid_row, valid_row, empty_row)
    harness.deliver(later_row, valid_row, empty_row)
    harness.repeat_last_batch()
    assert sorted(collect_rows(records.read_landed(spark, str(harness.output)))) == [
        (*valid_row, "landing", utc_day(0).date()),
        (*empty_row, "quarantine", utc_day(0).date()),
        (*later_row, "quarantine", utc_day(80).date()),
    ]
    assert (
        harness.output / "records" / "zone=landing" / "extracted_on=2025-01-01"
    ).is_dir()


def test_landing_shuffles_once_and_distributes_single_day_across_tasks(spark, tmp_path):
    write_rows(
        tmp_path / "in" / "0.parquet",
        [record(n, "T", {"Id": str(n)}) for n in range(200)],
        RECORDS_SCHEMA,
    )
    writer = records.land_records(
        read_parquet_stream(spark, str(tmp_path / "in"), RECORDS_SCHEMA),
        str(tmp_path / "out"),
    )
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    assert query._jsq.explainInternal(False).count("Exchange") == 1
    landed_df = records.read_landed(spark, str(tmp_path / "out"))
    assert landed_df.count() == 200 and len(
        landed_df.inputFiles()
    ) == shuffle_partitions(spark)


def test_landing_keeps_first_record_per_id_including_null_ids(spark, tmp_path):
    harness = StreamingJobHarness(spark, tmp_path, RECORDS_SCHEMA, records.land_records)
    null_id_row = record(None, "T", {"Id": None})
    null_name_row = record(1, None, [None, (None, "a")], database=None)
    null_ts_row = (*record(2, "T", None)[:-1], None)
    harness.deliver(null_id_row, null_name_row, null_ts_row, null_id_row)
    harness.deliver()
    harness.deliver(record(None, "Other", []), record(1, "T", {"Id": "1"}, at=9))
    assert collect_rows(
        records.read_landed(spark, str(harness.output)).orderBy("record_id")
    ) == [
        (*null_id_row, "landing", utc_day(0).date()),
        (*null_name_row, "landing", utc_day(0).date()),
        (*null_ts_row, "quarantine", None),
    ]


def test_activity_counts_late_records_by_creation_date(spark, tmp_path):
    harness = StreamingJobHarness(
        spark, tmp_path, RECORDS_SCHEMA, records.count_table_activity
    )
    on_time_row = record(1, "T", None, at=1)
    harness.deliver(
        on_time_row,
        record(2, "T", None, at=60, created=60),
        record(3, "T", None, created=None),
    )
    harness.deliver(on_time_row, record(4, "T", None, at=1.001))
    harness.repeat_last_batch()
    assert harness.table(
        records.ACTIVITY_TABLE, "created_on", "records", "late_records"
    ) == [
        (utc_day(0).date(), 2, 1),
        (utc_day(60).date(), 1, 0),
    ]


def test_alerts_are_raised_resolved_and_retracted(spark, frame, tmp_path):
    relationships = frame([entry("Ticket", "TagId", "Tag", "Id")], RELATIONSHIPS_SCHEMA)
    harness = StreamingJobHarness(
        spark,
        tmp_path,
        RECORDS_SCHEMA,
        partial(records.watch_unresolved_codes, relationships=relationships),
    )
    read_alerts = partial(harness.table, records.ALERTS_TABLE, "code", "resolved_at")
    harness.deliver(
        *(
            record(record_id, "Ticket", {"TagId": code}, at=5)
            for record_id, code in enumerate("abc")
        )
    )
    assert read_alerts() == [("a", None), ("b", None), ("c", None)]
    harness.deliver(
        record(7, "Tag", {"Id": "a"}, at=6),
        record(8, "Tag", {"Id": "b"}, at=5),
        record(9, "Tag", {"Id": "d"}),
    )
    assert read_alerts() == [("a", utc_day(6)), ("c", None)]


@pytest.mark.parametrize("files", [1, 6])
def test_replay_delivers_rows_exactly_once_across_batches_and_restart(
    spark, tmp_path, files
):
    spark.range(0, 100, 1, files).write.parquet(str(tmp_path / "table"))
    batches_by_run = []

    def job(stream):
        batches_by_run.append([])
        return for_each_batch(
            stream,
            str(tmp_path / "out"),
            lambda batch, _: batches_by_run[-1].append(batch.collect()),
        )

    replay(spark, str(tmp_path / "table"), "id BIGINT", job)
    assert [len(batches) for batches in batches_by_run] == [1, 2]
    assert sorted(
        row.id for batches in batches_by_run for batch in batches for row in batch
    ) == list(range(100))


def test_stream_command(spark, command, tmp_path):
    input_dir = tmp_path / "in"
    relationships_path = tmp_path / "links.parquet"
    output_dir = tmp_path / "out"
    write_rows(
        input_dir / "0.parquet", [record(1, "Ticket", {"TagId": "a"})], RECORDS_SCHEMA
    )
    write_rows(
        relationships_path,
        [entry("Ticket", "TagId", "Tag", "Id")],
        RELATIONSHIPS_SCHEMA,
    )
    with pytest.raises(SystemExit, match="needs --relationships"):
        command(
            "stream", "unresolved-codes", "--inbox", input_dir, "--output", output_dir
        )
    command(
        "stream",
        "unresolved-codes",
        "--inbox",
        input_dir,
        "--output",
        output_dir,
        "--relationships",
        relationships_path,
    )
    assert collect_rows(
        scan_table(spark, f"{output_dir}/{records.ALERTS_TABLE}", ["code"])
    ) == [("a",)]
