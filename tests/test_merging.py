"""Tests for staging, change-only upserts and additive schema evolution."""

from collections import Counter

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.errors import PySparkException

from keyscout.operators.merging import add_missing_columns, upsert_changed
from keyscout.operators.staging import conform_profile
from keyscout.plans import mappings, upkeep
from keyscout.schemas import COLUMNS_SCHEMA, PROFILE_SCHEMA
from keyscout.sources.inputs import read_input
from keyscout.sources.tables import list_tables, scan_table
from tests.support import row_multiset, utc_day, profile_row, collect_rows, write_inputs

measures = st.sampled_from([None, 0, 1])
rows = st.builds(
    profile_row,
    st.sampled_from("ABCDEF"),
    st.just("Id"),
    st.just(1),
    st.just(5),
    measures,
    st.integers(0, 4),
)


def merge_row_by_row(target, source):
    merged = list(target)
    for new in sorted(source, key=lambda row: row[7]):
        if all(old[:4] != new[:4] for old in merged):
            merged.append(new)
        merged = [
            new if old[:4] == new[:4] and old[4:7] != new[4:7] else old
            for old in merged
        ]
    return Counter(merged)


def test_upsert_updates_timestamp_only_for_new_and_changed_rows(frame):
    old_counts = {"Same": 5, "Null": None, "Filled": None, "Emptied": 5, "Gone": 5}
    new_counts = {"Same": 5, "Null": None, "Filled": 5, "Emptied": None, "New": 5}
    target = frame(
        [
            profile_row(table, "Id", distinct=count)
            for table, count in old_counts.items()
        ],
        PROFILE_SCHEMA,
    )
    source = frame(
        [
            profile_row(table, "Id", distinct=count, at=1)
            for table, count in new_counts.items()
        ],
        PROFILE_SCHEMA,
    )
    merged = upsert_changed(target, source)
    assert {row[2]: row[6:] for row in collect_rows(merged)} == {
        "Same": (5, utc_day(0)),
        "Null": (None, utc_day(0)),
        "Gone": (5, utc_day(0)),
        "Filled": (5, utc_day(1)),
        "Emptied": (None, utc_day(1)),
        "New": (5, utc_day(1)),
    }
    assert row_multiset(upsert_changed(merged, source)) == row_multiset(merged)


@given(
    target=st.lists(rows, max_size=8),
    source=st.lists(rows, min_size=6, unique_by=lambda row: (row[2], row[7])),
)
def test_multi_run_upsert_matches_sequential_merges(frame, target, source):
    assert row_multiset(
        upsert_changed(frame(target, PROFILE_SCHEMA), frame(source, PROFILE_SCHEMA))
    ) == merge_row_by_row(target, source)


def test_upsert_rejects_source_rows_with_duplicate_key_and_timestamp(frame):
    source = frame(
        [profile_row("A", "Id", total=1), profile_row("A", "Id", total=2)],
        PROFILE_SCHEMA,
    )
    with pytest.raises(PySparkException, match="several source rows"):
        upsert_changed(frame([], PROFILE_SCHEMA), source).collect()


def test_adds_only_missing_columns(frame):
    schema = "a STRING, b DOUBLE"
    result = add_missing_columns(
        add_missing_columns(frame([(1,)], "a INT"), schema), schema
    )
    assert (result.dtypes, collect_rows(result)) == (
        [("a", "int"), ("b", "double")],
        [(1, None)],
    )


def test_conform_profile_casts_measures_and_adds_load_timestamp(frame):
    schema = f"{COLUMNS_SCHEMA}, distinct_values DOUBLE, total_rows DOUBLE, is_pk INT"
    conformed = conform_profile(
        frame([("shop", "sales", "A", "Id", 2.5, 1e10, 1)], schema), utc_day(3)
    )
    assert collect_rows(conformed) == [profile_row("A", "Id", 1, 10**10, None, at=3)]


def test_upsert_quarantines_conflicting_rows_and_missing_names(spark, tmp_path):
    consistent_rows = [
        profile_row("A", "Id", "1", total, "nan") for total in ("12", " 12.0")
    ]
    conflicting_rows = [
        profile_row("B", "Id", "1", total, "3")
        for total in ("12", "timeout", "timeout")
    ]
    null_name_row = profile_row(None, "Id", "1", "1", "1")
    input_dir = write_inputs(
        tmp_path / "in",
        staged_profiles=[*consistent_rows, *conflicting_rows, null_name_row],
    )
    output_dir = str(tmp_path / "out")

    assert collect_rows(upkeep.upsert_profile(spark, input_dir, output_dir)) == [
        profile_row("A", "Id", 1, 12, None)
    ]
    assert list_tables(spark, output_dir) == ["profile", "profile_quarantine"]
    expected = [(*row, "contradicted") for row in conflicting_rows] + [
        (*null_name_row, "missing_name")
    ]
    assert row_multiset(
        scan_table(spark, f"{output_dir}/profile_quarantine")
    ) == Counter(expected)


def test_conform_rerun_appends_only_new_measurements(spark, tmp_path):
    for num_runs in (1, 2, 2):
        staged_rows = [
            profile_row("A", "Id", "1", "5", "5", day) for day in range(num_runs)
        ]
        input_dir = write_inputs(
            tmp_path / f"in{num_runs}", staged_profiles=staged_rows
        )
        conformed = upkeep.conform_staged_profiles(
            spark, input_dir, str(tmp_path / "out")
        )
        assert sorted(collect_rows(conformed)) == [
            profile_row("A", "Id", 1, 5, 5, day) for day in range(num_runs)
        ]


def test_merging_proposed_relationships_is_idempotent_and_preserves_existing_rows(
    spark, data_root, tmp_path
):
    input_dir = str(data_root / "sf0.001")
    output_dir = str(tmp_path)
    inserted_count = mappings.merge_proposed_relationships(
        spark, input_dir, output_dir
    ).count()
    assert inserted_count > 0
    assert mappings.merge_proposed_relationships(spark, input_dir, output_dir).isEmpty()
    stored = row_multiset(scan_table(spark, f"{output_dir}/relationships"))
    original = row_multiset(read_input(spark, input_dir, "relationships"))
    assert original <= stored and stored.total() == original.total() + inserted_count
