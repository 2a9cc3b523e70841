"""Tests for the TSV and relational database connectors."""

import json
import random
from collections import Counter
from dataclasses import replace

import duckdb
import pytest
from keyscout.operators.counting import column_distinct_counts
from keyscout.plans.mappings import relationships_tsv_exchange
from keyscout.sources.inputs import read_input
from keyscout.sources.tsv import read_tsv, write_tsv
from tests.support import row_multiset, utc_day, feed, collect_rows

NOTES_SCHEMA = "title STRING, size BIGINT, at TIMESTAMP, body STRING"


def test_tsv_round_trip_preserves_special_characters(spark, frame, tmp_path):
    rng = random.Random(0)
    tokens = [
        *"\t\n\r\0\"'\\#, nN0é😀",
        "\\N",
        "\\n",
        '""',
        "\N{ZERO WIDTH NO-BREAK SPACE}",
        "\N{LINE SEPARATOR}",
    ]

    def random_text():
        return rng.choice(
            [None, *["".join(rng.choices(tokens, k=rng.randrange(6)))] * 9]
        )

    rows = [
        (
            random_text(),
            rng.choice([None, -(2**63)]),
            rng.choice([None, utc_day(rng.random())]),
            random_text(),
        )
        for _ in range(5000)
    ]
    rows += [(None,) * 4, ("", None, None, "x" * 100_000)]
    write_tsv(frame(rows, NOTES_SCHEMA), str(tmp_path / "notes"))
    valid_df, malformed_df = read_tsv(spark, str(tmp_path / "notes"), NOTES_SCHEMA)
    assert row_multiset(valid_df) == Counter(rows) and malformed_df.isEmpty()


def test_tsv_output_format(frame, tmp_path):
    write_tsv(
        frame([("a\nb", None, utc_day(0.5), "")], NOTES_SCHEMA).coalesce(1),
        str(tmp_path / "notes"),
    )
    (part_file,) = (tmp_path / "notes").glob("*.tsv")
    assert (
        part_file.read_text()
        == 'title\tsize\tat\tbody\na\\nb\t\\N\t2025-01-01 12:00:00.000000 UTC\t""\n'
    )


def test_malformed_lines_are_quarantined(spark, tmp_path):
    # These lines are intentionally malformed.
    malformed_lines = [
        "a\tmany\t\tb",
        "a\t1\tnoon\tb",
        "too\t1",
        "a\t1\t\tb\tsurplus",
        '"open\t1\t\tb',
    ]
    valid_line = '"x,y"\t1\t2025-01-01 00:00:00 UTC\t'
    (tmp_path / "notes.tsv").write_text(
        "\n".join(["title\tsize\tat\tbody", *malformed_lines, valid_line])
    )
    valid_df, malformed_df = read_tsv(spark, str(tmp_path), NOTES_SCHEMA)
    assert (
        collect_rows(valid_df) == [("x,y", 1, utc_day(0), None)]
        and valid_df.count() == 1
    )
    assert sorted(line for (line,) in collect_rows(malformed_df)) == sorted(
        malformed_lines
    )


def test_mismatched_header_is_rejected(spark, tmp_path):
    (tmp_path / "notes.tsv").write_text("body\tsize\tat\ttitle\na\t1\t\tb\n")
    with pytest.raises(Exception, match="header"):
        read_tsv(spark, str(tmp_path), NOTES_SCHEMA)


def test_tsv_round_trip_preserves_relationships(spark, data_root):
    input_dir = str(data_root / "sf0.01")
    assert row_multiset(relationships_tsv_exchange(spark, input_dir)) == row_multiset(
        read_input(spark, input_dir, "relationships")
    )


SETUP_STATEMENTS = [
    'CREATE TABLE "Tag Link" (note VARCHAR(9), "TagId" INT NOT NULL, code_id VARCHAR(9), line_id BIGINT NOT NULL, '
    'PRIMARY KEY (line_id, "TagId"))',
    "CREATE TABLE idle (idle_id INT PRIMARY KEY, other_id INT NOT NULL UNIQUE)",
    "CREATE TABLE heap (heap_id INT)",
    "CREATE TABLE notes (note VARCHAR(9))",
    "CREATE VIEW seen AS SELECT * FROM heap",
    """INSERT INTO "Tag Link" VALUES ('', 1, 'a', 1), ('', 1, 'a ', 2), ('', 50, 'A', 1), ('', 99, NULL, 1)""",
    "INSERT INTO heap VALUES (1), (1)",
    "INSERT INTO notes VALUES ('a'), ('b'), ('it''s'), ('m'), ('x'), ('z'), (NULL)",
]
