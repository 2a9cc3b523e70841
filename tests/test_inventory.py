"""Tests for building the key profile from a registry with data quality issues."""

import logging

import pytest

from keyscout import Selection
from keyscout.operators import catalog, registry
from keyscout.plans import inventory
from keyscout.schemas import COLUMNS_SCHEMA, TARGETS_SCHEMA
from tests.support import row_multiset, feed, record, collect_rows, write_inputs


@pytest.fixture(scope="module")
def estate(tmp_path_factory):
    columns = {
        "Ticket": ["TicketId", "TagId", "BlankId", "LostId", "Note"],
        "Idle": ["IdleId"],
        "Bare": ["BareId"],
    }
    return write_inputs(
        tmp_path_factory.mktemp("estate"),
        registry=[
            feed(" Ticket\t"),
            feed("Ticket", False),
            feed("TICKET"),
            feed("Idle", None),
            feed("Bare", False),
        ]
        + [feed(None), feed("Unknown"), feed("Ticket", database="SHOP")],
        allowed_databases=[("shop",)],
        catalog_columns=[
            ("shop", "sales", table, name, 1, "int", True)
            for table in columns
            for name in columns[table]
        ],
        key_constraints=[
            ("shop", "sales", "Ticket", name, "pk", "PK", 1)
            for name in ("TicketId", "TagId")
        ]
        + [("shop", "sales", "Ticket", "BlankId", "uq", "UQ", 1)],
        partition_stats=[
            ("shop", "sales", "Ticket", *stats)
            for stats in [(1, 1, 5), (1, 2, 6), (1, 3, None), (2, 1, 11)]
        ],
        source_records=[
            record(
                1,
                "Ticket",
                {"Note": "x", "TicketId": "1", "TagId": "7", "BlankId": None},
            ),
            record(2, "Ticket", {"TicketId": "01", "TagId": "7"}),
            record(3, "Ticket", {"TicketId": "", "TagId": None}),
            record(4, "Bare", None),
        ],
    )


def test_profile_distinguishes_zero_from_failed_counts(spark, estate, caplog):
    with caplog.at_level(logging.WARNING, "keyscout"):
        profile_df = inventory.key_profile(spark, estate)
    assert {row[3]: row[4:7] for row in collect_rows(profile_df)} == {
        "TicketId": (1, 11, 3),
        "TagId": (1, 11, 1),
        "BlankId": (0, 11, 0),
        "LostId": (0, 11, None),
        "IdleId": (0, None, 0),
        "BareId": (0, None, None),
    }
    assert (
        len(caplog.messages) == 2
        and "The distinct count of shop.sales.Ticket.LostId failed." in caplog.messages
    )


def test_targets_are_deduplicated_by_trimmed_case_sensitive_name(spark, estate):
    targets = {
        row[2]: row[3:]
        for row in collect_rows(inventory.registry_targets(spark, estate))
    }
    assert targets == {
        "Ticket": (2, True),
        "TICKET": (1, True),
        "Idle": (1, False),
        "Bare": (1, False),
        "Unknown": (1, True),
    }


def test_selection_filters_feeds_and_databases(spark, estate):
    def get_selected_tables(**options):
        return {
            row[:3:2]
            for row in collect_rows(
                inventory.registry_targets(spark, estate, Selection(**options))
            )
        }

    assert get_selected_tables(enabled_only=True) == {
        ("shop", "Ticket"),
        ("shop", "TICKET"),
        ("shop", "Unknown"),
    }
    assert get_selected_tables(allowed_databases=("SHOP",)) == {("SHOP", "Ticket")}
    assert (
        get_selected_tables(allowed_databases=())
        == get_selected_tables(source_type="sftp")
        == set()
    )


def test_listed_key_catalog_is_sorted_and_preserves_source_names(spark, estate):
    tables = [
        ("SHOP ", "sales", "ticket"),
        ("shop", "sales", "Ticket"),
        ("shop", "sales", "\tBare"),
        ("a", "b", "c"),
    ]
    assert [
        row[2:]
        for row in collect_rows(inventory.listed_key_catalog(spark, estate, tables))
    ] == [
        ("Bare", "BareId", 0),
        ("Ticket", "BlankId", 0),
        ("Ticket", "LostId", 0),
        ("Ticket", "TagId", 1),
        ("Ticket", "TicketId", 1),
    ]


def test_allowlist_supports_case_insensitive_matching(frame):
    targets_df = frame([("SHOP", "s", "t")], TARGETS_SCHEMA)
    allowlist_df = frame([("shop",), ("Shop",)], "database_name STRING")
    assert collect_rows(registry.filter_databases(targets_df, allowlist_df)) == []
    assert collect_rows(
        registry.filter_databases(targets_df, allowlist_df, case_sensitive=False)
    ) == [("SHOP", "s", "t")]


def test_union_catalogs_keeps_duplicates_and_preserves_schema_when_empty(spark, frame):
    catalog_df = frame([("d", "s", "t", "c")], COLUMNS_SCHEMA)
    assert row_multiset(
        catalog.union_catalogs(spark, [catalog_df] * 3, COLUMNS_SCHEMA)
    ) == {("d", "s", "t", "c"): 3}
    empty_df = catalog.union_catalogs(spark, [], COLUMNS_SCHEMA)
    assert empty_df.isEmpty() and empty_df.schema == catalog_df.schema
