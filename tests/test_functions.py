"""Edge case tests for column expressions."""

from datetime import date, datetime

import pytest
from pyspark.sql.functions import col, lit

from keyscout.functions import names
from keyscout.functions.parsing import parse_json_scalars, payload_columns, whole_number
from keyscout.functions.scoring import name_score
from keyscout.functions.times import timestamp_literal, utc_date
from tests.support import utc_day, collect_rows


@pytest.fixture
def check(frame):
    """Return a helper that asserts an expression maps each key in `expected` to its value."""

    def assert_expression(expression, expected, data_type="STRING"):
        assert (
            dict(
                collect_rows(
                    frame(zip(expected), f"x {data_type}").select(
                        "x", expression(col("x"))
                    )
                )
            )
            == expected
        )

    return assert_expression


def test_json_parsing_extracts_scalars_only_from_a_single_valid_object(frame):
    expected = {
        '{"a": " x\\t\\u00e9"}': (True, " x\té"),
        '\n{\n"a": 12}\n': (True, "12"),
        '{"a": 123456789012345678901234567890123456789012}': (
            True,
            "123456789012345678901234567890123456789012",
        ),
        '{"a": false}': (True, "false"),
        '{"a": ""}': (True, ""),
        '{"a": "null"}': (True, "null"),
        '{"a": "[dbo]"}': (True, "[dbo]"),
        '{"a": "{}"}': (True, "{}"),
        '{"a": "x", "b": 1, "b": 2}': (True, "x"),
        '{"a": "x", "broken": "no", "items": 1}': (True, "x"),
        '{"a": null}': (True, None),
        '{"a": ["x"]}': (True, None),
        '{"a": {"k": 1, "k": 2}}': (True, None),
        '{"A": "x", "b": {"a": "x"}}': (True, None),
    }
    # These inputs are intentionally invalid.
    invalid_inputs = [
        '{"a": "x"',
        '{"a": "x"} y',
        '{"a": "x"}{}',
        '{"a": "x"},{}',
        '{"a": "x"}]}',
        '{"a": "x",}',
        "{'a': 'x'}",
    ]
    invalid_inputs += [
        '{"a": "x", "b": NaN}',
        '{"a": "x\ty"}',
        '{"a": "x", "b": "\\q"}',
        '[{"a": "x"}]',
        "1",
        "null",
        "",
        None,
    ]
    invalid_inputs += [
        '{"a": "x"}' + suffix
        for suffix in (
            ", null]}",
            ', null], "x": [1',
            ", {}]}",
            '], "items": [{}, {"a": 1}',
        )
    ]
    expected |= dict.fromkeys(invalid_inputs, (False, None))
    parsed_df = frame(zip(expected), "text STRING").select(
        "text", parse_json_scalars(col("text"), ["a"])
    )
    assert {text: tuple(rest) for text, *rest in collect_rows(parsed_df)} == expected


def test_integer_parsing(check):
    valid_cases = {
        "12": 12,
        " +12.00 ": 12,
        "-0": 0,
        "0" * 30 + "7": 7,
        str(2**63 - 1): 2**63 - 1,
        str(-(2**63)): -(2**63),
    }
    invalid_inputs = [
        str(2**63),
        "12.",
        "12.5",
        ".0",
        "1e3",
        "1,204",
        "\t1",
        "1\n",
        "١٢",
        "nan",
        "<NA>",
        "",
        None,
    ]
    check(whole_number, valid_cases | dict.fromkeys(invalid_inputs))


def test_strips_only_leading_and_trailing_unicode_whitespace(check):
    padded = "\t\xa0\N{EM SPACE}a\tb\x85\r\n\N{IDEOGRAPHIC SPACE}"
    check(
        names.strip_white_space,
        {
            padded: "a\tb",
            "  ": "",
            "à": "à",
            "\N{ZERO WIDTH SPACE}": "\N{ZERO WIDTH SPACE}",
        },
    )


def test_key_like_names_match_id_suffix_case_insensitively(check):
    expected = {
        "TicketId": True,
        "UUID": True,
        "IsValid": True,
        "Identity": False,
        "Id ": False,
        "Id\n": False,
    }
    check(names.is_key_like, expected)
    assert names.key_like_names(list(expected)) == ["TicketId", "UUID", "IsValid"]


def test_name_score_is_case_sensitive_and_anchored(check):
    table_scores = {
        "TicketType": 1,
        "PayTerms": 1,
        "TicketTypes": 0,
        "tickettype": 0,
        "TicketType\n": 0,
    }
    check(lambda table: name_score(table, lit("Id")), table_scores)
    check(
        lambda column: name_score(lit("Ticket"), column),
        {"PayStatusId": 1, "PayStatusID": 0, "ClassId": 0},
    )


def test_column_name_normalization_and_prefix_removal(check):
    table = lit("Main_Depot")
    check(
        lambda c: names.normalized_name(table, c),
        {"depot_id": "depotid", "DepotID": "depotid", "_ID": "maindepotid"},
    )
    check(
        lambda c: names.unprefixed_name(table, c),
        {"n_regionkey": "regionkey", "doc_id": "doc_id", "1_id": "1_id"},
    )


def test_payload_columns(check):
    check(
        payload_columns, {" a ,b,,a, ": ["a", "b"], "": [], "a\t": ["a\t"], None: None}
    )


def test_dates_and_timestamps_use_utc(check, spark):
    check(
        utc_date,
        {
            utc_day(0.9999): date(2025, 1, 1),
            utc_day(1): date(2025, 1, 2),
            utc_day(-20089.5): date(1969, 12, 31),
        },
        "TIMESTAMP",
    )
    assert collect_rows(
        spark.range(1).select(timestamp_literal(datetime(2025, 1, 2)))
    ) == [(utc_day(1),)]
