"""Tests for name-based key matching, lookup scoring and classification."""

import pytest
from hypothesis import given
from hypothesis import strategies as st

from keyscout import MatchRule, ScoringRules
from keyscout.functions.names import normalized_name
from keyscout.operators import scoring
from keyscout.operators.matching import match_keys, match_role_prefixed_keys
from keyscout.schemas import PROFILE_SCHEMA, SCORE_COLUMNS
from tests.support import assert_same_table, profile_row, collect_rows

# Inputs: row count, FK column count, lookup-like name, FK ratio. Expected: size class, score, flag, lookup class.
SCORE_CASES = [
    (2, 2, True, 1.0, "SMALL", 0.8431363764158987, True, "STRONG"),
    (249, 1, False, 1.0, "SMALL", 0.5903089986991944, False, "CANDIDATE"),
    (0, 1, False, None, "SMALL", 0.49030899869919436, False, "OTHER"),
    (9_999, 1, False, 1.0, "SMALL", 0.5903089986991944, False, "CANDIDATE"),
    (10_000, 1, False, 1.0, "MEDIUM", 0.43030899869919437, False, "OTHER"),
    (99_999, 1, True, 1.0, "MEDIUM", 0.6303089986991943, True, "CANDIDATE"),
    (100_000, 1, True, 1.0, "MEDIUM", 0.39030899869919433, False, "OTHER"),
    (150_000, 2, False, 1.07, "MEDIUM", 0.24313637641589872, False, "OTHER"),
    (999_999, 9, True, None, "MEDIUM", 0.5, False, "CANDIDATE"),
    (999_999, 9, True, 1.0, "MEDIUM", 0.6, True, "CANDIDATE"),
    (1_000_000, 9, True, 1.0, "LARGE", 0.6, False, "OTHER"),
    (None, 9, True, 1.0, "UNKNOWN", 0.6, False, "OTHER"),
    (5, 9, False, 0.5, "SMALL", 0.75, True, "STRONG"),
    (5, 20, True, 1.5, "SMALL", 0.9999999999999999, True, "STRONG"),
]

counts = st.sampled_from([None, 0, 3, 49, 20_000, 2_000_000])
profiles = st.lists(
    st.builds(
        profile_row,
        st.sampled_from(["Tag", "TagType", "Ticket"]),
        st.sampled_from(["Id", "TagId", "tag_id"]),
        st.sampled_from([0, 1, 1, None]),
        counts,
        counts,
        schema=st.sampled_from(["sales", "stock"]),
    ),
    min_size=10,
    max_size=40,
)
match_rules = st.sampled_from(
    [MatchRule(), MatchRule("database"), MatchRule("database", normalized_name)]
)


def test_scores_and_classes_at_boundary_values(frame):
    metrics = frame(
        [
            (row_count, fk_count, "TagType" if has_lookup_name else "Tag", "Id", ratio)
            for row_count, fk_count, has_lookup_name, ratio, *_ in SCORE_CASES
        ],
        "total_rows_pk BIGINT, pk_num_fk_columns BIGINT, table_name_pk STRING, column_name_pk STRING, "
        "pk_avg_fk_ratio DOUBLE",
    ).selectExpr("*", "1 AS is_pk_pk")
    classified = scoring.classify(
        scoring.lookup_score(scoring.score_components(metrics))
    )
    results = collect_rows(
        classified.select(
            "pk_size_class", "pk_lookup_score", "is_lookup_flag", "lookup_class"
        )
    )
    assert results == [pytest.approx(case[4:], abs=1e-12) for case in SCORE_CASES]


def test_keys_match_themselves_and_each_other_within_scope(frame):
    profile = frame(
        [
            profile_row("A", "Id", 1),
            profile_row("B", "Id", 1),
            profile_row("C", "Id", schema="stock"),
        ],
        PROFILE_SCHEMA,
    )

    def collect_pairs(rule):
        return {
            f"{table}>{pk_table}"
            for table, pk_table in collect_rows(
                match_keys(profile, rule).select("table_name", "table_name_pk")
            )
        }

    assert collect_pairs(MatchRule()) == {"A>A", "A>B", "B>A", "B>B", "C>None"}
    assert collect_pairs(MatchRule("database")) == {
        "A>A",
        "A>B",
        "B>A",
        "B>B",
        "C>A",
        "C>B",
    }


def test_match_rule_rejects_unknown_scope():
    with pytest.raises(ValueError):
        MatchRule("server")


def test_role_prefixed_columns_match_longest_key_name(frame):
    pk_rows = [
        profile_row(table, name, 1)
        for table, name in [
            ("B", "DepotId"),
            ("A", "DepotId"),
            ("C", "ColdDepotId"),
            ("D", "Id"),
        ]
    ]
    fk_rows = [
        profile_row("T", name)
        for name in ["OldColdDepotId", "OldDepotId", "DepotId", "OtherId", "Id"]
    ]
    assert {
        row[3:]
        for row in collect_rows(
            match_role_prefixed_keys(frame(pk_rows + fk_rows, PROFILE_SCHEMA))
        )
    } == {
        ("OldColdDepotId", "C", "ColdDepotId", "Old"),
        ("OldDepotId", "A", "DepotId", "Old"),
        ("OtherId", None, None, None),
    }


def test_scoring_rules_override_suffixes_weights_and_cutoffs(frame):
    profile = frame([profile_row("colours", "colour_id", 1)], PROFILE_SCHEMA)
    rules = ScoringRules(
        table_suffixes=("s",), references_weight=0, strong_cutoff=0.65, flag_cutoff=0.9
    )
    (key,) = scoring.classified_keys(profile, rules).collect()
    assert (key.pk_lookup_score, key.is_lookup_flag, key.lookup_class) == (
        pytest.approx(0.7),
        False,
        "STRONG",
    )


@given(rows=profiles, rule=match_rules)
def test_profile_metrics_match_pairwise_metrics(frame, rows, rule):
    profile = frame(rows, PROFILE_SCHEMA)
    pairwise_metrics = scoring.pk_metrics(match_keys(profile, rule))
    assert_same_table(
        scoring.profile_metrics(profile, rule).toArrow(), pairwise_metrics.toArrow()
    )


@given(rows=profiles)
def test_all_rows_are_preserved_and_classified_consistently(frame, rows):
    classified = (
        scoring.classified_matches(frame(rows, PROFILE_SCHEMA).repartition(3))
        .toArrow()
        .to_pylist()
    )
    assert {tuple(row.values())[:8] for row in classified} == set(rows)
    for row in classified:
        if row["table_name_pk"] is None:
            assert row["is_pk"] != 1 and all(
                row[name] is None for name in SCORE_COLUMNS
            )
            assert (row["is_lookup_flag"], row["lookup_class"]) == (False, "OTHER")
        else:
            assert 0 <= row["pk_lookup_score"] <= 1
            assert row["is_lookup_flag"] or row["lookup_class"] != "STRONG"


def test_score_lookups_is_idempotent(frame):
    profile = frame(
        [
            profile_row("Tag", "TagId", 1),
            profile_row("T", "TagId", 0, 9, 4),
            profile_row("T", "LoneId"),
        ],
        PROFILE_SCHEMA,
    )
    scored = scoring.score_lookups(match_keys(profile))
    assert_same_table(scoring.score_lookups(scored).toArrow(), scored.toArrow())
