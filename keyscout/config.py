"""Configuration for selecting tables to profile and scoring their keys."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timezone

# A column is key-like if its name ends with one of these suffixes (case-insensitive).
KEY_SUFFIXES = ("id",)

# Default row timestamp for the built-in reports, fixed so that their output is reproducible.
DEFAULT_RUN_TIME = datetime(2025, 4, 1, tzinfo=timezone.utc)


@dataclass(frozen=True)
class Selection:
    """Filters for the feeds, databases, columns and records included in a run.

    `enabled_only` keeps only explicitly enabled feeds, while `skip_disabled` excludes only explicitly disabled ones.
    If `allowed_databases` is unset, the input table of that name is the allow-list. `registry` is the feed table name.
    """

    source_type: str = "sqlserver"
    table_type: str = "extraction"
    enabled_only: bool = False
    allowed_databases: tuple[str, ...] | None = None
    key_suffixes: tuple[str, ...] = KEY_SUFFIXES
    extracted_before: datetime | None = None
    skip_disabled: bool = False
    registry: str = "registry"


@dataclass(frozen=True)
class ScoringRules:
    """Name suffixes, size thresholds, weights and cutoffs for the lookup score."""

    # Case-sensitive name suffixes that suggest a lookup table or key.
    table_suffixes: tuple[str, ...] = (
        "Type",
        "Code",
        "Status",
        "Category",
        "Class",
        "Reason",
        "Method",
        "Terms",
    )
    column_suffixes: tuple[str, ...] = ("TypeId", "CodeId", "StatusId")

    # Row count thresholds for the size classes.
    small_below: int = 10_000
    medium_below: int = 1_000_000

    # Row count thresholds for the size score. These are independent of the size classes: a MEDIUM table may score 0.
    full_credit_below: int = 10_000
    part_credit_below: int = 100_000
    part_credit: float = 0.6

    size_weight: float = 0.4
    references_weight: float = 0.3
    name_weight: float = 0.2
    ratio_weight: float = 0.1

    flag_cutoff: float = 0.6
    strong_cutoff: float = 0.75
    candidate_cutoff: float = 0.5
