"""Key profiling and lookup-table discovery on Apache Spark."""

from keyscout.config import ScoringRules, Selection
from keyscout.operators.matching import MatchRule
from keyscout.plans.typed_tables import discover_lookups
from keyscout.session import build_session
from keyscout.sources.stored import SourceTable
from keyscout.sources.tables import scan_table

__all__ = [
    "MatchRule",
    "ScoringRules",
    "Selection",
    "SourceTable",
    "build_session",
    "discover_lookups",
    "scan_table",
]
