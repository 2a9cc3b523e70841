import os
from pathlib import Path

import pytest
from pyspark.sql.functions import lit

from keyscout.llm import groups

# Names that the operators use for their internal temporary columns.
CLASHING_NAMES = "row key digest winner entry size origin rate copies score fingerprint group_size part slot norm lists"


@pytest.fixture(scope="session")
def sample(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def tokenizer_dir() -> Path:
    return Path(os.environ["TOKENIZER_DIR"])


@pytest.fixture(scope="session")
def cluttered(frame):
    """Return a factory that builds a DataFrame with extra columns, to test name collisions and dotted column names."""

    def build_dataframe(rows, schema):
        return frame(rows, schema).withColumns(
            dict.fromkeys([*CLASHING_NAMES.split(), "a.b"], lit("extra"))
        )

    return build_dataframe


@pytest.fixture(params=["broadcast", "shuffled"])
def either_join(request, monkeypatch):
    """Run a test twice: once with the defaults, and once with broadcasting disabled to force shuffle joins."""
    if request.param == "shuffled":
        monkeypatch.setattr(groups, "MAX_BROADCAST_BYTES", 0)
        monkeypatch.setattr(groups, "HOT_GROUPS", 5)
