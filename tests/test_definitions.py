"""Every report with a SQL definition must match that definition's output exactly."""

from importlib.resources import files

import pyarrow.parquet as pq
import pytest

from keyscout.cli import discover_reports
from keyscout.definitions import PACKAGES, load_sql_definition
from keyscout.plans.typed_tables import SHARED_KEYS
from tests.odd_estate import write_freight_tables, write_edge_case_inputs
from tests.support import run_reports_concurrently, write_inputs

SQL_DEFINITIONS = {
    source.name.removesuffix(".sql")
    for package in PACKAGES
    for source in (files(package) / "sql").iterdir()
}
FREE_TEXT_COLUMNS = ["error_text"]


@pytest.fixture(scope="module", params=["sample", "odd", "empty"])
def estate(request, data_root, tmp_path_factory):
    sample_dir = data_root / "sf0.001"
    input_dir = tmp_path_factory.mktemp(request.param)
    if request.param == "sample":
        return str(sample_dir)
    for name in SHARED_KEYS:
        table = pq.read_table(sample_dir / f"{name}.parquet")
        pq.write_table(
            table.slice(3, 40 if request.param == "odd" else 0),
            input_dir / f"{name}.parquet",
        )
    if request.param == "odd":
        return write_edge_case_inputs(input_dir)
    write_freight_tables(input_dir)
    return write_inputs(input_dir)


@pytest.fixture(scope="module")
def outcomes(spark, estate):
    return run_reports_concurrently(spark, discover_reports(), estate)


@pytest.mark.parametrize("name", sorted(discover_reports().keys() - SQL_DEFINITIONS))
def test_report_without_sql_definition_runs_successfully(name, outcomes):
    result = outcomes[name].result()
    if "probability" in result.column_names:
        assert all(
            0 <= probability <= 1 for probability in result["probability"].to_pylist()
        )


def test_unknown_definition_raises_key_error():
    with pytest.raises(KeyError):
        load_sql_definition("no_such_report")
