"""Reference SQL definitions of the reports, in the DuckDB dialect.

Each query specifies a report's expected output and is not optimized; the tests validate the Spark plans against them.
A definition reads the input tables as views and can include another definition with `${its_name}`.
"""

import re
from importlib.resources import files

PACKAGES = ("keyscout.plans", "keyscout.streaming")


def load_sql_definition(name: str, packages: tuple[str, ...] = PACKAGES) -> str:
    """Load the SQL for `name` from the packages' `sql` directories, expanding includes recursively."""
    for package in packages:
        sql_file = files(package) / "sql" / f"{name}.sql"
        if sql_file.is_file():
            return re.sub(
                r"\$\{(\w+)\}",
                lambda match: load_sql_definition(match[1], packages),
                sql_file.read_text("utf-8"),
            )
    raise KeyError(f"no SQL definition named {name!r}")
