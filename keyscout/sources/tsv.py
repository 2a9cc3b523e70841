r"""Read and write TSV files that round-trip losslessly.

Values with tabs or quotes are quoted as in CSV. Null is `\N` and the empty string `""`; an empty field also reads as
null. Line breaks and backslashes inside values are escaped as `\n`, `\r` and `\\`, so every row is one line:
files are splittable, and a malformed line cannot corrupt subsequent records.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    isnotnull,
    isnull,
    lit,
    replace,
    split,
    when,
)
from pyspark.sql.types import StringType

from keyscout.functions.names import quoted
from keyscout.sources.scratch import materialize

TSV_OPTIONS = {
    "sep": "\t",
    "header": "true",
    "escape": '"',
    "nullValue": r"\N",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss[.SSSSSS] 'UTC'",
    "timeZone": "UTC",
}
BACKSLASH = "\\"
ESCAPES = {"\n": r"\n", "\r": r"\r", "\0": r"\0"}
CORRUPT_RECORD_COLUMN = "unfit_line"


def _escape(value: Column) -> Column:
    for character, escape in {BACKSLASH: BACKSLASH * 2, **ESCAPES}.items():
        value = replace(value, lit(character), lit(escape))
    return value


def _unescape(value: Column) -> Column:
    def unescape_segment(segment: Column) -> Column:
        for character, escape in ESCAPES.items():
            segment = replace(segment, lit(escape), lit(character))
        return segment

    unescaped = array_join(
        F.transform(split(value, r"\\\\"), unescape_segment), BACKSLASH
    )
    return when(value.contains(BACKSLASH), unescaped).otherwise(value)


def _transform_string_columns(
    df: DataFrame, transform: Callable[[Column], Column]
) -> DataFrame:
    string_columns = [
        field.name for field in df.schema if isinstance(field.dataType, StringType)
    ]
    return df.withColumns(
        {name: transform(col(quoted(name))) for name in string_columns}
    )


def write_tsv(df: DataFrame, path: str) -> None:
    """Write a DataFrame to a new directory of UTF-8 TSV files, each with a header line."""
    _transform_string_columns(df, _escape).write.options(
        **TSV_OPTIONS, extension="tsv"
    ).csv(path)


def read_tsv(
    spark: SparkSession, path: str, schema: str
) -> tuple[DataFrame, DataFrame]:
    """Read TSV files and return (valid rows, corrupt records). Fails if a header does not match the schema."""
    reader = spark.read.schema(f"{schema}, {CORRUPT_RECORD_COLUMN} STRING").options(
        **TSV_OPTIONS,
        enforceSchema="false",
        mode="PERMISSIVE",
        columnNameOfCorruptRecord=CORRUPT_RECORD_COLUMN,
    )
    # With column pruning, Spark validates only the columns a query needs. Materialize to parse all columns once.
    parsed_df = materialize(reader.csv(path))
    valid_df = _transform_string_columns(
        parsed_df.filter(isnull(CORRUPT_RECORD_COLUMN)).drop(CORRUPT_RECORD_COLUMN),
        _unescape,
    )
    return valid_df, parsed_df.filter(isnotnull(CORRUPT_RECORD_COLUMN)).select(
        CORRUPT_RECORD_COLUMN
    )
