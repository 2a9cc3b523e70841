"""Parsers for untrusted text. Malformed input yields null instead of failing the job."""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_remove,
    coalesce,
    format_string,
    from_json,
    get,
    inline,
    lit,
    regexp_substr,
    schema_of_variant,
    sha2,
    size,
    split,
    struct,
    substring,
    transform,
    trim,
    when,
)

from keyscout.functions.names import quoted

STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "broken",
}


def parse_json_scalars(text: Column, field_names: Sequence[str]) -> Column:
    """Parse JSON text into an `is_object` column and one string column per requested top-level field.

    A field is null if it is missing, null, an object or an array. All fields are null unless the text is a single
    complete JSON object. Returns a single-row generator so that downstream filters do not parse the text again.
    """
    fields_ddl = ", ".join(f"{quoted(name)}: STRING" for name in field_names)
    # Spark ignores text after the first JSON value, but inside an array it is a syntax error. Wrap the input between
    # two sentinels derived from its own hash, which it cannot forge to close the array early or inject another one.
    sentinel = sha2(text, 256)
    template = '{"items": [{%1$s: "%2$s"}, %3$s, {%1$s: "%2$s"}]}'
    wrapped_json = format_string(
        template, lit(json.dumps(field_names[0])), sentinel, text
    )
    parsed = from_json(
        wrapped_json,
        f"items ARRAY<STRUCT<{fields_ddl}>>, broken STRING",
        STRICT_JSON_OPTIONS,
    )

    def validate_and_unwrap(envelope: Column) -> Column:
        items = envelope["items"]
        leading, trailing = (get(items, index)[field_names[0]] for index in (0, 2))
        has_valid_sentinels = (
            (size(items) == 3) & (leading == trailing) & (leading == sentinel)
        )
        return when(has_valid_sentinels & envelope["broken"].isNull(), get(items, 1))

    def extract_fields(record: Column) -> Column:
        values = (
            _scalar_or_null(record[name], text, name).alias(name)
            for name in field_names
        )
        return struct(record.isNotNull().alias("is_object"), *values)

    return inline(
        transform(transform(array(parsed), validate_and_unwrap), extract_fields)
    )


def _scalar_or_null(value: Column, text: Column, field_name: str) -> Column:
    """Return the value, or null if it is nested. Only values starting with `{` or `[` need a JSON type check."""
    json_type = schema_of_variant(
        from_json(text, f"{quoted(field_name)} VARIANT")[field_name]
    )
    return when(~substring(value, 1, 1).isin("{", "[") | (json_type == "STRING"), value)


def whole_number(text: Column) -> Column:
    """Parse text such as ' 12', '-3' or '12.0' as a 64-bit integer; return null for anything else."""
    return regexp_substr(trim(text), lit(r"^[+-]?[0-9]++(?=(?:\.0+)?\z)")).try_cast(
        "bigint"
    )


def payload_columns(payload: Column | str) -> Column:
    """Split a comma-separated list into distinct, trimmed, non-empty names."""
    return array_distinct(
        array_remove(transform(split(payload, ","), lambda name: trim(name)), "")
    )


def is_non_empty(payload: Column | str) -> Column:
    """Check whether a payload is neither null nor the empty string."""
    return coalesce(payload, lit("")) != ""
