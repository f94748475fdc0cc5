"""Column expressions that parse raw CSV and JSON lines without leaving the JVM."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_compact,
    btrim,
    concat,
    from_json,
    get,
    lit,
    schema_of_variant,
    split,
    substring_index,
    transform,
    when,
    xxhash64,
)

from corater.functions.validity import is_finite

LINE_PADDING = " \t\r\n"
DECIMAL_NUMBER = r"\A *+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+\z"
STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def strip_line(line: Column) -> Column:
    """Trim spaces, tabs and line endings from both ends. Other whitespace is kept, as it may be part of an id."""
    return btrim(line, lit(LINE_PADDING))


def split_fields(line: Column, n_fields: int) -> Column:
    """Trim a line and split it on commas, leaving anything after the first ``n_fields`` in one trailing element."""
    return split(strip_line(line), ",", n_fields + 1)


def parse_decimal(text: Column) -> Column:
    """Parse a finite decimal number, or return null. A plain cast would also accept ``NaN``, ``4d`` and ``0x1p2``."""
    number = when(text.rlike(DECIMAL_NUMBER), text.try_cast("double"))
    return when(is_finite(number), number)


def parse_json_object(line: Column, keys: Sequence[str]) -> Column:
    """Parse the given top-level keys into a struct of variants; null unless the line is exactly one JSON object.

    Declaring the keys as variants distinguishes ``4`` from ``"4"``. ``from_json`` ignores any content after the
    first value, so the line is wrapped in an array and followed by a sentinel holding the line's own hash. The
    sentinel is the second element only if the line contains exactly one complete value.
    """
    sentinel = xxhash64(line)
    fields_ddl = ", ".join(f"`{key}`: variant" for key in keys)
    wrapped = concat(
        lit("["), line, lit(',{"_seal":'), sentinel.cast("string"), lit("}]")
    )
    parsed = from_json(
        wrapped, f"array<struct<{fields_ddl}, _seal: variant>>", STRICT_JSON
    )

    def unwrap_if_valid(elements: Column) -> Column:
        return when(
            json_integer(get(elements, 1)["_seal"]) == sentinel, get(elements, 0)
        )

    return transform(array(parsed), unwrap_if_valid)[0]


def json_string(value: Column) -> Column:
    """Return a variant's value if it is a JSON string, otherwise null."""
    return when(schema_of_variant(value) == "STRING", value.try_cast("string"))


def json_strings(value: Column) -> Column:
    """Return a variant's string elements if it is a JSON array, otherwise null."""
    return array_compact(transform(value.try_cast("array<variant>"), json_string))


def json_integer(value: Column) -> Column:
    """Return a variant's value if it is an integer literal that fits in 64 bits, otherwise null."""
    return when(schema_of_variant(value) == "BIGINT", value.try_cast("bigint"))


def json_number(value: Column) -> Column:
    """Return a variant's value as a double if it is any JSON number, otherwise null."""
    type_name = substring_index(schema_of_variant(value), "(", 1)
    return when(type_name.isin("BIGINT", "DECIMAL", "DOUBLE"), value.try_cast("double"))
