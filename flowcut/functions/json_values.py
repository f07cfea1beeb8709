"""Safe reads of values inside parsed JSON lines (variant columns).

A flow line is parsed once into a variant.  Every leaf is then read with a
type guard, because a cast would coerce: ``"7"`` would become 7 and ``true``
would become 1.  These helpers return SQL NULL for "absent or of the wrong
type", so defaults can be applied once, by the feature projections, whatever
the input form (raw lines or a typed flow table).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# JSON white space allowed around a value.
_LEADING_BRACE = r"^[ \t\r\n]*\{"


def parse_line(line: Column) -> Column:
    """Parse one line as a single JSON value; NULL when it does not parse.

    Keys are case-sensitive and an object with a repeated key does not parse.
    """
    return F.try_parse_json(line)


def is_object(line: Column, parsed: Column) -> Column:
    """True when the line parsed and its value is a JSON object."""
    return parsed.isNotNull() & line.rlike(_LEADING_BRACE)


def leaf(parsed: Column, path: str) -> Column:
    """The variant at ``path`` ("a" or "a.b"); NULL when absent or the parent is not an object."""
    return F.try_variant_get(parsed, "$." + path, "variant")


def has_key(parsed: Column, path: str) -> Column:
    """True when the key exists, whatever its value (JSON null included)."""
    return leaf(parsed, path).isNotNull()


def _kind(value: Column) -> Column:
    return F.schema_of_variant(value)


def json_number(parsed: Column, path: str) -> Column:
    """The value as a double when it is a JSON number, else NULL (no coercion from text)."""
    value = leaf(parsed, path)
    kind = _kind(value)
    is_number = kind.isin("BIGINT", "DOUBLE") | kind.startswith("DECIMAL")
    return F.when(is_number, F.try_variant_get(value, "$", "double"))


def json_string(parsed: Column, path: str) -> Column:
    """The value when it is a JSON string (``""`` included), else NULL."""
    value = leaf(parsed, path)
    return F.when(_kind(value) == "STRING", F.try_variant_get(value, "$", "string"))


def json_integer_id(parsed: Column, path: str) -> Column:
    """A flow id as a 64-bit integer: numbers truncated toward zero, ``true`` as 1.

    NULL for an absent key, null, false, strings, objects and arrays, so the
    id rule later prints "0" for them.
    """
    value = leaf(parsed, path)
    kind = _kind(value)
    numeric = kind.isin("BIGINT", "DOUBLE") | kind.startswith("DECIMAL")
    as_long = F.try_variant_get(value, "$", "bigint")
    return (
        F.when(numeric, as_long)
        .when((kind == "BOOLEAN") & (as_long == 1), F.lit(1).cast("bigint"))
    )
