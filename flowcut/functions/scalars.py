"""Column functions used by the feature records, file names and specs.

All are native Spark expressions, so they stay inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The leading integer of a token, as C's atoi reads it: white space, an
# optional sign, then digits.
_ATOI_PREFIX = r"^\s*([+-]?[0-9]+)"


def short_timestamp(first_seen: Column) -> Column:
    """Start time cut to its last four integer digits plus the fraction.

    This is the remainder modulo 10000 with the sign of the time (C ``fmod``);
    Spark's ``%`` on doubles is exact in the same way.  NULL counts as 0.
    """
    return F.coalesce(first_seen.cast("double"), F.lit(0.0)) % F.lit(10000.0)


def atoi(token: Column) -> Column:
    """The integer at the start of ``token``; 0 when there is none.

    Plain digit tokens, by far the most common, are cast directly; only the
    others go through the regular expression.
    """
    plain = (F.translate(token, "0123456789", "") == "") & (F.length(token) > 0)
    digits = F.regexp_extract(token, _ATOI_PREFIX, 1)
    parsed = F.when(plain, token.try_cast("int")).otherwise(digits.try_cast("int"))
    return F.coalesce(parsed, F.lit(0))


def sparse_bins(normalized: Column) -> Column:
    """Comma-separated bin values to a map ``b<index> -> value`` of the bins above 0.

    Empty tokens are skipped and take no index; every other token takes the
    next index and its leading integer as value.  NULL input gives NULL.
    """
    tokens = F.filter(F.split(normalized, ",", -1), lambda tok: tok != "")
    values = F.transform(tokens, atoi)
    numbered = F.transform(values, lambda v, i: F.struct(i.alias("i"), v.alias("v")))
    kept = F.filter(numbered, lambda e: e["v"] > 0)
    entries = F.transform(
        kept, lambda e: F.struct(F.concat(F.lit("b"), e["i"].cast("string")).alias("key"), e["v"].alias("value"))
    )
    return F.when(normalized.isNotNull(), F.map_from_entries(entries))


def flow_id_text(flow_id: Column) -> Column:
    """The flow id as integer text; "0" when absent.  Ids are not made unique."""
    return F.coalesce(flow_id.cast("bigint"), F.lit(0).cast("bigint")).cast("string")


def capture_name(path: Column) -> Column:
    """Capture name of a file path.

    The part after the last "/", cut before its last "." when it has one, then
    less a trailing "_ndpiReader".  Nothing else is trimmed or changed.
    """
    base = F.regexp_extract(path, r"[^/]*\z", 0)
    no_ext = F.regexp_replace(base, r"\.[^.]*\z", "")
    return F.regexp_replace(no_ext, r"_ndpiReader\z", "")
