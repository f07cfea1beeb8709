"""Blocking specifications: how flows are cut into blocks and how files are named.

Two program versions exist.  The first cuts fixed half-second blocks with a
strict boundary and needs a start time on every flow; the second cuts by a
chosen time or count with a ``>=`` boundary and names files by mode and limit.
A spec is checked before any data is read.
"""

from __future__ import annotations

import math
import re
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# A decimal number: optional sign, digits with an optional fraction, optional exponent.
DECIMAL_PATTERN = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
MODES = ("time", "count")
V1_WIDTH = 0.5


def format_g(value: float) -> str:
    """The number as C's ``%g`` prints it (six significant digits, no trailing zeros)."""
    return "%g" % value


@dataclass(frozen=True)
class BlockSpec:
    """How to cut blocks.

    ``mode`` is "time" or "count"; ``limit`` the width in seconds or the
    flows per block (its integer part, at least 1).  ``inclusive`` keeps a flow
    exactly ``limit`` after the anchor in the block (first version);
    ``require_time`` drops flows without a ``first_seen`` key (first version);
    ``tag_names`` puts mode and limit into file names (second version).
    """

    mode: str
    limit: float
    inclusive: bool = False
    require_time: bool = False
    tag_names: bool = True

    def __post_init__(self):
        if self.mode not in MODES:
            raise ValueError(f"mode must be exactly 'time' or 'count', not {self.mode!r}")
        if not isinstance(self.limit, (int, float)) or not math.isfinite(self.limit) or self.limit <= 0:
            raise ValueError(f"limit must be a finite number above 0, not {self.limit!r}")

    @property
    def count_size(self) -> int | None:
        return max(1, int(self.limit)) if self.mode == "count" else None

    @property
    def name_tag(self) -> str:
        return f"{self.mode}{format_g(self.limit)}" if self.tag_names else ""


V1_SPEC = BlockSpec("time", V1_WIDTH, inclusive=True, require_time=True, tag_names=False)


def parse_spec(version: str, mode: str | None = None, limit_text: str | None = None) -> BlockSpec:
    """A spec from a user's request; raises ``ValueError`` for an invalid one."""
    if version == "v1":
        return V1_SPEC
    if version != "v2":
        raise ValueError(f"unknown version {version!r}")
    if mode not in MODES:
        raise ValueError(f"mode must be exactly 'time' or 'count', not {mode!r}")
    text = (limit_text or "").strip()
    if not re.fullmatch(DECIMAL_PATTERN, text):
        raise ValueError(f"limit {limit_text!r} is not a decimal number")
    return BlockSpec(mode, float(text))


@F.pandas_udf(T.StringType())
def _format_g_udf(values: pd.Series) -> pd.Series:
    return values.map(lambda v: None if pd.isna(v) else format_g(float(v)))


def _trimmed(text: Column) -> Column:
    return F.regexp_replace(text, r"^\s+|\s+$", "")


def check_block_specs(specs: DataFrame) -> DataFrame:
    """Validate a table of requests (spec_id, version, mode, limit_text).

    One row per request: ``valid`` and, for valid ones, the resolved mode,
    limit, count size, boundary rule and file-name tag; NULL elsewhere.
    """
    text = _trimmed(F.col("limit_text"))
    number = F.when(text.rlike("^" + DECIMAL_PATTERN + "$"), text.try_cast("double"))
    v2_ok = (
        (F.col("version") == "v2")
        & F.col("mode").isin(*MODES)
        & number.isNotNull()
        & (number > 0)
        & (number < float("inf"))
    )
    v1 = F.col("version") == "v1"
    valid = F.coalesce(v1 | v2_ok, F.lit(False))
    mode = F.when(v1, F.lit("time")).when(v2_ok, F.col("mode"))
    limit = F.when(v1, F.lit(V1_WIDTH)).when(v2_ok, number)
    count_size = F.when(v2_ok & (F.col("mode") == "count"), F.greatest(F.lit(1), F.floor(number)).cast("bigint"))
    inclusive = F.when(v1, F.lit(True)).when(v2_ok, F.lit(False))
    checked = specs.select(
        "spec_id", valid.alias("valid"), mode.alias("mode"), limit.alias("limit_value"),
        count_size.alias("count_size"), inclusive.alias("inclusive"),
    )
    return checked.withColumn(
        "name_tag",
        F.when(F.col("valid") & (F.col("inclusive")), F.lit(""))
        .when(F.col("valid"), F.concat(F.col("mode"), _format_g_udf(F.col("limit_value")))),
    )
