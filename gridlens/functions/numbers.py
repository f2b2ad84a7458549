"""Parsing of numbers written as text in German or mixed notation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Texts that mean "no value" (compared case-insensitively after trimming).
MISSING_TOKENS = ["", "nan", "none", "null", "-"]

_STRICT_NUMBER = r"^[+-]?[0-9]+(\.[0-9]+)?$"


def parse_number(c) -> Column:
    """Text number to double.

    Trim; missing tokens become NULL; inner spaces are removed.  With both
    ``,`` and ``.`` the dots are thousands marks and the comma the decimal
    mark; a lone comma is the decimal mark; a lone dot stays a decimal point.
    Whatever is then not an optional sign, digits and an optional fraction
    is NULL (so ``1d`` is NULL although ``CAST('1d' AS DOUBLE)`` is 1.0).
    """
    raw = F.col(c) if isinstance(c, str) else c
    t = F.regexp_replace(F.trim(raw), r"\s+", "")
    has_comma = F.instr(t, ",") > 0
    has_dot = F.instr(t, ".") > 0
    normalised = (
        F.when(has_comma & has_dot, F.regexp_replace(F.regexp_replace(t, r"\.", ""), ",", "."))
        .when(has_comma, F.regexp_replace(t, ",", "."))
        .otherwise(t)
    )
    missing = F.lower(F.trim(raw)).isin(MISSING_TOKENS)
    return (
        F.when(raw.isNull() | missing, F.lit(None).cast("double"))
        .when(normalised.rlike(_STRICT_NUMBER), normalised.try_cast("double"))
        .otherwise(F.lit(None).cast("double"))
    )
