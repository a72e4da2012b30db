"""Predicates and scalar expressions built from ``pyspark.sql.functions``.

Everything here is a Column expression, so it stays inside whole-stage
codegen and pushes down where the scan allows.
"""

from __future__ import annotations

from collections.abc import Mapping
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F

from barsmith.session import parse_time


def ts_lit(value) -> Column:
    """A timestamp literal for a datetime, date or ISO text (UTC)."""
    return F.lit(parse_time(value)).cast("timestamp")


def equals_all(equalities: Mapping[str, Any] | None) -> Column:
    """AND of exact column equalities.

    No mapping (or an empty one) matches every row. A ``None`` value matches
    nothing, as SQL ``col = NULL`` would. A row whose column is null gives an
    unknown (null) match.
    """
    cond: Column = F.lit(True)
    for name, value in (equalities or {}).items():
        term = F.lit(False) if value is None else (F.col(name) == F.lit(value))
        cond = cond & term
    return cond


def threshold_breached(value: Column, threshold: Column, comparison: Column) -> Column:
    """Whether ``value <comparison> threshold`` holds, the operator chosen per
    row from ``>``, ``<``, ``>=`` and ``<=``. Any other operator, or a null,
    is false."""
    result = (
        F.when(comparison == ">", value > threshold)
        .when(comparison == "<", value < threshold)
        .when(comparison == ">=", value >= threshold)
        .when(comparison == "<=", value <= threshold)
        .otherwise(F.lit(False))
    )
    return F.coalesce(result, F.lit(False))


def violation_list(checks: list[tuple[str, Column]]) -> Column:
    """Names of the failed checks, in the given order. Each check is a
    (name, failed) pair; a null ``failed`` counts as passed."""
    return F.array_compact(
        F.array(*[F.when(F.coalesce(failed, F.lit(False)), F.lit(name)) for name, failed in checks])
    )


def is_bad_number(c: Column) -> Column:
    """Null or NaN."""
    return c.isNull() | F.isnan(c)


def double_text(c: Column) -> Column:
    """Plain decimal text of a double in its shortest round-trip digits, with
    at least one digit after the point (``95.0``, ``0.05``, ``1000000000.0``).

    Starts from Spark's own shortest text and rewrites any exponent form as
    plain digits.
    """
    s = c.cast("string")
    neg = F.startswith(s, F.lit("-"))
    body = F.when(neg, F.substring(s, 2, 1_000)).otherwise(s)
    has_exp = F.contains(body, F.lit("E"))
    mant = F.split_part(body, F.lit("E"), F.lit(1))
    exp = F.split_part(body, F.lit("E"), F.lit(2)).try_cast("int")
    int_part = F.split_part(mant, F.lit("."), F.lit(1))
    frac_part = F.split_part(mant, F.lit("."), F.lit(2))
    digits = F.regexp_replace(F.concat(int_part, frac_part), r"0+$", "")
    digits = F.when(digits == "", F.lit("0")).otherwise(digits)
    # The point sits after len(int_part) + exp digits.
    point = F.length(int_part) + exp
    ndig = F.length(digits)
    pos_int = F.when(ndig <= point, F.rpad(digits, point, "0")).otherwise(F.substring(digits, 1, point))
    pos_frac = F.when(ndig <= point, F.lit("0")).otherwise(F.substr(digits, point + 1))
    positive = F.concat(pos_int, F.lit("."), pos_frac)
    negative_exp = F.concat(F.lit("0."), F.repeat(F.lit("0"), -point), digits)
    plain = F.when(point > 0, positive).otherwise(negative_exp)
    text = F.when(has_exp, plain).otherwise(body)
    special = F.lower(body).isin("nan", "infinity")
    return F.when(c.isNull(), F.lit(None)).when(special, s).otherwise(
        F.concat(F.when(neg, F.lit("-")).otherwise(F.lit("")), text)
    )


def timestamp_text(c: Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` in UTC, with ``.ffffff`` only when the
    microseconds are not zero."""
    base = F.date_format(c, "yyyy-MM-dd HH:mm:ss")
    micros = F.unix_micros(c) % 1_000_000
    frac = F.date_format(c, ".SSSSSS")
    return F.when(micros == 0, base).otherwise(F.concat(base, frac))
