"""Raw market-data vendor responses: one row per HTTP call, JSON text body.

Bodies are parsed once into Spark's VARIANT type (``try_parse_json``), which
keeps each JSON value's own type: a number stays a number and ``"101.5"``
stays a string. Fields are read with ``try_variant_get`` and arrays are
exploded with ``posexplode``, so parsing stays inside the JVM and a body
that does not parse becomes a null rather than a failed task.
"""

from __future__ import annotations

import re
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barsmith.schemas import ASSET_CLASS_TO_TYPE

# Bar fields of an aggregate element and the JSON type each must have.
AGG_FIELD_TYPES = {
    "timestamp": "integer",
    "open": "number",
    "high": "number",
    "low": "number",
    "close": "number",
    "vwap": "number",
    "volume": "number",
    "transactions": "integer",
    "otc": "boolean",
}

# Text forms of a published or quoted time read as UTC; other forms give null.
TIME_FORMATS = ["yyyy-MM-dd'T'HH:mm:ss[.SSSSSSSSS]'Z'", "yyyy-MM-dd HH:mm:ss"]

INTEGER_TYPES = r"^(TINYINT|SMALLINT|INT|BIGINT|DECIMAL\(\d+,0\))$"
NUMBER_TYPES = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL\(\d+,\d+\))$"


def responses(vendor: DataFrame, endpoint: str, ok_only: bool = True) -> DataFrame:
    """Calls to one endpoint, with the body parsed as ``payload`` (null when
    it is not JSON)."""
    cond = F.col("endpoint") == endpoint
    if ok_only:
        cond = cond & (F.col("status_code") == 200)
    return vendor.where(cond).withColumn("payload", F.try_parse_json("body"))


def json_kind(v: Column) -> Column:
    """Upper-case type name of a VARIANT value: OBJECT<..>, ARRAY<..>,
    STRING, BIGINT, DECIMAL(p,s), DOUBLE, BOOLEAN, or VOID for JSON null."""
    return F.schema_of_variant(v)


def is_object(v: Column) -> Column:
    return F.coalesce(json_kind(v).startswith("OBJECT"), F.lit(False))


def is_array(v: Column) -> Column:
    return F.coalesce(json_kind(v).startswith("ARRAY"), F.lit(False))


def field(v: Column, path: str, type_: str = "string") -> Column:
    """A field of a JSON value cast to ``type_``; null when missing, JSON null
    or not castable."""
    return F.try_variant_get(v, path, type_)


def elements(payload: Column) -> Column:
    """The elements of a JSON array as ``array<variant>``; null otherwise."""
    return F.try_variant_get(payload, "$", "array<variant>")


def carries(name: str) -> Callable[[Column], Column]:
    """A test whether a JSON value has the field ``name``, be it null."""
    return lambda v: F.try_variant_get(v, f"$.{name}", "variant").isNotNull()


def json_type_ok(v: Column, expected: str) -> Column:
    """Whether a present, non-null JSON value has the expected type."""
    kind = json_kind(v)
    if expected == "integer":
        return kind.rlike(INTEGER_TYPES)
    if expected == "number":
        return kind.rlike(NUMBER_TYPES)
    if expected == "boolean":
        return kind == "BOOLEAN"
    if expected == "string":
        return kind == "STRING"
    raise ValueError(f"unknown JSON type {expected!r}")


def finite_number(text: Column, type_: str) -> Column:
    """A numeric text (or number) as ``type_``; null for NaN, infinities and
    anything that is not a number."""
    as_double = text.try_cast("double")
    finite = as_double.isNotNull() & ~F.isnan(as_double) & (F.abs(as_double) < F.lit(float("inf")))
    return F.when(finite, text.try_cast(type_))


def parse_utc_time(text: Column) -> Column:
    """A timestamp from one of the accepted UTC text forms, else null."""
    return F.coalesce(*[F.try_to_timestamp(text, F.lit(fmt)) for fmt in TIME_FORMATS])


def data_type_of(asset_class: Column) -> Column:
    """Stored data_type for a vendor asset class (trimmed, any case); null
    for an unknown class."""
    key = F.lower(F.trim(asset_class))
    expr = None
    for cls, dtype in ASSET_CLASS_TO_TYPE.items():
        expr = (F.when(key == cls, dtype) if expr is None else expr.when(key == cls, dtype))
    return expr


def tag_pattern(tag: str) -> str:
    """Regex source for an opening tag name, matched without case."""
    if not re.fullmatch(r"[A-Za-z][A-Za-z0-9]*", tag):
        raise ValueError(f"not a tag name: {tag!r}")
    return re.escape(tag)
