"""Turning vendor responses into stored rows: daily bars, fundamentals,
news, quotes, field-type reports and article text of fetched pages.

Every function is a plan over the whole response table: one row per call
in, exploded elements out, with a reason column where rows are refused.
Deduplication across retried calls is one aggregate per natural key that
picks the earliest call, so no call's elements are gathered in one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barsmith.functions.columns import violation_list
from barsmith.functions.keys import first_per_key
from barsmith.sources import vendor as V

c = F.col

# Epoch milliseconds of the years 1 to 9999; others, such as nanoseconds, are no time of a bar.
MIN_MILLIS, MAX_MILLIS = -62_135_596_800_000, 253_402_300_799_999

VENDOR_BAR_COLUMNS = [
    "symbol", "timestamp", "data_type", "open", "high", "low", "close", "volume", "vwap",
    "number_of_trades", "source", "response_id",
]


def aggregate_responses(vendor: DataFrame) -> DataFrame:
    """Successful aggregate calls with the response-level verdict: the
    data_type of the asset class and ``response_reason`` when the whole
    response is refused."""
    resp = V.responses(vendor, "aggs")
    dtype = V.data_type_of(c("asset_class"))
    reason = (
        F.when(dtype.isNull(), F.lit("unknown asset class"))
        .when(~V.is_array(c("payload")), F.lit("body is not a JSON array"))
    )
    return resp.select(
        c("id").alias("response_id"), "symbol", "range_from", "range_to", "requested_at", "payload",
        dtype.alias("data_type"), reason.alias("response_reason"),
    )


def vendor_bar_elements(vendor: DataFrame, symbols: DataFrame) -> DataFrame:
    """One row per element of every accepted aggregate response, with the
    bar it describes, ``in_range`` and the first failing ``reason``.

    Prices are exact decimal roundings (half up) of the JSON number or
    numeric text; ``"NaN"`` and other text count as missing, and so do numbers
    beyond what the column can hold.
    """
    resp = aggregate_responses(vendor).where(c("response_reason").isNull())
    el = resp.select(
        "response_id", "requested_at", "range_from", "range_to", "data_type",
        F.upper(F.trim("symbol")).alias("symbol"),
        F.posexplode(V.elements(c("payload"))).alias("position", "el"),
    )

    def text(name: str) -> Column:
        return V.field(c("el"), f"$.{name}", "string")

    ms = V.finite_number(text("timestamp"), "decimal(20,0)")
    prices = {k: V.finite_number(text(k), "decimal(10,4)") for k in ("open", "high", "low", "close", "vwap")}
    volume = V.finite_number(text("volume"), "double")
    bars = el.select(
        "response_id", "requested_at", "range_from", "range_to", "data_type", "symbol", "position",
        F.timestamp_millis(F.when(ms.between(MIN_MILLIS, MAX_MILLIS), ms).try_cast("bigint")).alias("timestamp"),
        *[p.alias(k) for k, p in prices.items()],
        volume.alias("_volume"),
        volume.try_cast("bigint").alias("volume"),
        text("transactions").try_cast("int").alias("number_of_trades"),
        F.to_json(c("el")).alias("element"),
    )
    listed = symbols.select(c("symbol").alias("_listed")).where(c("_listed").isNotNull()).distinct()
    bars = bars.join(listed, bars.symbol == listed._listed, "left")
    missing = c("timestamp").isNull()
    for k in ("open", "high", "low", "close", "volume"):
        missing = missing | c(k).isNull()
    reason = (
        F.when(missing, F.lit("missing or non-numeric field"))
        .when(c("high") < c("low"), F.lit("high below low"))
        .when((c("open") < c("low")) | (c("open") > c("high")), F.lit("open outside range"))
        .when((c("close") < c("low")) | (c("close") > c("high")), F.lit("close outside range"))
        .when(c("_volume") < 0, F.lit("negative volume"))
        .when(c("_listed").isNull(), F.lit("unknown symbol"))
    )
    day = F.to_date("timestamp")
    lo, hi = F.least("range_from", "range_to"), F.greatest("range_from", "range_to")
    in_range = F.coalesce(day >= lo, F.lit(True)) & F.coalesce(day <= hi, F.lit(True))
    return bars.select(
        *[x for x in bars.columns if x not in ("_listed", "_volume")],
        F.lit("POLYGON").alias("source"),
        (c("timestamp").isNull() | in_range).alias("in_range"),
        reason.alias("reason"),
    )


def vendor_bars(vendor: DataFrame, symbols: DataFrame) -> DataFrame:
    """Accepted bars, one per natural key: the element of the earliest call
    (then smallest response id, then earliest position)."""
    ok = vendor_bar_elements(vendor, symbols).where(c("in_range") & c("reason").isNull())
    firsts = first_per_key(ok, ["symbol", "timestamp", "data_type"], ["requested_at", "response_id", "position"])
    return firsts.select(*VENDOR_BAR_COLUMNS)


def vendor_bar_quarantine(vendor: DataFrame, symbols: DataFrame) -> DataFrame:
    """Refused responses (position null) and refused elements, each with its
    reason and the raw element text."""
    refused = aggregate_responses(vendor).where(c("response_reason").isNotNull()).select(
        "response_id", F.lit(None).cast("int").alias("position"), c("response_reason").alias("reason"),
        F.lit(None).cast("string").alias("element"),
    )
    bad = vendor_bar_elements(vendor, symbols).where(c("in_range") & c("reason").isNotNull()).select(
        "response_id", "position", "reason", "element",
    )
    return refused.unionByName(bad)


def series_report(vendor: DataFrame, required: tuple[str, ...] = ("open", "high", "low", "close", "volume")) -> DataFrame:
    """For every successful aggregate call: how many elements its series has,
    and which required columns none or only some of them carry. A column with a
    null value counts as present. ``valid`` series have elements and all columns."""
    series = F.coalesce(V.elements(c("payload")), F.array().cast("array<variant>"))
    counted = V.responses(vendor, "aggs").select(
        c("id").alias("response_id"), "symbol", F.size(series).cast("bigint").alias("element_count"),
        *[F.size(F.filter(series, V.carries(name))).alias(f"_{name}") for name in required])
    missing = violation_list([(name, (c("element_count") > 0) & (c(f"_{name}") == 0)) for name in required])
    partial = violation_list([(name, (c(f"_{name}") > 0) & (c(f"_{name}") < c("element_count"))) for name in required])
    return counted.select("response_id", "symbol", "element_count", missing.alias("missing_columns"), partial.alias("partial_columns"),
                          ((c("element_count") > 0) & (F.size(missing) == 0)).alias("valid"))


def fill_gaps(gaps: DataFrame, candidates: DataFrame) -> DataFrame:
    """Every gap (symbol, missing_date) with the candidate bar that fills it:
    of that symbol and day the earliest, then the alphabetically first
    data_type. ``filled`` tells whether there is one; else its columns are null."""
    others = [x for x in candidates.columns if x not in ("symbol", "timestamp", "data_type")]
    daily = candidates.groupBy("symbol", F.to_date("timestamp").alias("missing_date")).agg(
        F.min(F.struct("timestamp", "data_type", *others)).alias("bar"))
    return gaps.join(daily, ["symbol", "missing_date"], "left").select(
        "symbol", "missing_date", c("bar").isNotNull().alias("filled"), "bar.*")


def request_ranges(gaps: DataFrame, symbols: DataFrame) -> DataFrame:
    """Missing days as date ranges to request: ``symbol, range_from,
    range_to``, one for each unbroken run of expected days. A weekend does not
    break a run where only weekdays are expected."""
    monday = F.lit(dt.date(1970, 1, 5))
    since = F.date_diff("missing_date", monday)
    workday = F.floor(since / 7) * 5 + F.pmod(since, F.lit(7))
    types = symbols.where(c("type") == "CRYPTO").select("symbol", F.lit(True).alias("_daily")).distinct()
    days = gaps.join(types, "symbol", "left").withColumn("_day", F.when(c("_daily"), since).otherwise(workday))
    run = c("_day") - F.row_number().over(Window.partitionBy("symbol").orderBy("_day"))
    return days.withColumn("_run", run).groupBy("symbol", "_run").agg(
        F.min("missing_date").alias("range_from"), F.max("missing_date").alias("range_to")).drop("_run")


def fundamentals(vendor: DataFrame) -> DataFrame:
    """One row per successful ticker-detail call whose body is a JSON object."""
    resp = V.responses(vendor, "details").where(V.is_object(c("payload")))
    p = c("payload")
    cap = V.finite_number(V.field(p, "$.market_cap", "string"), "double")
    texts = {k: F.coalesce(V.field(p, f"$.{k}", "string"), F.lit("")) for k in ("description", "sector", "industry")}
    out = resp.select(
        c("id").alias("response_id"),
        F.upper(F.trim("symbol")).alias("symbol"),
        F.to_date("requested_at").alias("report_date"),
        cap.alias("market_cap"),
        *[v.alias(k) for k, v in texts.items()],
    )
    metrics = F.to_json(
        F.struct("market_cap", "description", "sector", "industry"), {"ignoreNullFields": "false"}
    )
    return out.withColumn("metrics", metrics)


def unparsable(vendor: DataFrame, endpoint: str, expect: str) -> DataFrame:
    """Successful calls whose body is not the expected JSON shape."""
    resp = V.responses(vendor, endpoint)
    ok = V.is_object(c("payload")) if expect == "object" else V.is_array(c("payload"))
    return resp.where(~ok).select(
        c("id").alias("response_id"), "endpoint", "symbol", F.lit(f"body is not a JSON {expect}").alias("reason"), "body",
    )


def news_items(vendor: DataFrame, limit: int = 10) -> DataFrame:
    """Items of news calls: the first ``limit`` of each array, those with an
    article url, one row per url (earliest call, then response id, then
    array position)."""
    resp = V.responses(vendor, "news").where(V.is_array(c("payload")))
    items = resp.select(
        c("id").alias("response_id"), "requested_at", F.upper(F.trim("symbol")).alias("symbol"),
        F.posexplode(F.slice(V.elements(c("payload")), 1, limit)).alias("position", "it"),
    )
    rows = items.select(
        "response_id", "requested_at", "position", "symbol",
        V.field(c("it"), "$.article_url", "string").alias("url"),
        V.parse_utc_time(V.field(c("it"), "$.published_utc", "string")).alias("timestamp"),
        F.coalesce(V.field(c("it"), "$.title", "string"), F.lit("")).alias("title"),
        F.coalesce(V.field(c("it"), "$.publisher.name", "string"), F.lit("")).alias("source"),
    ).where(c("url").isNotNull())
    firsts = first_per_key(rows, ["url"], ["requested_at", "response_id", "position"])
    return firsts.select("url", "symbol", "timestamp", "title", "source", "response_id")


def quotes(vendor: DataFrame) -> DataFrame:
    """Every quote call as a quote (status ok) or an error record."""
    resp = V.responses(vendor, "quote", ok_only=False)
    p = c("payload")
    ok = (c("status_code") == 200) & V.is_object(p)
    message = F.coalesce(
        F.when(V.is_object(p), V.field(p, "$.message", "string")),
        F.concat(F.lit("HTTP "), c("status_code").cast("string")),
    )
    return resp.select(
        c("id").alias("response_id"),
        F.when(ok, "ok").otherwise("error").alias("status"),
        F.when(ok, F.upper(F.trim(V.field(p, "$.symbol", "string")))).otherwise(c("symbol")).alias("symbol"),
        F.when(ok, V.field(p, "$.price", "double")).alias("price"),
        F.when(ok, V.field(p, "$.volume", "bigint")).alias("volume"),
        F.when(ok, V.parse_utc_time(V.field(p, "$.timestamp", "string"))).alias("timestamp"),
        F.when(~ok, message).alias("message"),
    )


def field_type_violations(vendor: DataFrame, expected: dict[str, str] | None = None) -> DataFrame:
    """One row per aggregate element field whose non-null value has another
    JSON type than expected."""
    expected = expected or V.AGG_FIELD_TYPES
    resp = V.responses(vendor, "aggs")
    el = resp.select(c("id").alias("response_id"), F.posexplode(V.elements(c("payload"))).alias("position", "el"))
    checks = F.array(*[
        F.struct(
            F.lit(name).alias("field"),
            V.field(c("el"), f"$.{name}", "variant").alias("value"),
            F.lit(kind).alias("expected"),
        )
        for name, kind in expected.items()
    ])
    fields = el.select("response_id", "position", F.explode(checks).alias("f")).select(
        "response_id", "position", "f.field", "f.value", "f.expected"
    )
    present = V.json_kind(c("value")) != "VOID"
    bad = F.lit(False)
    for kind in sorted(set(expected.values())):
        bad = F.when(c("expected") == kind, ~V.json_type_ok(c("value"), kind)).otherwise(bad)
    return fields.where(c("value").isNotNull() & present & bad).select(
        "response_id", "position", "field", V.field(c("value"), "$", "string").alias("raw_value")
    )


def _strip(html: Column) -> Column:
    """Text of a fragment: tags removed, entities decoded, outer white space
    trimmed."""
    no_tags = F.regexp_replace(html, r"<[^>]*>", "")
    decoded = F.when(
        no_tags.isNotNull(),
        F.reflect(F.lit("org.apache.commons.text.StringEscapeUtils"), F.lit("unescapeHtml4"), no_tags),
    )
    return F.regexp_replace(decoded, r"(?U)^\s+|\s+$", "")


def _first_element(block: Column, tag: str, stop_at_next_open: bool) -> Column:
    """Inner markup of the first ``tag`` element of a block, or null. The
    element ends at its closing tag, at the next opening tag of the same
    name (when ``stop_at_next_open``), or at the end of the block."""
    t = V.tag_pattern(tag)
    end = rf"</{t}\s*>|<{t}\b" if stop_at_next_open else rf"</{t}\s*>"
    pattern = rf"(?is)<{t}\b[^>]*>(.*?)(?:{end}|$)"
    return F.when(block.rlike(rf"(?is)<{t}\b"), F.regexp_extract(block, pattern, 1))


def articles(vendor: DataFrame, title_tag: str = "h2", text_tag: str = "p") -> DataFrame:
    """Headline and summary of every ``<article>`` of fetched pages,
    numbered from 0 in document order. Script content is dropped first, so
    markup inside scripts never counts."""
    pages = vendor.where((c("endpoint") == "page") & (c("status_code") == 200) & c("body").isNotNull())
    no_script = F.regexp_replace("body", r"(?is)<script\b[^>]*>.*?(?:</script\s*>|$)", "")
    blocks = F.regexp_extract_all(no_script, F.lit(r"(?is)<article\b[^>]*>(.*?)(?:</article\s*>|$)"), F.lit(1))
    arts = pages.select(c("id").alias("response_id"), "url", F.posexplode(blocks).alias("position", "block"))
    return arts.select(
        "response_id", "url", "position",
        _strip(_first_element(c("block"), title_tag, False)).alias("title"),
        _strip(_first_element(c("block"), text_tag, True)).alias("summary"),
    )
