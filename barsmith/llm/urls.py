"""Accept or reject URLs by rules and, where none fits, by how they are spelled.

The URLs that a rule decides teach two character models, one of accepted and
one of rejected URLs. Each predicts the next character from up to five
characters before it and falls back on shorter contexts as far as the longer
ones were rarely seen (Witten-Bell smoothing). A URL is accepted if the mean
difference of the two log-likelihoods reaches a threshold that separates
held-out URLs best.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barsmith.session import run_folder

ALLOW, BLOCK = "allow", "block"
GRAM = 6  # characters: the predicted one and up to five before it
START, END = "\x02", "\x03"
ALPHABET = 256  # equally likely characters before anything was seen
CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# Grams that make up this share of all positions are joined by broadcast: there are at most 50,000 of them.
FREQUENT_SHARE = 50_000
HELD_OUT = 4  # every fourth host tests the models

c = F.col


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host, in lower case, and path; both empty without ``://`` or for null."""
    pattern = "(?s)^.*?://([^/?#]*)([^?#]*)"
    found = F.coalesce(url, F.lit(""))
    return F.translate(F.regexp_extract(found, pattern, 1), CAPITALS, SMALL), F.regexp_extract(found, pattern, 2)


def matching_rule(host: Column, path: Column, rules: dict[str, str]) -> tuple[Column, Column]:
    """The longest rule that fits and its verdict, null where none does.

    A rule is written ``host/path``; it fits its host and all subdomains where
    the path starts with the rule's. Of equally long rules the one with the longer host wins.
    """
    rule, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for text in sorted(rules, key=lambda r: (len(r), r.index("/"))):
        own_host, start = text[: text.index("/")], text[text.index("/"):]
        fits = ((host == own_host) | host.endswith(f".{own_host}")) & path.startswith(start)
        rule, verdict = F.when(fits, text).otherwise(rule), F.when(fits, rules[text]).otherwise(verdict)
    return rule, verdict


def _grams(url: Column) -> Column:
    """For every character after the scheme, and for the end, that character behind the five before it."""
    text = F.regexp_replace(F.coalesce(url, F.lit("")), "(?s)^.*?://", "")
    letters = F.split(F.concat(F.lit(START * (GRAM - 1)), text, F.lit(END)), "")
    places = F.sequence(F.lit(1), F.char_length(text) + 1)
    return F.transform(places, lambda i: F.array_join(F.slice(letters, i, GRAM), ""))


def _log_ratios(grams: DataFrame, folder: str) -> DataFrame:
    """``gram, ratio, uses`` of every gram: the log of how much likelier its last
    character is in accepted than in rejected URLs.

    ``grams`` has one row per gram with its number of ``uses`` and, among the
    URLs to learn from, ``allowed`` and ``blocked``. No key here has more rows
    than there are different characters.
    """
    spark = grams.sparkSession
    sides = ["allowed", "blocked"]
    ends = F.explode(F.transform(F.sequence(F.lit(1), F.lit(GRAM)), lambda n: F.struct(n.alias("n"), F.right(c("gram"), n).alias("end"))))
    counts = grams.select(ends.alias("e"), "uses", *sides).groupBy("e.n", "e.end").agg(*[F.sum(s).alias(s) for s in ["uses", *sides]])
    context = F.expr("substring(end, 1, n - 1)")
    totals = counts.withColumn("context", context).groupBy("n", "context").agg(
        *[F.sum(s).alias(f"{s}_total") for s in sides], *[F.count_if(c(s) > 0).alias(f"{s}_kinds") for s in sides])
    (counts.withColumn("context", context).join(totals, ["n", "context"]).drop("context")
     .sortWithinPartitions("n").write.parquet(f"{folder}/counts"))
    levels = spark.read.parquet(f"{folder}/counts")

    shorter = None
    for n in range(1, GRAM + 1):
        level = levels.where(c("n") == n)
        if shorter is None:
            level = level.select("*", *[F.lit(1.0 / ALPHABET).alias(f"{s}_before") for s in sides])
        else:
            level = level.join(shorter, F.expr("substring(end, 2)") == c("tail"))
        chances = [F.when(c(f"{s}_total") == 0, c(f"{s}_before")).otherwise(
            (c(s) + c(f"{s}_kinds") * c(f"{s}_before")) / (c(f"{s}_total") + c(f"{s}_kinds"))) for s in sides]
        shorter = level.select(c("end").alias("tail"), "uses", *[p.alias(f"{s}_before") for s, p in zip(sides, chances)])
        shorter = shorter if n == GRAM else shorter.drop("uses")
    return shorter.select(c("tail").alias("gram"), F.log(c("allowed_before") / c("blocked_before")).alias("ratio"), "uses")


def _threshold(scores: DataFrame) -> float:
    """The score that separates allowed from blocked URLs best, both counting
    alike; of equally good ones the nearest to 0, and 0 if one kind is missing.
    Scores are counted in steps of 0.01, so a bounded table reaches the driver."""
    step = F.greatest(F.lit(-1000), F.least(F.lit(1000), F.floor(c("score") * 100))).cast("int").alias("step")
    found = {r["step"]: r for r in scores.groupBy(step).agg(
        F.count_if(c("verdict") == ALLOW).alias("allowed"), F.count_if(c("verdict") == BLOCK).alias("blocked")).collect()}
    allowed, blocked = (sum(r[k] for r in found.values()) for k in ("allowed", "blocked"))
    if not allowed or not blocked:
        return 0.0
    best, below = (-1.0, 0, 0), 0.0
    for step in range(-1000, 1001):
        best = max(best, (round(1.0 + below, 12), -abs(step), step))
        if step in found:
            below += found[step]["blocked"] / blocked - found[step]["allowed"] / allowed
    return best[2] / 100


def filter_urls(pages: DataFrame, rules: dict[str, str], id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """Judge every URL: ``id_col, host, path, rule, verdict, score``.

    ``rules`` maps ``host/path`` to ``allow`` or ``block``; the longest fitting
    rule decides, and ``rule`` and ``score`` say which decision it was. URLs
    without a rule are judged by the models and carry their ``score``. A null
    URL has an empty host and path and is judged as an empty text. Repeated
    URLs get the same verdict and count each time in the models. Without
    allowed or without blocked URLs to learn from, the threshold is 0, and
    scores are 0 if there are neither. An empty table gives an empty result.
    Other columns are ignored.

    All URLs with a rule teach the models, but for those of every fourth host,
    which set the threshold. Counts stay in tables however large they grow.
    """
    spark, folder = pages.sparkSession, run_folder(pages.sparkSession, "urls")
    host, path = url_parts(c("url"))
    judged = pages.select(c(id_col).alias("id"), c(url_col).alias("url")).withColumns({"host": host, "path": path})
    rule, verdict = matching_rule(c("host"), c("path"), rules)
    judged = judged.withColumns({"rule": rule, "verdict": verdict, "key": F.unhex(F.md5(F.coalesce("url", F.lit("")))),
                                 "tests": F.xxhash64("host") % HELD_OUT == 0})

    learns = c("rule").isNotNull() & ~c("tests")
    used = judged.select(F.explode(_grams(c("url"))).alias("gram"), (learns & (c("verdict") == ALLOW)).alias("a"),
                         (learns & (c("verdict") == BLOCK)).alias("b"))
    grams = used.groupBy("gram").agg(F.count("*").alias("uses"), F.count_if("a").alias("allowed"), F.count_if("b").alias("blocked"))
    _log_ratios(grams, folder).write.parquet(f"{folder}/ratios")
    ratios = spark.read.parquet(f"{folder}/ratios")

    # A few grams, as of "example.com", are in most URLs. They don't meet in one task but are looked up where the URLs are.
    least = (ratios.agg(F.sum("uses")).first()[0] or 0) / FREQUENT_SHARE
    frequent = F.broadcast(ratios.where(c("uses") >= least).select("gram", c("ratio").alias("known")))
    texts = judged.where(c("rule").isNull() | c("tests")).groupBy("key").agg(F.first("url").alias("url"))
    places = texts.select("key", F.explode(_grams(c("url"))).alias("gram")).join(frequent, "gram", "left")
    sums = [F.sum("ratio").alias("total"), F.count("*").alias("places")]
    looked_up = places.where("known IS NOT NULL").select("key", c("known").alias("ratio")).groupBy("key").agg(*sums)
    rare = places.where("known IS NULL").join(ratios.where(c("uses") < least), "gram").groupBy("key").agg(*sums)
    (looked_up.union(rare).groupBy("key").agg((F.sum("total") / F.sum("places")).alias("score"))
     .write.parquet(f"{folder}/scores"))
    scores = spark.read.parquet(f"{folder}/scores")

    limit = _threshold(judged.where(c("rule").isNotNull() & c("tests")).join(scores, "key"))
    columns = [c("id").alias(id_col), "host", "path", "rule"]
    by_rule = judged.where("rule IS NOT NULL").select(*columns, "verdict", F.lit(None).cast("double").alias("score"))
    by_model = judged.where("rule IS NULL").join(scores, "key").select(
        *columns, F.when(c("score") >= limit, ALLOW).otherwise(BLOCK).alias("verdict"), "score")
    return by_rule.union(by_model)
