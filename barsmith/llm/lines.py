"""Delete runs of lines that already stood in an earlier document.

Winnowing over line hashes: the shortest run of lines with at least
``min_words`` words is a window, taken from each line on and also back from
each line, and the smallest line hash in it is a fingerprint. Windows whose
fingerprint stands in one place only are settled at once. The others are
matched as a whole with the first place they occur in, and the lines they
cover are deleted. Every line of a repeated run lies in a window within that
run: with too few words behind it, the window back from it or one that began
before it does. So a match reaches to both ends of what is repeated.

Everything is DataFrame expressions. What is compared is one small row per
line; texts are moved once, to be cut.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barsmith.session import run_folder


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, also where a lambda of
    ``body`` uses it for every element of an array."""
    return F.element_at(F.transform(F.array(value), body), 1)


def _windows(text: Column, min_words: int) -> Column:
    """Windows from each line with a word on and back from it: first and last
    position, hash of all lines and smallest line hash. A window back from a
    line is left out where the one on from its first line is the same."""
    lines = F.filter(F.transform(F.split(text, "\n"), lambda line, i: F.struct(
        i.alias("at"), F.xxhash64(line).alias("hash"), F.regexp_count(line, F.lit(r"\S+")).alias("words"))), lambda x: x["words"] > 0)

    def grow(w: Column, x: Column) -> Column:
        return F.when(w["words"] >= min_words, w).otherwise(F.struct(
            x["at"].alias("end"), (w["words"] + x["words"]).alias("words"),
            F.xxhash64(w["hash"], x["hash"]).alias("hash"), F.least(w["least"], x["hash"]).alias("least")))

    def windows(all_lines: Column, back: bool) -> Column:
        # The two directions start from different hashes, or a run would match its reverse.
        start = F.struct(F.lit(0).alias("end"), F.lit(0).alias("words"), F.lit(int(back)).cast("long").alias("hash"), F.lit(2**63 - 1).alias("least"))
        found = F.transform(all_lines, lambda x, i: F.struct(
            x["at"].alias("at"), x["words"].alias("own"), F.aggregate(F.slice(all_lines, i + 1, min_words), start, grow).alias("w")))
        whole = F.filter(found, lambda x: x["w"]["words"] - (x["own"] if back else F.lit(0)) >= min_words)
        return F.transform(whole, lambda x: F.struct(
            F.least(x["at"], x["w"]["end"]).alias("start"), F.greatest(x["at"], x["w"]["end"]).alias("end"),
            x["w"]["hash"].alias("hash"), x["w"]["least"].alias("least")))

    return _let(lines, lambda own: F.concat(windows(own, False), _let(F.reverse(own), lambda turned: windows(turned, True))))


def repeated_lines(documents: DataFrame, min_words: int = 50, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Lines to delete: ``id, text_hash, removed``, the positions in order, of
    the documents that have any. Documents are ordered by id."""
    spark, folder = documents.sparkSession, run_folder(documents.sparkSession, "line_dedup")

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    windows = stored(documents.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text_hash"),
                                      F.explode(_windows(F.col(text_col), min_words)).alias("x"))
                     .select("id", "text_hash", "x.start", "x.end", "x.hash", "x.least"), "windows")
    place = F.struct("id", "text_hash", "start")
    fingerprints = stored(windows.groupBy("least").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("least"), "fingerprints")
    candidates = stored(windows.join(fingerprints, "least", "left_semi"), "candidates")
    firsts = stored(candidates.groupBy("hash").agg(F.min(F.struct(place.alias("place"), "end")).alias("first"), F.max(place).alias("last"))
                    .where("first.place <> last").select("hash", "first"), "firsts")
    # A run that overlaps its own first copy, as among equal lines, would take lines from it.
    apart = (F.col("start") > F.col("first.end")) | (F.struct("id", "text_hash") > F.struct("first.place.id", "first.place.text_hash"))
    later = candidates.join(firsts, "hash").where((place > F.col("first.place")) & apart)
    return later.select("id", "text_hash", F.explode(F.sequence("start", "end")).alias("at")).groupBy("id", "text_hash").agg(
        F.array_sort(F.collect_set("at")).alias("removed"))


def dedup_lines(documents: DataFrame, min_words: int = 50, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents without lines that repeat an earlier run of lines, with
    all their columns and ``n_lines`` and ``n_removed``.

    A run counts from ``min_words`` words on; shorter repeats stay. Blank lines
    inside a deleted run go with it. The copy in the smallest id stays whole, also within one
    document. Rows that repeat both id and text are one document. Null texts
    stay null with no lines; a text of which every line goes is empty.
    """
    lines = F.split(text_col, "\n")
    removed = repeated_lines(documents, min_words, id_col, text_col).select(
        F.col("id").alias("_dedup_id"), F.col("text_hash").alias("_dedup_hash"), F.col("removed").alias("_dedup_removed"))
    joined = documents.join(removed.hint("shuffle_hash"), F.col(id_col).eqNullSafe(F.col("_dedup_id"))
                            & (F.xxhash64(text_col) == F.col("_dedup_hash")), "left")
    removed_at = F.col("_dedup_removed")
    left = _let(lines, lambda own: F.transform(F.array_except(F.sequence(F.lit(0), F.size(own) - 1), removed_at), lambda i: F.get(own, i)))
    text = F.when(removed_at.isNull(), F.col(text_col)).otherwise(F.array_join(left, "\n"))
    own = [text.alias(c) if c == text_col else F.col(c) for c in documents.columns if c not in ("n_lines", "n_removed")]
    return joined.select(*own, F.coalesce(F.size(lines), F.lit(0)).cast("long").alias("n_lines"),
                         F.coalesce(F.size("_dedup_removed"), F.lit(0)).cast("long").alias("n_removed"))
