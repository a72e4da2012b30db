"""Remove every byte that lies in a string of ``size`` bytes found more than once.

Comparing the strings at all positions would move many times the corpus, so
positions are compared by their surroundings first. In each string of ``size`` bytes the
part of half that length with the smallest hash is its anchor; equal strings
have equal anchors at equal places. Neighbouring strings mostly share an
anchor and form one slice. Slices whose anchor occurs once are unique and go no further,
slices that are equal as a whole are repeated, and only what shares an anchor but differs
around it is compared string by string.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barsmith.llm.batches import map_batches
from barsmith.llm.rolling import RollingHash
from barsmith.llm.spans import cut_ranges, text_bytes, text_key
from barsmith.session import run_folder

PLACE_BITS = np.uint64(31)  # a text has less than 2 GB


def least_places(hashes: np.ndarray, width: int) -> np.ndarray:
    """For each run of ``width`` hashes, the place of its smallest; the first among equals."""
    low = (hashes >> PLACE_BITS << PLACE_BITS) | np.arange(len(hashes), dtype=np.uint64)
    reach = 1
    while 2 * reach <= width:
        low = np.minimum(low[:-reach], low[reach:])
        reach *= 2
    if reach < width:
        low = np.minimum(low[: len(low) - (width - reach)], low[width - reach:])
    return (low & ((np.uint64(1) << PLACE_BITS) - np.uint64(1))).astype(np.int64)


def slices(data: bytes, size: int) -> tuple[np.ndarray, ...]:
    """First and last string start of each slice, and the hashes of its anchor and of its whole content."""
    rolled, part = RollingHash(data), size // 2
    parts = rolled.windows(part)
    anchors = least_places(parts, size - part + 1)
    first = np.flatnonzero(np.concatenate([[True], anchors[1:] != anchors[:-1]]))
    last = np.concatenate([first[1:] - 1, [len(anchors) - 1]])
    return first, last, parts[anchors[first]].view(np.int64), rolled.slices(first, last + size).view(np.int64)


def repeated_strings(documents: DataFrame, size: int = 200, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Byte ranges ``id, text_hash, start, end`` covered by repeated strings of ``size`` bytes."""
    spark, folder = documents.sparkSession, run_folder(documents.sparkSession, "substrings")
    id_type = documents.schema[id_col].dataType

    def fields(*names: str) -> T.StructType:
        return T.StructType([T.StructField("id", id_type), *(T.StructField(n, T.LongType()) for n in names)])

    def stored(df: DataFrame, name: str) -> DataFrame:
        """``df`` read back from a table."""
        df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    sliced = fields("text_hash", "first", "last", "anchor", "content")
    hashed = fields("text_hash", "start", "string")

    def to_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, text in enumerate(batch.column(2)):
                data = text_bytes(text.as_py())
                if len(data) >= size:
                    found = slices(data, size)
                    owner = pa.array(np.full(len(found[0]), i))
                    yield pa.RecordBatch.from_arrays([batch.column(0).take(owner), batch.column(1).take(owner), *map(pa.array, found)],
                                                     names=sliced.names)

    def to_strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, (text, open_slices) in enumerate(zip(batch.column(2), batch.column(3))):
                strings = RollingHash(text_bytes(text.as_py())).windows(size).view(np.int64)
                starts = np.concatenate([np.arange(s["first"], s["last"] + 1) for s in open_slices.as_py()])
                owner = pa.array(np.full(len(starts), i))
                yield pa.RecordBatch.from_arrays([batch.column(0).take(owner), batch.column(1).take(owner), pa.array(starts),
                                                  pa.array(strings[starts])], names=hashed.names)

    texts = documents.select(F.col(id_col).alias("id"), text_key(text_col).alias("text_hash"), F.col(text_col).alias("text"))
    every = stored(map_batches(texts, to_slices, sliced), "slices")
    shared = stored(every.groupBy("anchor").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("anchor"), "anchors")
    places = stored(every.join(shared, "anchor", "left_semi"), "places")
    kinds = stored(places.groupBy("anchor", "content").agg(
        F.count(F.lit(1)).alias("n"), F.min(F.struct("id", "text_hash", "first", "last")).alias("one")), "kinds")
    # Anchors around which some slice is alone in its content, but not alone.
    unsure = kinds.groupBy("anchor").agg(F.min("n").alias("least"), F.count(F.lit(1)).alias("kinds")).where("least = 1 AND kinds > 1")
    compared = kinds.join(unsure, "anchor", "left_semi").select("one.*").groupBy("id", "text_hash").agg(
        F.collect_list(F.struct("first", "last")).alias("slices"))
    # Rows that repeat id and text are all compared, being copies of each other.
    holders = texts.where(F.octet_length("text") >= size).alias("t").join(
        compared.alias("c"), F.expr("t.id <=> c.id AND t.text_hash = c.text_hash")).select("t.id", "t.text_hash", "t.text", "c.slices")
    strings = stored(map_batches(holders, to_strings, hashed), "strings")
    several = stored(strings.groupBy("string").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("string"), "several")
    single = strings.join(several, "string", "left_semi").select("id", "text_hash", "start", (F.col("start") + size).alias("end"))
    whole = places.join(kinds.where("n > 1").select("anchor", "content"), ["anchor", "content"], "left_semi").select(
        "id", "text_hash", F.col("first").alias("start"), (F.col("last") + size).alias("end"))
    return stored(whole.unionAll(single), "ranges")


def dedup_substrings(documents: DataFrame, size: int = 200, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every document without the bytes that lie in a string of ``size`` bytes
    which also starts anywhere else: ``id_col, n_bytes, n_removed, n_spans, kept``.

    No copy stays, the first neither; copies in the same document and
    overlapping ones count. Null texts count as empty, repeated rows as
    copies of each other; other columns are ignored. ``kept`` holds bytes, which
    may begin or end within a character.
    """
    return cut_ranges(documents, repeated_strings(documents, size, id_col, text_col), id_col, text_col)
