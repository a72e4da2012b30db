"""Remove passages that stand in an earlier document, by content-defined chunks.

A gear hash rolls over the bytes of a text, and a chunk ends where the hash
has ``2**-cut_bits`` odds to be zero in its top bits. The ends depend on the
last 32 bytes only, so text inserted before a passage shifts its chunks but does not
change them. Chunks are compared by digest. A run of repeated chunks is the core
of a repeated passage: it grows byte by byte to both sides as long as the text
agrees with the first copy, and is cut if it is long enough then.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barsmith.llm.batches import map_batches
from barsmith.llm.spans import cut_ranges, text_bytes, text_key
from barsmith.session import run_folder

GEAR = np.random.default_rng(9).integers(0, 2**32, 256, dtype=np.uint32)

DIGEST = np.dtype([("high", "<i8"), ("low", "<i4")])  # 100 TB of chunks collide with odds below one in a thousand
HASH_REACH, MAX_BYTES = 32, 1_024
FAR = 4_095


def chunk_ends(data: bytes, cut_bits: int = 5, max_bytes: int = MAX_BYTES) -> np.ndarray:
    """Where the chunks of ``data`` end; a longer chunk is cut every ``max_bytes``."""
    rolled = GEAR[np.frombuffer(data, np.uint8)]
    for step in (1, 2, 4, 8, 16):
        longer = rolled.copy()
        longer[step:] += rolled[:-step] << np.uint32(step)
        rolled = longer
    ends = np.flatnonzero(rolled >> np.uint32(32 - cut_bits) == 0) + 1
    if not len(ends) or ends[-1] < len(data):
        ends = np.append(ends, len(data))
    starts = np.concatenate([[0], ends[:-1]])
    if (ends - starts).max() <= max_bytes:
        return ends
    return np.concatenate([np.append(np.arange(a + max_bytes, b, max_bytes), b) for a, b in zip(starts, ends)])


def _chunks(documents: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """All chunks: ``id, place, sizes, high, low``. Few and narrow columns, as
    there are more chunks than anything else: ``place`` is the key of the text
    and, in its lower half, the start; ``sizes`` has 12 bits each for the length
    and for how far a repeat could go on before and after the chunk."""
    schema = T.StructType([T.StructField("id", documents.schema[id_col].dataType), T.StructField("place", T.LongType()),
                           T.StructField("sizes", T.LongType()), T.StructField("high", T.LongType()), T.StructField("low", T.IntegerType())])

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, text in enumerate(batch.column(2)):
                data = text_bytes(text.as_py())
                if not data:
                    continue
                ends = chunk_ends(data)
                starts = np.concatenate([[0], ends[:-1]])
                length = ends - starts
                before = np.concatenate([[0], length[:-1] + HASH_REACH])
                before[2:][length[:-2] == MAX_BYTES] = FAR  # such a chunk may end elsewhere in a copy
                sizes = length | before << 12 | np.append(length[1:], 0) << 24
                digests = np.frombuffer(b"".join(hashlib.blake2b(data[a:b], digest_size=DIGEST.itemsize).digest()
                                                 for a, b in zip(starts.tolist(), ends.tolist())), DIGEST)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(np.full(len(ends), i))), pa.array((batch.column(1)[i].as_py() << 32) + starts, pa.int64()),
                     pa.array(sizes, pa.int64()), *(pa.array(np.ascontiguousarray(digests[n])) for n in DIGEST.names)], names=schema.names)

    return map_batches(documents.select(id_col, text_key(text_col).alias("text_hash"), text_col), split, schema)


def _growth(runs: list[tuple], back: bool) -> Iterator[tuple]:
    """From where the first copies must be read to let a run grow to one side:
    ``own position, first id, first place, bytes within the run``.

    ``runs`` has ``start, end, first id, first place`` of each chunk. A copy
    that goes on through a chunk cannot lie before the first copy of that
    chunk, so coming from the edge only ever later copies are of interest."""
    edge, latest = (runs[0][0] if back else runs[-1][1]), None
    for start, end, first_id, first in runs if back else reversed(runs):
        copy = (first_id is not None, first_id, first - start)
        if latest is None or copy > latest:
            latest = copy
            yield (start, first_id, first, start - edge) if back else (end, first_id, first + end - start, edge - end)


def _runs(matches: DataFrame, min_bytes: int) -> DataFrame:
    """Runs of repeated chunks that could be part of ``min_bytes`` repeated
    bytes, ``id, text_hash, start, end``, and what their growth needs: rows
    with ``back, first_id, first_place, within`` too."""
    id_type = matches.schema["id"].dataType
    schema = T.StructType([T.StructField("id", id_type), *(T.StructField(n, T.LongType()) for n in ("text_hash", "start", "end")),
                           T.StructField("back", T.BooleanType()), T.StructField("first_id", id_type),
                           T.StructField("first_place", T.LongType()), T.StructField("within", T.LongType())])

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for own_id, text_hash, found in zip(*(c.to_pylist() if i < 2 else c for i, c in enumerate(batch.columns))):
                place, sizes, first_id, first = (found.values.field(n) for n in ("place", "sizes", "first_id", "first_place"))
                start, order = np.unique(place.to_numpy() & 0xFFFFFFFF, return_index=True)
                sizes, first, first_id = sizes.to_numpy()[order], first.to_numpy()[order], first_id.take(pa.array(order)).to_pylist()
                end = start + (sizes & 0xFFF)
                edges = [0, *(np.flatnonzero(start[1:] != end[:-1]) + 1).tolist(), len(start)]
                for a, b in zip(edges, edges[1:]):
                    before, after = int(sizes[a] >> 12 & 0xFFF), int(sizes[b - 1] >> 24)
                    if end[b - 1] - start[a] + before + after < min_bytes:
                        continue
                    rows.append((own_id, text_hash, int(start[a]), int(end[b - 1]), None, None, None, None))
                    run = list(zip(start[a:b].tolist(), end[a:b].tolist(), first_id[a:b], first[a:b].tolist())) if before or after else []
                    for back in [True] * (before > 0) + [False] * (after > 0):
                        rows += [(own_id, text_hash, at, at, back, *copy) for at, *copy in _growth(run, back)]
            columns = list(zip(*rows)) or [()] * len(schema)
            kinds = [batch.schema.field(0).type, *[pa.int64()] * 3, pa.bool_(), batch.schema.field(0).type, pa.int64(), pa.int64()]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=schema.names)

    return map_batches(matches, join, schema)


def _beside(documents: DataFrame, wanted: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Adds ``beside`` to distinct ``back, first_id, first_place, within``: the
    text of the first copy from there on or back from there. It ends past the
    next chunk outside the run; a repeat that went on further would have
    made that chunk part of the run."""
    by_text = wanted.groupBy("first_id", F.shiftright("first_place", 32).alias("first_hash")).agg(
        F.collect_list(F.struct("back", "first_place", "within")).alias("wanted"))
    texts = documents.select(F.col(id_col).alias("own_id"), F.col(text_col).alias("text")).join(
        by_text, F.col("own_id").eqNullSafe(F.col("first_id")) & (text_key("text") == F.col("first_hash")))
    schema = T.StructType([wanted.schema["first_id"], *(wanted.schema[n] for n in ("back", "first_place", "within")), T.StructField("beside", T.BinaryType())])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, (text, asked) in enumerate(zip(*batch.columns[1:])):
                data, asked = text_bytes(text.as_py()), asked.values
                ends = np.concatenate([[0], chunk_ends(data, max_bytes=len(data))])
                back, place, within = (asked.field(n).to_numpy(zero_copy_only=False) for n in ("back", "first_place", "within"))
                at = place & 0xFFFFFFFF
                low = np.maximum(ends[np.maximum(np.searchsorted(ends, at - within) - 1, 0)] - HASH_REACH, 0)
                high = ends[np.minimum(np.searchsorted(ends, at + within, "right"), len(ends) - 1)]
                beside = [data[a:b] for a, b in zip(np.where(back, low, at).tolist(), np.where(back, at, high).tolist())]
                yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(np.full(len(at), i))), *(asked.field(n) for n in schema.names[1:4]),
                                                  pa.array(beside, pa.binary())], names=schema.names)

    return map_batches(texts.select("own_id", "text", "wanted"), read, schema)


def repeated_passages(documents: DataFrame, min_bytes: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Byte ranges ``id, text_hash, start, end, back, beside`` that stood before:
    in a document with a smaller id, or earlier in the same one. An empty range
    with ``beside`` grows back or on as far as the text agrees with it.

    Texts are chunked twice, once to find the first copies and once to match
    them, as a table of all chunks takes more room than the texts."""
    spark, folder = documents.sparkSession, run_folder(documents.sparkSession, "chunk_dedup")
    chunks, place, digest = _chunks(documents, id_col, text_col), F.struct("id", "place"), list(DIGEST.names)
    firsts = chunks.groupBy(*digest).agg(F.min(place).alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    matches = chunks.join(firsts, digest).where(place > F.col("first")).groupBy("id", F.shiftright("place", 32).alias("text_hash")).agg(
        F.collect_list(F.struct("place", "sizes", F.col("first.id").alias("first_id"), F.col("first.place").alias("first_place"))).alias("found"))
    _runs(matches, min_bytes).write.parquet(f"{folder}/runs")
    runs = spark.read.parquet(f"{folder}/runs")
    growing, copy = runs.where("back IS NOT NULL"), ["back", "first_place", "within"]
    beside = _beside(documents, growing.select("first_id", *copy).distinct(), id_col, text_col).withColumnRenamed("first_id", "_id")
    same = F.col("first_id").eqNullSafe(F.col("_id"))
    for name in copy:
        beside, same = beside.withColumnRenamed(name, f"_{name}"), same & (F.col(name) == F.col(f"_{name}"))
    own = ["id", "text_hash", "start", "end", "back"]
    return runs.where("back IS NULL").select(*own, F.lit(None).cast("binary").alias("beside")).unionByName(
        growing.join(beside, same).select(*own, "beside"))


def dedup_chunks(documents: DataFrame, min_bytes: int = 150, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every document without the passages that repeat earlier text:
    ``id_col, n_bytes, n_removed, n_spans, kept``, where ``kept`` is UTF-8.

    The copy in the smallest id stays whole. Repeats below ``min_bytes`` stay,
    as common phrases make them. A longer one is found if it holds a whole
    chunk, and is cut from its first byte to its last. Null texts count as empty; rows that
    repeat both id and text are one document; other columns are ignored.
    """
    return cut_ranges(documents, repeated_passages(documents, min_bytes, id_col, text_col), id_col, text_col, min_bytes)
