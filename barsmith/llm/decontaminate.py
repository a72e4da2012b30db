"""Find and remove benchmark text in a training corpus.

The windows of all benchmark items are kept in a table that every task holds;
documents are scanned word by word against it. Its size is bounded: a
benchmark with more text than ``block_chars`` is split into blocks of whole
items, and documents pass through one scan per block in the same job.
"""

from __future__ import annotations

import hashlib
import re
from collections import defaultdict
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barsmith.llm.batches import map_batches

# Words: digits, letters A to Z in either case, and all non-ASCII characters.
NORMAL = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or 48 <= c <= 57 or 97 <= c <= 122 else 32 for c in range(256))
WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
HITS = "_benchmark_hits"


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "surrogatepass").translate(NORMAL).split()


class WindowIndex:
    """All windows of ``window`` consecutive words of some benchmark items; an
    item with fewer words is one window. Windows are looked up by a hash of
    their word numbers and then compared word by word."""

    def __init__(self, items: list[tuple[str, str | None]], window: int):
        self.words: dict[bytes, int] = {}
        self.items: dict[bytes, set[str]] = defaultdict(set)
        by_length: dict[int, set[bytes]] = defaultdict(set)
        for name, text in items:
            own = np.array([self.words.setdefault(w, len(self.words)) for w in words_of(text)], dtype=np.int32)
            length = min(window, len(own))
            for i in range(len(own) - length + 1 if length else 0):
                key = own[i: i + length].tobytes()
                self.items[key].add(name)
                by_length[length].add(key)
        self.mix = np.random.default_rng(window).integers(1, 2**63, window, dtype=np.int64) | 1
        self.hashes = {n: np.sort(self._hash(np.frombuffer(b"".join(keys), dtype=np.int32).reshape(-1, n)))
                       for n, keys in by_length.items()}

    def _hash(self, rows: np.ndarray) -> np.ndarray:
        return (rows.astype(np.int64) * self.mix[: rows.shape[1]]).sum(axis=1)

    def scan(self, words: list[bytes]) -> tuple[list[tuple[int, int]], set[str]]:
        """Word ranges of the windows that occur, and the items they belong to."""
        own = np.fromiter(map(self.words.get, words, repeat(-1)), np.int32, len(words))
        known = np.concatenate([[0], np.cumsum(own >= 0)])
        ranges, items = [], set()
        for n, hashes in self.hashes.items():
            starts = np.flatnonzero(known[n:] - known[:-n] == n) if len(own) >= n else own[:0]
            if not len(starts):
                continue
            rows = np.lib.stride_tricks.sliding_window_view(own, n)[starts]
            own_hash = self._hash(rows)
            at = np.minimum(np.searchsorted(hashes, own_hash), len(hashes) - 1)
            for i in np.flatnonzero(hashes[at] == own_hash):
                found = self.items.get(rows[i].tobytes())
                if found:
                    ranges.append((int(starts[i]), int(starts[i]) + n))
                    items |= found
        return ranges, items


def benchmark_blocks(benchmark: DataFrame, id_col: str, text_col: str, block_chars: int) -> Iterator[list[tuple[str, str | None]]]:
    """Items as (id as text, text), in blocks of about ``block_chars`` characters."""
    total = benchmark.agg(F.sum(F.length(text_col))).first()[0] or 0
    n = 1 + total // block_chars
    items = benchmark.select(F.coalesce(F.col(id_col).cast("string"), F.lit("")).alias("name"), F.col(text_col).alias("text"))
    for i in range(n):
        yield [tuple(r) for r in items.where(F.pmod(F.xxhash64("name", "text"), F.lit(n)) == i).collect()]


def _merged(ranges: list[tuple[int, int]]) -> list[tuple[int, int]]:
    out: list[tuple[int, int]] = []
    for start, end in sorted(ranges):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((start, end))
    return out


def with_hits(documents: DataFrame, benchmark: DataFrame, window: int = 10, item_col: str = "item_id",
              item_text_col: str = "text", text_col: str = "text", block_chars: int = 20_000_000) -> DataFrame:
    """``documents`` with a column ``_benchmark_hits``: the merged word ranges
    covered by benchmark windows, and the sorted ids of the items they are from."""
    spark, columns = documents.sparkSession, documents.columns
    kind = T.StructType([T.StructField("n_words", T.LongType()),
                         T.StructField("starts", T.ArrayType(T.LongType())), T.StructField("ends", T.ArrayType(T.LongType())),
                         T.StructField("items", T.ArrayType(T.StringType()))])
    schema = T.StructType([*documents.schema, T.StructField(HITS, kind)])
    arrow = pa.struct([("n_words", pa.int64()), ("starts", pa.list_(pa.int64())), ("ends", pa.list_(pa.int64())),
                       ("items", pa.list_(pa.string()))])
    at, scanned = columns.index(text_col), documents
    for block in benchmark_blocks(benchmark, item_col, item_text_col, block_chars):
        index = spark.sparkContext.broadcast(WindowIndex(block, window))

        def scan(batches: Iterator[pa.RecordBatch], index=index) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                found = []
                for i, text in enumerate(batch.column(at)):
                    words = words_of(text.as_py())
                    ranges, items = index.value.scan(words)
                    if batch.num_columns > len(columns):
                        earlier = batch.column(len(columns))[i].as_py()
                        ranges += zip(earlier["starts"], earlier["ends"])
                        items |= set(earlier["items"])
                    ranges = _merged(ranges)
                    found.append({"n_words": len(words), "starts": [r[0] for r in ranges], "ends": [r[1] for r in ranges],
                                  "items": sorted(items)})
                yield pa.RecordBatch.from_arrays([*batch.columns[: len(columns)], pa.array(found, arrow)], names=schema.names)

        scanned = map_batches(scanned, scan, schema)
    return scanned


def contamination_report(documents: DataFrame, benchmark: DataFrame, window: int = 10, id_col: str = "doc_id", **options) -> DataFrame:
    """What each document shares with the benchmark, one row per document:
    ``id_col, n_words, n_hit, n_items, items_sha256, contaminated``.

    A word is hit when it lies in an occurrence of a window of any item. Null
    texts have no words; items without words match nothing. Repeated rows are
    judged each. Other columns are ignored.
    """
    text_col = options.get("text_col", "text")
    hits = with_hits(documents.select(id_col, text_col), benchmark, window, **options).select(id_col, f"{HITS}.*")
    n_hit = F.aggregate(F.zip_with("ends", "starts", lambda e, s: e - s), F.lit(0).cast("long"), lambda a, x: a + x)
    return hits.select(id_col, "n_words", n_hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                       F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"), (n_hit > 0).alias("contaminated"))


def without_spans(text: str, starts: list[int], ends: list[int]) -> str:
    """``text`` without the given ranges of words, and what stands between the words of a range."""
    places = [m.span() for m in WORD.finditer(text)]
    kept, at = [], 0
    for start, end in zip(starts, ends):
        kept.append(text[at: places[start][0]])
        at = places[end - 1][1]
    return "".join([*kept, text[at:]])


def decontaminate(documents: DataFrame, benchmark: DataFrame, window: int = 10, remove: str = "documents",
                  max_hit_share: float = 0.0, text_col: str = "text", **options) -> DataFrame:
    """The corpus without benchmark text, with the columns it came with.

    ``remove="documents"`` drops each document with more than
    ``max_hit_share`` of its words inside benchmark windows; ``"spans"``
    keeps all documents and cuts those words out of their texts.
    """
    hits = with_hits(documents, benchmark, window, text_col=text_col, **options)
    if remove == "documents":
        n_hit = F.aggregate(F.zip_with(f"{HITS}.ends", f"{HITS}.starts", lambda e, s: e - s), F.lit(0).cast("long"), lambda a, x: a + x)
        return hits.where(n_hit <= max_hit_share * F.col(HITS)["n_words"]).select(*documents.columns)
    if remove != "spans":
        raise ValueError(f"remove must be 'documents' or 'spans', not {remove!r}")
    at = documents.columns.index(text_col)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [t.as_py() if not h["starts"].as_py() else without_spans(t.as_py(), h["starts"].as_py(), h["ends"].as_py())
                     for t, h in zip(batch.column(at), batch.column(batch.num_columns - 1))]
            columns = batch.columns[:-1]
            columns[at] = pa.array(texts, batch.column(at).type)
            yield pa.RecordBatch.from_arrays(columns, names=batch.schema.names[:-1])

    return map_batches(hits, cut, documents.schema)
