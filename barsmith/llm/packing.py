"""Pack tokenised documents into as few fixed-length sequences as possible.

Lengths are whole numbers up to the sequence length, so the whole instance is
described by one count per length, however many documents there are. The plan
is made on those counts:

1. Reduction by dominance. A piece that fills a sequence with exactly one
   other, or next to which nothing (or only one more piece, and then the
   longest that fits) has room, is fixed in that set for good: any packing can
   be changed into one that holds the set without using more sequences.
2. What is left is packed best-fit, longest first, each piece into the
   fullest sequence that still has room.

Every step moves a whole class of equal pieces at once. Spark then looks up
each piece's place by its length and its rank among pieces of that length.
"""

from __future__ import annotations

import bisect
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barsmith.llm.batches import map_batches
from barsmith.llm.tokens import default_file, tokenizer
from barsmith.session import run_folder

END_OF_DOCUMENT = 1


class Plan:
    """Places of equal pieces. Row i of ``table`` says: from rank ``first`` on,
    pieces of ``length`` go ``per_sequence`` to a sequence, into sequences
    numbered from ``sequence``, the first of each at ``offset``."""

    FIELDS = ("length", "first", "per_sequence", "sequence", "offset")

    def __init__(self, counts: dict[int, int], capacity: int):
        self.capacity, self.sequences, self.rows = capacity, 0, []
        self.left = np.zeros(capacity + 1, dtype=np.int64)
        for length, n in counts.items():
            self.left[length] = n
        self.placed = np.zeros(capacity + 1, dtype=np.int64)
        self._reduce()
        self._best_fit()
        self.table = np.array(sorted(self.rows), dtype=np.int64).reshape(-1, len(self.FIELDS))

    def _put(self, length: int, per: int, sequence: int, offset: int, n: int) -> None:
        self.rows.append((length, int(self.placed[length]), per, sequence, offset))
        self.placed[length] += n
        self.left[length] -= n

    def _longest(self, most: int, beside: int) -> int:
        """The longest piece of at most ``most`` tokens besides one of length ``beside``; 0 if none."""
        there = np.flatnonzero(self.left[: most + 1])
        if len(there) and there[-1] == beside and self.left[beside] < 2:
            there = there[:-1]
        return int(there[-1]) if len(there) else 0

    def _two_fit(self, room: int, beside: int) -> bool:
        """Whether the two shortest pieces besides one of length ``beside`` fit into ``room``."""
        there, n = np.flatnonzero(self.left[: room + 1])[:3], []
        for length in there:
            n += [int(length)] * min(2, int(self.left[length]) - int(length == beside))
        return len(n) >= 2 and n[0] + n[1] <= room

    def _reduce(self) -> None:
        for length in range(self.capacity, 0, -1):
            while self.left[length]:
                room = self.capacity - length
                other = self._longest(room, length)
                if other and other != room and self._two_fit(room, length):
                    break
                n = int(self.left[length])
                if other:
                    n = n // 2 if other == length else min(n, int(self.left[other]))
                if other == length:
                    self._put(length, 2, self.sequences, 0, 2 * n)
                else:
                    self._put(length, 1, self.sequences, 0, n)
                    if other:
                        self._put(other, 1, self.sequences, length, n)
                self.sequences += n

    def _best_fit(self) -> None:
        open_at: dict[int, list[tuple[int, int]]] = {}  # room left: (first sequence, how many)
        rooms: list[int] = []

        def leave(room: int, sequence: int, n: int) -> None:
            if room and n:
                if room not in open_at:
                    bisect.insort(rooms, room)
                open_at.setdefault(room, []).append((sequence, n))

        for length in range(self.capacity, 0, -1):
            while self.left[length]:
                i = bisect.bisect_left(rooms, length)
                if i < len(rooms):
                    room = rooms[i]
                    sequence, n = open_at[room].pop()
                    if not open_at[room]:
                        del open_at[room], rooms[i]
                else:
                    room, sequence = self.capacity, self.sequences
                    n = -(-int(self.left[length]) // (room // length))
                    self.sequences += n
                per = min(room // length, int(self.left[length]))
                used = min(n, int(self.left[length]) // per)
                self._put(length, per, sequence, self.capacity - room, per * used)
                leave(room - per * length, sequence, used)
                leave(room, sequence + used, n - used)

    def places(self, length: np.ndarray, rank: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sequence and offset of the pieces with these lengths and ranks."""
        wide = np.int64(1) << 48
        i = np.searchsorted(self.table[:, 0] * wide + self.table[:, 1], length * wide + rank, side="right") - 1
        _, first, per, sequence, offset = self.table[i].T
        return sequence + (rank - first) // per, offset + (rank - first) % per * length


def tokenised_pieces(documents: DataFrame, capacity: int, tokenizer_file: str,
                     id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per piece of each document's tokens, the end token included:
    where it starts, its length and a checksum of its ids. ``part`` and
    ``nth`` count pieces of equal length within a task."""
    schema = T.StructType([documents.schema[id_col], *(
        T.StructField(n, t) for n, t in (("piece", T.IntegerType()), ("start", T.LongType()), ("length", T.LongType()),
                                         ("ids_crc32", T.LongType()), ("part", T.IntegerType()), ("nth", T.LongType())))])
    end = END_OF_DOCUMENT.to_bytes(4, "little")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, part, seen = tokenizer(tokenizer_file), TaskContext.get().partitionId(), np.zeros(capacity + 1, dtype=np.int64)
        for batch in batches:
            rows, source = [], []
            for i, text in enumerate(batch.column(1)):
                ids = words.encode(text.as_py()) + end
                for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                    own = ids[at: at + 4 * capacity]
                    n = len(own) // 4
                    rows.append((piece, at // 4, n, zlib.crc32(own), part, int(seen[n])))
                    source.append(i)
                    seen[n] += 1
            columns = list(zip(*rows)) or [()] * 6
            kinds = (pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(source, pa.int64())), *(pa.array(c, k) for c, k in zip(columns, kinds))],
                names=schema.names)

    return map_batches(documents.select(id_col, text_col), cut, schema)


def pack(documents: DataFrame, capacity: int = 4096, tokenizer_file: str | None = None,
         id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Place every document in sequences of at most ``capacity`` tokens.

    A document is the ids of its whole text and one end token; null and empty
    texts are the end token alone. Only documents longer than a sequence are
    cut, into full pieces and a last shorter one. Returns a row per piece:
    ``id_col, piece, start, length, ids_crc32, sequence_id, offset``. Offsets
    within a sequence follow each other without gaps. Repeated rows are packed
    each; an empty table gives no rows; other columns are ignored.

    Only lengths and checksums leave the tokenising tasks. They are written
    once to the shared checkpoint folder, so ranks stay fixed if a task is
    repeated, and the driver sees one count per length.
    """
    spark = documents.sparkSession
    folder = run_folder(spark, "packing")
    tokenised_pieces(documents, capacity, tokenizer_file or default_file(), id_col, text_col).write.parquet(folder)
    pieces = spark.read.parquet(folder)
    by_part = pieces.groupBy("part", "length").agg(F.count(F.lit(1)).alias("_n"))
    plan = Plan({r["length"]: r["n"] for r in pieces.groupBy("length").agg(F.count(F.lit(1)).alias("n")).collect()}, capacity)
    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = by_part.select("part", "length", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    ranked = pieces.join(before, ["part", "length"]).select(
        id_col, "piece", "start", "length", "ids_crc32", (F.col("_before") + F.col("nth")).alias("rank"))
    schema = T.StructType([*(f for f in ranked.schema if f.name != "rank"),
                           T.StructField("sequence_id", T.LongType()), T.StructField("offset", T.LongType())])

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = plan.places(batch.column("length").to_numpy(), batch.column("rank").to_numpy())
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], *map(pa.array, found)], names=schema.names)

    return map_batches(ranked, place, schema)
