"""Cut byte ranges out of texts."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barsmith.llm.batches import map_batches


def text_key(text_col: str) -> Column:
    """Tells rows apart that repeat an id with another text; 32 bits are enough for that."""
    return F.hash(text_col).cast("long")


def text_bytes(text: str | None) -> bytes:
    return (text or "").encode("utf-8", "surrogatepass")


def merged(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The same bytes as maximal ranges in order; touching ranges become one."""
    order = np.argsort(starts, kind="stable")
    starts, reach = starts[order], np.maximum.accumulate(ends[order])
    first = np.concatenate([[True], starts[1:] > reach[:-1]])
    return starts[first], reach[np.concatenate([first[1:], [True]])]


def grown(data: bytes, at: int, beside: bytes, back: bool) -> tuple[int, int]:
    """The range back from ``at``, or on from there, in which ``data`` agrees with ``beside``."""
    own = data[max(0, at - len(beside)): at] if back else data[at: at + len(beside)]
    n = len(own)
    beside = beside[len(beside) - n:] if back else beside[:n]
    if own != beside:
        other = np.flatnonzero(np.frombuffer(own, np.uint8) != np.frombuffer(beside, np.uint8))
        n = n - 1 - int(other[-1]) if back else int(other[0])
    return (at - n, at) if back else (at, at + n)


def cut_ranges(documents: DataFrame, ranges: DataFrame, id_col: str, text_col: str, min_bytes: int = 1) -> DataFrame:
    """What is left of each text without its ``ranges``:
    ``id_col, n_bytes, n_removed, n_spans, kept``, one row per document.

    ``ranges`` has ``id, text_hash, start, end`` in bytes, in any order and
    overlapping; merged ranges shorter than ``min_bytes`` are not cut. ``kept`` holds
    the bytes left, since a range may begin or end within a character.
    Ranges may also have ``back, beside``: one with ``beside`` is empty and
    grows back or on as far as the text agrees with that.
    """
    growing = "beside" in ranges.columns
    own = ranges.groupBy("id", "text_hash").agg(
        F.collect_list("start").alias("starts"), F.collect_list("end").alias("ends"),
        *[F.collect_list(F.when(F.col("beside").isNotNull(), F.struct("start", "back", "beside"))).alias("growing")] * growing)
    joined = documents.select(F.col(id_col).alias("own_id"), F.col(text_col).alias("text")).join(
        own, F.col("own_id").eqNullSafe(F.col("id")) & (text_key("text") == F.col("text_hash")), "left")
    schema = T.StructType([documents.schema[id_col], *(T.StructField(n, T.LongType()) for n in ("n_bytes", "n_removed", "n_spans")),
                           T.StructField("kept", T.BinaryType())])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, starts, ends, *more in zip(*batch.columns[1:]):
                data = text_bytes(text.as_py())
                if not starts.is_valid:
                    rows.append((len(data), 0, 0, data))
                    continue
                a, b = starts.values.to_numpy(), ends.values.to_numpy()
                if more and len(more[0].values):
                    wider = np.array([grown(data, x["start"], x["beside"], x["back"]) for x in more[0].as_py()])
                    a, b = np.concatenate([a, wider[:, 0]]), np.concatenate([b, wider[:, 1]])
                a, b = merged(a, b)
                a, b = a[b - a >= min_bytes], b[b - a >= min_bytes]
                left = b"".join(data[i:j] for i, j in zip([0, *b.tolist()], [*a.tolist(), len(data)]))
                rows.append((len(data), len(data) - len(left), len(a), left))
            columns = list(zip(*rows)) or [()] * 4
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(c, pa.int64()) for c in columns[:3]), pa.array(columns[3], pa.binary())], names=schema.names)

    return map_batches(joined.select("own_id", "text", "starts", "ends", *["growing"] * growing), cut, schema)
