"""Write a tokenised corpus as fixed-length sequences in a keyed random order.

A Feistel network keyed by the seed permutes the numbers 0 to n - 1, so each
sequence finds its slot in the training order by itself: nothing is shuffled
in memory, and the same seed gives the same order again. Slots are written to
shards of equal, known size. The place of any slot in the files
follows from its number, so a reader can resume at any step and read on in sequence.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barsmith.llm.batches import map_batches
from barsmith.llm.rolling import mixed
from barsmith.llm.tokens import default_file, tokenizer
from barsmith.session import run_folder

PADDING, END_OF_DOCUMENT = 0, 1


def permuted(numbers: np.ndarray, n: int, seed: int, rounds: int = 6) -> np.ndarray:
    """A keyed permutation of 0 to ``n - 1``, applied to ``numbers``.

    The network works on an even number of bits, at most four times ``n``
    values; a result of ``n`` or more walks on along its cycle until it is below.
    """
    half = np.uint64(max(1, -(-max(1, (n - 1).bit_length()) // 2)))
    mask = (np.uint64(1) << half) - np.uint64(1)
    keys = mixed(np.arange(1, rounds + 1, dtype=np.uint64) + np.uint64(seed % 2**32) * np.uint64(2**31 - 1))
    out = numbers.astype(np.uint64)
    walking = np.arange(len(out))
    while len(walking):
        left, right = out[walking] >> half, out[walking] & mask
        for key in keys:
            left, right = right, left ^ (mixed(right ^ key) & mask)
        out[walking] = left << half | right
        walking = walking[out[walking] >= n]
    return out.astype(np.int64)


def narrowed(ids: bytes, token_bytes: int) -> bytes:
    """32-bit ids in ``token_bytes`` bytes each; an error if one does not fit."""
    own = np.frombuffer(ids, "<u4")
    if len(own) and int(own.max()) >> 8 * token_bytes:
        raise ValueError(f"token id {own.max()} does not fit into {token_bytes} bytes")
    return own.astype(f"<u{token_bytes}").tobytes()


def token_sequences(documents: DataFrame, length: int, tokenizer_file: str, text_col: str = "text", token_bytes: int = 2) -> DataFrame:
    """The ids of all documents of a task one after another, each with an end
    token, cut into sequences: ``part, nth, n_tokens, ids``. The last
    sequence of a task is padded."""
    schema = T.StructType([T.StructField("part", T.IntegerType()), T.StructField("nth", T.LongType()),
                           T.StructField("n_tokens", T.LongType()), T.StructField("ids", T.BinaryType())])
    end, stride = END_OF_DOCUMENT.to_bytes(4, "little"), length * token_bytes

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, part, nth, rest = tokenizer(tokenizer_file), TaskContext.get().partitionId(), 0, b""

        def rows(own: list[bytes]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [pa.array([part] * len(own), pa.int32()), pa.array(range(nth, nth + len(own)), pa.int64()),
                 pa.array([len(s) // token_bytes for s in own], pa.int64()), pa.array([s.ljust(stride, bytes([PADDING])) for s in own], pa.binary())],
                names=schema.names)

        for batch in batches:
            data = b"".join([rest, *(narrowed(words.encode(text.as_py()) + end, token_bytes) for text in batch.column(0))])
            whole = len(data) // stride * stride
            own, rest = [data[i: i + stride] for i in range(0, whole, stride)], data[whole:]
            yield rows(own)
            nth += len(own)
        if rest:
            yield rows([rest])

    return map_batches(documents.select(text_col), cut, schema)


def shard_path(folder: str, shard: int) -> str:
    return f"{folder}/shard-{shard:08d}.bin"


def write_training_order(documents: DataFrame, folder: str, seed: int = 0, length: int = 4096, shard_sequences: int = 512,
                         tokenizer_file: str | None = None, text_col: str = "text", token_bytes: int = 2) -> DataFrame:
    """Write all documents to ``folder`` in training order and list what was
    written: ``slot, shard, byte_offset, n_tokens, ids_crc32``, a row per sequence.

    ``folder`` must be new and shared by all executors. Shards hold ``shard_sequences``
    sequences of ``length`` little-endian unsigned ids of ``token_bytes`` bytes
    (2 or 4; two hold vocabularies of up to 65,536 tokens), the last shard what remains. Null and empty texts are an end token alone; repeated rows
    are written each; an empty table writes nothing; other columns are ignored.
    A repeated task writes its shards again under a name of its own and moves them into place whole.
    """
    spark, staged = documents.sparkSession, run_folder(documents.sparkSession, "training_order")
    token_sequences(documents, length, tokenizer_file or default_file(), text_col, token_bytes).write.option("compression", "zstd").parquet(staged)
    sequences = spark.read.parquet(staged)
    parts = sequences.groupBy("part").agg(F.count(F.lit(1)).alias("n"))
    total = parts.agg(F.sum("n")).first()[0] or 0
    # One row per task of the tokenising stage, small enough for every task.
    before = parts.select("part", F.coalesce(F.sum("n").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("before"))
    numbered = sequences.join(F.broadcast(before), "part").select((F.col("before") + F.col("nth")).alias("slot"), "n_tokens", "ids")
    stride = length * token_bytes

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            slots = permuted(batch.column(0).to_numpy(), total, seed)
            yield pa.RecordBatch.from_arrays([pa.array(slots), *batch.columns[1:]], names=batch.schema.names)

    ordered = (map_batches(numbered, assign, numbered.schema).withColumn("shard", F.floor(F.col("slot") / shard_sequences))
               .repartitionByRange(max(1, -(-total // shard_sequences)), "shard").sortWithinPartitions("slot"))
    schema = T.StructType([T.StructField(n, T.LongType()) for n in ("slot", "shard", "byte_offset", "n_tokens", "ids_crc32")])

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder) if "://" in folder or folder.startswith("file:") else (fs.LocalFileSystem(), folder)
        store.create_dir(root, recursive=True)
        shard, out, own_name = None, None, ""

        def finish() -> None:
            if out is not None:
                out.close()
                store.move(own_name, shard_path(root, shard))

        for batch in batches:
            checks = []
            for number, ids in zip(batch.column(3).to_pylist(), batch.column(2)):
                if number != shard:
                    finish()
                    shard, own_name = number, f"{root}/_writing-{uuid.uuid4().hex}"
                    out = store.open_output_stream(own_name)
                out.write(ids.as_buffer())
                checks.append(zlib.crc32(ids.as_buffer()))
            slots = batch.column(0).to_numpy()
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(3), pa.array(slots % shard_sequences * stride), batch.column(1), pa.array(checks, pa.int64())],
                names=schema.names)
        finish()

    map_batches(ordered, write, schema).write.parquet(f"{staged}-listing")
    return spark.read.parquet(f"{staged}-listing")


def read_sequences(folder: str, first: int, n: int, length: int = 4096, shard_sequences: int = 512,
                   token_bytes: int = 2) -> Iterator[np.ndarray]:
    """Up to ``n`` sequences from slot ``first`` on, read in order from a written folder."""
    store, root = fs.FileSystem.from_uri(folder) if "://" in folder or folder.startswith("file:") else (fs.LocalFileSystem(), folder)
    slot, stride = first, length * token_bytes
    while slot < first + n:
        path = shard_path(root, slot // shard_sequences)
        if store.get_file_info(path).type == fs.FileType.NotFound:
            return
        with store.open_input_file(path) as shard:
            shard.seek(slot % shard_sequences * stride)
            for _ in range(min(first + n - slot, shard_sequences - slot % shard_sequences)):
                data = shard.read(stride)
                if not data:
                    return
                yield np.frombuffer(data, f"<u{token_bytes}")
                slot += 1
