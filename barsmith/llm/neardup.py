"""Near-duplicate documents by MinHash with tensored banding.

A document is the set of its five-word shingles. Two small collections of
band hashes are computed per document; a table key is a pair of one band of
each. So 12 + 12 bands give 144 tables for the MinHashes of 24 bands, and two
documents with a Jaccard similarity of 0.85 miss all tables once in about
20,000 times.

Documents that meet in a table are gathered in clusters. Within a cluster
every link is decided on the full shingle sets. Exact copies are one member
of a cluster, and clusters above ``block_rows`` members are compared block by
block, so no task holds more than two blocks however many copies there are.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barsmith.llm.batches import map_batches, map_groups
from barsmith.llm.components import connected_components
from barsmith.llm.rolling import RollingHash, mixed
from barsmith.session import run_folder

SHINGLE_WORDS, BANDS, BAND_ROWS = 5, 12, 3
LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))
SEEDS = np.random.default_rng(5).integers(1, 2**63, 2 * BANDS * BAND_ROWS, dtype=np.uint64) | np.uint64(1)
COLUMN_STEP = 8_192


def shingles(text: str | None) -> np.ndarray:
    """Sorted hashes of the distinct shingles; one shingle if the text has fewer words, none if it has no word."""
    data = b" ".join((text or "").encode("utf-8", "surrogatepass").translate(LOWER).split())
    if not data:
        return np.zeros(0, np.uint64)
    gaps = np.flatnonzero(np.frombuffer(data, np.uint8) == 32)
    starts, ends = np.concatenate([[0], gaps + 1]), np.concatenate([gaps, [len(data)]])
    n = max(1, len(starts) - SHINGLE_WORDS + 1)
    return np.unique(RollingHash(data).slices(starts[:n], ends[-n:]))


def bands(own: np.ndarray) -> np.ndarray:
    """Band hashes of a shingle set, both collections after each other."""
    least = np.full(len(SEEDS), np.iinfo(np.uint64).max, np.uint64)
    for i in range(0, len(own), 4_096):
        values = own[i: i + 4_096, None] * SEEDS
        np.minimum(least, (values ^ (values >> np.uint64(32))).min(axis=0), out=least)
    rows = least.reshape(-1, BAND_ROWS)
    return mixed((rows * SEEDS[:BAND_ROWS]).sum(axis=1, dtype=np.uint64)).view(np.int64)


def _signatures(documents: DataFrame, id_col: str, text_col: str) -> DataFrame:
    schema = T.StructType([T.StructField("id", documents.schema[id_col].dataType), T.StructField("text_hash", T.LongType()),
                           T.StructField("n_shingles", T.LongType()),
                           T.StructField("digest", T.BinaryType()), T.StructField("bands", T.ArrayType(T.LongType()))])

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, digests, keys = [], [], []
            for text in batch.column(2):
                own = shingles(text.as_py())
                sizes.append(len(own))
                digests.append(hashlib.blake2b(own.tobytes(), digest_size=16).digest() if len(own) else None)
                keys.append(bands(own) if len(own) else None)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:2], pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()), pa.array(keys, pa.list_(pa.int64()))],
                names=schema.names)

    return map_batches(documents.select(id_col, F.xxhash64(text_col).alias("_text_hash"), text_col), sign, schema)


def _meeting(distinct: DataFrame) -> DataFrame:
    """Links between documents that share a table key, to the smallest of each key."""
    halves = [distinct.select("id", F.posexplode(F.slice("bands", 1 + half * BANDS, BANDS)).alias("band", "hash")) for half in (0, 1)]
    shared = [h.join(h.groupBy("band", "hash").agg(F.count(F.lit(1)).alias("n")).where("n > 1"), ["band", "hash"], "left_semi") for h in halves]
    first = shared[0].select("id", F.struct("band", "hash").alias("u"))
    second = shared[1].select("id", F.struct("band", "hash").alias("v"))
    keys = first.join(second, "id").select("id", F.xxhash64("u", "v").alias("key"))
    tables = keys.groupBy("key").agg(F.min("id").alias("b"), F.count(F.lit(1)).alias("n")).where("n > 1")
    return keys.join(tables, "key").select(F.col("id").alias("a"), "b").where("a <> b").distinct()


def _blocks(members: DataFrame, similarity: float, block_rows: int) -> DataFrame:
    """Adds ``groups``: the comparisons that a member takes part in.

    Only sets of similar size can be similar, so members are split by size
    into classes of which only neighbours need comparing; a class above
    ``block_rows`` is split further and its parts meet in pairs.
    """
    step = -np.log(similarity)
    sized = members.withColumn("class", F.floor(F.log("n_shingles") / F.lit(float(step) * 1.000001)))
    classes = sized.groupBy("cluster", "class").agg(F.count(F.lit(1)).alias("n"))
    parts = classes.select("cluster", "class", F.ceil(F.col("n") / block_rows).alias("parts"))
    above = parts.select("cluster", (F.col("class") - 1).alias("class"), F.col("parts").alias("above"))
    below = parts.select("cluster", (F.col("class") + 1).alias("class"), F.col("parts").alias("below"))
    whole = classes.groupBy("cluster").agg(F.sum("n").alias("total"))
    known = (parts.join(above, ["cluster", "class"], "left").join(below, ["cluster", "class"], "left").join(whole, "cluster"))
    own = F.col("part")

    def met(count: str, low, high, kind) -> F.Column:
        return F.when(F.col(count) > 0, F.transform(F.sequence(F.lit(0), F.col(count).cast("int") - 1), lambda j: F.struct(
            kind.alias("class"), low(j).cast("int").alias("x"), high(j).cast("int").alias("y")))).otherwise(F.array())

    groups = F.when(F.col("total") <= block_rows, F.array(F.struct(F.lit(-1).cast("long").alias("class"), F.lit(0).alias("x"), F.lit(0).alias("y")))).otherwise(
        F.concat(met("parts", lambda j: F.least(own, j), lambda j: F.greatest(own, j), 2 * F.col("class")),
                 met("above", lambda j: own, lambda j: j, 2 * F.col("class") + 1),
                 met("below", lambda j: j, lambda j: own, 2 * F.col("class") - 1)))
    return (sized.join(known, ["cluster", "class"]).na.fill(0, ["above", "below"])
            .withColumn("part", F.pmod(F.xxhash64("id"), F.col("parts")).cast("int")).select("id", "cluster", groups.alias("groups")))


def shared_counts(sets: list[np.ndarray]) -> np.ndarray:
    """How many shingles each pair of sets has in common."""
    if len(sets) == 2:
        n = len(np.intersect1d(*sets, assume_unique=True))
        return np.array([[len(sets[0]), n], [n, len(sets[1])]])
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, column, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    several = times[column] > 1
    owner, column = owner[several], column[several]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    column = np.cumsum(np.concatenate([[0], column[1:] != column[:-1]])) if len(column) else column
    counts = np.zeros((len(sets), len(sets)), np.float64)
    for low in range(0, int(column[-1]) + 1 if len(column) else 0, COLUMN_STEP):
        a, b = np.searchsorted(column, [low, low + COLUMN_STEP])
        table = np.zeros((len(sets), min(COLUMN_STEP, int(column[-1]) + 1 - low)), np.float32)
        table[owner[a:b], column[a:b] - low] = 1
        counts += table @ table.T
    return counts.astype(np.int64)


def _linked(ids: list, sets: list[np.ndarray], percent: int) -> list[tuple]:
    """Links that connect what is similar: each member to the smallest member it can reach here."""
    sizes, both = np.array([len(s) for s in sets]), shared_counts(sets)
    similar = 100 * both >= percent * (sizes[:, None] + sizes[None, :] - both)
    left, links = set(range(len(ids))), []
    while left:
        reached, front = set(), {left.pop()}
        while front:
            reached |= front
            front = {int(j) for i in front for j in np.flatnonzero(similar[i])} - reached
        left -= reached
        least = min(ids[i] for i in reached)
        links += [(ids[i], least) for i in reached if ids[i] != least]
    return links


def near_duplicates(documents: DataFrame, percent: int = 85, block_rows: int = 256,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group documents whose shingle sets have ``100 * shared >= percent * all``:
    ``id_col, n_shingles, component_id, kept, text_hash``.

    A component is named by its smallest id, and only that document is kept.
    Words are runs of characters other than ASCII white space, with A to Z in
    lower case. Null and blank texts have no shingles and stay alone. Rows
    that repeat an id get the same component only if their texts are linked;
    other columns are ignored.
    """
    spark, folder = documents.sparkSession, run_folder(documents.sparkSession, "near_duplicates")

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    signed = stored(_signatures(documents, id_col, text_col), "signatures")
    distinct = stored(signed.where("n_shingles > 0").groupBy("digest").agg(
        F.min("id").alias("id"), F.first("n_shingles").alias("n_shingles"), F.first("bands").alias("bands")), "distinct")
    clusters = connected_components(_meeting(distinct))
    members = distinct.join(clusters, F.col("id") == F.col("node")).select("id", "n_shingles", F.col("component").alias("cluster"))
    compared = _blocks(members, percent / 100, block_rows)
    texts = documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(compared, "id")
    id_type = documents.schema[id_col].dataType
    set_schema = T.StructType([*(texts.schema[c] for c in ("id", "cluster", "groups")), T.StructField("set", T.BinaryType())])

    def to_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = pa.array([shingles(t.as_py()).tobytes() for t in batch.column(3)], pa.binary())
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], own], names=set_schema.names)

    sets = map_batches(texts.select("id", "cluster", "groups", "text"), to_sets, set_schema)
    meetings = sets.select("id", "set", "cluster", F.explode("groups").alias("g")).select("id", "set", "cluster", "g.*")
    link_schema = T.StructType([T.StructField("a", id_type), T.StructField("b", id_type)])

    def compare(group: pa.Table) -> pa.Table:
        own = [np.frombuffer(s.as_py(), np.uint64) for s in group.column("set")]
        links = _linked(group.column("id").to_pylist(), own, percent)
        kind = group.schema.field("id").type
        return pa.table({"a": pa.array([x[0] for x in links], kind), "b": pa.array([x[1] for x in links], kind)})

    links = map_groups(meetings, ["cluster", "class", "x", "y"], compare, link_schema)
    components = connected_components(links)
    named = stored(distinct.select("digest", F.col("id").alias("first")).join(components, F.col("first") == F.col("node"), "left").select(
        "digest", F.coalesce("component", "first").alias("component")), "named")
    found = signed.select("id", "text_hash", "n_shingles", "digest").join(named, "digest", "left")
    component = F.coalesce("component", "id")
    return found.select(F.col("id").alias(id_col), "n_shingles", component.alias("component_id"), (F.col("id") == component).alias("kept"), "text_hash")


def drop_near_duplicates(documents: DataFrame, percent: int = 85, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One document of each group of near-duplicates, the one with the
    smallest id, with all its columns. Of rows that repeat both id and text one
    stays. Documents without an id are never dropped for a near copy."""
    dropped = near_duplicates(documents, percent, id_col=id_col, text_col=text_col).where("NOT kept").select(
        F.col(id_col).alias("_dropped_id"), F.col("text_hash").alias("_dropped_hash")).distinct()
    hashed = documents.withColumn("_own_hash", F.xxhash64(text_col))
    left = hashed.join(dropped, (F.col(id_col) == F.col("_dropped_id")) & (F.col("_own_hash") == F.col("_dropped_hash")), "left_anti")
    return left.dropDuplicates([id_col, "_own_hash"]).select(*documents.columns)
