"""Fixed phrases: word sequences much more frequent than their parts suggest.

Phrases are first counted by their hashes, over all texts: words and pairs,
then longer phrases made of frequent pairs. What has ``min_count`` occurrences
there is counted again by its words, so hashes only save work. The rows
shuffled for the first count follow from the texts alone and not from how many
there are, so they grow in proportion to the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barsmith.llm.batches import map_batches
from barsmith.session import run_folder

SENTENCE_END, SPACE = "[.,;:!?\\x0A-\\x0D]", "[\\x20\\x09]+"
NO_LANGUAGE = "und"
ROWS_AT_ONCE = 250  # texts whose words are held in memory together
SHUFFLED_BITS = np.uint64(2**64 - 2**24)  # the first 40 bits of a hash tell enough phrases apart, and the zeros after them compress well
FILTER_BITS = 27  # the filter of frequent phrases takes 16 MB however many there are

c = F.col


def _few_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, ROWS_AT_ONCE):
            yield batch.slice(start, ROWS_AT_ONCE)


class Words:
    """The words of a batch of texts in order: a number per word, the words
    that the numbers stand for, the piece of text each stands in, and the
    number of its language."""

    def __init__(self, texts: pa.Array, languages: pa.Array):
        pieces = pc.split_pattern_regex(pc.ascii_lower(texts), SENTENCE_END)
        words = pc.split_pattern_regex(pieces.flatten(), SPACE)
        language = languages.dictionary_encode()
        piece = np.repeat(np.arange(len(words)), pc.list_value_length(words).to_numpy())
        row = np.repeat(np.arange(len(pieces)), pc.list_value_length(pieces).to_numpy())
        found = words.flatten()
        real = pc.greater(pc.binary_length(found), 0)
        coded, kept = found.filter(real).dictionary_encode(), real.to_numpy(zero_copy_only=False)
        self.code, self.piece = coded.indices.to_numpy().astype(np.int64), piece[kept]
        self.language = language.indices.to_numpy()[row[self.piece]] if len(self.piece) else np.zeros(0, np.int64)
        self.words, self.languages = coded.dictionary, language.dictionary
        self.hashes = self._hashed(self.words)[self.code] if len(self.words) else np.zeros(0, np.uint64)
        self.seeds = self._hashed(self.languages)[self.language] if len(self.piece) else np.zeros(0, np.uint64)

    @staticmethod
    def _hashed(texts: pa.Array) -> np.ndarray:
        return pd.util.hash_array(texts.to_numpy(zero_copy_only=False), categorize=False)

    def phrases(self, max_words: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """For one word up to ``max_words``: where the phrases of that length start, and their hashes."""
        start, mixed = np.arange(len(self.code)), self.seeds
        for n in range(1, max_words + 1):
            if n > 1:
                inside = start + n - 1 < len(self.code)
                start, mixed = start[inside], mixed[inside]
                inside = self.piece[start] == self.piece[start + n - 1]
                start, mixed = start[inside], mixed[inside]
            mixed = (mixed ^ self.hashes[start + n - 1]) * np.uint64(0x9E3779B97F4A7C15)
            mixed = mixed ^ (mixed >> np.uint64(29))
            yield n, start, mixed


def _merged(parts: list[tuple[np.ndarray, np.ndarray]], slices: int = 32) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Distinct hashes and their summed counts, a range of hashes after the
    other so that little is copied at once. The hashes of each part are sorted."""
    edges = np.arange(1, slices, dtype=np.uint64) << np.uint64(64 - (slices - 1).bit_length())
    cuts = [np.concatenate([[0], np.searchsorted(hashes, edges), [len(hashes)]]) for hashes, _ in parts]
    for i in range(slices):
        hashes, counts = (np.concatenate([part[side][cut[i]: cut[i + 1]] for part, cut in zip(parts, cuts)]) for side in (0, 1))
        order = np.argsort(hashes)
        hashes, counts = hashes[order], counts[order]
        first = np.flatnonzero(np.append(True, hashes[1:] != hashes[:-1])[: len(hashes)])
        if len(first):
            yield hashes[first], np.add.reduceat(counts, first)


def _passes(frequent: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Which hashes the filter knows; a few others pass as well."""
    place = hashes >> np.uint64(64 - FILTER_BITS)
    return frequent[place >> np.uint64(6)] >> (place & np.uint64(63)) & np.uint64(1) == 1


def _longer(words: Words, max_words: int, pairs: np.ndarray) -> Iterator[np.ndarray]:
    """The hashes of phrases of three words and more all of whose pairs are frequent."""
    known = np.zeros(len(words.code), bool)
    for n, start, mixed in words.phrases(max_words):
        if n == 2:
            known[start] = _passes(pairs, mixed)
        elif n > 2:
            yield mixed[np.all([known[start + i] for i in range(n - 1)], axis=0)]


def _hash_counts(texts: DataFrame, max_words: int, shard_bytes: int, pairs: np.ndarray | None) -> DataFrame:
    """``hash, count`` of words and pairs or, given the frequent ``pairs``, of
    longer phrases made of these: a row for each run of texts of about
    ``shard_bytes`` that has the phrase. A task holds the phrases of one run at once."""
    schema = T.StructType([T.StructField("hash", T.LongType()), T.StructField("count", T.IntegerType())])
    shared = None if pairs is None else texts.sparkSession.sparkContext.broadcast(pairs)

    def mine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def counted() -> Iterator[pa.RecordBatch]:
            for hashes, counts in _merged(parts):
                yield pa.RecordBatch.from_arrays([pa.array(hashes.view(np.int64)), pa.array(counts, pa.int32())], names=schema.names)

        parts, size = [], 0
        for rows in _few_rows(batches):
            words = Words(rows.column(0), rows.column(1))
            found = _longer(words, max_words, shared.value) if shared else (mixed for _, _, mixed in words.phrases(2))
            hashes, counts = np.unique(np.concatenate([np.zeros(0, np.uint64), *found]) & SHUFFLED_BITS, return_counts=True)
            parts.append((hashes, counts.astype(np.int32)))
            size += pc.sum(pc.binary_length(rows.column(0))).as_py() or 0
            if size >= shard_bytes:
                yield from counted()
                parts, size = [], 0
        if parts:
            yield from counted()

    return map_batches(texts, mine, schema)


def _filter_of(hashes: DataFrame) -> np.ndarray:
    """One bit for the top bits of every hash, in a table of fixed size."""
    place = F.shiftrightunsigned("hash", 64 - FILTER_BITS)
    words = hashes.select(F.shiftright(place, 6).cast("int").alias("word"), F.expr("shiftleft(1L, cast(hash >>> {} & 63 as int))".format(64 - FILTER_BITS)).alias("bit"))
    found = words.groupBy("word").agg(F.bit_or("bit").alias("bits")).toArrow()
    table = np.zeros(2 ** (FILTER_BITS - 6), np.uint64)
    table[found["word"].to_numpy()] = found["bits"].to_numpy().view(np.uint64)
    return table


def _counted(texts: DataFrame, frequent: np.ndarray, max_words: int) -> DataFrame:
    """``lang, phrase, words, count`` of every phrase that passes the filter, a
    row for each few texts that have it. Phrases are told apart by their
    words, not by hashes. A row with 0 ``words`` counts all words of a language."""
    schema = T.StructType([T.StructField("lang", T.StringType()), T.StructField("phrase", T.StringType()),
                           T.StructField("words", T.IntegerType()), T.StructField("count", T.LongType())])
    shared = texts.sparkSession.sparkContext.broadcast(frequent)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _few_rows(batches):
            words = Words(batch.column(0), batch.column(1))
            sizes = np.bincount(words.language, minlength=len(words.languages))
            yield pa.RecordBatch.from_arrays([words.languages, pa.nulls(len(sizes), pa.string()), pa.array(np.zeros(len(sizes)), pa.int32()),
                                              pa.array(sizes, pa.int64())], names=schema.names)
            for n, start, mixed in words.phrases(max_words):
                start = start[_passes(shared.value, mixed)]
                if not len(start):
                    continue
                same = words.language[start].astype(np.int64)
                for i in range(n):
                    same = np.unique(same * len(words.words) + words.code[start + i], return_inverse=True)[1]
                _, first, counts = np.unique(same, return_index=True, return_counts=True)
                first = start[first]
                texts = [words.words.take(pa.array(words.code[first + i])) for i in range(n)]
                yield pa.RecordBatch.from_arrays(
                    [words.languages.take(pa.array(words.language[first])), pc.binary_join_element_wise(*texts, " "),
                     pa.array(np.full(len(first), n), pa.int32()), pa.array(counts, pa.int64())], names=schema.names)

    return map_batches(texts, count, schema)


def _part(first: Column | int, length: Column | int) -> Column:
    return F.array_join(F.slice(F.split("phrase", " "), first, length), " ")


def _scored(frequent: DataFrame) -> DataFrame:
    """``lang, phrase, a, cut`` of every phrase of several words, ``cut`` being
    its lowest score, the place of the cut and the counts of the two parts. A
    part is at least as frequent as the phrase, so its count is in the table."""
    cuts = frequent.where("words > 1").select("*", F.explode(F.sequence(F.lit(1), c("words") - 1)).alias("k")).select(
        "lang", "phrase", "a", "k", _part(1, c("k")).alias("left"), _part(c("k") + 1, c("words") - c("k")).alias("right"))
    for side, count in (("left", "l"), ("right", "r")):
        cuts = cuts.join(frequent.select("lang", c("phrase").alias(side), c("a").alias(count)), ["lang", side])
    score = F.expr("cast(2000000 as decimal(38,0)) * a div (l + r)").alias("score")
    return cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score, "k", "l", "r")).alias("cut"))


def _covered(frequent: DataFrame, max_words: int) -> DataFrame:
    """``lang, phrase, longest_a`` of the phrases inside longer ones, with the count of the most frequent of those."""
    inner = [F.when(c("words") >= max(n + 1, first + n - 1), _part(first, n))
             for n in range(2, max_words) for first in range(1, max_words - n + 2)]
    if not inner:
        return frequent.limit(0).select("lang", "phrase", c("a").alias("longest_a"))
    return (frequent.where("words > 2").select("lang", F.explode(F.array_compact(F.array(*inner))).alias("phrase"), "a")
            .groupBy("lang", "phrase").agg(F.max("a").alias("longest_a")))


def collocations(documents: DataFrame, min_count: int = 30, max_words: int = 4, top: int = 2_000, covered_percent: int = 80,
                 shard_bytes: int = 64_000_000, text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """The ``top`` phrases of every language: ``lang, rank, phrase, a, l, r, n, score``.

    Texts are lower-cased (A to Z) and cut at punctuation and line ends. A
    phrase has 2 to ``max_words`` words and ``a`` occurrences, ``min_count`` or
    more. Cut in two, its parts occur ``l`` and ``r`` times; the score is
    ``2000000 * a / (l + r)``, floored, at the cut where it is lowest (ties: the first).
    A phrase is dropped if a longer one that contains it has
    ``covered_percent`` of its occurrences. ``n`` is the number of words of the
    language. Ties in score go to the more frequent phrase, then by bytes.

    Null texts have no words; texts without a language form the language
    ``und``. Repeated rows count each time. An empty table gives an empty
    result, and other columns are ignored.

    A task adds up the phrases of about ``shard_bytes`` of text in memory before they are shuffled.
    """
    spark, folder = documents.sparkSession, run_folder(documents.sparkSession, "phrases")
    texts = documents.where(c(text_col).isNotNull()).select(c(text_col).alias("text"), F.coalesce(lang_col, F.lit(NO_LANGUAGE)).alias("lang"))

    def frequent_in(pairs: np.ndarray | None) -> np.ndarray:
        # A run of texts has each phrase once, so adding up before the shuffle would save nothing.
        counts = _hash_counts(texts, max_words, shard_bytes, pairs).repartition("hash")
        return _filter_of(counts.groupBy("hash").agg(F.sum("count").alias("most")).where(c("most") >= min_count))

    short = frequent_in(None)
    counted = _counted(texts, short | frequent_in(short), max_words)
    (counted.groupBy("lang", "phrase", "words").agg(F.sum("count").alias("a")).where((c("a") >= min_count) | (c("words") == 0))
     .write.parquet(f"{folder}/frequent"))
    frequent = spark.read.parquet(f"{folder}/frequent")
    sizes, frequent = frequent.where("words = 0").select("lang", c("a").alias("n")), frequent.where("words > 0")
    kept = _scored(frequent).join(_covered(frequent, max_words), ["lang", "phrase"], "left").where(
        c("longest_a").isNull() | (100 * c("longest_a") < covered_percent * c("a")))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase"))
    best = kept.withColumn("rank", rank).where(c("rank") <= top).join(sizes, "lang")
    return best.select("lang", c("rank").cast("bigint").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
