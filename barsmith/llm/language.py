"""Language identification by compression.

For each language a sample of its texts serves as the raw-content dictionary
of a compressor. A text is compressed with every dictionary; it is written in
the language whose dictionary makes it smallest.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cached_property

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barsmith.llm.batches import map_batches

UNKNOWN = "und"
# ASCII digits, punctuation and control characters say little about a language.
LETTERS_ONLY = bytes(c if c >= 128 or chr(c).isalpha() else 32 for c in range(256))


def letters(text: str) -> bytes:
    """The words of a text in lower case, without ASCII digits and punctuation."""
    return b" ".join(text.lower().encode("utf-8", "surrogatepass").translate(LETTERS_ONLY).split())


class LanguageModel:
    """Dictionaries by language, the likelier languages first: among equal
    sizes, as very short texts have, the first wins. Texts are compressed in pieces of
    ``piece_bytes``, so late parts of a long text are still judged by the
    dictionary and not by the text before them."""

    def __init__(self, samples: dict[str, bytes], level: int = 6, piece_bytes: int = 1_024):
        self.samples, self.level, self.piece_bytes = samples, level, piece_bytes

    def __reduce__(self):
        return type(self), (self.samples, self.level, self.piece_bytes)

    @cached_property
    def compressors(self) -> dict:
        import zstandard as zstd

        out = {}
        for lang, sample in self.samples.items():
            content = zstd.ZstdCompressionDict(sample, dict_type=zstd.DICT_TYPE_RAWCONTENT)
            content.precompute_compress(level=self.level)
            out[lang] = zstd.ZstdCompressor(level=self.level, dict_data=content, write_checksum=False,
                                            write_content_size=False, write_dict_id=False)
        return out

    def predict(self, text: str | None) -> tuple[str, float]:
        """The language and how much smaller than with the next best
        dictionary the text became, from 0 to 1; ``und`` without letters."""
        if not text or not self.samples or not any(map(str.isalpha, text)):
            return UNKNOWN, 0.0
        data = letters(text)
        pieces = [data[i: i + self.piece_bytes] for i in range(0, len(data), self.piece_bytes)]
        sizes = sorted(((sum(len(c.compress(p)) for p in pieces), lang) for lang, c in self.compressors.items()),
                       key=lambda x: x[0])
        return sizes[0][1], 1.0 - sizes[0][0] / sizes[1][0] if len(sizes) > 1 else 1.0


def train(labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
          sample_rows: int = 400, text_chars: int = 500, sample_bytes: int = 112_000) -> LanguageModel:
    """Learn from at most ``sample_rows`` labelled texts of each language, of
    each at most ``text_chars`` characters, together at most ``sample_bytes``.
    The rows are those with the smallest hashes of their ids, so the sample
    does not depend on the order or partitioning of the table."""
    known = labelled.where(F.col(lang_col).isNotNull() & F.col(text_col).isNotNull())
    rank = F.row_number().over(Window.partitionBy("_lang").orderBy("_hash", "_id"))
    chosen = (known.select(F.col(lang_col).alias("_lang"), F.xxhash64(id_col).alias("_hash"), F.col(id_col).alias("_id"))
              .withColumn("_rank", rank).where(F.col("_rank") <= sample_rows))
    texts = known.select(F.col(id_col).alias("_id"), F.substring(text_col, 1, text_chars).alias("_text"))
    often = known.groupBy(F.col(lang_col).alias("_lang")).count().orderBy(F.desc("count"), "_lang").collect()
    samples: dict[str, list[bytes]] = {r["_lang"]: [] for r in often}
    for row in chosen.join(texts, "_id").orderBy("_lang", "_rank", "_text").collect():
        samples[row["_lang"]].append(letters(row["_text"]))
    return LanguageModel({lang: b" ".join(own)[:sample_bytes] for lang, own in samples.items()})


def identify(documents: DataFrame, model: LanguageModel, min_score: float = 0.0,
             id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The language of every whole text: ``id_col, lang_pred, score``.

    Texts whose score is below ``min_score`` are rejected as ``und``, and so
    are null texts and texts without a letter.
    """
    schema = T.StructType([documents.schema[id_col], T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())])
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [shared.value.predict(t.as_py()) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([lang if s >= min_score else UNKNOWN for lang, s in found], pa.string()),
                 pa.array([s for _, s in found], pa.float64())], names=schema.names)

    return map_batches(documents.select(id_col, text_col), label, schema)


def held_out(id_col: str = "doc_id", folds: int = 4, fold: int = 2):
    """Whether a row belongs to the fold that training never sees."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % folds == fold, F.lit(False))


def language_report(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """Learn languages from the labelled documents outside the held-out fold
    and label every document: ``id_col, held_out, lang_pred, score``."""
    model = train(documents.where(~held_out(id_col)), id_col, text_col, lang_col)
    return identify(documents, model, id_col=id_col, text_col=text_col).select(
        id_col, held_out(id_col).alias("held_out"), "lang_pred", "score")
