"""Quality rules as a short-circuit cascade.

Each rule looks at one document and may reject it. On a small sample every
rule is timed and its rejections are counted; the cascade then runs the rules
that reject most per second first, and a document leaves at its first
rejection. The order changes the cost only: a document is kept if and only if
no rule rejects it.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barsmith.llm.batches import map_batches

SPACE = b" \t\n\r\x0b\x0c"
SYMBOLS = b"#*$%&|<>"
CAPITALS = bytes(range(ord("A"), ord("Z") + 1))
NO_LETTERS = bytes(c for c in range(33, 127) if not chr(c).isalpha())
WINDOW = 8
MIX = np.random.default_rng(8).integers(1, 2**63, WINDOW, dtype=np.int64) | 1


@dataclass(frozen=True)
class Limits:
    """Thresholds of the rules; shares are of words, letters or lines."""

    min_words: int = 20
    max_repeat_share: float = 0.3
    max_symbols_per_word: float = 0.3
    max_upper_share: float = 0.5
    min_word_chars: float = 2.0
    max_word_chars: float = 15.0
    min_letter_words: float = 0.6
    max_dup_lines: float = 0.5
    max_ellipsis_lines: float = 0.5


class Page:
    """A text as UTF-8 bytes, with measures computed when first asked for."""

    def __init__(self, text: str | None):
        self.text = text or ""
        self.data = self.text.encode("utf-8", "surrogatepass")

    @cached_property
    def words(self) -> list[bytes]:
        return self.data.split()

    @cached_property
    def word_chars(self) -> int:
        return len(self.text) - (len(self.data) - len(self.data.translate(None, SPACE)))

    @cached_property
    def n_symbols(self) -> int:
        return len(self.data) - len(self.data.translate(None, SYMBOLS))

    @cached_property
    def lines(self) -> list[bytes]:
        """Lines that hold a word."""
        return [line for line in self.data.split(b"\n") if line.strip(SPACE)]

    @cached_property
    def n_dup_lines(self) -> int:
        return len(self.lines) - len(set(self.lines))

    @cached_property
    def n_repeat_words(self) -> int:
        """Words inside runs of eight words that occur twice or more."""
        n = len(self.words) - WINDOW + 1
        if n < 2:
            return 0
        own = np.fromiter(map(hash, self.words), np.int64, len(self.words))
        runs = own[:n] * MIX[0]
        for i in range(1, WINDOW):
            runs += own[i: i + n] * MIX[i]
        ordered = np.sort(runs)
        twice = ordered[1:][ordered[1:] == ordered[:-1]]
        if not len(twice):
            return 0
        covered = np.zeros(len(self.words) + 1, dtype=np.int64)
        starts = np.flatnonzero(np.isin(runs, twice))
        covered[starts] += 1
        covered[starts + WINDOW] -= 1
        return int(np.count_nonzero(np.cumsum(covered)))


Rule = Callable[[Page, Limits], bool]


def too_many_symbols(page: Page, limits: Limits) -> bool:
    return page.n_symbols > limits.max_symbols_per_word * len(page.words)


def shouting(page: Page, limits: Limits) -> bool:
    """Most of the letters A to Z are capitals."""
    capitals = len(page.data) - len(page.data.translate(None, CAPITALS))
    small = len(page.data) - len(page.data.translate(None, CAPITALS.lower()))
    return capitals > limits.max_upper_share * (capitals + small)


def odd_word_length(page: Page, limits: Limits) -> bool:
    n = len(page.words)
    return not limits.min_word_chars * n <= page.word_chars <= limits.max_word_chars * n


def few_words_with_letters(page: Page, limits: Limits) -> bool:
    """Many words are only digits and ASCII punctuation."""
    return len(page.data.translate(None, NO_LETTERS).split()) < limits.min_letter_words * len(page.words)


def repeated_lines(page: Page, limits: Limits) -> bool:
    return page.n_dup_lines > limits.max_dup_lines * len(page.lines)


def unfinished_lines(page: Page, limits: Limits) -> bool:
    """Most lines end in an ellipsis, as teasers and cut listings do."""
    return sum(line.rstrip(SPACE).endswith((b"...", "…".encode())) for line in page.lines) > limits.max_ellipsis_lines * len(page.lines)


RULES: tuple[Rule, ...] = (few_words_with_letters, odd_word_length, repeated_lines, shouting, too_many_symbols, unfinished_lines)


def failed_base(page: Page, limits: Limits) -> bool:
    """Too short, or mostly repeated runs of words."""
    return len(page.words) < limits.min_words or page.n_repeat_words > limits.max_repeat_share * len(page.words)


def cascade_order(texts: list[str | None], limits: Limits = Limits(), rules: tuple[Rule, ...] = RULES) -> tuple[Rule, ...]:
    """The rules by rejections per second on these texts, best first."""
    gain = {}
    for rule in rules:
        pages = [Page(t) for t in texts]
        began = time.perf_counter()
        rejected = sum(rule(p, limits) for p in pages)
        gain[rule] = rejected / (time.perf_counter() - began + 1e-9)
    return tuple(sorted(rules, key=lambda r: -gain[r]))


def sampled_order(documents: DataFrame, text_col: str = "text", limits: Limits = Limits(),
                  sample_rows: int = 300, sample_chars: int = 20_000) -> tuple[Rule, ...]:
    """The cascade for a table, from at most ``sample_rows`` texts of at most ``sample_chars`` characters."""
    rows = documents.select(F.substring(text_col, 1, sample_chars)).head(sample_rows)
    return cascade_order([r[0] for r in rows], limits)


def kept(page: Page, order: tuple[Rule, ...], limits: Limits) -> bool:
    return not failed_base(page, limits) and not any(rule(page, limits) for rule in order)


MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def quality_report(documents: DataFrame, limits: Limits = Limits(), id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Measures and verdict of every document, one row each:
    ``id_col, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    base_failed, kept``.

    Words are runs of characters other than ASCII white space. A null text has
    no words and fails. Repeated rows are judged each; an empty table gives no
    rows; other columns are ignored.
    """
    order = sampled_order(documents, text_col, limits)
    schema = T.StructType([documents.schema[id_col], *(T.StructField(m, T.LongType()) for m in MEASURES),
                           T.StructField("base_failed", T.BooleanType()), T.StructField("kept", T.BooleanType())])

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in batch.column(1):
                page = Page(text.as_py())
                failed = failed_base(page, limits)
                rows.append((len(page.words), page.word_chars, page.n_symbols, page.n_dup_lines, page.n_repeat_words,
                             failed, not failed and kept(page, order, limits)))
            columns = list(zip(*rows)) or [()] * 7
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(c, pa.int64() if i < 5 else pa.bool_()) for i, c in enumerate(columns))],
                names=schema.names)

    return map_batches(documents.select(id_col, text_col), judge, schema)


def filter_quality(documents: DataFrame, limits: Limits = Limits(), text_col: str = "text") -> DataFrame:
    """The documents that no rule rejects, with all their columns."""
    order, at = sampled_order(documents, text_col, limits), documents.columns.index(text_col)

    def select(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array([kept(Page(t.as_py()), order, limits) for t in batch.column(at)], pa.bool_()))

    return map_batches(documents, select, documents.schema)
