"""Token ids of whole texts, from a public tokenizer file."""

from __future__ import annotations

import os
import re
from array import array

# Words whose pieces the split below finds exactly as the tokenizer does. Any
# other word (combining marks, other scripts, special tokens) is left to the
# tokenizer's own normaliser. Texts of plain words alone may be lower-cased whole.
PLAIN_WORD = re.compile(r"[\x21-\x7eÀ-ÖØ-öø-ÿ]+")
PLAIN_TEXT = re.compile(r"[\t-\r\x20-\x7eÀ-ÖØ-öø-ÿ]+")
PIECES = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[^\W\d_]+|\d|(?:[^\w\s]|_)+")
# The usual lower-case word, letters with signs behind them: two pieces at most.
LETTERS_SIGNS = re.compile(r"([a-zß-öø-ÿ]*)([!-/:-@\[-`{-~]*)")
# Separators to str.split() that the tokenizer takes for ordinary characters.
NOT_SPACE = re.compile("[\x1c-\x1f]")
MAX_WORDS, MAX_WORD_CHARS = 400_000, 64


def default_file() -> str:
    """The word-level tokenizer of the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


class WordTokenizer(dict):
    """Tokenizer of texts whose tokens never span white space.

    Encoding a text equals joining the ids of its words, and those of a word
    joining the ids of its lower-case pieces. So ids are kept per word and per
    piece, and most words cost one lookup. Memory is bounded: a full table
    becomes the earlier one, from which words still in use are taken over.
    Ids are little-endian unsigned 32-bit integers.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import ByteLevel

        self.full = Tokenizer.from_file(path)
        self.model, self.to_bytes = self.full.model, ByteLevel(add_prefix_space=False, use_regex=False)
        self.earlier: dict[str, bytes] = {}

    def __missing__(self, word: str) -> bytes:
        ids = self.earlier.get(word)
        if ids is None:
            usual = LETTERS_SIGNS.fullmatch(word)
            if not usual:
                ids = self._encode_word(word)
            elif usual[1] and usual[2]:
                ids = self[usual[1]] + self[usual[2]]
            else:
                text = word if word.isascii() else self.to_bytes.pre_tokenize_str(word)[0][0]
                ids = array("I", [t.id for t in self.model.tokenize(text)]).tobytes()
        if len(word) <= MAX_WORD_CHARS:
            if len(self) >= MAX_WORDS:
                self.earlier = self.copy()
                self.clear()
            self[word] = ids
        return ids

    def _encode_word(self, word: str) -> bytes:
        if len(word) <= 4 * MAX_WORD_CHARS and PLAIN_WORD.fullmatch(word) and "<|" not in word:
            pieces = PIECES.findall(word.lower())
            if pieces != [word]:
                return b"".join(map(self.__getitem__, pieces))
        return self._encode(word)

    def _encode(self, text: str) -> bytes:
        return array("I", self.full.encode(text, add_special_tokens=False).ids).tobytes()

    def encode(self, text: str | None) -> bytes:
        """The ids of the whole text; none for a null or blank text."""
        if not text:
            return b""
        if PLAIN_TEXT.fullmatch(text) and "<|" not in text:
            text = text.lower()  # fewer different words to look up
        elif NOT_SPACE.search(text):
            return self._encode(text)
        return b"".join(map(self.__getitem__, text.split()))


_loaded: dict[str, WordTokenizer] = {}


def tokenizer(path: str) -> WordTokenizer:
    """The tokenizer of a file, loaded once in each Python process."""
    if path not in _loaded:
        _loaded[path] = WordTokenizer(path)
    return _loaded[path]
