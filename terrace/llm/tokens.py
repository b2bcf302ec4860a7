"""Encoding whole texts through a cache of the ids of their pieces, equal to the tokenizers library's own result."""

from __future__ import annotations

import json
import re
from array import array
from functools import cache

import numpy as np

#: Texts made only of these characters are split here; a text with any other goes to the library whole.
#: Within this set Python's classes of letters, digits and spaces agree with those of the tokenizer files.
PLAIN_TEXT = re.compile(r"[\t\n\r -~À-ÖØ-öø-ÿ]*")
#: Pre-tokens of byte-level BPE that keeps white space.
BYTE_BPE = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?[^\W\d_]+| ?\d+| ?(?:[^\s\w]|_)+|\s+(?!\S)|\s+")
#: Pre-tokens of BPE over lower-cased words and single digits, without white space.
WORD_BPE = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[^\W\d_]+|\d|(?:[^\s\w]|_)+")
#: How tokenizer files state these two rules: normalizers, then pre-tokenizers with their main settings.
BYTE_RULE = ([], [{"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}])
WORD_RULE = (
    [{"type": "NFC"}, {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}, {"type": "Lowercase"}],
    [
        {
            "type": "Split",
            "pattern": {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"},
            "behavior": "Removed",
            "invert": True,
        },
        {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
    ],
)
#: Pieces in one worker's cache. When full it becomes the older cache, from which a new one takes what recurs.
CACHE_ENTRIES = 300_000


def _byte_letters() -> dict[int, str]:
    """The letter that stands for each byte in byte-level vocabularies: itself if it is printable, else the next one from U+0100 on."""
    letters, spare = {}, 256
    for b in range(256):
        if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174:
            letters[b] = chr(b)
        else:
            letters[b], spare = chr(spare), spare + 1
    return letters


BYTE_LETTERS = _byte_letters()


def _steps(part, inner: str) -> list[dict]:
    """A tokenizer's normalizers or pre-tokenizers as the file states them."""
    stated = json.loads(part.__getstate__()) if part else None
    steps = stated[inner] if stated and stated["type"] == "Sequence" else [stated] if stated else []
    return [{k: v for k, v in step.items() if k != "trim_offsets"} for step in steps]


class CachedEncoder:
    """Encodes texts with a tokenizer file; each distinct piece is encoded once and then looked up.

    Pieces are pre-tokens or, where white space never reaches the vocabulary, words. The cache keeps a piece's ids as little-endian
    bytes or, with ``counting``, only their number. ``known`` may hold values of frequent pieces to begin with. Files with another rule for splitting
    texts have no pieces: the library encodes their texts whole.
    """

    def __init__(self, path: str, counting: bool = False, known: dict | None = None, cache_entries: int = CACHE_ENTRIES):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.dtype = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        self.counting, self.cache_entries = counting, cache_entries
        self.known = known or {}
        self.cache, self.older = dict(self.known), {}
        self.specials = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        rule = _steps(self.tokenizer.normalizer, "normalizers"), _steps(self.tokenizer.pre_tokenizer, "pretokenizers")
        self.by_words, self.by_bytes = rule == WORD_RULE, rule == BYTE_RULE
        self.model = self.tokenizer.model

    def whole(self, text: str) -> bytes | int:
        """The library's own encoding of one text."""
        ids = self.tokenizer.encode(text, add_special_tokens=False).ids
        return len(ids) if self.counting else np.asarray(ids, self.dtype).tobytes()

    def pieces(self, text: str) -> list[str] | None:
        """A text's pieces in order; None if it must be encoded whole."""
        if not (self.by_words or self.by_bytes) or not PLAIN_TEXT.fullmatch(text) or any(s in text for s in self.specials):
            return None
        return text.lower().split() if self.by_words else BYTE_BPE.findall(text)

    def value(self, piece: str) -> bytes | int:
        """Encode one pre-token by the tokenizer's model alone."""
        if not (self.by_words and piece.isascii()):
            piece = piece.encode().decode("latin-1").translate(BYTE_LETTERS)
        ids = [t.id for t in self.model.tokenize(piece)]
        return len(ids) if self.counting else array(self.dtype.char, ids).tobytes()

    def word_value(self, word: str, found: dict) -> bytes | int:
        """Value of a word from those of its pre-tokens; new ones are added to ``found``."""
        if word.isalpha():
            return self.value(word)
        values = []
        for part in WORD_BPE.findall(word):
            value = self.cache.get(part)
            if value is None:
                value = found.get(part)
            if value is None:
                value = found[part] = self.value(part)
            values.append(value)
        return sum(values) if self.counting else b"".join(values)

    def parts(self, text: str) -> list | None:
        """Values of a text's pieces in order; None if the text must be encoded whole."""
        pieces = self.pieces(text)
        if pieces is None:
            return None
        values = list(map(self.cache.get, pieces))
        if None in values:
            new = self._learn({p for p, v in zip(pieces, values) if v is None})
            values = [new[p] if v is None else v for p, v in zip(pieces, values)]
        return values

    def _learn(self, missing: set[str]) -> dict:
        """Values of pieces that the cache lacks, from the older cache or the model; the cache takes them over."""
        found = {}
        for p in missing:
            value = self.older.get(p)
            if value is None and p not in found:
                value = self.word_value(p, found) if self.by_words else self.value(p)
            if value is not None:
                found[p] = value
        if len(self.cache) + len(found) > self.cache_entries:
            self.older, self.cache = self.cache, dict(self.known)
        self.cache.update(found)
        return found

    def encode(self, text: str | None) -> bytes:
        """Ids of a whole text as little-endian bytes of ``dtype``; null counts as empty."""
        if not text:
            return b""
        parts = self.parts(text)
        return self.whole(text) if parts is None else b"".join(parts)


@cache
def worker_encoder(path: str) -> CachedEncoder:
    """This process's encoder for a tokenizer file; a worker that is reused for further tasks keeps what it has learnt."""
    return CachedEncoder(path)


def ids_crc32(ids: np.ndarray, crc: int = 0) -> int:
    """Unsigned crc32 of ids as little-endian unsigned 32-bit integers, going on from ``crc``."""
    import zlib

    return zlib.crc32(ids.astype("<u4").tobytes(), crc)
