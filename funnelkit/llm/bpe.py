"""Byte-pair encoding of whole texts with a word-level vocabulary, and decoding.

A tokenizer definition (the JSON format of the ``tokenizers`` library) supplies
the vocabulary, the ranked merges, the normaliser and the word splitter. The
merging itself is done here: a word is held as an array of its parts, one for each
boundary, with the merge rank of each adjacent pair; the lowest rank is searched, the boundary
between its two parts is deleted, and only the ranks beside it are refreshed.
Words are short, so the repeated search is cheaper than keeping a heap; words of
more than ``LONG_WORD`` parts get one, which merges the same pairs in the same order.

Rules for unusual input: a null or empty text has no ids and decodes to the
empty text; strings of added tokens (``<|endoftext|>``) inside a text become
that token; characters outside the vocabulary are skipped, all as the library
does. Each row is independent, so repeated rows, ties and extra columns have no
influence, and an empty table gives an empty table.
"""

from __future__ import annotations

import hashlib
import heapq
import json
import re
import struct
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

from funnelkit.llm.common import WHITE_SPACE

NO_RANK = 1 << 60
# Short text pieces, and as many words, remembered per Python worker; those not used for longest are forgotten.
MEMO_SIZE = 250_000
SHORT = 40
LONG_WORD = 250
PIECE = re.compile(f"[^{WHITE_SPACE}]+")
# Printable ASCII and the letters of Latin-1: their lower case and their kind are the same everywhere.
LATIN = "".join(c for c in map(chr, range(0x21, 0x100)) if c < "\x7f" or c.isalpha() and c not in "ªµº")


def merge_parts(parts: list[int], ranks: dict[int, int], merged: list[int]) -> list[int]:
    """Merge adjacent parts of a word, lowest rank first and leftmost on a tie.

    ``parts[i]`` is the id of the part that starts at the word's boundary ``i``, and
    ``near[i]`` the rank of merging it with the next one. ``ranks`` is keyed by both
    ids of a pair, and ``merged`` has the id that each rank makes.
    """
    near = [ranks.get(a << 32 | b, NO_RANK) for a, b in zip(parts, parts[1:])]
    while near:
        best = min(near)
        if best == NO_RANK:
            break
        i = near.index(best)
        parts[i] = part = merged[best]
        # The boundary between the two parts goes, and the ranks beside it are refreshed.
        del parts[i + 1], near[i]
        if i > 0:
            near[i - 1] = ranks.get(parts[i - 1] << 32 | part, NO_RANK)
        if i < len(near):
            near[i] = ranks.get(part << 32 | parts[i + 1], NO_RANK)
    return parts


def merge_long(parts: list[int], ranks: dict[int, int], merged: list[int]) -> list[int]:
    """``merge_parts`` for long words: candidate pairs wait in a heap, in order of rank and place."""
    n = len(parts)
    after, before = list(range(1, n + 1)), list(range(-1, n - 1))
    heap = [(rank, i) for i in range(n - 1) if (rank := ranks.get(parts[i] << 32 | parts[i + 1], NO_RANK)) < NO_RANK]
    heapq.heapify(heap)
    while heap:
        rank, i = heapq.heappop(heap)
        j = after[i]
        # Skip pairs of which a part has been merged away or has changed since.
        if parts[i] < 0 or j >= n or ranks.get(parts[i] << 32 | parts[j], NO_RANK) != rank:
            continue
        parts[i], parts[j] = merged[rank], -1
        after[i] = k = after[j]
        if k < n:
            before[k] = i
        for a, b in ((before[i], i), (i, k)):
            if a >= 0 and b < n and (new := ranks.get(parts[a] << 32 | parts[b], NO_RANK)) < NO_RANK:
                heapq.heappush(heap, (new, a))
    return [p for p in parts if p >= 0]


class WordBpe:
    """Encoder and decoder of one tokenizer definition, with memos of pieces and words already encoded."""

    def __init__(self, definition: str) -> None:
        from tokenizers import Tokenizer

        read = json.loads(definition)
        model = read["model"]
        rules = Tokenizer.from_str(definition)
        self.normalize, self.split = rules.normalizer, rules.pre_tokenizer
        self.vocab: dict[str, int] = model["vocab"]
        self.suffix: str = model.get("end_of_word_suffix") or ""
        merges = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        self.ranks = {self.vocab[a] << 32 | self.vocab[b]: i for i, (a, b) in enumerate(merges)}
        self.merged = [self.vocab[a + b] for a, b in merges]
        added = {t.content: i for i, t in rules.get_added_tokens_decoder().items()}
        self.added = added
        self.specials = re.compile("(" + "|".join(map(re.escape, sorted(added, key=len, reverse=True))) + ")") if added else None
        names = self.vocab | added
        self.names = np.full(max(names.values()) + 1, "", dtype=object)
        for name, i in names.items():
            self.names[i] = name
        self.latin_words = self._latin_splitter(read)
        self.known = lru_cache(MEMO_SIZE)(self.piece)
        self.known_word = lru_cache(MEMO_SIZE)(self.word)

    def _latin_splitter(self, definition: dict) -> Callable[[str], list[str]] | None:
        """A quick splitter of lower-cased Latin text, if the definition lower-cases, splits by a pattern and maps bytes."""
        steps = (definition.get("pre_tokenizer") or {}).get("pretokenizers") or []
        if [s["type"] for s in steps] != ["Split", "ByteLevel"] or self.normalize is None:
            return None
        cut, mapped = steps
        whole = cut["behavior"] == "Removed" and cut["invert"] and not mapped["use_regex"] and not mapped["add_prefix_space"]
        if not whole or "Regex" not in cut["pattern"] or self.normalize.normalize_str(LATIN) != LATIN.lower():
            return None
        find = regex.compile(cut["pattern"]["Regex"]).findall
        letters = {ord(c): "".join(w for w, _ in self.split.pre_tokenize_str(c)) for c in LATIN.lower()}
        return lambda text: [w.translate(letters) for w in find(text)]

    def word(self, word: str) -> bytes:
        """Ids of one split word, as little-endian unsigned 32-bit integers."""
        symbols = map(self.vocab.get, [*word[:-1], word[-1] + self.suffix])
        parts = [s for s in symbols if s is not None]
        parts = (merge_parts if len(parts) <= LONG_WORD else merge_long)(parts, self.ranks, self.merged)
        return struct.pack(f"<{len(parts)}I", *parts)

    def piece(self, piece: str) -> bytes:
        """Ids of a run of text without white space; no word crosses white space."""
        if self.latin_words and not piece.strip(LATIN):
            words = self.latin_words(piece.lower())
        else:
            words = [w for w, _ in self.split.pre_tokenize_str(self.normalize.normalize_str(piece)) if w]
        return b"".join([self.known_word(w) if len(w) <= SHORT else self.word(w) for w in words])

    def plain(self, text: str) -> bytes:
        return b"".join([self.known(p) if len(p) <= SHORT else self.piece(p) for p in PIECE.findall(text)])

    def encode(self, text: str) -> bytes:
        if self.specials is None or not self.specials.search(text):
            return self.plain(text)
        parts = self.specials.split(text)
        return b"".join(
            self.added[p].to_bytes(4, "little") if i % 2 else self.plain(p) for i, p in enumerate(parts)
        )

    def decode(self, ids: bytes) -> str:
        """Token strings joined by one space, as a tokenizer without a decoder step gives them."""
        return " ".join(self.names[np.frombuffer(ids, dtype="<u4")].tolist())


@lru_cache(maxsize=2)
def _loaded(digest: str, load: Callable[[], str]) -> WordBpe:
    return WordBpe(load())


class _Definition:
    """A tokenizer definition sent once to each executor; equal ones hash alike."""

    def __init__(self, text: str, spark) -> None:
        self.digest = hashlib.sha256(text.encode()).hexdigest()
        self.sent = spark.sparkContext.broadcast(text)

    def __call__(self) -> str:
        return self.sent.value

    def __eq__(self, other: object) -> bool:
        return isinstance(other, _Definition) and self.digest == other.digest

    def __hash__(self) -> int:
        return hash(self.digest)


def encoder(spark, definition: str) -> Callable[[Column], Column]:
    """``text -> token ids``: a binary column of little-endian unsigned 32-bit integers."""
    source = _Definition(definition, spark)

    @F.pandas_udf("binary")
    def bpe_encode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        bpe = _loaded(source.digest, source)
        for texts in batches:
            yield pd.Series([bpe.encode(t) if t else b"" for t in texts], dtype=object)

    return bpe_encode.asNondeterministic()


def round_trip(spark, definition: str) -> Callable[[Column], Column]:
    """``text -> struct(ids, decoded)``: what ``encoder`` and then ``decoder`` give, in one pass of one Python worker."""
    source = _Definition(definition, spark)

    @F.pandas_udf("ids binary, decoded string")
    def bpe_round_trip(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        bpe = _loaded(source.digest, source)
        for texts in batches:
            ids = [bpe.encode(t) if t else b"" for t in texts]
            yield pd.DataFrame({"ids": pd.Series(ids, dtype=object), "decoded": pd.Series([bpe.decode(b) if b else "" for b in ids], dtype=object)})

    return bpe_round_trip.asNondeterministic()


def decoder(spark, definition: str) -> Callable[[Column], Column]:
    """``token ids -> text``, the inverse direction of ``encoder``."""
    source = _Definition(definition, spark)

    @F.pandas_udf("string")
    def bpe_decode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        bpe = _loaded(source.digest, source)
        for ids in batches:
            yield pd.Series([bpe.decode(b) if b else "" for b in ids], dtype=object)

    return bpe_decode.asNondeterministic()
