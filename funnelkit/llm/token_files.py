"""Token-id files: whole texts encoded, stored compressed in document order, and read back.

``write_tokens`` sorts documents by id, encodes them and writes segments. A
segment holds whole documents, about ``SEGMENT_IDS`` ids or one longer document.
``read_tokens`` gives back every document with its place in the whole sequence.

Segment payload, all integers little-endian: the number of ids (u64) and of
blocks (u32); the byte offset of each block's start and of the end (u64); the
blocks. A block of up to ``BLOCK_IDS`` ids is patched frame of reference: smallest id
(u32), bit width (u8), number of exceptions (u32), the differences from the
smallest id packed at that width, then positions (u32) and values (u32) of the
exceptions, which are the ids whose difference needs more bits. The width is the
one that covers ``COVERED`` of the block's ids.

Rules for unusual input: a null or empty text has only the end id; rows with a
null id come first; rows that share an id are ordered by text; an empty table
gives no segments and no rows. Other columns of the input are not read.
"""

from __future__ import annotations

import hashlib
import os
import re
from array import array
from codecs import charmap_decode
from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, count, islice, pairwise
from string import ascii_letters, punctuation

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from funnelkit.llm.common import WHITE_SPACE

SEGMENT_IDS = 1 << 18
BLOCK_IDS = 4096
COVERED = 0.98
MEMO_SIZE = 800_000

# A word with at most one white space before it, or the white space before that. The splitters of
# byte-level vocabularies always cut there, so each run can be encoded by itself.
RUN = re.compile(f"[{WHITE_SPACE}]?[^{WHITE_SPACE}]+|[{WHITE_SPACE}]+(?![^{WHITE_SPACE}])")

# White space that may belong to the run before it; all other spaces and line breaks start a run.
LOOSE = re.compile(rf"[ \n](?:[{WHITE_SPACE}]|\Z)")

# A line break, Latin letters, and signs. Byte-level splitters cut between these and nowhere else.
LETTERS = ascii_letters + "".join(c for c in map(chr, range(0xC0, 0x100)) if c.isalpha())
WORD = re.compile(f"\n? ?[{LETTERS}]+[{re.escape(punctuation)}]*")
SIGNS = re.compile(f"[{re.escape(punctuation)}]+")

SEGMENT_SCHEMA = (
    "part int, segment int, first_id long, n_ids long, doc_ids array<bigint>, doc_lengths array<bigint>, payload binary"
)


def pack_bits(values: np.ndarray, width: int) -> bytes:
    bits = np.unpackbits(values.astype("<u4").view(np.uint8).reshape(-1, 4), axis=1, bitorder="little")
    return np.packbits(bits[:, :width], bitorder="little").tobytes()


def unpack_bits(data: bytes, width: int, n: int) -> np.ndarray:
    bits = np.zeros((n, 32), dtype=np.uint8)
    if width:
        bits[:, :width] = np.unpackbits(np.frombuffer(data, np.uint8), count=n * width, bitorder="little").reshape(n, width)
    return np.packbits(bits, axis=1, bitorder="little").reshape(-1).view("<u4")


def encode_block(ids: np.ndarray) -> bytes:
    low = int(ids.min())
    over = ids - np.uint32(low)
    width = int(np.partition(over, k := int(COVERED * (len(over) - 1)))[k]).bit_length()
    late = np.flatnonzero(over >> np.uint32(width)) if width < 32 else np.empty(0, dtype=np.int64)
    head = np.array([low], "<u4").tobytes() + bytes([width]) + np.array([len(late)], "<u4").tobytes()
    return head + pack_bits(over, width) + late.astype("<u4").tobytes() + ids[late].astype("<u4").tobytes()


def decode_block(data: memoryview, n: int) -> np.ndarray:
    low, width, late = np.frombuffer(data[:4], "<u4")[0], data[4], int(np.frombuffer(data[5:9], "<u4")[0])
    end = 9 + (n * width + 7) // 8
    ids = unpack_bits(data[9:end], width, n) + low
    where = np.frombuffer(data[end : end + 4 * late], "<u4")
    ids[where] = np.frombuffer(data[end + 4 * late : end + 8 * late], "<u4")
    return ids


def encode_segment(ids: np.ndarray) -> bytes:
    blocks = [encode_block(ids[i : i + BLOCK_IDS]) for i in range(0, len(ids), BLOCK_IDS)]
    starts = np.cumsum([0, *map(len, blocks)]).astype("<u8")
    return np.array([len(ids)], "<u8").tobytes() + np.array([len(blocks)], "<u4").tobytes() + starts.tobytes() + b"".join(blocks)


def decode_segment(payload: bytes, first: int = 0, last: int | None = None) -> np.ndarray:
    """Ids ``first`` to ``last`` of a segment; only the blocks that hold them are unpacked."""
    data = memoryview(payload)
    total, n_blocks = int(np.frombuffer(data[:8], "<u8")[0]), int(np.frombuffer(data[8:12], "<u4")[0])
    last = total if last is None else min(last, total)
    body = 12 + 8 * (n_blocks + 1)
    starts = np.frombuffer(data[12:body], "<u8").astype(np.int64) + body
    wanted = range(first // BLOCK_IDS, -(-last // BLOCK_IDS)) if last > first else range(0)
    blocks = [decode_block(data[starts[i] : starts[i + 1]], min(BLOCK_IDS, total - i * BLOCK_IDS)) for i in wanted]
    ids = np.concatenate(blocks) if blocks else np.empty(0, "<u4")
    skip = first - wanted.start * BLOCK_IDS
    return ids[skip : skip + max(0, last - first)]


class RunEncoder:
    """The ``tokenizers`` library with a memo of runs, since most words of a corpus repeat."""

    def __init__(self, definition: str) -> None:
        from tokenizers import Tokenizer
        from tokenizers.models import BPE

        self.library = Tokenizer.from_str(definition)
        added = [t.content for t in self.library.get_added_tokens_decoder().values()]
        self.specials = re.compile("(" + "|".join(map(re.escape, sorted(added, key=len, reverse=True))) + ")") if added else None
        # Runs that start with a space can be encoded as one text: only their first tokens start with one too.
        vocab = self.library.get_vocab()
        space = self.library.pre_tokenizer.pre_tokenize_str(" a")[0][0][0]
        self.starts = np.zeros(max(vocab.values()) + 1, dtype=bool)
        self.starts[[i for token, i in vocab.items() if token[0] == space]] = True
        # Plain words go straight to the library's merging, unless the vocabulary changes or splits them in its own way.
        model, split = self.library.model, self.library.pre_tokenizer.pre_tokenize_str
        pieces = [f" {LETTERS}", punctuation, "\n", LETTERS]
        mapped = dict(chain.from_iterable(zip(p.encode(), split(p)[0][0]) for p in pieces))
        whole = [p for p, _ in split("".join(pieces))] == ["".join(map(mapped.get, p.encode())) for p in pieces]
        plain = whole and self.library.normalizer is None and not any(map(WORD.fullmatch, added))
        alike = isinstance(model, BPE) and not (model.dropout or model.continuing_subword_prefix or model.end_of_word_suffix or model.ignore_merges)
        # Many words are merged as one text, with tokens between them that merge with nothing.
        uses = Counter(chain.from_iterable(map(set, vocab)))
        lone = sorted(c for c in uses.keys() & vocab.keys() if uses[c] == 1 and c not in mapped.values())
        self.direct = plain and alike and len(lone) > 1
        if self.direct:
            mapped |= enumerate(lone[:2])
            self.mapped = "".join(mapped.get(i, "\ufffe") for i in range(256))
            self.between, self.inside = map(vocab.get, lone[:2])
            self.merger = Tokenizer(model)
        self.forget()
        # Spark keeps every core busy already, and waiting threads of the library use them up.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"

    def forget(self) -> None:
        """Start an empty memo: a number for each run, and by number where its ids start in ``ids`` and how many there are."""
        self.numbers: defaultdict[str, int] = defaultdict(count().__next__)
        self.starts_at, self.lengths, self.ids = array("q"), array("q"), array("I")

    def runs(self, text: str) -> list[str]:
        if self.specials is None or not self.specials.search(text):
            if "\0" in text or LOOSE.search(text):
                return RUN.findall(text)
            return text.replace(" ", "\0 ").replace("\n", "\0\n").split("\0")
        parts = self.specials.split(text)
        return [r for i, p in enumerate(parts) for r in ([p] if i % 2 else RUN.findall(p))]

    def merged(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of plain words, and how many each word has."""
        text = SIGNS.sub("\1\\g<0>", "\0".join(words)).replace("\n", "\n\1")
        # Short texts are merged faster.
        several = charmap_decode(text.encode(), "strict", self.mapped)[0].split(self.mapped[0])
        several = [self.mapped[0].join([*several[i : i + 256], ""]) for i in range(0, len(several), 256)]
        found = [f.ids for f in self.merger.encode_batch_fast(several, add_special_tokens=False)]
        ids = np.fromiter(chain.from_iterable(found), dtype="<u4")
        ids = ids[ids != self.inside]
        ends = ids == self.between
        return ids[~ends], np.diff(np.flatnonzero(ends), prepend=-1) - 1

    def spaced(self, runs: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """``merged`` for other runs that start with a space."""
        ids = np.array(self.library.encode_batch_fast(["".join(runs)], add_special_tokens=False)[0].ids, dtype="<u4")
        return ids, np.diff(np.flatnonzero(self.starts[ids]), append=len(ids))

    def single(self, runs: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """``merged`` for any runs."""
        found = [f.ids for f in self.library.encode_batch_fast(runs, add_special_tokens=False)]
        return np.fromiter(chain.from_iterable(found), dtype="<u4"), np.fromiter(map(len, found), dtype=np.int64)

    def learn(self, runs: list[str]) -> None:
        """Add runs to the memo, in the order of their numbers."""
        plain = set(filter(WORD.fullmatch, runs)) if self.direct else ()
        ways = [self.merged if r in plain else self.spaced if r[:1] == " " and not r.isspace() else self.single for r in runs]
        starts, lengths = np.empty((2, len(runs)), dtype=np.int64)
        for way in set(ways):
            where = [i for i, w in enumerate(ways) if w == way]
            ids, lengths[where] = way([runs[i] for i in where])
            starts[where] = len(self.ids) + np.cumsum(lengths[where]) - lengths[where]
            self.ids.frombytes(ids.tobytes())
        self.starts_at.frombytes(starts.tobytes())
        self.lengths.frombytes(lengths.tobytes())

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text as little-endian unsigned 32-bit integers."""
        if len(self.numbers) > MEMO_SIZE:
            self.forget()
        known = len(self.numbers)
        found = [np.fromiter(map(self.numbers.__getitem__, self.runs(text)), dtype=np.int64) for text in texts]
        if len(self.numbers) > known:
            self.learn(list(islice(reversed(self.numbers), len(self.numbers) - known))[::-1])
        numbers = np.concatenate([np.empty(0, dtype=np.int64), *found])
        lengths = np.frombuffer(self.lengths, dtype=np.int64)[numbers]
        ends = np.cumsum(np.append(0, lengths))
        places = np.arange(ends[-1]) + np.repeat(np.frombuffer(self.starts_at, dtype=np.int64)[numbers] - ends[:-1], lengths)
        coded = np.frombuffer(self.ids, dtype="<u4")[places].tobytes()
        cuts = (4 * ends[np.cumsum([0, *map(len, found)])]).tolist()
        return [coded[a:b] for a, b in pairwise(cuts)]


@lru_cache(maxsize=2)
def _encoder(digest: str, load) -> RunEncoder:
    return RunEncoder(load())


class _Sent:
    def __init__(self, text: str, spark: SparkSession) -> None:
        self.digest = hashlib.sha256(text.encode()).hexdigest()
        self.value = spark.sparkContext.broadcast(text)

    def __call__(self) -> str:
        return self.value.value

    def __hash__(self) -> int:
        return hash(self.digest)

    def __eq__(self, other: object) -> bool:
        return isinstance(other, _Sent) and other.digest == self.digest


def write_tokens(docs: DataFrame, path: str, definition: str, end_id: int, id_col: str = "doc_id", text_col: str = "text") -> None:
    """Encode every text, append ``end_id`` and write segments in ascending id order to the new folder ``path``."""
    sent = _Sent(definition, docs.sparkSession)
    end = np.array([end_id], dtype="<u4").tobytes()

    def segments(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = _encoder(sent.digest, sent)
        part, numbers, first = TaskContext.get().partitionId(), count(), 0
        ids: list[int | None] = []
        coded: list[bytes] = []
        held = 0

        def flush() -> pd.DataFrame:
            nonlocal first, held
            all_ids = np.frombuffer(b"".join(coded), dtype="<u4")
            row = (part, next(numbers), first, len(all_ids), list(ids), [len(c) // 4 for c in coded], encode_segment(all_ids))
            first += len(all_ids)
            ids.clear()
            coded.clear()
            held = 0
            return pd.DataFrame([row], columns=[c.split()[0] for c in SEGMENT_SCHEMA.split(", ")])

        for batch in batches:
            for at in range(0, len(batch), 64):
                some = batch.iloc[at : at + 64]
                for doc_id, code in zip(some["id"], encoder.encode([t or "" for t in some["text"]])):
                    ids.append(None if pd.isna(doc_id) else int(doc_id))
                    coded.append(code + end)
                    held += len(code) // 4 + 1
                    if held >= SEGMENT_IDS:
                        yield flush()
        if coded:
            yield flush()

    rows = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text"))
    ordered = rows.repartitionByRange("id").sortWithinPartitions("id", "text")
    ordered.mapInPandas(segments, SEGMENT_SCHEMA).write.parquet(path)


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id, start, n_tokens, ids`` of every document; ``start`` counts the ids of all documents before it."""
    stored = spark.read.schema(SEGMENT_SCHEMA).parquet(path)
    # One row for each write task, so it can be sent to every executor.
    parts = stored.groupBy("part").agg(F.sum("n_ids").alias("total"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = parts.select("part", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("offset"))

    def documents(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples(index=False):
                all_ids = decode_segment(row.payload)
                ends = np.cumsum(row.doc_lengths)
                starts = ends - row.doc_lengths
                yield pd.DataFrame(
                    {
                        "doc_id": pd.array(row.doc_ids, dtype="Int64") if None not in row.doc_ids else pd.array([None if pd.isna(x) else int(x) for x in row.doc_ids], dtype="Int64"),
                        "start": starts + row.offset + row.first_id,
                        "n_tokens": row.doc_lengths,
                        "ids": [all_ids[a:b].tobytes() for a, b in zip(starts, ends)],
                    }
                )

    return stored.join(F.broadcast(offsets), "part").mapInPandas(documents, "doc_id long, start long, n_tokens long, ids binary")
