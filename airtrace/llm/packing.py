"""Packing of tokenised documents into training windows of several lengths."""

from __future__ import annotations

import base64
import os
import re
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airtrace.sources.tables import read_table

# The published split pattern of the byte-level vocabulary.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

COLUMNS = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset", "window", "step_group"]


# The fast encoder's pattern matching runs out of stack in white space of about a million characters.
LONG_SPACE = re.compile(r"\s{100000}")


def load_encoder(folder: str) -> Callable[[str], list[int]]:
    """The byte-level BPE encoder of ``byte_bpe_50k``; a special token's name in a text is that token.

    Texts with very long white space go through the slower library, which gives the same ids.
    """
    import tiktoken
    from tokenizers import Tokenizer
    with open(os.path.join(folder, "byte_bpe_50k.tiktoken"), "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    slow = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    special = {token.content: i for i, token in slow.get_added_tokens_decoder().items()}
    fast = tiktoken.Encoding("byte_bpe_50k", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)

    def encode(text: str) -> list[int]:
        if len(text) < 100_000 or not LONG_SPACE.search(text):
            return fast.encode(text, allowed_special="all") if any(map(text.__contains__, special)) \
                else fast.encode_ordinary(text)
        return slow.encode(text, add_special_tokens=False).ids

    return encode


class Packer:
    """Packs the documents of one partition; keeps only what no window has taken yet.

    A document's full long windows are cut off at once. Its rest is routed to the
    shortest tier that holds it. Each tier packs its own windows around its own
    documents; the gap of a window is filled from the shorter tiers, cutting the last
    piece to fit.

    Windows go to the first step group with room for them. All windows are powers of
    two, so groups fill up exactly, whatever tiers they mix.
    """

    def __init__(self, tiers: tuple[int, ...], first_id: int, group_tokens: int):
        self.tiers, self.long = tuple(sorted(tiers)), max(tiers)
        self.waiting: dict[int, list] = {t: [] for t in self.tiers}
        self.held = dict.fromkeys(self.tiers, 0)  # tokens that wait in each tier
        self.own, self.lent = dict.fromkeys(self.tiers, 0), dict.fromkeys(self.tiers, 0)  # and where the others went
        self.next_id, self.next_group, self.group_tokens = first_id, first_id, group_tokens
        self.room: dict[int, int] = {}
        self.rows: list[tuple] = []

    @property
    def tokens(self) -> int:
        return sum(self.held.values())

    def add(self, doc_id, ids: np.ndarray) -> None:
        full = len(ids) // self.long * self.long
        for start in range(0, full, self.long):
            self._emit([(doc_id, start, ids[start:start + self.long], len(ids))])
        if full < len(ids):
            self._wait(doc_id, full, ids[full:], len(ids))

    def _wait(self, doc_id, start: int, ids: np.ndarray, total: int) -> None:
        tier = next(t for t in self.tiers if len(ids) <= t)
        self.waiting[tier].append((doc_id, start, ids, total))
        self.held[tier] += len(ids)

    def _pop(self, tier: int):
        piece = self.waiting[tier].pop()
        self.held[tier] -= len(piece[2])
        return piece

    def _take(self, window: int, room: int):
        """A waiting piece for a gap: a whole one of the longest shorter tier that fits, else one cut to fit.

        A tier lends to longer windows no more than it puts into its own.
        """
        fits = [t for t in self.tiers if t < window and t <= room and self.waiting[t] and self.lent[t] <= self.own[t]]
        tier = max(fits) if fits else window if self.waiting[window] else max(self.tiers, key=self.held.get)
        if not self.waiting[tier]:
            return None
        doc_id, start, ids, total = self._pop(tier)
        if len(ids) > room:
            self._wait(doc_id, start + room, ids[room:], total)
            ids = ids[:room]
        (self.own if tier == window else self.lent)[tier] += len(ids)
        return doc_id, start, ids, total

    def pack(self, window: int) -> None:
        """Fill one window: a document of its own tier first, then whatever fits the gap."""
        pieces, room = [], window
        if self.waiting[window]:
            pieces.append(self._pop(window))
            room -= len(pieces[0][2])
            self.own[window] += len(pieces[0][2])
        while room and (piece := self._take(window, room)):
            pieces.append(piece)
            room -= len(piece[2])
        self._emit(pieces)

    def drain(self, keep: int) -> None:
        """Pack windows until at most ``keep`` tokens wait, each time of the tier with most of them.

        So every tier gets windows of its own, and all keep documents to fill gaps with.
        """
        while self.tokens > keep:
            self.pack(max(self.tiers, key=self.held.get))

    def finish(self) -> None:
        self.drain(self.long)
        for window in reversed(self.tiers):
            while self.tokens >= window:
                self.pack(window)
        if self.tokens:
            self._emit([self._pop(t) for t in self.tiers for _ in range(len(self.waiting[t]))])

    def _emit(self, pieces: list) -> None:
        length = sum(len(p[2]) for p in pieces)
        window = length if length & (length - 1) == 0 else self.long
        group = next((g for g, room in self.room.items() if room >= window), None)
        if group is None:
            group, self.next_group = self.next_group, self.next_group + 1
            self.room[group] = self.group_tokens
        self.room[group] -= window
        if not self.room[group]:
            del self.room[group]
        offset = 0
        for doc_id, start, ids, total in pieces:
            self.rows.append((doc_id, start, len(ids), zlib.crc32(ids.astype("<u4").tobytes()), total,
                              self.next_id, offset, window, group))
            offset += len(ids)
        self.next_id += 1

    def taken(self) -> pd.DataFrame:
        rows, self.rows = self.rows, []
        return pd.DataFrame(rows, columns=COLUMNS)


def pack_documents(docs: DataFrame, tokenizer_dir: str, tiers: tuple[int, ...] = (128, 256, 512, 1024),
                   end_id: int = 0, group_tokens: int = 65_536) -> DataFrame:
    """Tokenise documents and pack all ids into windows of the given lengths.

    Each document (``doc_id``, ``text``) becomes its ids and ``end_id``; every id
    lies in exactly one piece. Returns one row per piece: ``doc_id``, ``start``,
    ``length``, ``ids_crc32`` (of little-endian 32-bit ids), ``doc_tokens``,
    ``sequence_id``, ``offset``, ``window`` (the sequence's padded length) and
    ``step_group``: groups of one partition's sequences, of all lengths, that each hold
    exactly ``group_tokens`` tokens but for the last ones, so training steps built from
    them weigh the same. Tiers and ``group_tokens`` are powers of two.

    Every partition packs its own documents, so no ids are shuffled; at most one
    sequence a partition is padded. A null or empty text is its end id alone.
    Repeated rows are packed each. Extra columns are dropped.
    """
    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode = load_encoder(tokenizer_dir)
        packer = Packer(tiers, TaskContext.get().partitionId() << 40, group_tokens)
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                ids = encode(text or "")
                ids.append(end_id)
                packer.add(doc_id, np.array(ids, np.uint32))
                packer.drain(64 * packer.long)
                if len(packer.rows) >= 20_000:
                    yield packer.taken()
        packer.finish()
        yield packer.taken()

    # Ids travel as text: pandas would turn a column of integers and nulls into floats.
    packed = docs.select(F.col("doc_id").cast("string"), "text").mapInPandas(
        pack, "doc_id string, start long, length long, ids_crc32 long, doc_tokens long, "
              "sequence_id long, offset long, window long, step_group long")
    return packed.withColumn("doc_id", F.col("doc_id").cast(docs.schema["doc_id"].dataType))


def run_packing(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of at most 1024 tokens."""
    return pack_documents(read_table(spark, folder, "documents"), os.environ["TOKENIZER_DIR"])
