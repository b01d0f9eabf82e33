"""SentencePiece encoding with seeded merge dropout, and lossless decoding."""

from __future__ import annotations

import hashlib
import heapq
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airtrace.llm.shingles import mix
from airtrace.sources.tables import read_table

SPACE = "▁"
CODES = 0x110000  # code points
NONE = np.int32(2 ** 31 - 1)  # the rank of a pair that is no piece
LONG_UNIT = 48  # symbols; longer units are cut one by one
WIDTHS = (4, 6, 8, 10, 12, 16, 24, LONG_UNIT)  # units up to each width are cut together
AT_ONCE = 1 << 20  # characters cut together
STEP = np.uint64(0x9E3779B97F4A7C15)


class DropoutEncoder:
    """Byte-pair merges by score, of which each is skipped if its keyed hash says so.

    A text is cut before every run of spaces and around line feeds: no piece crosses
    these places. The agenda of such a unit holds its possible merges, the best-scored
    and leftmost first. The hash of a merge covers the seed, the text, the unit's place
    in it and the merge's number, so every occurrence of a word is cut in its own way.

    Symbols are numbered: a piece by its id, a character that is no piece by its code
    point after all ids. A space mark in the text itself is such a character.
    """

    def __init__(self, model_file: str, dropout: float, seed: int):
        import sentencepiece
        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        self.size = model.get_piece_size()
        self.bytes, self.byte_ids, ids = [b""] * self.size, np.zeros(256, np.int32), {}
        for i in range(self.size):
            piece = model.id_to_piece(i)
            if model.is_byte(i):
                value = int(piece[3:5], 16)
                self.byte_ids[value], self.bytes[i] = i, bytes([value])
            elif not (model.is_control(i) or model.is_unknown(i) or model.is_unused(i)):
                ids[piece] = i
                self.bytes[i] = piece.replace(SPACE, " ").encode()
        self.end = self.size + CODES  # stands behind the last symbol of a unit
        self.symbols = np.arange(self.size, self.end, dtype=np.int32)
        for piece, i in ids.items():
            if len(piece) == 1 and piece != SPACE:
                self.symbols[ord(piece)] = i
        self.symbols[ord(" ")] = ids.get(SPACE, self.size + ord(" "))
        self.pieces = np.array(sorted(ids.values(), key=lambda i: -model.get_score(i)), np.int32)
        self._hash_pairs(ids)
        self.limit = np.uint64(min(int(dropout * 2 ** 64), 2 ** 64 - 1))
        self.key = seed.to_bytes(8, "little", signed=True)

    def _symbol(self, piece: str, ids: dict[str, int]) -> int | None:
        if len(piece) == 1 and piece not in ids:
            return self.size + ord(" " if piece == SPACE else piece)
        return ids.get(piece)

    def _hash_pairs(self, ids: dict[str, int]) -> None:
        """All pairs of symbols that make a piece: as a dictionary, and as arrays with open addressing."""
        rank = np.zeros(self.size, np.int32)
        rank[self.pieces] = np.arange(len(self.pieces))
        pairs = {}
        for piece, i in ids.items():
            for k in range(1, len(piece)):
                a, b = self._symbol(piece[:k], ids), self._symbol(piece[k:], ids)
                if a is not None and b is not None:
                    pairs[a * (self.end + 1) + b] = int(rank[i])
        self.rank_of = pairs
        self.bits = max(4, (4 * len(pairs)).bit_length())
        self.pairs = np.full((1 << self.bits) + len(pairs), -1, np.int64)
        self.ranks = np.full(len(self.pairs), NONE)
        keys = np.fromiter(pairs, np.int64, len(pairs))
        for key, slot, r in zip(keys.tolist(), self._slots(keys).tolist(), pairs.values()):
            while self.pairs[slot] >= 0:
                slot += 1
            self.pairs[slot], self.ranks[slot] = key, r

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        return ((keys.astype(np.uint64) * STEP) >> np.uint64(64 - self.bits)).astype(np.int64)

    def _rank(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Rank of each pair of symbols as a merge, the best at 0."""
        keys = a.astype(np.int64) * (self.end + 1) + b
        slots = self._slots(keys)
        found = self.pairs[slots]
        out = np.where(found == keys, self.ranks[slots], NONE)
        left = np.flatnonzero((found != keys) & (found >= 0))
        while len(left):
            slots[left] += 1
            found = self.pairs[slots[left]]
            hit = found == keys[left]
            out[left[hit]] = self.ranks[slots[left[hit]]]
            left = left[~hit & (found >= 0)]
        return out

    def _cut_long(self, symbols: np.ndarray, key: np.uint64) -> list[int]:
        """The agenda of one unit as a heap of ranks and places."""
        symbols, n, none = symbols.tolist(), len(symbols), int(NONE)
        ranks = self._rank(np.array(symbols[:-1], np.int32), np.array(symbols[1:], np.int32)).tolist() + [none]
        agenda = [(r, i) for i, r in enumerate(ranks) if r != none]
        before, after = list(range(-1, n - 1)), list(range(1, n + 1))
        heapq.heapify(agenda)
        skipped, tried = self._skipped(np.full(3 * n, key), np.arange(3 * n)).tolist(), 0
        while agenda:
            r, i = heapq.heappop(agenda)
            if ranks[i] != r:
                continue
            tried += 1
            if skipped[tried - 1]:
                ranks[i] = none
                continue
            j = after[i]
            symbols[i], symbols[j], ranks[j] = int(self.pieces[r]), -1, none
            after[i] = k = after[j]
            if k < n:
                before[k] = i
            for left, right in ((before[i], i), (i, k)):
                if left >= 0:
                    key = symbols[left] * (self.end + 1) + symbols[right] if right < n else -1
                    ranks[left] = r = self.rank_of.get(key, none)
                    if r != none:
                        heapq.heappush(agenda, (r, left))
        return [s for s in symbols if s >= 0]

    def _skipped(self, keys: np.ndarray, tried: np.ndarray) -> np.ndarray:
        return mix(keys + (tried.astype(np.uint64) + np.uint64(1)) * STEP) < self.limit

    def _cut(self, symbols: np.ndarray, keys: np.ndarray) -> np.ndarray:
        """The agendas of many units at once, one to a row; each round settles a merge of every unit."""
        out, rows, wide = np.empty_like(symbols), np.arange(len(symbols)), symbols.shape[1]
        # Both ends are padded, so that every symbol has a neighbour on either side.
        padded = np.full((len(symbols), wide + 2), self.end, np.int32)
        padded[:, 1:-1] = symbols
        ranks = np.full((len(symbols), wide + 1), NONE)
        ranks[:, 1:-1] = self._rank(symbols[:, :-1].ravel(), symbols[:, 1:].ravel()).reshape(len(symbols), -1)
        columns, tried = np.arange(wide + 2), 0
        while len(rows):
            at = ranks.argmin(1)
            r = ranks.ravel()[np.arange(0, ranks.size, wide + 1) + at]
            live = r != NONE
            if not live.all():
                out[rows[~live]] = padded[~live, 1:-1]
                rows, padded, ranks, keys, at, r = (x[live] for x in (rows, padded, ranks, keys, at, r))
            skip = self._skipped(keys, np.full(len(rows), tried))
            tried += 1
            # Symbols and ranks behind a merge move up by one place; a skipped one only loses its rank.
            moved = columns + ((columns > at[:, None]) & ~skip[:, None])
            moved[:, -1] = wide + 1
            line = np.arange(len(rows))
            padded = padded.ravel()[moved + line[:, None] * (wide + 2)]
            ranks = ranks.ravel()[np.minimum(moved[:, :-1], wide) + line[:, None] * (wide + 1)]
            ranks[skip, at[skip]] = NONE
            line, at = line[~skip], at[~skip]
            padded[line, at] = piece = self.pieces[r[~skip]]
            before, behind = padded[line, at - 1], padded[line, at + 1]
            ranks[np.concatenate([line, line]), np.concatenate([at - 1, at])] = self._rank(
                np.concatenate([before, piece]), np.concatenate([piece, behind]))
        return out

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of each text; an empty text has none."""
        out, start, size = [], 0, 0
        for i, text in enumerate(texts):
            size += len(text) + 1
            if size > AT_ONCE or i == len(texts) - 1:
                out += self._encode(texts[start:i + 1])
                start, size = i + 1, 0
        return out

    def _encode(self, texts: list[str]) -> list[np.ndarray]:
        lengths = np.array([len(t) + 1 if t else 0 for t in texts])
        codes = np.frombuffer("".join([" " + t for t in texts if t]).encode("utf-32-le"), np.uint32)
        if not len(codes):
            return [np.zeros(0, np.int32) for _ in texts]
        first = np.cumsum(lengths) - lengths
        space, feed = codes == 32, codes == 10
        begins = feed.copy()
        begins[1:] |= feed[:-1] | (space[1:] & ~space[:-1])
        begins[first[lengths > 0]] = True
        starts = np.flatnonzero(begins)
        sizes = np.diff(np.append(starts, len(codes)))
        owner = np.searchsorted(first + lengths, starts, "right")
        digests = np.array([int.from_bytes(hashlib.blake2b(t.encode(), digest_size=8, key=self.key).digest(), "little")
                            for t in texts], np.uint64)
        place = np.arange(len(starts)) - np.searchsorted(owner, owner)
        keys = mix(digests[owner] + place.astype(np.uint64) * STEP)
        symbols = np.append(self.symbols[codes], np.full(LONG_UNIT, self.end, np.int32))
        counts, found = np.zeros(len(starts), np.int64), []
        for width in WIDTHS:
            at = np.flatnonzero((sizes <= width) & (counts == 0))
            if len(at):
                unit = symbols[starts[at, None] + np.arange(width)]
                unit[np.arange(width) >= sizes[at, None]] = self.end
                unit = self._cut(unit, keys[at])
                counts[at] = (unit != self.end).sum(1)
                found.append((at, unit))
        for i in np.flatnonzero(counts == 0):
            unit = np.array([self._cut_long(symbols[starts[i]:starts[i] + sizes[i]], keys[i])], np.int32)
            counts[i] = unit.shape[1]
            found.append((np.array([i]), unit))
        ends = np.cumsum(counts)
        flat = np.zeros(ends[-1], np.int32)
        for at, unit in found:
            held = unit != self.end
            flat[((ends - counts)[at, None] + np.arange(unit.shape[1]))[held]] = unit[held]
        per_text = np.bincount(owner, counts, len(texts)).astype(np.int64)
        flat, per_text = self._as_bytes(flat, per_text)
        return np.split(flat, np.cumsum(per_text)[:-1])

    def _as_bytes(self, flat: np.ndarray, per_text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Characters that are no piece become the pieces of their bytes."""
        odd = np.flatnonzero(flat >= self.size)
        if not len(odd):
            return flat, per_text
        codes, which = np.unique(flat[odd] - self.size, return_inverse=True)
        coded = [chr(c).encode() for c in codes]
        sizes = np.ones(len(flat), np.int64)
        sizes[odd] = np.array([len(c) for c in coded])[which]
        starts = np.cumsum(sizes) - sizes
        out = np.repeat(flat, sizes)
        for k in range(4):
            value = np.array([self.byte_ids[c[k]] if k < len(c) else -1 for c in coded])[which]
            out[starts[odd[value >= 0]] + k] = value[value >= 0]
        text = np.repeat(np.arange(len(per_text)), per_text)
        return out, np.bincount(text, sizes, len(per_text)).astype(np.int64)

    def decode(self, ids: list[int]) -> str:
        return b"".join([self.bytes[i] for i in ids]).decode()[1:]


@lru_cache(1)
def shared_encoder(model_file: str, dropout: float, seed: int) -> DropoutEncoder:
    """The encoder of this worker process, kept for later tasks."""
    return DropoutEncoder(model_file, dropout, seed)


def encode_documents(docs: DataFrame, model_file: str, dropout: float = 0.1, seed: int = 1) -> DataFrame:
    """Encode every text (``doc_id``, ``text``) with merge dropout.

    Returns ``doc_id``, ``ids`` and ``lossless`` (the ids decode to the text).
    Every occurrence of a word is cut anew, also within a document; another
    seed gives other cuts, the same seed the same ones. Without
    dropout the ids are those of plain encoding, except that a space mark in the
    text itself is kept as bytes.

    A null or empty text has no ids. Repeated rows are encoded alike. Extra
    columns are dropped.
    """
    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = shared_encoder(model_file, dropout, seed)
        for batch in batches:
            for start in range(0, len(batch), 500):
                part = batch.iloc[start:start + 500]
                texts = [t or "" for t in part["text"]]
                ids = encoder.encode(texts)
                same = [encoder.decode(i.tolist()) == t for i, t in zip(ids, texts)]
                yield pd.DataFrame({"doc_id": part["doc_id"].to_numpy(), "ids": ids, "lossless": same})

    # Document ids travel as text: pandas would turn a column of integers and nulls into floats.
    coded = docs.select(F.col("doc_id").cast("string"), "text").mapInPandas(
        encode, "doc_id string, ids array<int>, lossless boolean")
    return coded.withColumn("doc_id", F.col("doc_id").cast(docs.schema["doc_id"].dataType))


def run_subwords(spark: SparkSession, folder: str) -> DataFrame:
    """Every document as subword ids, with a tenth of the merges skipped."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return encode_documents(read_table(spark, folder, "documents"), model)
