"""Similarity digests: rare byte windows of a text, kept in chained Bloom filters."""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airtrace.llm.common import parts_for
from airtrace.sources.tables import read_table

WINDOW = 64           # bytes of a feature, and features of a selection window
LEAST_WINS = 16       # selection windows that a feature must win
BITS, HASHES = 2048, 5
PER_FILTER = 160      # features in a filter before the next one begins
TYPICAL = 700         # entropy of ordinary prose, in thousandths of the greatest possible
GROUP_BYTES = 1 << 18
END = b"\xff"         # a byte that UTF-8 text never holds

# c * log2(c) for each count, in 2^-20 steps, so that running sums stay exact.
TERMS = np.round(np.array([c * np.log2(c) if c else 0 for c in range(WINDOW + 1)]) * (1 << 20)).astype(np.int64)
MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def _entropies(data: np.ndarray) -> np.ndarray:
    """Entropy of every byte window, 0 to 1000, from counts that change by one byte a step."""
    n = len(data)
    ahead, behind = np.zeros(n, np.uint8), np.zeros(n, np.uint8)
    for d in range(1, WINDOW):
        same = (data[d:] == data[:-d]).view(np.uint8)
        ahead[:-d] += same
        behind[d:] += same
    start = TERMS[np.bincount(data[:WINDOW], minlength=256)].sum()
    leaving, entering = ahead[:n - WINDOW], behind[WINDOW:]
    gain = np.diff(TERMS)
    steps = gain[entering] - gain[leaving]
    sums = np.concatenate([[start], start + np.cumsum(steps)])
    return ((6 - sums / (WINDOW << 20)) * (1000 / 6)).astype(np.int64)


def _features(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of the selected windows and the text each lies in.

    A window's rarity is its entropy's distance from that of ordinary prose. Of
    each run of neighbouring windows the rarest, first one wins. Only runs that lie
    wholly inside one text count, so its neighbours have no influence.
    """
    place = np.arange(len(data) - WINDOW + 1)
    key = ((1000 - np.abs(_entropies(data) - TYPICAL)) << 40) | place
    for step in (1, 2, 4, 8, 16, 32):
        key = np.minimum(key[:-step], key[step:])
    winner = key & ((1 << 40) - 1)
    last = ends - 2 * WINDOW + 2    # from here on a run would reach into the next text
    edge = np.unique(np.concatenate([starts, last, np.flatnonzero(np.diff(winner)) + 1]))
    texts = np.searchsorted(starts, edge[:-1], "right") - 1
    won = winner[edge[:-1]]
    inside = (np.diff(edge) >= LEAST_WINS) & (edge[:-1] < last[texts])
    places, texts = won[inside], texts[inside]
    none = np.setdiff1d(np.arange(len(starts)), texts)
    texts = np.concatenate([texts, none])
    order = np.argsort(texts, kind="stable")
    return np.concatenate([places, starts[none]])[order], texts[order]


def _ring(text: bytes) -> bytes:
    """The text, a mark for its end, and its start again (and again, if short), so that every byte lies in full windows."""
    text += END
    ahead = 2 * WINDOW + LEAST_WINS
    return text + (text[:ahead] * -(-ahead // len(text[:ahead])))[:ahead]


def _filters(texts: list[bytes]) -> list[np.ndarray]:
    """The filters of some non-empty texts."""
    texts = [_ring(t) for t in texts]
    data = np.frombuffer(b"".join(texts), np.uint8)
    ends = np.cumsum([len(t) for t in texts])
    starts = np.concatenate([[0], ends[:-1]])
    places, owner = _features(data, starts, ends)
    words = np.ascontiguousarray(data[places[:, None] + np.arange(WINDOW)]).view("<u8")
    h = np.zeros(len(places), np.uint64)
    for i in range(words.shape[1]):
        h = (h ^ words[:, i]) * MULTIPLIER
        h ^= h >> np.uint64(29)
    first = np.searchsorted(owner, np.arange(len(texts)))
    counts = np.diff(np.concatenate([first, [len(owner)]]))
    sizes = -(-counts // PER_FILTER)
    base = np.cumsum(sizes) - sizes
    row = base[owner] + (np.arange(len(owner)) - first[owner]) // PER_FILTER
    bits = np.zeros((sizes.sum(), BITS), bool)
    for i in range(HASHES):
        bits[row, (h >> np.uint64(11 * i + 8)) & np.uint64(BITS - 1)] = True
    packed = np.packbits(bits, axis=1)
    return [packed[b:b + s] for b, s in zip(base, sizes)]


def digest(texts: list[bytes]) -> list[np.ndarray]:
    """One array of filters per text; none for an empty text."""
    out, group, size = [None] * len(texts), [], 0
    for i, text in enumerate(texts):
        if text:
            group.append(i)
            size += len(text)
        else:
            out[i] = np.zeros((0, BITS // 8), np.uint8)
        if group and (size >= GROUP_BYTES or i == len(texts) - 1):
            for j, filters in zip(group, _filters([texts[j] for j in group])):
                out[j] = filters
            group, size = [], 0
    if group:
        for j, filters in zip(group, _filters([texts[j] for j in group])):
            out[j] = filters
    return out


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Shared bits beyond chance, as a share of what could be shared; 0 to 1.

    Each filter of the longer digest counts with its best match in the other.
    """
    if not len(a) or not len(b):
        return float(len(a) == len(b))
    if len(a) < len(b):
        a, b = b, a
    in_a, in_b = (np.bitwise_count(x).sum(1, dtype=np.int64) for x in (a, b))
    common = np.array([np.bitwise_count(x & b).sum(1, dtype=np.int64) for x in a])
    chance = in_a[:, None] * in_b[None, :] / BITS
    most = np.maximum(in_a[:, None], in_b[None, :])
    share = np.clip((common - chance) / np.maximum(most - chance, 1e-9), 0, 1).max(1)
    return float((share * in_a).sum() / in_a.sum())


def _compare(texts: list[str], following: str) -> dict[str, list]:
    """Digest texts that follow one another, their edited forms, and compare."""
    after = texts[1:] + [following]
    cut = [len(t) // 3 for t in texts]
    edited = [(t[:len(t) - c] + n[:c]).encode() for t, n, c in zip(texts, after, cut)]
    own = digest([t.encode() for t in texts + [following]])
    changed = digest(edited)
    coded = lambda filters: base64.b64encode(filters.tobytes()).decode()
    return {"n_chars": [len(t) for t in texts], "edited_sha256": [hashlib.sha256(e).hexdigest() for e in edited],
            "fingerprint": [coded(f) for f in own[:-1]], "edited_fingerprint": [coded(f) for f in changed],
            "near_edited": [likeness(a, b) for a, b in zip(own, changed)],
            "near_next": [likeness(a, b) for a, b in zip(own, own[1:])]}


def _in_order(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Compare each row with the next one; a block ends with the first row of the following block."""
    ids, texts, block, closed, size = [], [], None, True, 0
    for batch in batches:
        for at, own, doc_id, text in zip(batch["block"], batch["own"], batch["doc_id"], batch["text"]):
            if at != block:
                block, closed = at, False
            if closed:
                continue
            text = text or ""
            if texts and (not own or size > 4 * GROUP_BYTES):
                yield pd.DataFrame({"doc_id": ids} | _compare(texts, text))
                ids, texts, size = [], [], 0
            if own:
                ids.append(doc_id)
                texts.append(text)
                size += len(text)
            closed = not own


def compare_digests(docs: DataFrame, block_chars: int = 128_000_000) -> DataFrame:
    """Digest each text and an edited form of it, and compare with both neighbours.

    ``docs`` needs an integer ``doc_id`` and ``text``. The next document is the one
    of the next smaller doc_id; after the last comes the first. In the edited
    text the last third of the characters is replaced by the start of the next
    document. Returns ``doc_id``, ``n_chars``, ``edited_sha256``, ``fingerprint``,
    ``edited_fingerprint``, ``near_edited`` and ``near_next``.

    Documents are dealt into ranges of doc_id, and only each range's first row is
    sent to the range before it as well, so texts are shuffled once.

    A null text counts as empty; an empty text has an empty digest, which is like
    another empty one (1) and unlike all others (0). Null doc_ids come last,
    rows that share a doc_id are ordered by text. Extra columns are dropped.
    """
    spark = docs.sparkSession
    at = F.coalesce(F.col("doc_id").cast("long"), F.lit(-(1 << 63)))
    n = parts_for(docs, F.length("text"), block_chars)
    cuts = docs.agg(F.percentile_approx(at, [i / n for i in range(1, n)] or [0.5], 100 * n)).first()[0] or []
    cuts = np.unique(np.array(cuts, np.int64))

    @F.pandas_udf("int")
    def block_of(ids: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(cuts, ids.to_numpy(), "right"), dtype="int32")

    rows = docs.select(at.alias("at"), F.col("doc_id").cast("string"), "text").withColumn("block", block_of("at"))
    # One row per block: their number is fixed by n above.
    heads = sorted(tuple(r) for r in rows.groupBy("block").agg(F.max("at")).collect())
    guests = [(head, heads[(i + 1) % len(heads)][0]) for i, (_, head) in enumerate(heads)]
    target = F.broadcast(spark.createDataFrame(guests, "head long, guest_of int"))
    rows = (rows.join(target, F.col("at") == F.col("head"), "left")
            .withColumn("to", F.explode(F.array_compact(F.array(
                F.struct(F.col("block").alias("block"), F.lit(True).alias("own")),
                F.when(F.col("guest_of").isNotNull(),
                       F.struct(F.col("guest_of").alias("block"), F.lit(False).alias("own")))))))
            .select("to.block", "to.own", "at", "doc_id", "text"))
    done = (rows.repartition(n, "block").sortWithinPartitions("block", F.desc("own"), F.desc("at"), "text")
            .drop("at").mapInPandas(_in_order, "doc_id string, n_chars long, edited_sha256 string, fingerprint string, "
                                    "edited_fingerprint string, near_edited double, near_next double"))
    return done.withColumn("doc_id", F.col("doc_id").cast(docs.schema["doc_id"].dataType))


def run_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of all documents, with their likeness to an edited text and to the next document."""
    return compare_digests(read_table(spark, folder, "documents"))
