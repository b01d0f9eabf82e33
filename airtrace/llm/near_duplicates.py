"""Near-duplicate classes by consistent weighted sampling over TF-IDF word shingles."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airtrace.llm.common import written
from airtrace.llm.components import components
from airtrace.llm.shingles import mix, shingles
from airtrace.sources.tables import read_table

SLOTS = 1 << 20        # counters of document frequency: a fixed size, whatever the input
SEGMENTS = 64
DRAWS = 1 << 14        # precomputed random draws for each sample
GROUP = 128            # texts handled at once
MARKS = 1 << 26        # bits that mark texts to compare: 8 MB, whatever the input
PART_CHARS, PART_TEXTS = 2_000_000, 2000    # of a band's texts that one task compares with as many others


def _grouped(texts: pd.Series) -> Iterator[list[str]]:
    """Runs of texts of at most GROUP rows and about a million characters."""
    group, size = [], 0
    for text in texts:
        group.append(text or "")
        size += len(group[-1])
        if len(group) == GROUP or size > 1_000_000:
            yield group
            group, size = [], 0
    if group:
        yield group


def shingle_weights(docs: DataFrame, words: int) -> np.ndarray:
    """Inverse document frequency of every hash slot, over all documents, scaled to 0.75 to 1.

    Shingles share SLOTS counters, so the table has a fixed size. The mean load of
    a slot is what chance adds to a count, and everything at or below it counts
    as rare. The narrow scale keeps large groups of near copies together: their
    common shingles are frequent just because the group is large.
    """
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(SLOTS, np.int64)
        for batch in batches:
            for group in _grouped(batch["text"]):
                total += np.bincount(shingles(group, words)[1] % np.uint64(SLOTS), minlength=SLOTS)
        if total.any():
            yield pd.DataFrame({"segment": range(SEGMENTS), "n": [x.tobytes() for x in np.split(total, SEGMENTS)]})

    def add(rows: pd.DataFrame) -> pd.DataFrame:
        total = sum(np.frombuffer(x, np.int64) for x in rows["n"])
        return pd.DataFrame({"segment": rows["segment"][:1], "n": [total.tobytes()]})

    kind = "segment int, n binary"
    parts = docs.select("text").mapInPandas(count, kind).groupBy("segment").applyInPandas(add, kind).toPandas()
    if parts.empty:
        return np.ones(SLOTS, np.float32)
    counts = np.frombuffer(b"".join(parts.sort_values("segment")["n"]), np.int64)
    load = max(1.0, counts.mean())
    return (1 - 0.25 * np.log(np.maximum(counts / load, 1)) / np.log(max(counts.max() / load, 2))).astype(np.float32)


class WeightedSampler:
    """Improved consistent weighted sampling: two texts share a sample with their weighted Jaccard."""

    def __init__(self, idf: np.ndarray, words: int, bands: int, rows: int, seed: int = 7):
        rng = np.random.default_rng(seed)
        shape = (bands * rows, DRAWS)
        self.r = rng.gamma(2, 1, shape).astype(np.float32)
        self.log_c = np.log(rng.gamma(2, 1, shape)).astype(np.float32)
        self.beta = rng.random(shape, np.float32)
        self.idf, self.words, self.bands, self.rows = idf, words, bands, rows

    def weighted(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        owner, h, count = shingles(texts, self.words)
        return owner, h, count * self.idf[h % np.uint64(SLOTS)]

    def keys(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Texts that have shingles, and their key in every band."""
        owner, h, weight = self.weighted(texts)
        if not len(owner):
            return owner, np.zeros((0, self.bands), np.int64)
        first = np.flatnonzero(np.concatenate([[True], owner[1:] != owner[:-1]]))
        sizes = np.diff(np.concatenate([first, [len(owner)]]))
        log_w = np.log(weight).astype(np.float32)
        place = np.arange(len(h))
        picks = []
        for i in range(self.bands * self.rows):
            # Another part of the hash picks the draw of each sample.
            at = ((h * np.uint64(2 * i + 1)) >> np.uint64(50)).astype(np.int64)
            r = self.r[i][at]
            t = np.floor(log_w / r + self.beta[i][at])
            a = self.log_c[i][at] - r * (t - self.beta[i][at] + 1)
            least = np.repeat(np.minimum.reduceat(a, first), sizes)
            best = np.minimum.reduceat(np.where(a == least, place, len(h)), first)
            picks.append(mix(h[best] + t[best].astype(np.int64).astype(np.uint64)))
        key = np.zeros((self.bands, len(first)), np.uint64)
        for i, pick in enumerate(picks):
            key[i // self.rows] = mix(key[i // self.rows] * np.uint64(3) + pick)
        return owner[first], key.T.view(np.int64)

    def similarity(self, a: list[str], b: list[str]) -> np.ndarray:
        """Weighted Jaccard of each pair of texts."""
        owner, h, weight = self.weighted(a + b)
        owner %= len(a)
        order = np.lexsort((h, owner))
        owner, h, weight = owner[order], h[order], weight[order]
        same = np.flatnonzero((owner[1:] == owner[:-1]) & (h[1:] == h[:-1]))
        low = np.bincount(owner[same], np.minimum(weight[same], weight[same + 1]), len(a))
        total = np.bincount(owner, weight, len(a)) - low
        return low / np.maximum(total, 1e-9)

    def links(self, texts: list[str], component: np.ndarray, leads: int, threshold: float) -> list[tuple[int, int]]:
        """Links that join the components of some texts: each of the first ``leads`` texts is compared with all after it.

        Texts of one component, also one joined on the way, need no comparison.
        """
        owner, h, weight = self.weighted(texts)
        weight = weight.astype(np.float64)
        total = np.bincount(owner, weight, len(texts))
        first = np.searchsorted(owner, np.arange(len(texts) + 1))
        terms, term = np.unique(h, return_inverse=True)
        own, component, found = np.zeros(len(terms)), component.copy(), []
        for i in range(min(leads, len(texts) - 1)):
            apart = component[i + 1:] != component[i]
            if not apart.any():
                continue
            mine, rest = slice(first[i], first[i + 1]), slice(first[i + 1], None)
            own[term[mine]] = weight[mine]
            low = np.bincount(owner[rest] - i - 1, np.minimum(own[term[rest]], weight[rest]), len(apart))
            own[term[mine]] = 0
            near = i + 1 + np.flatnonzero(apart & (low >= threshold * np.maximum(total[i] + total[i + 1:] - low, 1e-9)))
            joined, at = np.unique(component[near], return_index=True)
            found += [(i, j) for j in near[at]]
            component[np.isin(component, joined)] = component[i]
        return found


def text_node() -> Column:
    """Identity of a text: equal texts are one node; null counts as empty."""
    return F.md5(F.coalesce("text", F.lit("")))


def marked(rows: DataFrame, nodes: DataFrame) -> DataFrame:
    """The rows whose ``node`` is among ``nodes``, and few others.

    Nodes set bits by hash in bitmaps of a fixed total size, which are broadcast. So
    most texts that need no comparison are left out before any shuffle. Chance hits
    stay in, and a join must follow.
    """
    slot = F.pmod(F.xxhash64("node"), F.lit(MARKS))
    bucket, position = F.bitmap_bucket_number(slot), F.bitmap_bit_position(slot)
    bits = nodes.groupBy(bucket.alias("bucket")).agg(F.bitmap_construct_agg(position).alias("bits"))
    place = F.col("position")
    byte = F.conv(F.hex(F.substring("bits", (place / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    hit = F.getbit(byte, (place % 8).cast("int")) == 1
    return (rows.withColumns({"bucket": bucket, "position": position}).join(F.broadcast(bits), "bucket")
            .where(hit).drop("bucket", "position", "bits"))


def still_apart(keys: DataFrame, joined: DataFrame) -> DataFrame:
    """The texts of all bands that hold several components, dealt into groups to compare.

    Every two texts of a band that lie in different components meet in a group
    (``band``, ``key``, ``part``, ``other``) where one of them has ``lead`` set. Texts of the
    band's largest component never lead, so they are not compared with each other.
    """
    bucket = ["band", "key"]
    shared = written(keys.groupBy(*bucket).agg(F.min("node").alias("low"), F.max("node").alias("high"))
                     .where("low != high").select(*bucket), "shared-bands")
    placed = written(keys.join(shared, bucket).join(joined, "node", "left").select(
        *bucket, "node", "size", F.coalesce("component", "node").alias("component")), "placed")
    sizes = placed.groupBy(*bucket, "component").agg(F.count(F.lit(1)).alias("n"), F.sum("size").alias("size"))
    largest = F.max(F.struct("n", "size", "component"))
    parts = lambda n, size: F.ceil(F.greatest(n / PART_TEXTS, size / PART_CHARS, F.lit(1))).cast("int")
    n, size = F.sum("n"), F.sum("size")
    split = written(sizes.groupBy(*bucket).agg(
        largest["component"].alias("main"), parts(n - largest["n"], size - largest["size"]).alias("parts"),
        parts(n, size).alias("others"), F.count(F.lit(1)).alias("components")).where("components > 1"), "split-bands")
    at = F.xxhash64("node")
    group = lambda part, other: F.struct(part.cast("int").alias("part"), other.cast("int").alias("other"))
    span = lambda n: F.sequence(F.lit(0), F.col(n) - 1)
    part, other = F.pmod(at, "parts"), F.pmod(at, "others")
    met = F.transform(span("parts"), lambda i: group(i, other))
    leading = F.transform(span("others"), lambda j: group(part, j))
    lead = F.col("component") != F.col("main")
    return (placed.join(split, bucket)
            .withColumn("group", F.explode(F.when(lead, F.array_union(met, leading)).otherwise(met)))
            .select(*bucket, "group.part", "group.other", "node", "component",
                    (lead & (part == F.col("group.part"))).alias("lead")))


def linked_texts(docs: DataFrame, threshold: float = 0.8, words: int = 5, bands: int = 12,
                 rows: int = 4) -> DataFrame:
    """Texts that have near duplicates, as ``node`` and the ``component`` they belong to.

    ``docs`` needs ``doc_id`` and ``text``. Two texts are linked if the weighted
    Jaccard similarity of their shingles reaches the threshold; classes are the
    connected groups of links. Equal texts are one node throughout. Texts that
    share a band of samples are first compared with the first and last text of
    that band, and with the first that also shares the next band. That joins most
    of them; those of a band that are still apart are then compared with each
    other. The comparison is exact. At a similarity of 0.8, 99.8% of pairs
    share a band.

    A text without words equals only its copies.
    """
    spark = docs.sparkSession
    own = docs.select("doc_id", "text").withColumn("node", text_node())
    idf = spark.sparkContext.broadcast(shingle_weights(docs, words))

    def sample(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sampler = WeightedSampler(idf.value, words, bands, rows)
        for batch in batches:
            start = 0
            for group in _grouped(batch["text"]):
                at, keys = sampler.keys(group)
                node = batch["node"].to_numpy()[start + at]
                size = np.array([len(t) for t in group])[at]
                following = np.roll(keys, -1, axis=1)
                yield pd.DataFrame({"node": np.repeat(node, bands), "band": np.tile(np.arange(bands), len(at)),
                                    "key": keys.ravel(), "following": following.ravel(),
                                    "size": np.repeat(size, bands)})
                start += len(group)

    keys = written(own.select("node", "text").mapInPandas(
        sample, "node string, band int, key long, following long, size long").distinct(), "band-keys")

    def leaders(by: list[str], ends: list[Column]) -> DataFrame:
        shared = keys.groupBy(*by).agg(F.min("node").alias("first"), F.max("node").alias("last"))
        shared = written(shared.where("first != last"), "band-leaders")
        return keys.join(shared, by).select("node", F.explode(F.array(*ends)).alias("other"))

    pairs = (leaders(["band", "key"], [F.col("first"), F.col("last")])
             .unionAll(leaders(["band", "key", "following"], [F.col("first")]))
             .where("node != other").select(F.least("node", "other").alias("a"), F.greatest("node", "other").alias("b"))
             .distinct())
    pairs = written(pairs, "candidates")

    def texts_of(nodes: DataFrame) -> DataFrame:
        """One text per node: of equal texts, that of one doc_id."""
        numbered = marked(own.withColumn("doc_id", F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), nodes)
        chosen = written(numbered.select("node", "doc_id").join(nodes, "node").groupBy("node")
                         .agg(F.min("doc_id").alias("doc_id")), "chosen")
        return numbered.join(chosen, ["node", "doc_id"]).dropDuplicates(["node"]).select("node", "text")

    texts = texts_of(written(pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct(), "compared"))

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sampler = WeightedSampler(idf.value, words, 1, 1)
        for batch in batches:
            for start in range(0, len(batch), 64):
                part = batch.iloc[start:start + 64]
                near = sampler.similarity(list(part["text_a"]), list(part["text_b"])) >= threshold
                yield part.loc[near, ["a", "b"]]

    side = lambda name: texts.select(F.col("node").alias(name), F.col("text").alias(f"text_{name}"))
    links = pairs.join(side("a"), "a").join(side("b"), "b").mapInPandas(compare, "a string, b string")
    joined = written(components(links), "joined")

    def compare_apart(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["lead", "node"], ascending=[False, True])
        node = rows["node"].to_numpy()
        found = WeightedSampler(idf.value, words, 1, 1).links(
            list(rows["text"]), pd.factorize(rows["component"])[0], int(rows["lead"].sum()), threshold)
        return pd.DataFrame({"a": [node[i] for i, _ in found], "b": [node[j] for _, j in found]}, dtype=object)

    apart = written(still_apart(keys, joined), "apart")
    texts = texts_of(written(apart.select("node").distinct(), "apart-texts"))
    more = apart.join(texts, "node").groupBy("band", "key", "part", "other").applyInPandas(
        compare_apart, "a string, b string")
    return components(joined.select(F.col("component").alias("a"), F.col("node").alias("b")).unionAll(more))


def near_duplicate_classes(docs: DataFrame, threshold: float = 0.8, words: int = 5) -> DataFrame:
    """The near-duplicate class of every document, as ``doc_id`` and ``class_id`` (its smallest doc_id).

    Null and empty texts are equal to each other. Rows that repeat a doc_id with
    another text can lie in two classes. A null doc_id is kept, and is its
    class's id only if no other is there. Extra columns are dropped.
    """
    member = docs.select("doc_id", text_node().alias("node")).join(
        linked_texts(docs, threshold, words), "node", "left").select(
        "doc_id", F.coalesce("component", "node").alias("component"))
    member = written(member, "members")
    least = written(member.groupBy("component").agg(F.min("doc_id").alias("class_id"), F.count(F.lit(1)).alias("n"))
                    .where("n > 1").drop("n"), "classes")
    return member.join(least, "component", "left").select("doc_id", F.coalesce("class_id", "doc_id").alias("class_id"))


def one_of_each(docs: DataFrame, threshold: float = 0.8, words: int = 5) -> DataFrame:
    """The documents without near duplicates: of each class the row with the smallest doc_id stays.

    Of several rows with that doc_id the one with the smallest text hash stays, and of
    wholly equal ones any. A null doc_id stays only if its class has no other.
    """
    rows = docs.select(F.struct("*").alias("row"), text_node().alias("node"))
    place = F.struct(F.col("row.doc_id").isNull().alias("missing"), F.col("row.doc_id").alias("doc_id"), "node")
    grouped = rows.join(written(linked_texts(docs, threshold, words), "linked-texts"), "node", "left").select(
        "row", place.alias("place"), F.coalesce("component", "node").alias("component"))
    chosen = written(grouped.groupBy("component").agg(F.min("place").alias("place")), "chosen-texts")
    same = (F.col("place.node") == F.col("chosen.node")) & F.col("place.doc_id").eqNullSafe(F.col("chosen.doc_id"))
    kept = grouped.join(chosen.withColumnRenamed("place", "chosen"), "component").where(same)
    return kept.dropDuplicates(["component"]).select("row.*")


def run_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate class of every document."""
    return near_duplicate_classes(read_table(spark, folder, "documents"))
