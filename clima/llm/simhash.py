"""SimHash near-duplicate groups with BK-trees.

A document's fingerprint has one bit for each bit of its shingles' 64-bit hashes, set where more than half of the
hashes have it set. Documents whose fingerprints differ in at most ``radius`` bits are linked, and a group is
everything reachable over links.

Only distinct fingerprints are compared. Their bits are cut into ``radius + 2`` parts: two fingerprints within the
radius agree in at least two whole parts, so each pair of parts deals fingerprints into shards, and every link lies
in some shard. A shard's fingerprints form BK-trees, in which children are keyed by their Hamming distance to the
parent and a search follows only edges within the radius. Shards are cut into blocks of bounded size; each block's
tree is sent to every block of its shard. Within a block only the links that join groups are kept, so copies and
dense groups never yield all their pairs; the links are then joined over the whole corpus by repeated shuffles.

Rows: a null or empty text has no words and the fingerprint 0, linked like any other. A text with fewer words than
a shingle is one shingle. Repeated rows share a fingerprint and hence a group. An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clima.session import materialize

SEED = 42
#: Fingerprints of one shard that form one tree.
BLOCK_ROWS = 1024


def fingerprint(text: str | None, shingle_words: int) -> int:
    """SimHash of the lower-cased text's word shingles, repeats included, as an unsigned 64-bit number."""
    words = text.encode().lower().split() if isinstance(text, str) else []
    if not words:
        return 0
    line, digest = b" ".join(words), xxhash.xxh64_intdigest
    starts = list(accumulate((len(w) + 1 for w in words), initial=0))
    count = max(1, len(words) - shingle_words + 1)
    ends = starts[min(shingle_words, len(words)):]
    hashes = np.fromiter((digest(line[a:b - 1], SEED) for a, b in zip(starts, ends)), np.uint64, count)
    ones = np.zeros(64, np.int64)
    for at in range(0, count, 65_536):
        part = hashes[at:at + 65_536]
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.uint32)
    return int(np.packbits(2 * ones > count).view(np.uint64)[0])


def fingerprints(docs: DataFrame, shingle_words: int, id_col: str, text_col: str) -> DataFrame:
    """``id`` and ``print`` (the fingerprint's bits as a signed long) of every row."""
    def printed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            prints = np.array([fingerprint(t, shingle_words) for t in rows["text"]], np.uint64)
            yield pd.DataFrame({"id": rows["id"], "print": prints.view(np.int64)})

    return docs.selectExpr(f"`{id_col}` AS id", f"`{text_col}` AS text").mapInPandas(printed, "id long, print long")


class HammingTree:
    """A BK-tree of 64-bit numbers: each child hangs on its Hamming distance to the parent."""

    def __init__(self) -> None:
        self.root: tuple[int, dict] | None = None

    def add(self, value: int) -> None:
        if self.root is None:
            self.root = value, {}
            return
        node, children = self.root
        while distance := (node ^ value).bit_count():
            if distance not in children:
                children[distance] = value, {}
                return
            node, children = children[distance]

    def within(self, value: int, radius: int) -> list[int]:
        """All members at most ``radius`` bits from ``value``."""
        found, open_ = [], [self.root] if self.root else []
        while open_:
            node, children = open_.pop()
            distance = (node ^ value).bit_count()
            if distance <= radius:
                found.append(node)
            open_ += [child for edge, child in children.items() if abs(edge - distance) <= radius]
        return found


def joining_links(left: list[int], right: list[int], radius: int) -> list[tuple[int, int]]:
    """Links between two blocks (or within one, if ``right`` is empty), without those between members that earlier
    links already join."""
    leader: dict[int, int] = {}

    def top(value: int) -> int:
        while (above := leader.get(value, value)) != value:
            leader[value] = leader.get(above, above)
            value = above
        return value

    tree, links = HammingTree(), []
    for value in left if right else ():
        tree.add(value)
    for value in right or left:
        for near in tree.within(value, radius):
            a, b = top(value), top(near)
            if a != b:
                leader[a] = b
                links.append((value, near))
        if not right:
            tree.add(value)
    return links


def shard_keys(value: Column, radius: int) -> Column:
    """One key for each two whole parts of a fingerprint: the pair's number and the parts' bits."""
    parts = radius + 2
    cuts = [64 * i // parts for i in range(parts + 1)]
    mask = lambda i: ((1 << cuts[i + 1]) - (1 << cuts[i])) - (1 << 64 if cuts[i + 1] == 64 else 0)
    return F.array(*[F.struct(F.lit(n).alias("pair"), value.bitwiseAND(F.lit(mask(i) | mask(j))).alias("bits"))
                     for n, (i, j) in enumerate(combinations(range(parts), 2))])


def near_links(prints: DataFrame, radius: int) -> DataFrame:
    """Links ``a, b`` that join all fingerprints within ``radius`` bits; ``prints`` holds each ``print`` once."""
    keyed = prints.select("print", F.explode(shard_keys(F.col("print"), radius)).alias("key")).select("print", "key.*")
    sizes = keyed.groupBy("pair", "bits").count().where("count > 1")
    shards = materialize(sizes.selectExpr("pair", "bits", f"cast(ceil(count / {BLOCK_ROWS}) AS int) AS blocks"), "shards")
    dealt = keyed.join(shards, ["pair", "bits"]).withColumn("own", F.pmod(F.xxhash64("print"), "blocks").cast("int"))
    met = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).select(
        "pair", "bits", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), "own", "print")
    side = lambda name: F.collect_list(F.when(F.col("own") == F.col(name), F.col("print")))
    pairs = met.groupBy("pair", "bits", "low", "high").agg(side("low").alias("left"), side("high").alias("right"))

    def linked(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            found = []
            for left, right, one in zip(rows["left"], rows["right"], rows["low"] == rows["high"]):
                unsigned = lambda values: np.asarray(values, np.int64).view(np.uint64).tolist()
                if one or len(left) and len(right):
                    found += joining_links(unsigned(left), [] if one else unsigned(right), radius)
            both = np.array(found, np.uint64).reshape(-1, 2).view(np.int64)
            yield pd.DataFrame({"a": both[:, 0], "b": both[:, 1]})

    return pairs.select("low", "high", "left", "right").mapInPandas(linked, "a long, b long")


def connected(links: DataFrame) -> DataFrame:
    """``node, label``: the smallest node reachable from each node of the links ``a, b``.

    Every round a node takes the smallest label of its neighbours and then that label's own label, so labels travel
    twice as far each round. Rounds end when no label changes.
    """
    edges = materialize(links.select("a", "b").union(links.select("b", "a")).distinct(), "edges")
    labels = materialize(edges.groupBy(F.col("a").alias("node")).agg(F.least("node", F.min("b")).alias("label")), "labels")
    while True:
        near = edges.join(labels.withColumnRenamed("node", "b"), "b").groupBy(F.col("a").alias("node")).agg(
            F.min("label").alias("near"))
        lower = labels.join(near, "node").select("node", F.col("label").alias("was"), F.least("label", "near").alias("via"))
        jump = labels.select(F.col("node").alias("via"), F.col("label").alias("beyond"))
        step = materialize(lower.join(jump, "via", "left").select(
            "node", F.least("via", "beyond").alias("label"), "was"), "labels")
        labels = step.drop("was")
        if step.where("label < was").isEmpty():
            return labels


def near_duplicate_groups(docs: DataFrame, shingle_words: int, radius: int, id_col: str = "doc_id",
                          text_col: str = "text") -> DataFrame:
    """``id_col``, ``fingerprint`` (16 hex digits) and ``component_id`` (the group's smallest id) of every row."""
    rows = materialize(fingerprints(docs, shingle_words, id_col, text_col), "fingerprints")
    classes = materialize(rows.groupBy("print").agg(F.min("id").alias("first")), "fingerprint-classes")
    first = lambda side: classes.select(F.col("print").alias(side), F.col("first").alias(f"{side}_id"))
    links = near_links(classes.select("print"), radius)
    links = links.join(first("a"), "a").join(first("b"), "b").selectExpr("a_id AS a", "b_id AS b")
    groups = connected(links)
    labelled = materialize(classes.join(groups, classes["first"] == groups["node"], "left").select(
        "print", F.coalesce("label", "first").alias("component_id")), "fingerprint-groups")
    return rows.join(labelled, "print").select(
        F.col("id").alias(id_col), F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), "component_id")
