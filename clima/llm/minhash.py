"""Near-duplicate documents by the overlap of their word shingles, found with one-permutation MinHash.

A document's set holds its distinct shingles of consecutive lower-cased words. Two documents are linked if their
sets' intersection is at least ``percent`` of their union, and a group is everything reachable over links.

One hash per shingle serves all ``BINS`` minima: its high bits choose the bin. A bin that stays empty copies the first
filled one in an order drawn for it (optimal densification), so each bin agrees with the chance of the sets' overlap.
``ROWS`` bins form a band, and documents with an equal band fall into one bucket.

1. Documents with equal sets are one class; the classes are compared, never the copies.
2. In each bucket only the edges from its first class to the others are candidates: a star, so there are never more
   candidates than bucket entries. They are checked on the full sets.
3. Buckets whose members are still in several groups are searched in full, in blocks of bounded size: members of
   different groups are compared by their minima, likely pairs are checked on the full sets, and a task returns only
   links that join groups.

So no pair that shares a bucket is left unjudged. Two sets that overlap by 85% share none of the 25 buckets with a
chance of less than one in a million.

Rows: null texts and texts without words have an empty set and are linked with nothing. With fewer words than a
shingle the whole sequence is one shingle. Repeated rows form one group. Null ids are passed over when a group is
named; a group without any other id has a null name. An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import accumulate

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clima.llm.phrases import mix
from clima.llm.simhash import connected
from clima.operators.common import bounded_broadcast
from clima.session import materialize

BANDS, ROWS = 25, 5
BINS = BANDS * ROWS
EDGES = np.array([-(-(bin_ << 64) // BINS) for bin_ in range(BINS)], np.uint64)  # smallest hash of each bin
#: For each bin the order in which it looks for a filled one when it is empty.
DONORS = np.array([np.random.default_rng([7, bin_]).permutation(BINS) for bin_ in range(BINS)])
#: Shingles of one bucket's members that are searched together.
BLOCK_SHINGLES = 1_000_000
#: Pairs are checked on the full sets unless their minima agree less than expected by this many deviations.
SLACK = 6.0


def shingles(text: str | None, words: int) -> np.ndarray:
    """Sorted hashes of the distinct shingles of lower-cased words."""
    found = text.encode().lower().split() if isinstance(text, str) else []
    if not found:
        return np.zeros(0, np.uint64)
    line, digest = b" ".join(found), xxhash.xxh3_64_intdigest
    starts = list(accumulate((len(w) + 1 for w in found), initial=0))
    ends = starts[min(words, len(found)):]
    return np.unique(np.fromiter((digest(line[a:b - 1]) for a, b in zip(starts, ends)), np.uint64, len(ends)))


def minima(hashes: np.ndarray) -> np.ndarray:
    """The least hash of each bin, empty bins filled; ``hashes`` are sorted and not empty."""
    first = np.searchsorted(hashes, EDGES)
    filled = np.diff(np.r_[first, len(hashes)]) > 0
    least = hashes[np.minimum(first, len(hashes) - 1)]
    empty = np.flatnonzero(~filled)
    donors = DONORS[empty]
    least[empty] = least[donors[np.arange(len(empty)), filled[donors].argmax(axis=1)]]
    return least


def bands(least: np.ndarray) -> np.ndarray:
    """One key for each band of the minima."""
    key = np.arange(BANDS, dtype=np.uint64)
    for row in least.reshape(BANDS, ROWS).T:
        key = mix(key * np.uint64(0x9E3779B97F4A7C15) ^ row)
    return key


def signatures(docs: DataFrame, words: int, id_col: str, text_col: str) -> DataFrame:
    """``id``, ``n`` (size of the set), ``same`` (a fingerprint of the set, null if empty) and ``keys`` of every row."""
    def signed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            out = []
            for text in rows["text"]:
                s = shingles(text, words)
                out.append((len(s), xxhash.xxh3_128_digest(s.tobytes()), bands(minima(s)).view(np.int64))
                           if len(s) else (0, None, None))
            yield pd.DataFrame({"id": rows["id"], **{c: [o[i] for o in out] for i, c in enumerate(("n", "same", "keys"))}})

    return docs.selectExpr(f"cast(`{id_col}` AS long) AS id", f"`{text_col}` AS text").mapInPandas(
        signed, "id long, n long, same binary, keys array<long>")


def shingle_sets(docs: DataFrame, words: int) -> DataFrame:
    """``same`` and ``hashes`` (the set itself) of every different set of the column ``text``."""
    def hashed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            sets = [s for t in rows["text"] if len(s := shingles(t, words))]
            yield pd.DataFrame({"same": [xxhash.xxh3_128_digest(s.tobytes()) for s in sets],
                                "hashes": [s.view(np.int64) for s in sets]})

    return docs.select("text").mapInPandas(hashed, "same binary, hashes array<long>").dropDuplicates(["same"])


def overlap(a: Column, b: Column, percent: int) -> Column:
    """Whether two arrays of distinct hashes have an intersection of at least ``percent`` of their union."""
    both = F.size(F.array_intersect(a, b))
    return 100 * both >= percent * (F.size(a) + F.size(b) - both)


def joining_links(sets: Sequence[np.ndarray], groups: Sequence[object], left: int, band: int, percent: int
                  ) -> list[tuple[int, int]]:
    """Links that join groups, between the first ``left`` sets of a bucket and the others (or among all, if there are
    no others), as places in ``sets``. Pairs that meet in an earlier band as well are left to that band."""
    least = np.stack([minima(s) for s in sets])
    keys = np.stack([bands(m) for m in least])
    sizes = np.fromiter(map(len, sets), np.int64, len(sets))
    low, filled = percent / 100, np.array([len(np.unique(m)) for m in least])
    enough = BINS * (low - SLACK * (low * (1 - low) / filled) ** 0.5)
    number = {g: n for n, g in enumerate(dict.fromkeys(groups))}
    group, links = np.array([number[g] for g in groups]), []
    for one in range(left if left < len(sets) else 0, len(sets)):
        others = slice(0, left if left < len(sets) else one)
        near = np.flatnonzero((group[others] != group[one]) & (
            100 * np.minimum(sizes[others], sizes[one]) >= percent * np.maximum(sizes[others], sizes[one])))
        alike = (least[near] == least[one]).sum(axis=1)
        near = near[np.argsort(-alike, kind="stable")][:(alike >= enough[one]).sum()]
        near = near[(keys[near] == keys[one]).argmax(axis=1) == band]
        for other in near.tolist():
            if group[other] == group[one]:
                continue
            both = len(np.intersect1d(sets[one], sets[other], assume_unique=True))
            if 100 * both >= percent * (sizes[one] + sizes[other] - both):
                links.append((one, other))
                group[group == group[other]] = group[one]
    return links


def links_of_rest(entries: DataFrame, percent: int) -> DataFrame:
    """Links ``a, b`` between members of one bucket that are in different groups.

    ``entries`` holds ``band``, ``key``, ``same``, ``label`` (the group so far) and ``hashes``. Members of a large
    bucket are dealt into blocks, and every two blocks meet in a task of their own.
    """
    sizes = entries.groupBy("band", "key").agg(
        F.ceil(F.sum(F.size("hashes")) / BLOCK_SHINGLES).cast("int").alias("blocks"))
    dealt = entries.join(sizes, ["band", "key"]).withColumn("own", F.pmod(F.xxhash64("same"), "blocks").cast("int"))
    met = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).withColumns(
        {"low": F.least("own", "other"), "high": F.greatest("own", "other")})
    member = F.struct((F.col("own") != F.col("low")).alias("right"), "same", "label", "hashes")
    blocks = met.groupBy("band", "key", "low", "high").agg(F.sort_array(F.collect_list(member)).alias("members"))

    def linked(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            found = []
            for members, band, low, high in zip(rows["members"], rows["band"], rows["low"], rows["high"]):
                left = sum(not m["right"] for m in members)
                if low == high or 0 < left < len(members):
                    sets = [np.asarray(m["hashes"], np.int64).view(np.uint64) for m in members]
                    links = joining_links(sets, [bytes(m["label"]) for m in members], left, band, percent)
                    found += [(bytes(members[i]["same"]), bytes(members[j]["same"])) for i, j in links]
            yield pd.DataFrame(found, columns=["a", "b"])

    return blocks.select("members", "band", "low", "high").mapInPandas(linked, "a binary, b binary")


def overlap_groups(docs: DataFrame, words: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text"
                   ) -> DataFrame:
    """``id_col``, ``n_shingles``, ``component_id`` (the group's smallest id) and ``kept`` (whether it is this row's)."""
    rows = materialize(signatures(docs, words, id_col, text_col), "minhash")
    classes = rows.where("n > 0").groupBy("same").agg(F.min("id").alias("id"), F.min_by("keys", "id").alias("keys"))
    entries = classes.select("same", "id", F.posexplode(F.coalesce("keys", F.array())).alias("band", "key"))
    centres = entries.groupBy("band", "key").agg(F.min("same").alias("centre"), F.count("*").alias("members")).where(
        "members > 1")
    entries = materialize(entries.join(centres, ["band", "key"]), "minhash-buckets")
    # The full sets of all classes that share a bucket.
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    sharing = bounded_broadcast(entries.select("id").distinct())
    sets = materialize(shingle_sets(texts.join(sharing, "id", "left_semi"), words), "shingle-sets")
    side = lambda name: sets.select(F.col("same").alias(name), F.col("hashes").alias(f"{name}_set"))
    stars = entries.where("same <> centre").select(F.col("centre").alias("a"), F.col("same").alias("b")).distinct()
    links = materialize(stars.join(side("b"), "b").join(side("a"), "a").where(
        overlap(F.col("a_set"), F.col("b_set"), percent)).select("a", "b"), "star-links")

    groups = connected(links).withColumnRenamed("node", "same")
    labelled = entries.where("members > 2").join(groups, "same", "left").withColumn("label", F.coalesce("label", "same"))
    unsettled = labelled.groupBy("band", "key").agg(F.min("label").alias("low"), F.max("label").alias("high")).where(
        "low < high")
    rest = labelled.join(unsettled, ["band", "key"], "left_semi").select("band", "key", "same", "label")
    more = links_of_rest(materialize(rest, "unsettled-buckets").join(sets, "same"), percent)

    groups = connected(links.union(materialize(more, "rest-links"))).withColumnRenamed("node", "same")
    labels = materialize(classes.select("same", "id").join(groups, "same", "left").select(
        "same", "id", F.coalesce("label", "same").alias("label")), "minhash-groups")
    firsts = labels.groupBy("label").agg(F.min("id").alias("component_id"))
    return rows.join(labels.join(firsts, "label").select("same", "component_id"), "same", "left").select(
        F.col("id").alias(id_col), F.col("n").alias("n_shingles"),
        F.coalesce("component_id", "id").alias("component_id"),
        F.col("id").eqNullSafe(F.coalesce("component_id", "id")).alias("kept"))
