"""Removing long strings that occur earlier in the corpus, by prefix-free parsing.

Rolling-hash triggers cut every text into phrases, such that each string of ``length`` bytes belongs to exactly one
trigger and equal strings belong to equal triggers (:mod:`clima.llm.phrases`). The phrases with their first places
are the dictionary; the order of places is the parse. A phrase that occurred before is a repeat as a whole, which
settles copies of any size without looking inside. Only dictionary phrases that share a trigger but differ (edited
copies, ends of shared passages) can still hold strings in common: their suffixes are sorted, and of equal suffixes all
but the earliest place are repeats. Batches of documents settle what repeats within them before anything is shuffled,
so no phrase, trigger or suffix, however frequent, fills one task.

Places are ordered by document id, then position. Strings are compared as UTF-8 bytes of the input, never of what is
left of it, and never cross documents.

Rows: null and empty texts are empty and lose nothing. Rows that share an id count as one document at the same
places. An empty table gives an empty result.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clima.llm.phrases import TRIGGER, mix, phrases, rolling
from clima.session import materialize

#: Windows parsed at once; a trigger's position must fit the order key.
STRETCH = 1 << 23
ODD = np.uint64(0x9E3779B97F4A7C15)
#: Documents compared with each other before anything is shuffled.
BATCH = 500
#: Triggers with more differing phrases than this are spread over all tasks.
FREQUENT = 1000


def parse(line: np.ndarray, length: int) -> list[np.ndarray]:
    """Phrases of one text: trigger hash, phrase hash, first window and end of windows."""
    parts = []
    for start in range(0, len(line) - length + 1, STRETCH):
        piece = line[start:start + STRETCH + length - 1]
        at, low, high = phrases(piece, length)
        strings = rolling(piece, length)
        ends = mix(strings[low]) * ODD + mix(strings[high - 1])
        phrase = mix(ends + (high - low).astype(np.uint64) * ODD + (at - low).astype(np.uint64))
        parts.append((mix(rolling(piece, TRIGGER)[at]), phrase, low + start, high + start))
    return [np.concatenate(x) for x in zip(*parts)]


def settle(key: np.ndarray, doc: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, pd.DataFrame]:
    """Compare the places of one batch: the rows that are the earliest of their key, and ranges known to be repeats.

    Only the earliest place of a key has to meet other batches, so a passage that many documents share sends one row
    per batch to the task that compares it. Known ranges carry a key that nothing shares.
    """
    order = np.lexsort((low, doc))
    _, lead, group = np.unique(key[order], return_index=True, return_inverse=True)
    first = order[lead]
    doc, low, high = doc[order], low[order], high[order]
    again = np.flatnonzero((doc != doc[lead][group]) | (low != low[lead][group]))
    opens = np.ones(len(again), bool)
    opens[1:] = (low[again][1:] != high[again][:-1]) | (doc[again][1:] != doc[again][:-1])
    closes = np.r_[opens[1:], np.ones(min(len(again), 1), bool)]
    doc, low, high = doc[again][opens], low[again][opens], high[again][closes]
    own = mix(low.astype(np.uint64) * ODD + mix(doc.astype(np.int64).view(np.uint64)))
    return first, pd.DataFrame({"key": own.view(np.int64), "id": doc, "low": low, "high": high, "known": True})


def _encoded(text: str | None) -> bytes:
    return text.encode() if isinstance(text, str) else b""


def _rows_of(docs: DataFrame, length: int) -> DataFrame:
    """Phrases by key, with their trigger. Where a batch holds more than two phrases of a trigger, two stand for all
    when others look for differing phrases; the rest are marked as differing at once."""
    def parsed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            for at in range(0, len(rows), BATCH):
                part = rows.iloc[at:at + BATCH]
                found = [(i, parse(np.frombuffer(b, np.uint8), length)) for i, b in
                         zip(part["id"], map(_encoded, part["text"])) if len(b) >= length]
                if not found:
                    continue
                trigger, phrase, low, high = (np.concatenate(x) for x in zip(*(f for _, f in found)))
                doc = np.repeat([i for i, _ in found], [len(f[0]) for _, f in found])
                first, known = settle(phrase, doc, low, high)
                new = pd.DataFrame({"key": phrase[first].view(np.int64), "id": doc[first], "low": low[first],
                                    "high": high[first], "known": False, "trigger": trigger[first].view(np.int64)})
                new["differs"] = new.groupby("trigger").cumcount() >= 2
                yield pd.concat([new, known.assign(trigger=known["key"], differs=False)])

    return docs.mapInPandas(parsed, "key long, id long, low int, high int, known boolean, trigger long, differs boolean")


def _packed(docs: DataFrame) -> DataFrame:
    """Texts in compressed form, for cheaper shuffles."""
    def packed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            squeeze = zstandard.ZstdCompressor(level=3).compress
            yield pd.DataFrame({"id": rows["id"], "zipped": [squeeze(_encoded(t)) for t in rows["text"]]})

    return docs.select("id", "text").mapInPandas(packed, "id long, zipped binary")


def _bytes(zipped: bytes) -> bytes:
    return zstandard.ZstdDecompressor().decompress(zipped)


def _by_document(ranges: DataFrame) -> DataFrame:
    return ranges.groupBy("id").agg(F.sort_array(F.collect_list(F.struct("low", "high"))).alias("found")).select(
        "id", "found.low", "found.high")


def _suffixes(rows: pd.DataFrame, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, document and place of every suffix, cut to ``length`` bytes, of the phrases in ``rows``; rows without
    bytes are single suffixes, whose hash is their key."""
    whole, single = rows[rows["bytes"].notna()], rows[rows["bytes"].isna()]
    key, doc, low = [single["key"].to_numpy(np.int64).view(np.uint64)], [single["id"]], [single["low"]]
    if len(whole):
        windows = whole["bytes"].map(len).to_numpy() - length + 1
        begins = np.cumsum(windows + length - 1) - windows - length + 1
        row = np.repeat(np.arange(len(whole)), windows)
        step = np.arange(len(row)) - np.repeat(np.cumsum(windows) - windows, windows)
        key.append(rolling(np.frombuffer(b"".join(whole["bytes"]), np.uint8), length)[begins[row] + step])
        doc.append(whole["id"].to_numpy()[row])
        low.append(whole["low"].to_numpy()[row] + step)
    return np.concatenate(key), np.concatenate(doc), np.concatenate(low)


def _shared_suffixes(docs: DataFrame, dictionary: DataFrame, length: int) -> DataFrame:
    """Repeats among dictionary phrases that share a trigger but differ: ``id, low, high`` ranges of windows.

    Phrases meet at their trigger, where their suffixes are sorted. Phrases of frequent triggers are taken apart
    before: each suffix meets its equals at its own hash, so such a trigger spreads over all tasks.
    """
    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            for at in range(0, len(rows), BATCH):
                part = rows.iloc[at:at + BATCH]
                found = pd.DataFrame({
                    "key": np.concatenate(part["trigger"].to_numpy()),
                    "id": np.repeat(part["id"].to_numpy(), part["low"].map(len)),
                    "low": np.concatenate(part["low"].to_numpy()), "high": np.concatenate(part["high"].to_numpy()),
                    "known": False,
                    "bytes": [t[a:b + length - 1] for t, low, high in zip(map(_bytes, part["zipped"]), part["low"],
                                                                          part["high"]) for a, b in zip(low, high)]})
                often = np.concatenate(part["often"].to_numpy()).astype(bool)
                yield found[~often]
                if often.any():
                    key, doc, low = _suffixes(found[often], length)
                    first, known = settle(key, doc, low, low + 1)
                    yield known.assign(bytes=None)
                    yield pd.DataFrame({"key": key[first].view(np.int64), "id": doc[first], "low": low[first],
                                        "high": low[first] + 1, "known": False, "bytes": None})

    def repeats(rows: pd.DataFrame) -> pd.DataFrame:
        key, doc, low = _suffixes(rows, length)
        return settle(key, doc, low, low + 1)[1][["id", "low", "high"]]

    def compared(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        waiting, held = [], 0
        for rows in batches:
            yield rows.loc[rows["known"], ["id", "low", "high"]]
            waiting.append(rows[~rows["known"]])
            held += len(waiting[-1])
            if held >= 20_000:
                both = pd.concat(waiting)
                last = both[both["key"] == both["key"].iloc[-1]]  # this key may go on in the next batch
                if last["bytes"].iloc[-1] is None:  # equal suffixes: the earliest stands for the others
                    yield repeats(both)
                    last = last.iloc[:1]
                else:
                    yield repeats(both.iloc[:-len(last)])
                waiting, held = [last], len(last)
        if held:
            yield repeats(pd.concat(waiting))

    often = dictionary.groupBy("trigger").count().where(F.col("count") > FREQUENT).select("trigger", F.lit(True).alias("often"))
    wanted = dictionary.join(often, "trigger", "left").groupBy("id").agg(
        F.collect_list(F.struct("trigger", "low", "high", F.coalesce("often", F.lit(False)).alias("often"))).alias("found"))
    rows = _packed(docs).join(wanted.select("id", "found.trigger", "found.low", "found.high", "found.often"), "id").mapInPandas(
        cut, "key long, id long, low int, high int, known boolean, bytes binary")
    return rows.repartition("key").sortWithinPartitions("key", "id", "low").mapInPandas(
        compared, "id long, low int, high int")


def repeated_ranges(docs: DataFrame, length: int = 100) -> DataFrame:
    """``id, low, high``: per document, the ranges of positions at which a string of ``length`` bytes starts that also
    starts earlier. ``docs`` has ``id`` and ``text``."""
    place = F.rank().over(Window.partitionBy("key").orderBy("id", "low"))  # rows at the same place count as one
    group = Window.partitionBy(F.when(F.col("differs"), F.col("key")).otherwise(F.col("trigger")))
    judged = _rows_of(docs, length).withColumn("again", F.col("known") | (place > 1)).withColumn(
        "differs", F.col("differs") | (F.min("key").over(group) != F.max("key").over(group)))
    judged = materialize(judged.where("again OR differs").select("trigger", "id", "low", "high", "again"), "phrases")
    inner = _shared_suffixes(docs, judged.where("NOT again"), length)
    return _by_document(judged.where("again").select("id", "low", "high").union(inner))


def removed_runs(low: np.ndarray, high: np.ndarray, length: int) -> list[tuple[int, int]]:
    """Maximal runs of bytes covered by repeated strings; ``low`` is sorted."""
    runs: list[tuple[int, int]] = []
    for a, b in zip(low, high):
        if runs and a <= runs[-1][1]:
            runs[-1] = runs[-1][0], max(runs[-1][1], b + length - 1)
        else:
            runs.append((int(a), int(b + length - 1)))
    return runs


def remove_repeats(docs: DataFrame, length: int = 100, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``id_col, kept`` (the remaining text), ``n_bytes, n_removed, n_spans, kept_sha256``.

    ``kept_sha256`` is taken over the remaining bytes. ``kept`` leaves out characters of which a part was removed.
    """
    texts = docs.selectExpr(f"`{id_col}` AS id", f"`{text_col}` AS text")

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            out = []
            for doc_id, zipped, low, high in zip(rows["id"], rows["zipped"], rows["low"], rows["high"]):
                text = _bytes(zipped)
                runs = removed_runs(low, high, length) if low is not None else []
                edges = [0, *(x for run in runs for x in run), len(text)]
                kept = b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2]))
                out.append((doc_id, kept.decode(errors="ignore"), len(text), len(text) - len(kept), len(runs),
                            hashlib.sha256(kept).hexdigest()))
            yield pd.DataFrame(out, columns=["id", "kept", "n_bytes", "n_removed", "n_spans", "kept_sha256"])

    done = _packed(texts).join(repeated_ranges(texts, length), "id", "left").mapInPandas(
        cut, "id long, kept string, n_bytes long, n_removed long, n_spans long, kept_sha256 string")
    return done.withColumnRenamed("id", id_col)
