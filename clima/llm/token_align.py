"""Alignment of two tokenizers' tokens over the same texts.

Both tokenizers cut a text's bytes into tokens. Taking the tokens of both as byte intervals and sorting them by start,
a group ends where the next start reaches the largest end so far: there both tokenizers end a token. Within a group
every token of one that shares bytes with a token of the other is linked to it.

No token of either vocabulary joins the end of a word to the space after it, so words with the space before them are
aligned on their own: each different word once, for many texts together. Where a space does not follow a letter, digit
or sign (after a line break, say), the text is not cut.

Rows: null and empty texts have no tokens, nor have texts that a tokenizer does not give back byte for byte; their
counts are 0 and their groups an empty text. Repeated rows are aligned and counted one by one. An empty table gives an
empty result. Other columns are left out, whatever their names.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from itertools import chain, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clima.llm.pieces import Numbering
from clima.operators.common import bounded_broadcast
from clima.session import materialize

SPACE = "▁"
#: Characters of text aligned together, and words that are learnt together.
TOGETHER, LEARNT = 2_000_000, 20_000
#: Different words that a worker remembers. Beyond them it forgets all but the first half, which holds the common ones.
REMEMBERED = 250_000
#: Cells of the table in which links are counted.
CELLS = 2_000_000
#: A place between two words where neither tokenizer can have a token: a letter, digit or ASCII sign, then a space.
BETWEEN = re.compile(r"(?<=[!-~\w])(?= )")
#: A space that follows anything else.
ODD_SPACE = re.compile(r"(?:^|[^!-~\w]) ")

_open: dict[tuple[str, str], TokenAligner] = {}


def byte_values() -> dict[str, int]:
    """The byte that each letter of a byte-level vocabulary stands for: printable ones for themselves, the others in
    order from U+0100 on."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(0x100 + n): b for n, b in enumerate(hidden)}


def flat(parts: Sequence[Sequence[int]]) -> tuple[np.ndarray, np.ndarray]:
    """The parts in one array, and where each begins (with the end of the last)."""
    starts = np.cumsum(np.fromiter(chain([0], map(len, parts)), np.int64, len(parts) + 1))
    return np.fromiter(chain.from_iterable(parts), np.int64, starts[-1]), starts


def written(ids: np.ndarray, group: np.ndarray) -> list[str]:
    """The ids of each group, joined by commas."""
    text = [*map(str, ids.tolist())]
    cut = np.flatnonzero(np.r_[True, group[1:] != group[:-1]]).tolist() if text else []
    return [text[i] if j == i + 1 else ",".join(text[i:j]) for i, j in zip(cut, [*cut[1:], len(text)])]


def pick(starts: np.ndarray, parts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of all members of the given parts, part after part, and the size of each part."""
    sizes = starts[parts + 1] - starts[parts]
    return np.arange(sizes.sum()) + np.repeat(starts[parts] - np.cumsum(sizes) + sizes, sizes), sizes


def coalesce(a_end: np.ndarray, a_size: np.ndarray, b_end: np.ndarray, b_size: np.ndarray) -> tuple[np.ndarray, ...]:
    """Group of every A token and every B token, and the linked pairs (A token, B token).

    Both token lists stand in order and cover the same bytes.
    """
    start, end = np.r_[a_end - a_size, b_end - b_size], np.r_[a_end, b_end]
    order = np.lexsort((end, start))
    reach = np.maximum.accumulate(end[order])
    group = np.zeros(len(start), np.int64)
    group[order] = np.cumsum(np.r_[False, start[order][1:] >= reach[:-1]])
    first = np.searchsorted(b_end, a_end - a_size, "right")
    count = np.searchsorted(b_end - b_size, a_end, "left") - first
    links_b = np.arange(count.sum()) + np.repeat(first - np.cumsum(count) + count, count)
    return group[:len(a_end)], group[len(a_end):], np.repeat(np.arange(len(a_end)), count), links_b


class TokenAligner:
    """Aligned words of a byte-level vocabulary (A) and a SentencePiece vocabulary (B)."""

    def __init__(self, byte_level_path: str, piece_path: str):
        import sentencepiece
        import tokenizers

        self.a = tokenizers.Tokenizer.from_file(byte_level_path)
        self.a.encode_special_tokens = True  # their strings in a text are ordinary text
        self.b = sentencepiece.SentencePieceProcessor(model_file=piece_path)
        value, ids = byte_values(), range(self.a.get_vocab_size())
        self.a_bytes = [bytes(value.get(c, 0x3F) for c in self.a.id_to_token(i) or "") for i in ids]
        pieces = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        self.b_bytes = [bytes([int(p[3:-1], 16)]) if self.b.is_byte(i) else p.replace(SPACE, " ").encode()
                        for i, p in enumerate(pieces)]
        self.lone = [self.b.piece_to_id(SPACE)]
        self.a_size, self.b_size = (np.array([*map(len, x)], np.int64) for x in (self.a_bytes, self.b_bytes))
        self.number = Numbering()
        self.groups: list[str | None] = []  # of a word: None if a tokenizer changes it
        self.counts = np.zeros((0, 4), np.int64)  # A tokens, B tokens, groups and links of a word
        self.codes = np.zeros(0, np.int64)  # the different pairs of linked ids
        self.pairs, self.starts = np.zeros(0, np.int32), np.zeros(1, np.int64)  # links of all words, as places in codes

    def forget(self) -> None:
        """Keep only the first words learnt."""
        keep = REMEMBERED // 2
        self.number = Numbering(islice(self.number.items(), keep))
        self.groups, self.counts, self.starts = self.groups[:keep], self.counts[:keep], self.starts[:keep + 1]
        self.pairs = self.pairs[:self.starts[-1]].copy()

    def learn(self, words: list[str]) -> None:
        """Align words, each with the space before it, and remember them."""
        lines = [" " + w for w in words]
        a_ids = [e.ids for e in self.a.encode_batch_fast(lines, add_special_tokens=False)]
        # The second tokenizer puts the space there by itself, but only before a word.
        b_ids = [x or self.lone for x in self.b.encode(words, num_threads=1)]
        told = lambda table, ids: b"".join(map(table.__getitem__, ids))
        wrong = set()
        if not (told(self.a_bytes, chain(*a_ids)) == "".join(lines).encode() == told(self.b_bytes, chain(*b_ids))):
            wrong = {n for n, line in enumerate(lines)
                     if not told(self.a_bytes, a_ids[n]) == line.encode() == told(self.b_bytes, b_ids[n])}
            for n in wrong:
                a_ids[n] = b_ids[n] = []
        (a, a_at), (b, b_at) = flat(a_ids), flat(b_ids)
        in_a, in_b, link_a, link_b = coalesce(np.cumsum(self.a_size[a]), self.a_size[a],
                                              np.cumsum(self.b_size[b]), self.b_size[b])
        groups = np.r_[in_a, in_a[-1:] + 1][a_at] if len(a) else a_at  # the group in which each word begins
        at = np.searchsorted(link_a, a_at)
        both = [*map("|".join, zip(written(a, in_a), written(b, in_b)))]
        cuts = groups.tolist()
        self.groups += [None if n in wrong else ";".join(both[i:j]) for n, (i, j) in enumerate(zip(cuts, cuts[1:]))]
        self.counts = np.r_[self.counts, np.diff(np.c_[a_at, b_at, groups, at], axis=0)]
        self.starts = np.r_[self.starts, self.starts[-1] + at[1:]]
        new = a[link_a] * len(self.b_bytes) + b[link_b]
        codes = np.union1d(self.codes, new)
        place = np.searchsorted(codes, self.codes).astype(np.int32)
        self.pairs = np.r_[place[self.pairs], np.searchsorted(codes, new).astype(np.int32)]
        self.codes = codes

    def align(self, texts: Sequence[str]) -> tuple[np.ndarray, list[str], np.ndarray, np.ndarray, np.ndarray]:
        """Counts and groups of each text, then the linked ids of all texts: where each text's begin, which, and how
        often."""
        if len(self.number) > REMEMBERED:
            self.forget()
        number, before = self.number, len(self.number)
        rows = []
        for text in texts:
            words = [w[1:] for w in BETWEEN.split(" " + text)] if ODD_SPACE.search(text) else text.split(" ")
            rows.append([*map(number.__getitem__, words)] if text else [])
        new = [*islice(number, before, None)]
        for at in range(0, len(new), LEARNT):
            self.learn(new[at:at + LEARNT])
        texts_groups = []
        for n, row in enumerate(rows):
            groups = [*map(self.groups.__getitem__, row)]
            if None in groups:
                groups, rows[n] = [], []
            texts_groups.append(";".join(groups))
        words, at = flat(rows)
        totals = np.r_[np.zeros((1, 4), np.int64), np.cumsum(self.counts[words], axis=0)]
        # Links are counted in a table of texts by pairs, for a few texts at a time.
        found, step = [], max(1, CELLS // (len(self.codes) + 1))
        for n in range(0, len(texts), step):
            own = words[at[n]:at[min(n + step, len(texts))]]
            place, sizes = pick(self.starts, own)
            text_of = np.repeat(np.repeat(np.arange(len(at[n:n + step + 1]) - 1), np.diff(at[n:n + step + 1])), sizes)
            times = np.bincount(text_of * len(self.codes) + self.pairs[place])
            cell = np.flatnonzero(times)
            text, pair = np.divmod(cell, max(1, len(self.codes)))
            found.append((text + n, self.codes[pair], times[cell]))
        text, pair, times = map(np.concatenate, zip(*found))
        return np.diff(totals[at], axis=0), texts_groups, np.searchsorted(text, np.arange(len(texts) + 1)), pair, times


def _aligner(*paths: str) -> TokenAligner:
    """The vocabularies, loaded once per worker."""
    if paths not in _open:
        _open[paths] = TokenAligner(*paths)
    return _open[paths]


def align_tokens(docs: DataFrame, byte_level_path: str, piece_path: str, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """Both tokenizers' tokens of every text, aligned.

    Columns: ``id_col``; ``n_a``, ``n_b``, ``n_groups``, ``n_links``; ``groups``, the ids of each group as
    ``a1,a2|b1;a3|b2,b3``; ``links``, an array of the different linked ids ``a, b`` and how often each pair occurs
    (``times``).
    """
    def aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tool = _aligner(byte_level_path, piece_path)
        for batch in batches:
            texts, at = [t or "" for t in batch["text"].to_pylist()], 0
            while at < len(texts):
                to, held = at, 0
                while to < len(texts) and (to == at or held + len(texts[to]) <= TOGETHER):
                    held += len(texts[to])
                    to += 1
                counts, groups, starts, pair, times = tool.align(texts[at:to])
                links = pa.StructArray.from_arrays(
                    [pa.array(x.astype(np.int32)) for x in (*np.divmod(pair, len(tool.b_bytes)), times)], ["a", "b", "times"])
                yield pa.RecordBatch.from_arrays(
                    [batch["id"][at:to], *(pa.array(c) for c in counts.T), pa.array(groups, pa.string()),
                     pa.ListArray.from_arrays(pa.array(starts, pa.int32()), links)],
                    ["id", "n_a", "n_b", "n_groups", "n_links", "groups", "links"])
                at = to

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.selectExpr(f"`{id_col}` AS id", f"`{text_col}` AS text").mapInArrow(
        aligned, f"id {kind}, n_a long, n_b long, n_groups long, n_links long, groups string, "
                 "links array<struct<a: int, b: int, times: int>>").withColumnRenamed("id", id_col)


def count_links(rows: DataFrame) -> DataFrame:
    """Replace ``links`` by ``n_best`` and ``count_sum``.

    A pair's count is the number of rows that hold it. ``count_sum`` adds it up over all links of a row; ``n_best``
    counts the links whose pair has the highest count of all pairs with its A id, ties included. The table of
    different pairs is limited by the two vocabularies, not by the corpus; it is broadcast where its checked size
    allows, and joined by a shuffle otherwise.
    """
    rows = materialize(rows.withColumn("_row", F.monotonically_increasing_id()), "aligned")
    linked = rows.select("_row", F.explode("links").alias("link")).select("_row", "link.*")
    counts = materialize(linked.groupBy("a", "b").count(), "pair-counts")
    highest = counts.groupBy("a").agg(F.max("count").alias("highest"))
    judged = materialize(counts.join(highest, "a").selectExpr("a", "b", "count", "count = highest AS best"), "pair-counts")
    sums = linked.join(bounded_broadcast(judged), ["a", "b"]).groupBy("_row").agg(
        F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"),
        F.sum(F.col("times") * F.col("count")).alias("count_sum"))
    zero = lambda c: F.coalesce(c, F.lit(0)).cast("long").alias(c)
    return rows.join(sums, "_row", "left").select(
        *[c for c in rows.columns if c not in ("_row", "links")], zero("n_best"), zero("count_sum"))
