"""Sampled subword segmentation with a SentencePiece vocabulary, and its lossless inverse.

Every way to cut a word into vocabulary pieces is a path through a lattice. Forward filtering sums the weight of all
paths into each position; backward sampling then draws one path from the end of the word to its start, with
probability in proportion to its weight. The draws of a row are seeded by its key alone, so a rerun, another
partitioning or a lost executor gives the same pieces. Characters outside the vocabulary become byte pieces, so
decoding gives back every text exactly.

Rows: null and empty texts have no pieces; a null stays null when decoded. Rows with equal keys and texts get equal
pieces. An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import islice
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from clima.llm.phrases import mix

SPACE = "▁"
#: Characters of text that are cut together, and words whose lattices are built together.
TOGETHER, WORDS = 1_000_000, 10_000
#: Words whose lattices a worker keeps. Beyond them it forgets all but the first half, which holds the common ones.
REMEMBERED = 150_000
PRIME, ODD = np.uint64(0x100000001B3), np.uint64(0x9E3779B97F4A7C15)

_open: dict[tuple[str, float], PieceLattice] = {}


class Numbering(dict):
    """Numbers from 0 on for keys in the order they are first looked up."""

    def __missing__(self, key: object) -> int:
        self[key] = number = len(self)
        return number


class PieceLattice:
    """Segmentation lattices over one vocabulary. ``sharpness`` 0 makes all paths equally likely; higher values
    favour common pieces."""

    def __init__(self, model_path: str, sharpness: float):
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=model_path)
        ids = range(model.get_piece_size())
        self.byte = {int(model.id_to_piece(i)[3:-1], 16): i for i in ids if model.is_byte(i)}
        usual = {model.id_to_piece(i): i for i in ids if model.get_score(i) > -1e8 and not (
            model.is_control(i) or model.is_unknown(i) or model.is_unused(i) or model.is_byte(i))}
        self.bytes = [b""] * len(ids)
        for piece, i in usual.items():
            self.bytes[i] = piece.replace(SPACE, " ").encode()
        for byte, i in self.byte.items():
            self.bytes[i] = bytes([byte])
        # Hashes of all pieces and of their beginnings; a beginning alone has no id.
        begins = {piece[:n]: -1 for piece in usual for n in range(1, len(piece))}
        table = sorted((self._hash(text), i) for text, i in (begins | usual).items())
        self.hashes = np.array([h for h, _ in table], np.uint64)
        self.ids = np.array([i for _, i in table], np.int32)
        # Pieces stand in order of frequency, which falls about as one over the rank.
        self.weight = np.zeros(len(ids) + 1)
        self.weight[list(usual.values())] = -sharpness * np.log(np.arange(len(usual)) + 10.0)
        self.weight[-1] = -sharpness * np.log(len(usual) + 10.0)
        # Lattices of the words met so far, one after another.
        self.number = Numbering()  # of a word after a space; of a text's first word, as a tuple
        self.ends = np.zeros(0, np.int64)  # of each word, in characters
        self.letters = np.zeros(0, np.uint32)
        self.edges = (np.zeros(1, np.int64), np.zeros(0, np.uint8), np.zeros(0, np.int32), np.zeros(0, np.float32))

    @staticmethod
    def _hash(text: str) -> int:
        code = 0
        for letter in text:
            code = (code * int(PRIME) + ord(letter) + 1) & (1 << 64) - 1
        return code

    def lattices(self, words: Sequence[str]) -> tuple[np.ndarray, ...]:
        """:meth:`lattice` of any number of words, built a few at a time and kept in small types."""
        firsts, rest, edges = [], [], 0
        for at in range(0, len(words), WORDS):
            if not any(words[at:at + WORDS]):
                continue
            first, size, piece, upto = self.lattice(words[at:at + WORDS])
            firsts.append(first[:-1] + edges)
            edges += first[-1]
            rest.append((size.astype(np.uint8), piece, upto.astype(np.float32)))
        return np.concatenate(firsts), *(np.concatenate(x) for x in zip(*rest))

    def _keep(self, words: int) -> None:
        """Forget all but the first ``words``."""
        self.number = Numbering(islice(self.number.items(), words))
        self.ends = self.ends[:words]
        letters = int(self.ends[-1])
        first, *rest = self.edges
        self.letters, first = self.letters[:letters], first[:letters + 1]
        self.edges = first, *(x[:first[-1]].copy() for x in rest)

    def _learn(self, words: list[str]) -> None:
        """Add the lattices of new words."""
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        self.ends = np.r_[self.ends, len(self.letters) + np.cumsum(sizes)]
        if not sizes.sum():
            return
        self.letters = np.r_[self.letters, np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)]
        first, *rest = self.lattices(words)
        before = self.edges[0][-1]
        self.edges = (np.r_[self.edges[0][:-1], before + first, before + len(rest[0])],
                      *(np.r_[old, new] for old, new in zip(self.edges[1:], rest)))

    def lattice(self, words: Sequence[str]) -> tuple[np.ndarray, ...]:
        """Edges of all words' lattices, grouped by the position where they end, likeliest first.

        Positions number the words' characters in a row; position p is the end of character p. Returns for each
        position its first edge, then for each edge its length, its piece (-1 for a single character outside the
        vocabulary) and the chance that an earlier edge or itself is drawn.
        """
        # A space is written as a mark; the mark itself, if a text holds it, is left to the byte pieces.
        line = "".join(words).replace(SPACE, "\0").replace(" ", SPACE)
        codes = np.frombuffer(line.encode("utf-32-le"), np.uint32).astype(np.uint64) + np.uint64(1)
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        left = np.repeat(np.cumsum(sizes), sizes) - np.arange(len(codes))  # characters to the end of the word
        at, code, length, found = np.arange(len(codes)), np.zeros(len(codes), np.uint64), 0, []
        while len(at):
            code = code * PRIME + codes[at + length]
            length += 1
            place = np.minimum(np.searchsorted(self.hashes, code), len(self.hashes) - 1)
            known = self.hashes[place] == code
            piece = np.where(known, self.ids[place], -1)
            real = piece >= 0 if length > 1 else np.ones(len(at), bool)
            found.append((at[real] + length - 1, np.full(real.sum(), length), piece[real]))
            on = known & (left[at] > length)
            at, code = at[on], code[on]
        end, size, piece = (np.concatenate(x) for x in zip(*found))
        # Forward filtering, for all words at once: first the positions after one character, then after two ...
        depth = np.repeat(sizes, sizes) - left  # characters before this one
        order = np.lexsort((end, depth[end]))
        end, size, piece = end[order], size[order], piece[order]
        reach, score = np.zeros(len(codes)), self.weight[piece]
        cuts = np.searchsorted(depth[end], np.arange(sizes.max() + 1))
        for a, b in zip(cuts[:-1], cuts[1:]):
            begun = size[a:b] <= depth[end[a]]  # else the edge starts the word
            score[a:b] += np.where(begun, reach[end[a:b] - np.where(begun, size[a:b], 0)], 0.0)
            nodes = np.flatnonzero(np.r_[True, end[a + 1:b] != end[a:b - 1]])
            top = np.maximum.reduceat(score[a:b], nodes)
            spread = np.diff(np.r_[nodes, b - a])
            reach[end[a:b][nodes]] = top + np.log(np.add.reduceat(np.exp(score[a:b] - np.repeat(top, spread)), nodes))
        chance = np.exp(score - reach[end])
        order = np.lexsort((-chance, end))
        end, size, piece, chance = end[order], size[order], piece[order], chance[order]
        first = np.searchsorted(end, np.arange(len(codes) + 1))
        # Added up edge by edge, so that a word's chances do not depend on the words beside it.
        upto, counts = chance, np.diff(first)
        for n in range(1, counts.max()):
            nth = first[:-1][counts > n] + n
            upto[nth] += upto[nth - 1]
        upto[first[1:] - 1] = 2.0  # the last edge takes what rounding leaves
        return first, size, piece, upto

    def encode(self, texts: Sequence[str], keys: Sequence[object]) -> list[np.ndarray]:
        """One sampled segmentation of each text; equal keys and texts give equal pieces."""
        if len(self.number) > REMEMBERED:
            self._keep(REMEMBERED // 2)
        number, before = self.number, len(self.number)
        rows = []
        for text in texts:
            first, *others = text.split(" ")
            rows.append([number[first,], *map(number.__getitem__, others)])
        if len(number) > before:
            self._learn([w[0] if isinstance(w, tuple) else " " + w for w in islice(number, before, None)])
        first, length, piece, upto = self.edges
        sizes = np.diff(self.ends, prepend=0)
        counts = np.fromiter(map(len, rows), np.int64, len(rows))
        word = np.concatenate([np.array(r, np.int64) for r in rows])
        within = np.arange(len(word)) - np.repeat(np.cumsum(counts) - counts, counts)
        seed = np.repeat(np.array([crc32(str(k).encode()) for k in keys], np.uint64), counts)
        seed = mix(seed * ODD + within.astype(np.uint64))
        # Backward sampling, for all words of all texts at once.
        who, left, last, steps = np.flatnonzero(sizes[word]), sizes[word], self.ends[word] - 1, []
        left, last = left[who], last[who]
        while len(who):
            draw = (mix(seed[who] + left.astype(np.uint64) * ODD) >> np.uint64(11)) * 2.0 ** -53
            edge = first[last]
            behind = np.flatnonzero(upto[edge] < draw)
            while len(behind):
                edge[behind] += 1
                behind = behind[upto[edge[behind]] < draw[behind]]
            steps.append((who, np.where(piece[edge] < 0, -1 - last, piece[edge])))
            left, last = left - length[edge], last - length[edge]
            on = left > 0
            who, left, last = who[on], left[on], last[on]
        taken = np.zeros(len(word), np.int64)
        for who, _ in steps:
            taken[who] += 1
        stop, ids = np.cumsum(taken), np.zeros(taken.sum(), np.int64)
        for n, (who, drawn) in enumerate(steps):
            ids[stop[who] - 1 - n] = drawn
        ends = stop[np.cumsum(counts) - 1]
        odd = np.flatnonzero(ids < 0)
        if len(odd):  # characters outside the vocabulary become their bytes
            spelt = {i: [self.byte[b] for b in chr(self.letters[-1 - i]).encode()] for i in set(ids[odd].tolist())}
            width = np.ones(len(ids), np.int64)
            width[odd] = [len(spelt[i]) for i in ids[odd].tolist()]
            wide = np.repeat(ids, width)
            wide[wide < 0] = [b for i in ids[odd].tolist() for b in spelt[i]]
            ids, ends = wide, np.r_[0, np.cumsum(width)][ends]
        return np.split(ids.astype(np.int32), ends[:-1])

    def decode(self, ids: Sequence[int]) -> str:
        return b"".join(map(self.bytes.__getitem__, ids)).decode()


def _lattice(model_path: str, sharpness: float) -> PieceLattice:
    """The vocabulary, loaded once per worker."""
    if (model_path, sharpness) not in _open:
        _open[model_path, sharpness] = PieceLattice(model_path, sharpness)
    return _open[model_path, sharpness]


def encode_pieces(docs: DataFrame, model_path: str, sharpness: float = 0.3, id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """``id_col``, ``pieces`` (piece ids), ``n_pieces`` and ``lossless`` (decoding gave the text back) per row."""
    def encoded(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        lattice = _lattice(model_path, sharpness)
        for rows in batches:
            texts, at = [t if isinstance(t, str) else "" for t in rows["text"]], 0
            while at < len(texts):
                to, held = at, 0
                while to < len(texts) and (to == at or held + len(texts[to]) <= TOGETHER):
                    held += len(texts[to])
                    to += 1
                pieces = lattice.encode(texts[at:to], rows["id"].iloc[at:to])
                yield pd.DataFrame({
                    "id": rows["id"].iloc[at:to].to_numpy(), "pieces": pieces, "n_pieces": list(map(len, pieces)),
                    "lossless": [lattice.decode(i.tolist()) == t for i, t in zip(pieces, texts[at:to])]})
                at = to

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.selectExpr(f"`{id_col}` AS id", f"`{text_col}` AS text").mapInPandas(
        encoded, f"id {kind}, pieces array<int>, n_pieces long, lossless boolean").withColumnRenamed("id", id_col)


def decode_pieces(rows: DataFrame, model_path: str, pieces_col: str = "pieces", text_col: str = "text") -> DataFrame:
    """Add ``text_col``, the text that the pieces stand for."""
    from pyspark.sql import functions as F

    @F.pandas_udf("string")
    def decoded(pieces: pd.Series) -> pd.Series:
        lattice = _lattice(model_path, 1.0)
        return pieces.map(lambda ids: None if ids is None else lattice.decode(ids))

    return rows.withColumn(text_col, decoded(pieces_col))
