"""Python kernels that run inside Spark tasks on Arrow batches.

Only logic that Spark's built-in expressions cannot state well lives here.
The module is pickled by value, so executors need pandas and NumPy but not
this package.
"""

from __future__ import annotations

import re
import sys
import unicodedata

import pandas as pd
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])


#: One letter for each word that takes part in a rule; every other word is ``w``.
ROLES = {"nao": "n", "e": "e", "esta": "t", "sinto": "s", "falta": "f"}
#: Rules over a comment's letters, in which capitals are words that can be negated: a negator reaches the next such
#: word, and a following "nao esta" or "e esta" one more; then the fused pair. No rule applies to the words between.
RULES = re.compile("[nN](?:[^A-Z]*([A-Z])(?:[nNeE][tT][^A-Z]*([A-Z]))?)?|([sS][fF])")


class Memo(dict):
    """What ``work`` makes of each word; a worker keeps at most ``1 << 17`` words, none longer than 50 characters."""

    def __init__(self, work):
        self.work = work

    def __missing__(self, word):
        out = self.work(word)
        if len(word) <= 50:
            if len(self) >= 1 << 17:
                self.clear()
            self[word] = out
        return out


class Words:
    """The words of a batch of texts, split at white space, each distinct word with a number of its own.

    Texts repeat their words, so work on words is done once for each distinct one.
    """

    def __init__(self, texts):
        import numpy as np
        import pyarrow as pa
        import pyarrow.compute as pc

        texts = pa.array(texts, pa.string(), from_pandas=True) if isinstance(texts, pd.Series) else texts
        lists = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
        coded = lists.flatten().dictionary_encode()
        self.distinct, self.codes = coded.dictionary, coded.indices.to_numpy()
        self.ends = np.cumsum(pc.list_value_length(lists).to_numpy())
        self.rows = np.repeat(np.arange(len(texts)), np.diff(self.ends, prepend=0))

    def joined(self, made: list, codes) -> pd.Series:
        """Each text anew, with ``made[code]`` for the words and single spaces between; what is empty or None is left out."""
        import numpy as np
        import pyarrow as pa
        import pyarrow.compute as pc

        kept = np.array([*map(bool, made), False])[codes]  # the last is for code -1
        sizes = np.bincount(self.rows[kept], minlength=len(self.ends))
        words = pa.array(made, pa.string()).take(pa.array(codes[kept]))
        offsets = pa.array(np.concatenate([[0], np.cumsum(sizes)]), pa.int32())
        return pc.binary_join(pa.ListArray.from_arrays(offsets, words), " ").to_pandas()


def token_rewriter(stem, negatable_words, skip_words, negatable_stems, stop_words):
    """Batch function: normalised texts to final tokens (stems, ``NOT_`` markers, ``sinto_falta``) with single spaces.

    Words between a negator and the word it negates are dropped, as are a negator that negates nothing and other
    stop words. ``stem`` stems one word; it is memoised per worker. A word is negatable when it is not a skip word and
    it, or its stem, is one of the negatable words, or its stem contains ``satisf``.
    """
    negatable_words, skip_words = frozenset(negatable_words), frozenset(skip_words)
    negatable_stems, stop_words = frozenset(negatable_stems), frozenset(stop_words)
    stems = Memo(stem)

    def letter(word) -> str:
        role, own = ROLES.get(word, "w"), stems[word]
        known = word in negatable_words or own in negatable_stems or "satisf" in own
        return role.upper() if known and word not in skip_words else role

    letters = Memo(letter)

    def batch(texts: pd.Series) -> pd.Series:
        import numpy as np

        words = Words(texts)
        distinct = words.distinct.to_pylist()
        own = [*map(stems.__getitem__, distinct)]
        made = [None if w in stop_words else s for w, s in zip(distinct, own)] + ["NOT_" + s for s in own] + ["sinto_falta"]
        line = np.array([ord(letters[w]) for w in distinct], np.uint8)[words.codes].tobytes().decode("ascii")
        cut, ends, negated, target, fused, start = *([] for _ in range(5)), 0
        for end in words.ends.tolist():
            for rule in RULES.finditer(line, start, end):
                at = rule.start()
                cut.append(at)
                ends.append(rule.end())
                if rule[3]:
                    fused.append(at)
                elif rule[1]:
                    negated.append(at)
                    target.append(rule.start(1))
                    if rule[2]:
                        negated.append(at + 1)
                        target.append(rule.start(2))
            start = end
        codes = words.codes.astype(np.int64)
        gone = np.bincount(np.array(cut, int), minlength=len(codes) + 1) - np.bincount(np.array(ends, int), minlength=len(codes) + 1)
        codes[np.cumsum(gone)[:-1] > 0] = -1
        codes[np.array(negated, int)] = words.codes[np.array(target, int)] + len(own)
        codes[np.array(fused, int)] = 2 * len(own)
        return words.joined(made, codes)

    return batch


#: Runs between white space, as Java's regular expressions see it, and the ASCII separators.
PIECES = re.compile(r"[^ \t-\r\x1C-\x1F]+")


def text_normalizer(folding: dict[int, str | None]):
    """Batch function: texts in lower case, with accents folded, and with letters, digits, underscores and single spaces only.

    ``folding`` maps characters as ``str.translate`` takes it.
    """
    def fold(piece: str) -> str:
        folded = piece.lower().translate(folding).lower()
        kept = "".join(c for c in folded if c == "_" or c == " " or unicodedata.category(c)[0] in "LN")
        return " ".join(kept.split())  # some accents that stand alone fold to a space

    clean = Memo(lambda word: " ".join(filter(None, map(fold, PIECES.findall(word)))))

    def batch(texts: pd.Series) -> pd.Series:
        words = Words(texts)
        return words.joined([*map(clean.__getitem__, words.distinct.to_pylist())], words.codes)

    return batch


def word_picker(stop_words, min_len: int):
    """Batch function: the lower-cased runs of at least ``min_len`` word characters that are no stop words, with single spaces.

    Word characters are those of Unicode: letters, marks, decimal digits, connectors and joiners.
    """
    stop_words = frozenset(stop_words)
    kinds = {"Lu", "Ll", "Lt", "Lm", "Lo", "Nl", "Mn", "Mc", "Me", "Nd", "Pc"}
    circled = {*range(0x24B6, 0x24EA), *range(0x1F130, 0x1F14A), *range(0x1F150, 0x1F16A), *range(0x1F170, 0x1F18A)}
    part = Memo(lambda c: c if unicodedata.category(c) in kinds or ord(c) in circled or c in "\u200c\u200d" else " ")
    pick = Memo(lambda word: " ".join(run for run in "".join(map(part.__getitem__, word.lower())).split(" ")
                                      if len(run) >= min_len and run not in stop_words))

    def batch(texts: pd.Series) -> pd.Series:
        words = Words(texts)
        return words.joined([*map(pick.__getitem__, words.distinct.to_pylist())], words.codes)

    return batch


def neighbours(words):
    """Places of all words that have a next word in their text."""
    import numpy as np

    return np.flatnonzero(words.rows[1:] == words.rows[:-1])


def term_totals(batches):
    """How often each word and each pair of neighbours occurs in a batch. ``joint`` rows hold a pair that counts alone."""
    import numpy as np
    import pyarrow as pa
    import pyarrow.compute as pc

    for batch in batches:
        words = Words(batch["words"])
        single = np.bincount(words.codes[~batch["joint"].to_numpy(zero_copy_only=False)[words.rows]], minlength=len(words.distinct))
        at = neighbours(words)
        pairs, n = np.unique(words.codes[at].astype(np.int64) * len(words.distinct) + words.codes[at + 1], return_counts=True)
        first, second = (words.distinct.take(pa.array(half)) for half in np.divmod(pairs, max(1, len(words.distinct))))
        yield pa.RecordBatch.from_pydict({"term": pa.concat_arrays([words.distinct, pc.binary_join_element_wise(first, second, " ")]),
                                          "n": np.concatenate([single, n])})


def term_frequencies(batches, vocabulary):
    """Number and count of every term of ``vocabulary`` in each row of words, with the row's employee."""
    import numpy as np
    import pyarrow as pa
    import pyarrow.compute as pc

    parts = [term.split(" ") for term in vocabulary]
    known = sorted({word for part in parts for word in part})
    number = {word: n for n, word in enumerate(known)}
    single, pair = np.full(len(known) + 1, -1), np.full((len(known) + 1, len(known) + 1), -1)  # -1: no term
    for n, part in enumerate(parts):
        (single if len(part) == 1 else pair)[tuple(map(number.__getitem__, part))] = n
    for batch in batches:
        words = Words(batch["words"])
        place = pc.fill_null(pc.index_in(words.distinct, pa.array(known, pa.string())), len(known)).to_numpy()[words.codes]
        alone = np.where(batch["joint"].to_numpy(zero_copy_only=False)[words.rows], -1, single[place])
        at = neighbours(words)
        term, row = np.concatenate([alone, pair[place[at], place[at + 1]]]), np.concatenate([words.rows, words.rows[at]])
        found, n = np.unique((row * len(parts) + term)[term >= 0], return_counts=True)
        row, term = np.divmod(found, max(1, len(parts)))
        yield pa.RecordBatch.from_arrays([batch["employee_id"].take(pa.array(row)), pa.array(term, pa.int32()), pa.array(n, pa.int64())],
                                         ["employee_id", "term", "n"])


def cluster_distance_sums(batches, query_ids, query_x, block_rows: int = 512):
    """Per query point and population cluster: sum of Euclidean distances and count.

    ``batches`` yields pandas frames with ``cluster`` and ``features`` (lists
    of floats); ``query_x`` is the broadcast query block. Distances are
    computed ``block_rows`` population rows at a time, so memory stays at
    ``len(query) * block_rows`` doubles however large a partition is.
    """
    import numpy as np

    q = np.asarray(query_x, dtype=np.float64)
    qq = (q * q).sum(axis=1)[:, None]
    for pdf in batches:
        if pdf.empty:
            continue
        x_all = np.stack(pdf["features"].to_numpy()).astype(np.float64)
        lab_all = pdf["cluster"].to_numpy()
        sums: dict = {}
        counts: dict = {}
        for start in range(0, len(x_all), block_rows):
            x = x_all[start:start + block_rows]
            lab = lab_all[start:start + block_rows]
            d2 = qq + (x * x).sum(axis=1)[None, :] - 2.0 * q @ x.T
            d = np.sqrt(np.maximum(d2, 0.0))
            for c in np.unique(lab):
                m = lab == c
                sums[c] = sums.get(c, 0.0) + d[:, m].sum(axis=1)
                counts[c] = counts.get(c, 0) + int(m.sum())
        rows = []
        for c, s in sums.items():
            rows.append(pd.DataFrame({"employee_id": query_ids, "cluster": int(c), "dist_sum": s,
                                      "n": counts[c]}))
        yield pd.concat(rows, ignore_index=True)


def squared_distances(x, centres):
    """Squared Euclidean distance of every row of ``x`` to every centre."""
    return ((x * x).sum(axis=1)[:, None] - 2.0 * x @ centres.T + (centres * centres).sum(axis=1)).clip(0.0)


def nearest_centres(x, centres, models):
    """For each model (a slice of the centres) the row's nearest centre, and the squared distances to all centres."""
    import numpy as np

    d2 = squared_distances(x, centres)
    return np.stack([m.start + d2[:, m].argmin(axis=1) for m in models], axis=1), d2


def feature_rows(batch):
    """The column ``features`` of an Arrow batch, arrays or packed, as a matrix."""
    import numpy as np
    import pyarrow as pa

    if pa.types.is_binary(batch["features"].type):
        packed = batch["features"]
        first, last = (int(np.frombuffer(packed.buffers()[1], np.int32)[packed.offset + n]) for n in (0, len(packed)))
        return np.frombuffer(packed.buffers()[2][first:last], np.float64).reshape(batch.num_rows, -1)
    return batch["features"].flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1)


def pack_rows(batches):
    """Each row's ``features`` as the bytes of its numbers, which are read many times faster than an array."""
    import numpy as np
    import pyarrow as pa

    for batch in batches:
        if batch.num_rows:
            x = np.ascontiguousarray(feature_rows(batch), np.float64)
            ends = np.arange(len(x) + 1, dtype=np.int32) * (x.shape[1] * x.itemsize)
            yield pa.RecordBatch.from_arrays([batch["employee_id"], pa.Array.from_buffers(
                pa.binary(), len(x), [None, pa.py_buffer(ends), pa.py_buffer(x)])], ["employee_id", "features"])


def centre_sums(batches, centres, models):
    """One row per centre with members: their sum, count, summed squared norm and squared distance to the centre."""
    import numpy as np
    import pyarrow as pa

    total, rest = np.zeros_like(centres), np.zeros((3, len(centres)))
    for batch in batches:
        if not batch.num_rows:
            continue
        x = feature_rows(batch)
        near, d2 = nearest_centres(x, centres, models)
        member = np.zeros(d2.shape)
        np.put_along_axis(member, near, 1.0, axis=1)
        total += member.T @ x
        rest += np.stack([member.sum(axis=0), member.T @ (x * x).sum(axis=1), (member * d2).sum(axis=0)])
    kept = np.flatnonzero(rest[0])
    yield pa.RecordBatch.from_pydict({"centre": pa.array(kept, pa.int32()), "total": pa.array(total[kept].tolist(), pa.list_(pa.float64())),
                                      **{c: pa.array(v[kept]) for c, v in zip(("n", "norm", "cost"), rest)}})


def fit_scores(batches, centres, models, means, sizes, norms):
    """Per centre: the summed silhouette of its members (with squared distances) and their summed distance, plain and
    squared, to the members' mean."""
    import numpy as np
    import pyarrow as pa

    out = np.zeros((3, len(centres)))
    spread = norms / np.maximum(sizes, 1) - (means * means).sum(axis=1)  # mean squared distance of members to their mean
    for batch in batches:
        if not batch.num_rows:
            continue
        x = feature_rows(batch)
        near, _ = nearest_centres(x, centres, models)
        d2 = squared_distances(x, means)
        apart = np.where(sizes > 0, d2 + spread, np.inf)  # mean squared distance to the members of each cluster
        for n, m in enumerate(models):
            own = near[:, n]
            size, row = sizes[own], np.arange(len(x))
            a = apart[row, own] * size / np.maximum(size - 1, 1)
            others = apart[:, m].copy()
            others[row, own - m.start] = np.inf
            b = others.min(axis=1)
            defined = (size > 1) & np.isfinite(b) & (np.maximum(a, b) > 0)
            s = np.where(defined, (np.where(defined, b, 0.0) - a) / np.where(defined, np.maximum(a, b), 1.0), 0.0)
            for k, v in enumerate((s, np.sqrt(d2[row, own]), d2[row, own])):
                out[k] += np.bincount(own, v, len(centres))
    yield pa.RecordBatch.from_pydict({"centre": pa.array(np.arange(len(centres)), pa.int32()),
                                      **{c: pa.array(v) for c, v in zip(("silhouette", "distance", "squared"), out)}})


def fit_labels(batches, centres, models):
    """Each point's cluster in every model."""
    import pyarrow as pa

    for batch in batches:
        if batch.num_rows:
            near, _ = nearest_centres(feature_rows(batch), centres, models)
            labels = [(near[:, n] - m.start).tolist() for n, m in enumerate(models)]
            yield pa.RecordBatch.from_arrays([batch["employee_id"], pa.array([*zip(*labels)], pa.list_(pa.int32()))],
                                             ["employee_id", "labels"])
