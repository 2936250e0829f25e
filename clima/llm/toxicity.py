"""Toxicity scores from subword-bag embeddings.

A word is the bag of its character n-grams. Their hashed embeddings are averaged and go into a linear softmax that
says how likely the word is toxic, so a misspelling is judged by the n-grams it shares with words seen in training.
Embeddings and softmax are trained together in numpy on a bounded sample of labelled texts. A text is toxic if any
of its words is (noisy or), which keeps a few words visible in a text of any length.

Rows: null and empty texts score 0. Labels that are null are not used; of several labels for one id the highest
counts. Without any usable label the model scores every word alike. Repeated rows get equal scores, and an empty
table gives an empty result.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Labelled texts used for training, and the longest that is used, in characters.
TRAIN_ROWS, TRAIN_CHARS = 3000, 50_000
BUCKETS, SIZE, LENGTHS = 1 << 16, 8, (3, 4, 5)
THRESHOLD = 0.3
#: Share of labels taken to be wrong.
NOISE = 0.05
SPACES = bytes(32 if i in (9, 10, 11, 12, 13) else i for i in range(256))


def subwords(text: bytes) -> tuple[np.ndarray, np.ndarray, int]:
    """Buckets of all n-grams in ``text``, the number of the word each lies in, and how many words there are.

    A word's n-grams include the space at either end of it.
    """
    line = np.frombuffer(b" " + text.translate(SPACES) + b" ", np.uint8)
    inside = line != 32
    word = np.cumsum(inside & ~np.r_[False, inside[:-1]]) - 1
    codes, buckets, owners = line.astype(np.uint32), [], []
    rolled, whole = codes, np.ones(len(line), bool)
    for length in range(2, max(LENGTHS) + 1):
        rolled = rolled[:-1] * np.uint32(257) + codes[length - 1:]
        if length > 2:
            whole = whole[:-1] & inside[length - 2:-1] if length > 3 else inside[1:-1]
        if length in LENGTHS:
            at = np.flatnonzero(whole)
            mixed = (rolled[at] + np.uint32(length)) * np.uint32(2654435761)
            buckets.append(mixed >> np.uint32(16))
            owners.append(word[at + 1])
    return np.concatenate(buckets), np.concatenate(owners), int(word[-1]) + 1


@dataclass
class ToxicityModel:
    """``weights`` holds the softmax margin that each bucket's embedding gives."""

    weights: np.ndarray
    bias: float

    def word_margins(self, text: bytes) -> np.ndarray:
        buckets, owners, words = subwords(text)
        count = np.bincount(owners, minlength=words)
        return np.bincount(owners, self.weights[buckets], words) / np.maximum(count, 1) + self.bias

    def score(self, texts: pd.Series) -> np.ndarray:
        out = np.zeros(len(texts))
        for i, text in enumerate(texts):
            if isinstance(text, str) and text.strip():
                out[i] = 1.0 - np.exp(-np.logaddexp(0.0, self.word_margins(text.lower().encode())).sum())
        return np.clip(out, 0.0, 1.0)


def train(texts: list[str], labels: list[int], epochs: int = 50, rate: float = 0.15) -> ToxicityModel:
    """Fit embeddings and softmax together by gradient descent (Adam) on the texts' labels."""
    if not texts or len(set(labels)) < 2:
        share = np.clip(np.mean(labels) if labels else 0.0, 1e-4, 0.999)
        return ToxicityModel(np.zeros(BUCKETS), float(np.log(share) - 6.0))
    number: dict[bytes, int] = {}
    words = [[number.setdefault(w, len(number)) for w in text.lower().encode().translate(SPACES).split()]
             for text in texts]
    row, word = np.repeat(np.arange(len(texts)), [len(w) for w in words]), np.fromiter(chain.from_iterable(words), np.int64)
    both, count = np.unique(row * len(number) + word, return_counts=True)
    row, word = both // len(number), both % len(number)
    # Words of a single text teach nothing that carries over to others.
    shared = np.bincount(word, minlength=len(number)) > 1
    row, word, count = row[shared[word]], (np.cumsum(shared) - 1)[word[shared[word]]], count[shared[word]]
    number = {w: i for i, w in enumerate(w for w, keep in zip(number, shared) if keep)}
    if not number:
        return train([], [])
    buckets, owners, _ = subwords(b" ".join(number))
    size = np.bincount(owners, minlength=len(number)).clip(1)
    toxic = np.array(labels, bool)

    random = np.random.default_rng(7)
    embed = random.normal(0.0, 0.1, (BUCKETS, SIZE))
    softmax = random.normal(0.0, 0.3, (SIZE, 2))
    bias = np.array([-np.log(0.1 / np.bincount(row, count).mean())])
    state = {id(p): [np.zeros_like(p), np.zeros_like(p)] for p in (embed, softmax, bias)}
    for step in range(1, epochs + 1):
        margin = softmax[:, 1] - softmax[:, 0]
        z = np.bincount(owners, (embed @ margin)[buckets], len(number)) / size - bias[0]
        total = np.bincount(row, count * np.logaddexp(0.0, z)[word], len(texts)).clip(1e-9)
        clean = np.exp(-total)  # chance that no word is toxic
        pull = np.where(toxic, -(1 - 2 * NOISE) * clean / (NOISE + (1 - 2 * NOISE) * (1 - clean)),
                        (1 - 2 * NOISE) * clean / (NOISE + (1 - 2 * NOISE) * clean)) / len(texts)
        by_word = np.bincount(word, count * pull[row], len(number)) / (1.0 + np.exp(-z))
        by_bucket = np.bincount(buckets, (by_word / size)[owners], BUCKETS)
        along = embed.T @ by_bucket
        slopes = [(embed, np.outer(by_bucket, margin) + 1e-7 * embed),
                  (softmax, np.column_stack([-along, along]) + 1e-4 * softmax), (bias, np.array([-by_word.sum()]))]
        for values, slope in slopes:
            mean, square = state[id(values)]
            mean += 0.1 * (slope - mean)
            square += 0.01 * (slope * slope - square)
            values -= rate * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-8)
    return ToxicityModel(embed @ (softmax[:, 1] - softmax[:, 0]), -float(bias[0]))


def held_out(doc_id: Column) -> Column:
    """A fixed quarter of the ids, never used in training."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2


def fit(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
        label_col: str = "toxic") -> ToxicityModel:
    """Train on up to ``TRAIN_ROWS`` labelled rows that are not held out."""
    known = labels.where(F.col(label_col).isNotNull() & ~held_out(F.col(id_col))).groupBy(
        F.col(id_col).alias("id")).agg(F.max(label_col).alias("label"))
    chosen = known.orderBy(F.xxhash64("id"), "id").limit(TRAIN_ROWS)
    texts = docs.selectExpr(f"`{id_col}` AS id", f"`{text_col}` AS text").where(F.length("text") <= TRAIN_CHARS)
    rows = texts.join(F.broadcast(chosen), "id").select("id", "text", "label").toPandas().sort_values(["id", "text"])
    return train(rows["text"].tolist(), rows["label"].astype(int).tolist())


def toxicity(model: ToxicityModel, text: Column) -> Column:
    """The score of a text column, 0 to 1."""
    @F.pandas_udf("double")
    def scored(texts: pd.Series) -> pd.Series:
        return pd.Series(model.score(texts))

    return scored(text)


def score_documents(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col``, ``held_out``, ``score`` and ``predicted`` (1 from a score of 0.3) of every row."""
    model = fit(docs, labels, id_col, text_col)
    rows = docs.select(F.col(id_col), held_out(F.col(id_col)).alias("held_out"),
                       toxicity(model, F.col(text_col)).alias("score"))
    return rows.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))
