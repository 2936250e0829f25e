"""Comment preparation: one row per kept comment, normalised text, words,
stop-word flags, stems, negation marking and phrase scores.

All steps are column expressions over a comments table, so they run where the
comments are, without a shuffle. The one exception is the negation walk,
which is a left-to-right scan with look-ahead; it runs as an Arrow-batched
pandas UDF over the token arrays, with stems and flags computed in the JVM.
"""

from __future__ import annotations

import functools
import re
import unicodedata

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clima.functions.kernels import token_rewriter
from clima.functions.scores import is_placeholder
from clima.functions.stemmer import stem_column, stem_word
from clima.functions.text import ngrams, normalize_text, split_words
from clima.schema import QUESTIONS

# Words kept although they are Portuguese stop words: they carry negation,
# intensity or sentiment.
PROTECTED_WORDS = ["não", "nao", "muito", "mais", "menos", "pouco", "mas", "sem", "bom", "bem", "está",
                   "estou", "é", "quero", "quer"]

# Words a preceding "não" can negate (also matched through their stems).
NEGATABLE_WORDS = ["bom", "bem", "satisfeito", "satisfatório", "eficiente", "produtivo", "positivo", "quero",
                   "quer", "gosto", "gosta"]

# Words the negation search passes over.
SKIP_WORDS = ["é", "esta", "está", "estou", "estão", "e", "o", "a", "os", "as"]

NEGATORS = ["nao", "não"]

# Phrase weights, matched as substrings of the normalised text, each counted once.
POSITIVE_PHRASES = {
    "excelente ambiente": 2.0,
    "ambiente otimo": 1.5,
    "ambiente excelente": 2.0,
    "muito bom": 1.5,
    "equipe colaborativa": 1.5,
}
NEGATIVE_PHRASES = {
    "sinto falta": -1.5,
    "pessimo ambiente": -2.0,
    "ambiente ruim": -1.5,
    "muito ruim": -1.5,
    "precisa melhorar": -1.0,
    "falta de": -1.5,
}
MODIFIER_PHRASES = {
    "mas poderia": -0.5,
    "mas pode": -0.5,
    "pode melhorar": -0.5,
}


@functools.lru_cache(maxsize=1)
def portuguese_stop_words() -> tuple[str, ...]:
    """Spark's bundled Portuguese stop words minus :data:`PROTECTED_WORDS`.

    The list keeps its accents while comment words have none, so accented
    entries never match (``e`` and ``esta`` do; ``tambem`` is not a stop word).
    """
    from pyspark.ml.feature import StopWordsRemover

    words = StopWordsRemover.loadDefaultStopWords("portuguese")
    return tuple(w for w in words if w not in set(PROTECTED_WORDS))


def normalize_constant(text: str) -> str:
    """Python twin of :func:`clima.functions.text.normalize_text` for constant words."""
    t = unicodedata.normalize("NFKD", text.lower())
    t = "".join(c for c in t if not unicodedata.combining(c)).lower()
    t = re.sub(r"[^\w\s]", "", t)
    return " ".join(t.split())


# ---------------------------------------------------------------- comment rows

def unpivot_comments(context: DataFrame) -> DataFrame:
    """One row per (response, question) with a kept comment.

    ``context`` is :func:`clima.operators.relations.feedback_context` output.
    NULL comments and a ``-`` placeholder (white space around it allowed) are
    dropped; blank and junk text is kept. ``field_ord`` is the question's
    position 0-7.
    """
    entries = F.array(*[
        F.struct(F.lit(q[3]).alias("field"), F.lit(i).alias("field_ord"), F.col(q[3]).alias("original_text"))
        for i, q in enumerate(QUESTIONS)
    ])
    rows = context.select(
        "response_id", "employee_id", F.col("department_name").alias("department"),
        F.col("position_title").alias("position"), F.explode(entries).alias("c"))
    return rows.where(F.col("c.original_text").isNotNull() & ~is_placeholder(F.col("c.original_text"))).select(
        "response_id", "c.field", "c.field_ord", "employee_id", "department", "position", "c.original_text")


def with_normalized(comments: DataFrame) -> DataFrame:
    """Add ``normalized_text`` and its ``words`` array."""
    return comments.withColumn("normalized_text", normalize_text(F.col("original_text"))).withColumn(
        "words", split_words(F.col("normalized_text")))


def comment_ngrams(normalized: DataFrame) -> DataFrame:
    """Bigrams and trigrams of the normalised words, stop words included."""
    return normalized.select("response_id", "field", ngrams(F.col("words"), 2).alias("bigrams"),
                             ngrams(F.col("words"), 3).alias("trigrams"))


def stop_flag(word: Column) -> Column:
    return word.isin(*portuguese_stop_words())


def comment_tokens(normalized: DataFrame) -> DataFrame:
    """One row per word with its 0-based position and Portuguese stop-word flag."""
    return normalized.select("response_id", "field", F.posexplode("words").alias("pos", "token")).select(
        "response_id", "field", F.col("pos").cast("int"), "token", stop_flag(F.col("token")).alias("is_stop"))


def stem_vocabulary(normalized: DataFrame) -> DataFrame:
    """Each distinct comment word with its stem and whether it is a stop word.

    The distinct step aggregates partially before its shuffle, so the table
    grows with the vocabulary, not with the comments.
    """
    vocab = normalized.select(F.explode("words").alias("token")).distinct()
    return vocab.select("token", stem_column(F.col("token")).alias("stem"), stop_flag(F.col("token")).alias("is_stop"))


# ---------------------------------------------------------------- negation

@functools.lru_cache(maxsize=1)
def negatable_stems() -> tuple[str, ...]:
    return tuple(sorted({stem_word(w) for w in NEGATABLE_WORDS}))


@functools.lru_cache(maxsize=1)
def _rewrite_udf():
    rewrite = token_rewriter(stem_word, NEGATABLE_WORDS, SKIP_WORDS, negatable_stems(), portuguese_stop_words())
    return F.pandas_udf(rewrite, "string")


def mark_negations(normalized: DataFrame) -> DataFrame:
    """Add ``tokens``: stems with ``NOT_`` markers and the fused ``sinto_falta``.

    Walking the words left to right: a negator (``nao``) negates the first
    negatable word anywhere after it, emitting ``NOT_<stem>`` and dropping the
    words in between (or is dropped itself when none follows); straight after,
    ``nao esta``/``e esta`` followed by more words starts one more such search.
    ``sinto falta`` becomes ``sinto_falta``; other stop words are dropped and
    the rest are stemmed.

    The walk is sequential with look-ahead, and stemming is a long ordered
    rule list per word, so both run in one Arrow-batched pandas UDF over each
    comment's words. Stems are memoised per Python worker: the
    vocabulary is far smaller than the word stream, so each distinct word is
    stemmed about once. (The same rules as column expressions, see
    :func:`stem_vocabulary`, cost an interpreted rule chain per word
    occurrence and were many times slower on long texts.)
    """
    return normalized.withColumn("tokens", split_words(_rewrite_udf()(F.col("normalized_text"))))


# ---------------------------------------------------------------- phrases

def phrase_sum(normalized_text: Column, phrases: dict[str, float]) -> Column:
    total = F.lit(0.0)
    for phrase, weight in phrases.items():
        total = total + F.when(normalized_text.contains(phrase), F.lit(weight)).otherwise(F.lit(0.0))
    return total


def phrase_scores(normalized: DataFrame) -> DataFrame:
    """Add ``phrase_score`` (positive and negative phrases) and ``mod_score`` (hedges)."""
    text = F.col("normalized_text")
    return normalized.withColumn(
        "phrase_score", phrase_sum(text, {**POSITIVE_PHRASES, **NEGATIVE_PHRASES})).withColumn(
        "mod_score", phrase_sum(text, MODIFIER_PHRASES))


_KEPT_COMMENTS_SQL = "\nUNION ALL\n".join(
    f"""SELECT r.id AS response_id, '{q[3]}' AS field, {i} AS field_ord, r.employee_id, d.name AS department,
       p.title AS position, r.{q[3]} AS original_text
FROM feedback_responses r JOIN employees e ON r.employee_id = e.id
JOIN departments d ON e.department_id = d.id JOIN positions p ON e.position_id = p.id
WHERE r.{q[3]} IS NOT NULL
  AND regexp_replace(r.{q[3]}, '^[\\s\\p{{Z}}]+|[\\s\\p{{Z}}]+$', '', 'g') <> '-'"""
    for i, q in enumerate(QUESTIONS))

# One row per kept comment (not NULL, not a '-' placeholder) with its context.
UNPIVOT_COMMENTS_SQL = _KEPT_COMMENTS_SQL

# Each employee's kept comments joined by one space, by field then response.
EMPLOYEE_DOCUMENTS_SQL = f"""
SELECT employee_id, STRING_AGG(original_text, ' ' ORDER BY field_ord, response_id) AS document,
       COUNT(*) AS comment_count
FROM ({_KEPT_COMMENTS_SQL}) GROUP BY employee_id
"""
