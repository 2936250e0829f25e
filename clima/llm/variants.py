"""Spelling variants: words that differ by a single inserted, deleted or replaced letter.

Comparing all words with each other is out of the question, and so is writing out every word one edit away over a real
alphabet. So letters are first mapped to a few symbols. Words one edit apart have reduced forms that are equal or one
edit apart as well; all reduced forms one edit away from a reduced word are few, and joining them with the reduced
vocabulary finds every candidate. The original words decide.

Rows: null and empty texts have no words. Repeated rows count as often as they occur. An empty table gives an empty
result. Words are counted before anything is compared, so a frequent word costs no more than a rare one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clima.operators.common import bounded_broadcast
from clima.session import materialize

LETTERS = r"[A-Za-zÀ-ÿ]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Symbols that letters are mapped to.
SYMBOLS = "01234567"


def lower_letters(text: Column) -> Column:
    """``text`` with A-Z in lower case and all other letters as they are."""
    return F.translate(text, UPPER, LOWER)


def word_counts(words: DataFrame, least_letters: int, least_count: int) -> DataFrame:
    """``word`` and ``n`` of every word with enough letters and occurrences; ``words`` has one row per occurrence."""
    return words.where(F.char_length("word") >= least_letters).groupBy("word").agg(
        F.count("*").alias("n")).where(F.col("n") >= least_count)


def reduced(word: Column) -> Column:
    """The word over :data:`SYMBOLS`: every letter is mapped by its code."""
    codes = [*range(0x61, 0x7B), *range(0xC0, 0x100), *range(0x41, 0x5B)]
    return F.translate(word, "".join(map(chr, codes)), "".join(SYMBOLS[c * 37 % 101 % len(SYMBOLS)] for c in codes))


def one_edit_away(code: Column) -> Column:
    """All texts over :data:`SYMBOLS` at most one edit from ``code``, itself included."""
    size = F.char_length(code)
    before = lambda i: F.substring(code, F.lit(1), i)
    after = lambda i: F.substring(code, i + 1, size)
    symbols = F.array(*map(F.lit, SYMBOLS))
    places = F.sequence(F.lit(0), size)
    inserted = F.flatten(F.transform(places, lambda i: F.transform(symbols, lambda s: F.concat(before(i), s, after(i)))))
    within = F.sequence(F.lit(0), size - 1)
    replaced = F.flatten(F.transform(within, lambda i: F.transform(symbols, lambda s: F.concat(before(i), s, after(i + 1)))))
    deleted = F.transform(within, lambda i: F.concat(before(i), after(i + 1)))
    return F.array_distinct(F.concat(inserted, replaced, deleted))


def near_words(vocabulary: DataFrame) -> DataFrame:
    """Every two different words one edit apart, in both directions: ``word``, ``near``."""
    coded = materialize(vocabulary.select("word", reduced(F.col("word")).alias("code")), "reduced-words")
    codes = coded.select("code").distinct()
    met = codes.select("code", F.explode(one_edit_away(F.col("code"))).alias("near_code")).join(
        bounded_broadcast(codes.withColumnRenamed("code", "near_code")), "near_code")
    other = coded.select(F.col("code").alias("near_code"), F.col("word").alias("near"))
    return coded.join(met, "code").join(other, "near_code").where(
        (F.col("word") != F.col("near")) & (F.levenshtein("word", "near", 1) == 1)).select("word", "near")


def last_forms(forms: DataFrame) -> DataFrame:
    """``word, root``: where the chain ``word`` -> ``form`` ends. Each step doubles the length of chain covered."""
    chain = materialize(forms.select("word", F.col("form").alias("root")), "forms")
    while True:
        onward = chain.select(F.col("word").alias("root"), F.col("root").alias("next"))
        chain = materialize(chain.join(onward, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "forms")
        if chain.where("moved").isEmpty():
            return chain.select("word", "root")
        chain = chain.drop("moved")


def group_variants(words: DataFrame, least_letters: int = 6, least_count: int = 5, times: int = 5) -> DataFrame:
    """Every frequent word with the likelier spelling it stands for.

    ``words`` has a column ``word`` and one row per occurrence. ``form`` is the most frequent word one edit away (the
    first in code-point order, on a tie) if it occurs at least ``times`` as often as the word, else null; ``root`` is
    where following forms ends; ``n_near`` counts the words one edit away; ``n`` and ``form_n`` are occurrences.
    """
    counts = materialize(word_counts(words, least_letters, least_count), "word-counts")
    near = near_words(counts).join(counts.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near")
    best = near.groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best"))
    chosen = (-F.col("best.less")) >= times * F.col("n")
    judged = materialize(counts.join(best, "word", "left").select(
        "word", F.when(chosen, F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(chosen, -F.col("best.less")).alias("form_n")), "spellings")
    roots = last_forms(judged.where("form IS NOT NULL"))
    return judged.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def document_words(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id``, ``word``: every run of letters of every text, A-Z in lower case."""
    runs = F.regexp_extract_all(F.col(text_col), F.lit(LETTERS), F.lit(0))
    return docs.select(F.col(id_col).alias("id"), F.explode(runs).alias("word")).select(
        "id", lower_letters(F.col("word")).alias("word"))


def with_slips(words: DataFrame, every: int) -> DataFrame:
    """``words`` with one letter left out of about every ``every``-th different word of a document.

    The hash of id and word decides which word and which letter, so each run makes the same slips.
    """
    h = F.crc32(F.concat_ws(":", F.col("id").cast("string"), "word"))
    at = (h % F.char_length("word")).cast("int")
    short = F.concat(F.substring("word", F.lit(1), at), F.substring(F.col("word"), at + 2, F.char_length("word")))
    return words.select("id", F.when(h % every == 0, short).otherwise(F.col("word")).alias("word"))
