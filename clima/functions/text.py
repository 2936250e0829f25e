"""Column expressions for comment text: normalisation, words and n-grams.

All but the normalisation are built-in Spark expressions, which run in the JVM
next to the data.
"""

from __future__ import annotations

import functools
import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

from clima.functions.kernels import text_normalizer


@functools.lru_cache(maxsize=1)
def accent_folding() -> tuple[str, str, tuple[tuple[str, str], ...]]:
    """Derive accent folding from the Unicode database.

    Each basic-plane character whose compatibility decomposition (NFKD) with
    combining marks dropped differs from itself is folded: to one character
    through ``translate``, to nothing (a lone combining mark) by deletion, or to
    several characters (ligatures, fractions, letter digraphs) through
    ``replace``. Only Latin-script and symbol blocks fold to several characters;
    scripts such as Hangul stay composed. A character that folds to several
    characters none of which normalisation keeps is deleted outright.
    """
    src, dst, dels, multi = [], [], [], []
    for cp in range(0xA0, 0x10000):
        if 0xD800 <= cp <= 0xDFFF:
            continue
        ch = chr(cp)
        folded = "".join(c for c in unicodedata.normalize("NFKD", ch) if not unicodedata.combining(c))
        if folded == ch:
            continue
        if len(folded) == 1:
            src.append(ch)
            dst.append(folded)
        elif not folded or not _keeps_any(folded):
            # Expansions made only of punctuation and symbols (an ellipsis
            # becomes three full stops) are deleted later anyway.
            dels.append(ch)
        elif cp < 0x0250 or 0x1E00 <= cp < 0x2200 or 0xFB00 <= cp <= 0xFB06:
            multi.append((ch, folded))
    # translate() deletes source characters that have no counterpart.
    return "".join(src) + "".join(dels), "".join(dst), tuple(multi)


def _keeps_any(text: str) -> bool:
    """Does ``text`` hold a character that normalisation keeps (letter, digit, underscore, space)?"""
    return any(c.isalnum() or c == "_" or c.isspace() for c in text.lower())


@functools.lru_cache(maxsize=1)
def _normalizer():
    src, dst, multi = accent_folding()
    table = {ord(c): dst[n] if n < len(dst) else None for n, c in enumerate(src)}
    return F.pandas_udf(text_normalizer(table | {ord(c): folded for c, folded in multi}), "string")


def normalize_text(c: Column) -> Column:
    """Lower-case, strip accents, delete punctuation, collapse white space.

    Keeps Unicode letters, digits, underscore and white space; everything else
    (punctuation, symbols, emoji) is deleted, so ``bem-estar`` becomes
    ``bemestar``. NULL gives ``''``. The result is idempotent.

    Runs in an Arrow-batched pandas UDF that handles each distinct word once
    per worker; scans of whole texts for every accent took several times as long.
    """
    return _normalizer()(c)


def split_words(normalized: Column) -> Column:
    """Words of normalised text; empty text has no words."""
    return F.when(normalized == "", F.array().cast("array<string>")).otherwise(F.split(normalized, " "))


def ngrams(words: Column, n: int) -> Column:
    """Adjacent n-word sequences joined by one space, in order, repeats kept."""
    count = F.size(words) - (n - 1)
    return F.when(count <= 0, F.array().cast("array<string>")).otherwise(
        F.transform(
            F.sequence(F.lit(1), count),
            lambda i: F.array_join(F.slice(words, i, n), " "),
        )
    )


def word_runs(text: Column, min_len: int) -> Column:
    """Lower-cased maximal runs of Unicode word characters of at least ``min_len``.

    Used by the TF-IDF and key-term extractors; accents are kept.
    """
    lowered = F.lower(F.coalesce(text, F.lit("")))
    pattern = r"(?U)\w{%d,}" % min_len
    return F.regexp_extract_all(lowered, F.lit(pattern), 0)


def adjacent_pairs(words: Column) -> Column:
    """Bigrams of an already filtered word array."""
    return ngrams(words, 2)

