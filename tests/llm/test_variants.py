"""Spelling variants against a comparison of all pairs of words."""

from __future__ import annotations

import random
from collections import Counter
from zlib import crc32

from clima.llm import variants


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def by_all_pairs(words, letters, least, times):
    n = {w: c for w, c in Counter(words).items() if len(w) >= letters and c >= least}
    near = {w: [v for v in n if one_edit(v, w)] for w in n}
    best = {w: min(near[w], key=lambda v: (-n[v], v), default=None) for w in n}
    form = {w: b if b and n[b] >= times * n[w] else None for w, b in best.items()}

    def root(w):
        return root(form[w]) if form[w] else w

    return sorted(((w, form[w], root(w), n[w], len(near[w]), n.get(form[w])) for w in n), key=repr)


def test_variants_equal_a_comparison_of_all_pairs(spark):
    rng, words = random.Random(2), []
    for _ in range(40):
        word = "".join(rng.choice("abcéÉz") for _ in range(rng.randrange(3, 8)))
        for times in (60, 10, 10, 2, 1):
            words += [word] * times
            at = rng.randrange(len(word) + 1)
            word = word[:at] + rng.choice(["", "a", "ü", "b"]) + word[at + rng.randrange(2):]
    got = variants.group_variants(spark.createDataFrame([(w,) for w in words], "word string"), 4, 2, 5).collect()
    want = by_all_pairs(words, 4, 2, 5)
    assert sorted(map(tuple, got), key=repr) == want
    assert any(form and root != form for _, form, root, *_ in want)  # a chain of forms


def test_words_of_documents_and_their_slips(spark):
    docs = spark.createDataFrame([(7, "Élan DON'T × 3 naïve_A", "x"), (7, "Élan DON'T × 3 naïve_A", "y"), (8, None, "z"),
                                  (9, "", None)], "doc_id long, text string, word string")
    words = variants.document_words(docs)
    plain = ["Élan", "don", "t", "×", "naïve", "a"]
    assert sorted(r["word"] for r in words.collect()) == sorted(2 * plain)
    want = []
    for w in plain:
        h = crc32(f"7:{w}".encode())
        want.append(w[:h % len(w)] + w[h % len(w) + 1:] if h % 3 == 0 else w)
    assert want != plain
    assert sorted(r["word"] for r in variants.with_slips(words, 3).collect()) == sorted(2 * want)


def test_an_empty_table_has_no_words(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert variants.group_variants(variants.document_words(docs)).count() == 0
