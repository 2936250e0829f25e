"""Groups of overlapping documents against a comparison of all pairs."""

from __future__ import annotations

import random

from clima.llm import minhash

SCHEMA = "doc_id long, text string, kept boolean, same string"  # the last two clash with columns of the operator


def groups_of_all_pairs(rows, words, percent):
    def shingles(text):
        found = (text or "").lower().split()
        return {tuple(found[i:i + words]) for i in range(max(1, len(found) - words + 1))} if found else set()

    sets = [(i, shingles(t)) for i, t, *_ in rows]
    label = {i: i for i, _ in sets}
    changed = True
    while changed:
        changed = False
        for a, x in sets:
            for b, y in sets:
                if x and y and 100 * len(x & y) >= percent * len(x | y) and label[a] < label[b]:
                    label[b], changed = label[a], True
    return sorted((i, len(s), label[i], label[i] == i) for i, s in sets)


def made_up_documents():
    """Copies and near copies of a few texts of random words, short ones among them."""
    rng, texts = random.Random(5), []
    for size in (3, 6, 8, 20, 60, 300):
        base = [f"w{rng.randrange(900)}" for _ in range(size)]
        for edits in (0, 0, 1, 1, 1, 2, 2, 3, 3, 5):
            words = list(base)
            for _ in range(edits):
                words[rng.randrange(size)] = f"x{rng.randrange(900)}"
            texts.append(" ".join(words).upper() if edits == 1 else "\t".join(words))
    rows = [(n, t, None, "x") for n, t in enumerate(rng.sample(texts, len(texts)), start=1)]
    return rows + [(900, None, True, None), (901, "", True, None), (902, " \n", None, None), rows[0], rows[7]]


def test_groups_equal_a_comparison_of_all_pairs(spark):
    rows = made_up_documents()
    for percent in (80, 85):
        got = minhash.overlap_groups(spark.createDataFrame(rows, SCHEMA), 5, percent)
        assert sorted(map(tuple, got.collect())) == groups_of_all_pairs(rows, 5, percent)


def test_an_empty_table_has_no_groups(spark):
    assert minhash.overlap_groups(spark.createDataFrame([], SCHEMA)).count() == 0


def test_a_bucket_is_searched_beyond_its_star(spark, monkeypatch):
    """Two documents that overlap with each other, but not with the bucket's centre, are linked; in small blocks too."""
    rng = random.Random(1)
    base = [f"w{n}" for n in range(150)]
    edited = lambda places: " ".join("new" + str(rng.random()) if n in places else w for n, w in enumerate(base))
    texts = [edited({10 * k for k in range(k0, k0 + 4)}) for k0 in (0, 4, 8)]  # they overlap with none of the others
    texts += [f"{t} end" for t in texts]
    rows = [(n, t, None, None) for n, t in enumerate(texts)]
    want = groups_of_all_pairs(rows, 5, 85)
    assert {r[2] for r in want} == {0, 1, 2}
    monkeypatch.setattr(minhash, "BLOCK_SHINGLES", 200)
    assert sorted(map(tuple, minhash.overlap_groups(spark.createDataFrame(rows, SCHEMA), 5, 85).collect())) == want
