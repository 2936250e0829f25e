"""Aligned tokens against both tokenizers run over whole texts."""

from __future__ import annotations

import os
import random
from collections import Counter

import pytest

from clima.llm import token_align


@pytest.fixture(scope="module")
def paths():
    return [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def aligned_token_by_token(tool, text):
    """``groups`` and the links of one text, from the bytes that each token of the whole text covers."""
    line = (" " + text).encode()
    sides = [(tool.a.encode(line.decode(), add_special_tokens=False).ids, tool.a_bytes), (tool.b.encode(text), tool.b_bytes)]
    if not text or any(b"".join(table[i] for i in ids) != line for ids, table in sides):
        return "", Counter()
    places = []
    for ids, table in sides:
        at, own = 0, []
        for i in ids:
            own.append((at, at + len(table[i]), i))
            at = own[-1][1]
        places.append(own)
    shared = sorted({e for _, e, _ in places[0]} & {e for _, e, _ in places[1]})
    groups = ["|".join(",".join(str(i) for _, e, i in own if low < e <= high) for own in places)
              for low, high in zip([0, *shared], shared)]
    links = Counter((i, j) for a, b, i in places[0] for c, d, j in places[1] if a < d and c < b)
    return ";".join(groups), links


def test_alignment_equals_whole_texts_and_counts_every_row(spark, paths):
    # Deliberately odd texts, made up of words, signs, spaces and special strings.
    rng = random.Random(4)
    parts = ["word", "don't", " ", "  ", "\n", "\t", "é", "ß", "中", "😀", "​", "\xa0", ".", "12", "<|endoftext|>", "<s>", "a "]
    texts = ["".join(rng.choices(parts, k=rng.randrange(25))) for _ in range(400)]
    texts += [None, "", " ", "a mark ▁ here", "long " * 3000, "x" * 5000, "same text", "same text"]
    docs = spark.createDataFrame([(n, t, "clash") for n, t in enumerate(texts)], "doc_id long, text string, links string")
    rows = token_align.align_tokens(docs, *paths)
    tool = token_align.TokenAligner(*paths)
    want = {n: aligned_token_by_token(tool, t or "") for n, t in enumerate(texts)}
    for r in rows.collect():
        groups, links = want[r["doc_id"]]
        assert r["groups"] == groups
        assert {(x["a"], x["b"]): x["times"] for x in r["links"]} == links
        assert (r["n_groups"], r["n_links"]) == (groups.count("|") and groups.count(";") + 1, links.total())
    assert want[len(texts) - 5][0] == ""  # the mark stands for a space, so this text cannot be given back

    held = Counter(pair for _, links in want.values() for pair in links)
    highest = Counter()
    for (a, _), n in held.items():
        highest[a] = max(highest[a], n)
    for r in token_align.count_links(rows).collect():
        links = want[r["doc_id"]][1]
        assert r["count_sum"] == sum(n * held[p] for p, n in links.items())
        assert r["n_best"] == sum(n for p, n in links.items() if held[p] == highest[p[0]])


def test_an_empty_table_has_no_tokens(spark, paths):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert token_align.count_links(token_align.align_tokens(docs, *paths)).count() == 0
