"""Training-data operators against brute force, exact round trips and hand-worked cases. All texts are made up."""

import hashlib
import os
import random
import re

import numpy as np
import pytest
import xxhash

from clima.llm import (hash_index, metric_tree, mixing, pieces, repeats, simhash, token_count, toxicity, url_filter,
                       wrappers)
from pyspark.sql import functions as F

TEXTS = "doc_id long, text string, doc_id_ string, kept string, rate string"  # names that operators use themselves
TOKENIZERS = os.environ["TOKENIZER_DIR"]


def docs_of(spark, texts):
    return spark.createDataFrame([(i, t, "x", "y", "z") for i, t in enumerate(texts)], TEXTS)


def odd_texts():
    draw = random.Random(3)
    words = ["river", "stone", "Blue", "über", "an", "a", "of", "night", "día", "ten"]
    base = " ".join(draw.choice(words) for _ in range(120))
    edited = base.replace("river", "valley", 2)
    return [base, None, "", base, edited, "Short text", "  \n\t ", base[:400] + " tail " + base[200:500], "aaa " * 200,
            "\U0001f600" * 60, "one ▁ two"]


@pytest.mark.parametrize("frequent", [repeats.FREQUENT, 1])
def test_repeats_match_a_scan_of_all_strings(spark, monkeypatch, frequent):
    monkeypatch.setattr(repeats, "FREQUENT", frequent)
    texts = odd_texts()
    rows = {r.doc_id: r for r in repeats.remove_repeats(docs_of(spark, texts), 100).collect()}
    assert len(rows) == len(texts)
    seen = set()
    for i, text in enumerate(texts):
        line, covered = (text or "").encode(), set()
        for at in range(len(line) - 99):
            if line[at:at + 100] in seen:
                covered |= set(range(at, at + 100))
            seen.add(line[at:at + 100])
        kept = bytes(b for at, b in enumerate(line) if at not in covered)
        runs = sum(at - 1 not in covered for at in covered)
        found = rows[i]
        assert (found.n_bytes, found.n_removed, found.n_spans) == (len(line), len(covered), runs)
        assert found.kept_sha256 == hashlib.sha256(kept).hexdigest()


def test_near_duplicate_groups_match_all_pairs(spark):
    texts = odd_texts()
    rows = {r.doc_id: r for r in simhash.near_duplicate_groups(docs_of(spark, texts), 3, 3).collect()}
    prints = []
    for text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        prints.append(sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)) if hashes else 0)
    group = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(prints):
            group[i] = min([group[i]] + [group[j] for j, b in enumerate(prints) if (a ^ b).bit_count() <= 3])
    assert [rows[i].fingerprint for i in range(len(texts))] == [f"{p:016x}" for p in prints]
    assert [rows[i].component_id for i in range(len(texts))] == group


def test_hamming_tree_finds_all_within_radius():
    draw = random.Random(5)
    values = [draw.getrandbits(12) for _ in range(300)]
    tree = simhash.HammingTree()
    for value in values:
        tree.add(value)
    for value in values[:40]:
        assert sorted(tree.within(value, 3)) == sorted({v for v in values if (v ^ value).bit_count() <= 3})


def vectors_of(spark):
    draw = np.random.default_rng(4)
    rows = [(i, [float(x) for x in draw.normal(size=8)]) for i in range(300)]
    rows[7] = (7, rows[20][1])
    rows += [(300, None), (320, [0.5, None] + [0.1] * 6), (340, [float("nan")] * 8), (360, [0.0] * 8)]
    return rows, spark.createDataFrame(rows, "vec_id long, embedding array<double>")


def test_exact_top_k_matches_brute_force(spark):
    rows, table = vectors_of(spark)
    whole = {i: np.floor(64 * np.array(v)).astype(int) for i, v in rows if v and None not in v and v[0] == v[0]}
    found = metric_tree.exact_top_k(table, F.col("vec_id") % 20 == 0, 20).collect()
    for query in (i for i in whole if i % 20 == 0):
        best = sorted((-int(whole[query] @ v), i) for i, v in whole.items() if i != query)[:20]
        assert sorted((r["rank"], r.vec_id, r.score) for r in found if r.query_id == query) == [
            (n + 1, i, -s) for n, (s, i) in enumerate(best)]


def test_hashed_neighbours_reach_recall(spark):
    rows, table = vectors_of(spark)
    real = {i: np.array(v) for i, v in rows if v and None not in v and v[0] == v[0] and any(v)}
    found = hash_index.nearest(table, F.col("vec_id") % 20 == 0, 20).collect()
    hits = sum(len({r.vec_id for r in found if r.query_id == q} & set(
        sorted((i for i in real if i != q), key=lambda i: -real[q] @ real[i])[:20])) for q in real if q % 20 == 0)
    assert hits >= 0.9 * len(found) and len(found) == 20 * sum(q % 20 == 0 for q in real)


def test_token_counts_equal_the_library(spark):
    from tokenizers import Tokenizer

    path = os.path.join(TOKENIZERS, "word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    texts = odd_texts() + ["<|endoftext|> it's 12.5% <|ENDOFTEXT|>"]
    rows = {r.doc_id: r for r in token_count.count_tokens(docs_of(spark, texts), path, 100).collect()}
    expected = [len(library.encode(t or "", add_special_tokens=False)) for t in texts]
    assert [rows[i].n_tokens for i in range(len(texts))] == expected
    assert [rows[i].over_limit for i in range(len(texts))] == [n > 100 for n in expected]
    draw, encode = random.Random(1), lambda t: library.encode(t, add_special_tokens=False).offsets
    for _ in range(100):
        text = "".join(draw.choice(["abc", "x", "'s", "é", "9", "!", "<|endoftext|>", "--", "aaaaaa"]) for _ in range(80))
        assert token_count.count_stretch(encode, text, 40, 16) == len(encode(text))


def test_pieces_round_trip_and_repeat(spark):
    path, texts = os.path.join(TOKENIZERS, "piece_bpe_32k.model"), odd_texts()
    coded = pieces.encode_pieces(docs_of(spark, texts), path)
    rows = {r.doc_id: r.text for r in pieces.decode_pieces(coded, path).collect()}
    assert [rows[i] for i in range(len(texts))] == [t or "" for t in texts]
    again = {r.doc_id: r.pieces for r in pieces.encode_pieces(docs_of(spark, texts).repartition(5), path).collect()}
    assert again == {r.doc_id: r.pieces for r in coded.collect()}


def test_rules_prefer_the_longest_and_cover_subdomains(spark):
    rules = [url_filter.site_rule("org", "/", True), url_filter.site_rule("example.org", "/en/", False)]
    cases = {"https://a.EXAMPLE.org/en/1?x": ("example.org/en/", "block"), "http://example.org/fr": ("org/", "allow"),
             "http://myexample.org/en/": ("org/", "allow"), "http://a.com/x.org/": (None, "allow"), "http://org": (None, "allow"),
             "http://x.casino-one.com/": (None, "block"), None: (None, "allow"), "": (None, "allow")}
    pages = spark.createDataFrame([(u, "old") for u in cases], "url string, host string")
    rows = url_filter.judge_urls(pages, rules, ["*.casino-"]).collect()
    assert {r.url: (r.rule, r.verdict) for r in rows} == cases


def test_main_text_of_pages(spark):
    page = ('<html><head><title>t</title></head><body><nav><ul><li>Menu</ul></nav><div class="cookie-notice">Ok?</div>{}'
            '<footer>end</footer></body></html>')
    article = page.format("<article><h1>Head</h1><p>One &amp;\n two<p><b>Three</b> <script>'</p>'</script></article>")
    plain = page.format("<div><p>Only this</p></div><form>Name</form>")
    rows = spark.createDataFrame([(1, "http://a.b/1", article), (2, "http://a.b/2", article), (3, "http://c.d/", plain),
                                  (4, None, None)], "page_id long, url string, html string")
    found = {r.page_id: r.text for r in wrappers.extract_main_text(rows).collect()}
    assert found == {1: "Head\n\nOne & two\n\nThree", 2: "Head\n\nOne & two\n\nThree", 3: "Only this", 4: ""}
    assert wrappers.fold(["a", "b", "a", "b", "c", "c", "c"]) == ["a", "b", "c"]


def test_toxic_words_are_learned_with_their_misspellings():
    draw = random.Random(2)
    words = ["".join(draw.choice("abdeilmnorst") for _ in range(6)) for _ in range(150)]
    text = lambda bad: " ".join(draw.choices(words, k=40) + ["zugrobik"] * bad)  # an insult made up for the test
    labels = [i % 4 == 0 for i in range(200)]
    model = toxicity.train([text(y) for y in labels], [int(y) for y in labels])
    import pandas as pd

    bad, odd, clean, empty = model.score(pd.Series([text(1), text(0) + " zugrobiik", text(0), None]))
    assert bad > 0.9 and odd > 0.3 and clean < 0.1 and empty == 0


@pytest.mark.parametrize("goal", [0.5, 0.02, 0.97])
def test_rates_bring_domains_to_their_targets(spark, goal):
    rows = [(i, "the thing with that " * 20 if i % 4 else "für müde große Füße " * 20) for i in range(80)] + [(80, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labelled = spark.createDataFrame([(i, "en" if i % 4 else "de", 1) for i in range(40)], "doc_id long, domain string, id int")
    mixed = mixing.mix_to_targets(docs, labelled, {"en": goal, "de": 1 - goal}).collect()
    total = sum(r.tokens for r in mixed)
    assert len(mixed) == 81 and all(r["rate"] >= 0 for r in mixed)
    assert sum(r.tokens * r["rate"] * r.belief[1] for r in mixed) / total == pytest.approx(goal, abs=1e-3)


def test_rates_for_targets_within_and_out_of_reach(spark):
    rows = spark.createDataFrame([(10, [0.9, 0.1], 1.0), (30, [0.4, 0.6], 1.0)], "tokens long, belief array<double>, rate double")
    share = lambda fit: sum(r.tokens * r["rate"] * r.belief[0] for r in fit.collect()) / 40
    assert share(mixing.fit_rates(rows, np.array([0.8, 0.2]))) == pytest.approx(0.8, abs=1e-3)
    with pytest.warns(UserWarning, match="no rates meet"):
        fit = mixing.fit_rates(rows, np.array([0.0, 1.0]))  # every document has some of both
    assert all(r["rate"] >= 0 for r in fit.collect())


@pytest.mark.parametrize("job", [
    lambda d: repeats.remove_repeats(d), lambda d: simhash.near_duplicate_groups(d, 3, 3),
    lambda d: mixing.mix_to_targets(d, d.selectExpr("doc_id", "text AS domain"), {"a": 1.0}),
    lambda d: toxicity.score_documents(d, d.selectExpr("doc_id", "1 AS toxic")),
    lambda d: pieces.encode_pieces(d, os.path.join(TOKENIZERS, "piece_bpe_32k.model"))])
def test_empty_tables_give_empty_results(spark, job):
    assert job(docs_of(spark, ["x"]).where("doc_id < 0")).count() == 0


def test_signs_are_chosen_without_moving_other_texts(spark, monkeypatch):
    monkeypatch.setattr(mixing, "SIGN_TEXTS", 50)
    docs = spark.range(300).selectExpr("id", "concat('ã', repeat('ab ', int(id) % 7)) AS text")
    labelled = spark.range(0, 300, 2).selectExpr("id", "if(id % 4 = 0, 'x', 'y') AS domain")
    some = mixing.sign_texts(docs, labelled)
    assert some.count() == 50 and some.join(labelled, ["id", "domain"]).count() == 50
    row = docs.where("id = 2").select(mixing.sign_classes(F.col("text"), ["ã", "b ", "z"]).alias("c")).first()
    assert row.c == [7, 9, 0]  # 1 of 7 letters, 4 of 7, none
