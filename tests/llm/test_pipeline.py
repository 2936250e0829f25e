"""Stages of the corpus pipeline on a few made-up documents with repeated rows and clashing column names."""

from __future__ import annotations

import random

import corpus_pipeline as P
import pytest


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    draw = random.Random(4)
    words = ["".join(draw.choice("abdeilmnorst") for _ in range(6)) for _ in range(200)]
    text = lambda n: " ".join(draw.choices(words, k=n))
    shared, copy = text(40), text(60)
    texts = [(1, copy), (2, copy), (3, shared + " " + text(30)), (4, text(30) + " " + shared), (5, None), (6, ""),
             (7, text(50)), (7, text(80)), (8, text(20)), (8, None)] + [(n, text(30)) for n in range(9, 60)]
    texts[9] = texts[8]
    root = str(tmp_path_factory.mktemp("corpus"))
    rows = [(n, t, "en", "web", len(t or ""), "x", 3, 4) for n, t in texts]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, kept string, "
                          "times int, n_bytes int").write.parquet(f"{root}/documents.parquet")
    spark.createDataFrame([(n, n % 2, int(n % 9 == 0)) for n in range(1, 50)], "doc_id long, quality int, toxic int"
                          ).write.parquet(f"{root}/labels.parquet")
    return root


def test_stages_keep_columns_and_never_multiply_rows(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    ids = lambda df: sorted(r.doc_id for r in df.select("doc_id").collect())
    groups = P.keep_one_of_each_group(spark, docs, folder)
    assert groups.columns == docs.columns
    assert ids(groups) == [n for n in ids(docs) if n not in (2, 6)]  # 6 is as empty as 5

    cut = P.cut_repeated_passages(spark, docs, folder)
    assert cut.columns == docs.columns and ids(cut) == [n for n in ids(docs) if n != 2]
    before, after = ({(r.doc_id, r.n_chars) for r in df.collect()} for df in (docs, cut))
    assert {n for n, _ in before - after} == {2, 4}  # 4 lost the passage that it shares with 3
    assert len({r.text for r in cut.where("doc_id = 7").collect()}) == 2

    mixed = P.mix_domains(spark, docs, folder)
    assert mixed.columns == docs.columns and mixed.exceptAll(mixed.intersect(docs)).count() == mixed.count() - mixed.distinct().count()
    assert set(ids(mixed)) <= set(ids(docs))
    assert P.drop_toxic(spark, docs, folder).columns == docs.columns
    assert P.encode(spark, docs, folder).count() == docs.count()
