"""Comment preparation: normalisation, n-grams, stop words, stems and negation marking.

The comments are invented for these tests.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from clima.functions.stemmer import stem_word
from clima.operators import comments as C


def _comments(spark, texts):
    rows = [(i, "enps_comment", 7, 1, "d", "p", t) for i, t in enumerate(texts)]
    return spark.createDataFrame(
        rows, "response_id long, field string, field_ord int, employee_id long, department string, "
              "position string, original_text string")


def _by_id(df, col):
    return [r[col] for r in df.orderBy("response_id").collect()]


def test_normalize_strips_accents_case_and_punctuation(spark):
    texts = ["pão de maçã", "Chão: MOLHADO!", "", None, "guarda-chuva  e  bota\t😀 ok", "Lição  ﬁnal"]
    out = _by_id(C.with_normalized(_comments(spark, texts)), "normalized_text")
    assert out[:4] == ["pao de maca", "chao molhado", "", ""]
    assert out[4] == "guardachuva e bota ok"
    assert out[5] == "licao final"


def test_normalize_is_idempotent(spark):
    texts = ["Já   ESTÁ ótimo!!", "  x  ", "Ünïcödé ‑ dash—dash"]
    once = C.with_normalized(_comments(spark, texts)).select("response_id", "normalized_text")
    twice = C.with_normalized(once.withColumnRenamed("normalized_text", "original_text")).select(
        "response_id", F.col("normalized_text").alias("again"))
    for r in once.join(twice, "response_id").collect():
        assert r["normalized_text"] == r["again"]
        assert "  " not in r["again"] and r["again"] == r["again"].lower()


def test_ngrams(spark):
    df = C.comment_ngrams(C.with_normalized(_comments(spark, ["porta verde", "", "a b c d"])))
    rows = {r["response_id"]: r for r in df.collect()}
    assert rows[0]["bigrams"] == ["porta verde"] and rows[0]["trigrams"] == []
    assert rows[1]["bigrams"] == [] and rows[1]["trigrams"] == []
    assert rows[2]["bigrams"] == ["a b", "b c", "c d"] and rows[2]["trigrams"] == ["a b c", "b c d"]


def test_stop_flags_protect_sentiment_words(spark):
    df = C.comment_tokens(C.with_normalized(_comments(spark, ["não é bom e esta também muito o"])))
    flags = {r["token"]: r["is_stop"] for r in df.collect()}
    assert flags["e"] is True and flags["esta"] is True and flags["o"] is True
    assert flags["nao"] is False and flags["bom"] is False and flags["muito"] is False
    assert flags["tambem"] is False


@pytest.mark.parametrize("word,stem", [
    ("ambiente", "ambi"), ("trabalho", "trabalh"), ("excelente", "excel"), ("satisfeito", "satisfeit"),
    ("satisfatorio", "satisfatori"), ("quero", "quer"), ("muito", "muit"), ("pouco", "pouc"),
    ("feedback", "feedback"), ("bom", "bom"), ("mais", "mais"), ("menos", "menos"),
])
def test_pinned_stems(word, stem):
    assert stem_word(word) == stem


def test_spark_stems_match_python_stems(spark):
    words = ["ambiente", "trabalho", "excelente", "satisfeito", "quero", "muito", "pouco", "feedback",
             "gestores", "oportunidades", "crescimento", "comunicacao", "lideranca", "motivados", "felizmente"]
    df = C.stem_vocabulary(C.with_normalized(_comments(spark, [" ".join(words)])))
    got = {r["token"]: r["stem"] for r in df.collect()}
    assert got == {w: stem_word(w) for w in words}


@pytest.mark.parametrize("text,tokens", [
    ("O refeitório novo ficou excelente", ["refeitori", "nov", "fic", "excel"]),
    ("não gostei da cor, quero outra", ["NOT_gost", "cor", "quer", "outr"]),
    ("Não vi nada bom e não está excelente", ["NOT_bom", "excel"]),
    ("Não fiquei feliz na filial", ["fiq", "feliz", "fil"]),
    ("Sinto falta de sol na sala", ["sinto_falta", "sol", "sal"]),
    ("não acho bom e está longe de bom, azul", ["NOT_bom", "NOT_bom", "azul"]),
    ("e o da os", []),
    ("", []),
])
def test_negation_marking(spark, text, tokens):
    df = C.mark_negations(C.with_normalized(_comments(spark, [text])))
    assert df.collect()[0]["tokens"] == tokens


def test_phrase_overlaps_all_count(spark):
    texts = ["cedo, mas poderia ser antes", "sinto falta de sol", "", "Mas pode melhorar, mas poderia!"]
    df = C.phrase_scores(C.with_normalized(_comments(spark, texts)))
    rows = {r["response_id"]: (r["phrase_score"], r["mod_score"]) for r in df.collect()}
    # 'mas poderia' also contains 'mas pode'; 'pode melhorar' is not a substring of it.
    assert rows[0] == (0.0, -1.0)
    assert rows[1] == (-3.0, 0.0)
    assert rows[2] == (0.0, 0.0)
    assert rows[3] == (0.0, -1.5)


def test_normalisation_splits_only_at_white_space_that_counts(spark):
    # Made-up texts: a line separator and a next-line sign vanish, accents that stand alone and wide spaces separate.
    texts = ["a\u2028b c\u0085d", "e\u00b4f\u2003g", "\u00b4 -", "LIGA\ufb01O \u00c7\u00c3", "x\x1cy"]
    out = _by_id(C.with_normalized(_comments(spark, texts)), "normalized_text")
    assert out == ["ab cd", "e f g", "", "ligafio ca", "x y"]


def test_words_reach_the_token_step_as_text():
    """A plain string per comment; arrays of words took twice as long to hand over."""
    import pandas as pd

    from clima.functions.kernels import token_rewriter

    rewrite = token_rewriter(stem_word, C.NEGATABLE_WORDS, C.SKIP_WORDS, C.negatable_stems(), ["e", "o"])
    assert [*rewrite(pd.Series(["o ambiente e bom", "nao acho bom", "", None]))] == ["ambi bom", "NOT_bom", "", ""]
