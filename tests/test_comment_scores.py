"""Ratings of comments learned from the scores of other employees. All comments are made up."""

from __future__ import annotations

import random
import tempfile

from clima.operators import comment_scores as S
from clima.schema import COMMENT_COLUMNS, SCORE_COLUMNS

SCHEMA = "id long, employee_id long, " + ", ".join([f"{c} int" for c in SCORE_COLUMNS] + [f"{c} string" for c in COMMENT_COLUMNS])


def made_up(n=600):
    rng = random.Random(1)
    rows = []
    for i in range(n):
        good = [rng.random() < 0.5 for _ in SCORE_COLUMNS]
        texts = [f"{rng.choice(['Equipe', 'gestor', 'salário'])} {'ótimo' if g else 'ruim'}!" for g in good]
        rows.append((i, rng.randrange(60), *[rng.choice([8, 9, 10] if g else [1, 2, 3]) for g in good], *texts))
    return rows + [(n, None, *[99] * 8, " - ", None, "", "?!", *["gestor OTIMO"] * 4)]


def test_comments_are_rated_by_what_others_said(spark):
    rows = made_up()
    words = S.comment_words(spark.createDataFrame(rows, SCHEMA))
    weights = S.learn(words)
    found = {(r.response_id, r.field): r for r in S.rate(words, weights).collect()}
    assert len(found) == 600 * 8 + 6
    assert all(r.predicted is not None for r in found.values())
    scored = [r for r in found.values() if r.score is not None]
    assert len(scored) == 4800 and sum((r.score - r.predicted) ** 2 for r in scored) / 4800 < 2
    assert found[600, COMMENT_COLUMNS[-1]].predicted > 7 and found[600, COMMENT_COLUMNS[-1]].score is None

    # Other scores of one employee change ratings of others, but none of their own.
    changed = [(r[0], r[1], *[11 - s for s in r[2:10]], *r[10:]) if r[1] == 7 else r for r in rows]
    words = S.comment_words(spark.createDataFrame(changed, SCHEMA))
    again = {(r.response_id, r.field): r.predicted for r in S.rate(words, S.learn(words)).collect()}
    own = {r[0] for r in rows if r[1] == 7}
    assert all(found[k].predicted == v for k, v in again.items() if k[0] in own)
    assert any(found[k].predicted != v for k, v in again.items() if k[0] not in own)

    path = tempfile.mkdtemp(prefix="model-") + "/model"
    S.save_model(spark, weights, path)
    new = spark.createDataFrame([(1, 1, *[None] * 8, "ruim", "ótimo", *[None] * 6)], SCHEMA)
    low, high = [r.predicted for r in S.rate_new(spark, new, path).orderBy("field", ascending=False).collect()]
    assert low < 4 and high > 7


def test_no_scores_give_the_middle(spark):
    words = S.comment_words(spark.createDataFrame(made_up(0), SCHEMA))
    assert {r.predicted for r in S.rate(words, S.learn(words)).collect()} == {5.0}
    assert S.rate(words.limit(0), S.learn(words.limit(0))).count() == 0
