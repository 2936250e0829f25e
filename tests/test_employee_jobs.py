"""History, drivers, anonymous release, double loads and the live dashboard against plain Python. All rows are made up."""

from __future__ import annotations

import random
import tempfile
from collections import Counter, defaultdict
from datetime import datetime, timedelta
from itertools import permutations

import numpy as np
import pytest

from clima.operators import double_loads, drivers, history, release
from clima.schema import COMMENT_COLUMNS, SCORE_COLUMNS, SURVEY_TABLES
from clima.sources.tables import EXPORT_SCHEMA, SurveyTables
from clima.streaming.dashboard import dashboard, start_dashboard

NAMES = {1: "sales", 2: "finance", 3: "sales", 4: "legal"}
TRAIT_VALUES = {"company_tenure": ["a", "b", None], "generation": ["x", "y"], "gender": ["f", "m", None]}
RESPONSES = "id long, employee_id long, response_date timestamp_ntz, " + ", ".join(
    [f"{c} int" for c in SCORE_COLUMNS] + [f"{c} string" for c in COMMENT_COLUMNS]) + ", created_at timestamp_ntz"


@pytest.fixture(scope="module")
def company():
    """Employees and responses; employee 1 is a shared account."""
    rng = random.Random(11)
    people = [dict(id=n, email=rng.choice([f"p{n}@a", f" p{n // 2}@a "]), department_id=rng.choice([1, 1, 1, 2, 3, 4, None, 99]),
                   position_id=rng.choice([1, 1, 2, None]), location_id=rng.choice([1, 2, 4]),
                   **{k: rng.choice(v) for k, v in TRAIT_VALUES.items()}) for n in range(1, 90)]
    answer = lambda: rng.choice([*range(1, 11), *range(4, 9), 10, 7]) if rng.random() < 0.98 else rng.choice([None, 0, 11])
    responses = []
    for n in range(1, 700):
        scores = [answer() for _ in SCORE_COLUMNS[:-1]]
        enps = min(10, max(0, (scores[0] or 5) + rng.randrange(-2, 3))) if rng.random() < 0.97 else 99
        responses.append((n, rng.choice([1, 1, *range(1, 80), 500, None]),
                          datetime(2024, 1, 1) + timedelta(hours=rng.randrange(2000)), *scores, enps,
                          *[None] * len(COMMENT_COLUMNS), datetime(2025, 1, 1)))
    return people, responses


@pytest.fixture(scope="module")
def tables(spark, company):
    people, responses = company
    names = lambda column: spark.createDataFrame(list(NAMES.items()), f"id long, {column} string")
    return SurveyTables(names("name"), names("title"), names("name"), None, spark.createDataFrame(
        people, "id long, email string, department_id long, position_id long, location_id long, company_tenure string, "
        "generation string, gender string"), spark.createDataFrame(responses, RESPONSES))


def test_history_equals_a_replay(spark, company, tables):
    people, responses = company
    rng = random.Random(5)
    blank = {c: None for c in EXPORT_SCHEMA.names}
    lines = [{**blank, "line_no": n, "source_file": "f", "email": rng.choice(["p1@a", "p1@a", "new@a", f"p{rng.randrange(40)}@a"]),
              "email_corporativo": rng.choice(["c", "c", "c", " "]), "area": rng.choice(["sales", "legal ", "legal"]),
              "cargo": "1", "localidade": rng.choice(["here", "here", "there"]),
              **{c: "u" for c in EXPORT_SCHEMA.names if c.startswith("n") and c[1].isdigit()},
              "data_da_resposta": str(datetime(2024, 1, 1) + timedelta(hours=12 * rng.randrange(200)))} for n in range(1, 400)]
    said = defaultdict(dict)
    for person in sorted(people, key=lambda p: p["id"]):
        said[person["email"].strip()][datetime.min] = tuple(
            NAMES.get(person[k]) for k in ("department_id", "position_id", "location_id"))
    for line in lines:
        if line["email_corporativo"].strip():
            said[line["email"]][datetime.fromisoformat(line["data_da_resposta"])] = (line["area"], "1", line["localidade"])
    email = {p["id"]: p["email"].strip() for p in people}
    expected = set()
    for who, states in said.items():
        starts = []
        for at in sorted(states):
            if not starts or states[starts[-1]] != states[at]:
                starts.append(at)
        for at, end in zip(starts, [*starts[1:], None]):
            count = sum(email.get(r[1]) == who and at <= r[2] and (end is None or r[2] < end) for r in responses)
            expected.add((who, None if at == datetime.min else at, end, *states[at], count))
    periods, placed = history.employee_history(spark.createDataFrame(
        [tuple(line[c] for c in EXPORT_SCHEMA.names) for line in lines], EXPORT_SCHEMA), tables)
    found = [tuple(r) for r in periods.collect()]
    assert len(found) == len(expected) and set(found) == expected
    assert placed.count() == len(responses)
    assert placed.where("email IS NULL AND department IS NOT NULL").count() == 0


def test_drivers_equal_the_average_over_all_orders(company, tables):
    people, responses = company
    place = {p["id"]: NAMES.get(p["department_id"]) for p in people}
    rows = defaultdict(list)
    for r in responses:
        scores = r[3:11]
        if place.get(r[1]) and None not in scores and min(scores[:-1]) > 0 and max(scores) <= 10:
            rows[place[r[1]]].append(scores)
    found = {(r.department, r.question): r for r in drivers.engagement_drivers(tables).collect()}
    assert len(found) == 7 * len(rows)
    for department, scores in rows.items():
        data = np.array(scores, float)
        y = data[:, -1] - data[:, -1].mean()
        known = {}

        def explained(chosen):
            if chosen not in known:
                x = np.c_[np.ones(len(data)), data[:, sorted(chosen)]]
                known[chosen] = 1 - ((y - x @ np.linalg.lstsq(x, y)[0]) ** 2).sum() / (y ** 2).sum()
            return known[chosen]

        gain = np.zeros(7)
        for order in permutations(range(7)):
            for i, question in enumerate(order):
                gain[question] += explained(frozenset(order[:i + 1])) - explained(frozenset(order[:i]))
        for i, question in enumerate(drivers.QUESTIONS_ASKED):
            row = found[department, question]
            assert row.importance == pytest.approx(gain[i] / 5040, abs=1e-9)
            assert row.r2 == pytest.approx(explained(frozenset(range(7))), abs=1e-9)
            assert (row.mean_score, row.responses) == (pytest.approx(data[:, i].mean()), len(data))


def test_drivers_without_spread(spark, tables):
    same = [(n, 1, datetime(2024, 1, 1), *[n] * 6, 4, 8, *[None] * 8, None) for n in (2, 3)]
    people = spark.createDataFrame([(1, 1)], "id long, department_id long")
    flat = SurveyTables(tables.departments, None, None, None, people, spark.createDataFrame(same, RESPONSES))
    assert {(r.importance, r.r2, r.responses) for r in drivers.engagement_drivers(flat).collect()} == {(None, None, 2)}
    rising = [(*r[:10], n, *r[11:]) for n, r in enumerate(same)]
    flat.feedback_responses = spark.createDataFrame(rising, RESPONSES)
    found = {r.question: r.importance for r in drivers.engagement_drivers(flat).collect()}
    assert found.pop("permanence_expectation") == 0 and list(found.values()) == pytest.approx([1 / 6] * 6)


def test_release_hides_rare_people(company, tables):
    people, responses = company
    answered = {r[1] for r in responses}
    traits = {p["id"]: [NAMES.get(p["department_id"]), NAMES.get(p["position_id"]), NAMES.get(p["location_id"]),
                        p["company_tenure"], p["generation"], p["gender"]] for p in people if p["id"] in answered}
    shown, rest = {}, dict(traits)
    for lost in [None, *release.GIVEN_UP]:
        for values in rest.values() if lost else ():
            values[release.TRAITS.index(lost)] = None
        size = Counter(map(tuple, rest.values()))
        shown |= {n: tuple(v) for n, v in rest.items() if size[tuple(v)] >= 5}
        rest = {n: v for n, v in rest.items() if n not in shown}
    expected = Counter((*shown[r[1]], *r[3:11]) for r in responses if r[1] in shown)
    answers = release.anonymous_answers(tables, 5)
    assert Counter(tuple(r)[1:-1] for r in answers.where("NOT withheld").collect()) == expected
    assert answers.where("withheld").count() == sum(r[1] in rest for r in responses)
    assert answers.where("day(month) <> 1").count() == 0


def test_nobody_is_shown_in_a_company_that_is_too_small(tables):
    few = SurveyTables(tables.departments, tables.positions, tables.locations, None, tables.employees.where("id < 5"),
                       tables.feedback_responses)
    assert {r.withheld for r in release.anonymous_answers(few).collect()} == {True}
    assert release.anonymous_answers(few, 2).where("NOT withheld").count() > 0


def test_double_loads(spark):
    at = datetime(2024, 5, 1, 8, 0, 0, 5)
    row = lambda n, who=1, when=at, text="ok", other=None: (n, who, when, *[5] * 8, text, other, *[None] * 6, datetime(2025, 1, n))
    rows = [row(3), row(1), row(2), row(4, text="ok "), row(5, other=""), row(6, other=""), row(7, None), row(8, None),
            row(9, when=at.replace(microsecond=6)), row(10, text=None, other="ok"), row(11, 2)]
    responses = spark.createDataFrame(rows, RESPONSES)
    assert {tuple(r) for r in double_loads.double_loads(responses).collect()} == {(2, 1), (3, 1), (6, 5)}
    cleaned, removed = double_loads.split_double_loads(responses)
    assert cleaned.union(removed.select(cleaned.columns)).exceptAll(responses.select(cleaned.columns)).count() == 0
    assert cleaned.count() == 8 and double_loads.double_loads(cleaned).count() == 0


def test_dashboard_equals_the_whole_table_after_a_restart(spark, company, tables):
    people, responses = company
    root, feed, out, progress = (tempfile.mkdtemp(prefix=p) for p in ("root-", "feed-", "figures-", "progress-"))
    for name in set(SURVEY_TABLES) - {"organizational_units"}:
        getattr(tables, name).write.parquet(f"{root}/{name}.parquet")
    tables.departments.write.parquet(f"{root}/organizational_units.parquet")  # not read
    for part in (2, 0, 1):
        spark.createDataFrame(responses[part::3], RESPONSES).coalesce(1).write.mode("append").parquet(feed)
        if part != 0:
            start_dashboard(spark, feed, root, out, progress, max_files_per_trigger=1).awaitTermination()
    expected = {}
    for person in people:
        d, p = NAMES.get(person["department_id"]), NAMES.get(person["position_id"])
        for choice in {(None, None), (d, None), (None, p), (d, p) if d and p else (None, None)}:
            expected.setdefault(choice, []).append(person["id"])
    found = {(r.department, r.position): r for r in dashboard(spark, root, out).collect()}
    assert found.keys() == expected.keys()
    for choice, ids in expected.items():
        given = [r for r in responses if r[1] in ids]
        enps = [r[10] for r in given if r[10] is not None and 0 <= r[10] <= 10]
        first = [r[3] for r in given if r[3] is not None and 1 <= r[3] <= 10]
        row = found[choice]
        assert (row.employees, row.responses, row.promoters, row.passives, row.detractors) == (
            len(ids), len(given), sum(s > 8 for s in enps), sum(s in (7, 8) for s in enps), sum(s < 7 for s in enps))
        assert row.mean_enps_score == (pytest.approx(np.mean(enps)) if enps else None)
        assert row.mean_position_interest == (pytest.approx(np.mean(first)) if first else None)
