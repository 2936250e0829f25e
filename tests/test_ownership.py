"""Owners of responses against a replay of the lines one by one."""

from __future__ import annotations

import random

from clima.operators import ownership


def replay(employees, lines):
    """The line or employee that holds everyone's responses after each line took over from those with its addresses."""
    current = {node: (email, corporate, {node}) for node, email, corporate in employees}
    for line, email, corporate in lines:
        held = {line}
        for node in [n for n, (e, c, _) in current.items() if e == email or c == corporate]:
            held |= current.pop(node)[2]
        current[line] = (email, corporate, held)
    return {node: end for end, (_, _, held) in current.items() for node in held}


def test_owners_equal_a_replay(spark, monkeypatch):
    monkeypatch.setattr(ownership, "BLOCK_LINES", 16)
    rng = random.Random(9)
    employees = [(-1 - i, f"e{i}", f"c{i}") for i in range(20)]
    address = lambda kind: f"{kind}0" if rng.random() < 0.3 else f"{kind}{rng.randrange(60)}"  # the first is shared
    lines = [(n, address("e"), address("c")) for n in range(1, 301)]
    people = spark.createDataFrame([(-1 - n, e, c) for n, e, c in employees], "id long, email string, corporate_email string")
    owned = ownership.merge_employees(people, spark.createDataFrame(lines, "line_no long, email string, corporate_email string"),
                                      people.select("id")).collect()
    want = replay(employees, lines)
    assert {r["node"]: r["end"] for r in owned} == want
    first = {}  # people merged into one keep the first one's id
    for node, end in want.items():
        own = -1 - node if node < 0 else 19 + node
        first[end] = min(own, first.get(end, own))
    assert all(r["id"] == first[r["end"]] for r in owned)


def test_a_chain_of_any_length_is_followed_to_its_end(spark):
    links = spark.createDataFrame([(n, n + 1) for n in range(1000)] + [(2000, 2001), (3000, 500)], "node long, next long")
    ends = {r["node"]: r["end"] for r in ownership.chain_ends(links).collect()}
    assert ends == {n: 1000 for n in range(1000)} | {2000: 2001, 3000: 1000}
    assert ownership.chain_ends(links.limit(0)).count() == 0
