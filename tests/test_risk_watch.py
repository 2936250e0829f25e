"""The list of employees at risk, however responses arrive."""

from __future__ import annotations

import random
import tempfile
from datetime import datetime, timedelta

from clima.streaming.risk_watch import risk_list, start_risk_watch

SCHEMA = "id long, employee_id long, response_date timestamp_ntz, enps_score int, permanence_expectation int"


def at_risk_now(rows):
    people = {}
    for id_, employee, date, enps, stay in sorted(rows, key=lambda r: (r[2], r[0])):
        if employee is not None:
            low = enps is not None and stay is not None and enps <= 6 and stay <= 5
            people[employee] = people.get(employee, []) + [(date, id_)] if low else []
    return {(e, run[0][0], len(run), run[-1][1]) for e, run in people.items() if run}


def test_the_list_equals_a_replay_for_late_responses_and_after_a_restart(spark):
    rng = random.Random(6)
    score = lambda: rng.choice([None, 2, 3, 4, 5, 6, 9, 99] if rng.random() < 0.4 else [2, 3, 4])
    rows = [(n, rng.choice([None, 1, 1, 1, 1, *range(2, 15)]), datetime(2024, 1, 1) + timedelta(hours=rng.randrange(60)),
             score(), score()) for n in range(400)]
    feed, out, progress = (tempfile.mkdtemp(prefix=p) for p in ("feed-", "changes-", "progress-"))
    for part in range(4):  # ids are dealt over the files, so most responses arrive late
        spark.createDataFrame(rows[part::4], SCHEMA).coalesce(1).write.mode("append").parquet(feed)
        if part % 2:
            start_risk_watch(spark, feed, out, progress, max_files_per_trigger=1).awaitTermination()
            arrived = [r for p in range(part + 1) for r in rows[p::4]]
            assert {tuple(r) for r in risk_list(spark, out).collect()} == at_risk_now(arrived)
    changes = {r["change"] for r in spark.read.parquet(out).select("change").distinct().collect()}
    assert changes == {"entered", "changed", "left"}
