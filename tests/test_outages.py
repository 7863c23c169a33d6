"""Counter outages against a plain walk through request lines made up for this test."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

from reelstat.plans.traffic import counter_outages


def test_outages_equal_a_walk_in_order_of_service(spark):
    draw = random.Random(4)
    start = datetime(2025, 6, 1)
    rows = []
    for i in range(300):
        failing = 60 <= i < 90 or i > 296 or draw.random() < 0.15  # one long outage, and one still open
        # bursts of 20 within seconds, in which two requests share a time
        at = start + timedelta(minutes=25 * (i // 20), seconds=i % 20 // 6, milliseconds=300 * (i % 6 // 2))
        rows.append((i, at, "/api/counter", 500 if failing else 200))
        if draw.random() < 0.1:
            rows.append(rows[-1])
    rows += [(5, start + timedelta(days=1), "/api/counter", 200), (999, start, "/api/counter/", 500)]
    first, good = {}, set()
    for hit, at, route, status in rows:
        if route == "/api/counter":
            first[hit] = min(at, first.get(hit, at))
            good |= {hit} if status == 200 else set()
    expected, run = [], []
    for hit in [*sorted(first, key=lambda h: (first[h], h)), None]:
        if hit is not None and hit not in good:
            run.append(hit)
        elif run:
            expected.append((run[0], first[run[0]], first.get(hit), len(run)))
            run = []
    table = spark.createDataFrame(rows, "hit_id bigint, hit_at timestamp_ntz, route string, status int")
    got = [tuple(r) for r in counter_outages(table.repartition(5)).collect()]
    assert sorted(got, key=lambda r: r[0]) == sorted(expected, key=lambda r: r[0])
    assert counter_outages(table.limit(0)).count() == 0
