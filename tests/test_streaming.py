"""The visit counter: batch count, and a stream that resumes from its kept state."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from reelstat.streaming.visits import run_visit_counter, visit_count

SCHEMA = "hit_id long, hit_at timestamp_ntz, received_at timestamp_ntz, pod string, route string, status int, latency_ms double"


def _hits(spark, rows):
    ts = "2025-06-01 00:00:00"
    full = [(h, ts, ts, "p", route, status, 1.0) for h, route, status in rows]
    return (spark.createDataFrame(full, "hit_id long, a string, b string, pod string, route string, status int, latency_ms double")
            .select("hit_id", F.to_timestamp_ntz(F.col("a")).alias("hit_at"),
                    F.to_timestamp_ntz(F.col("b")).alias("received_at"), "pod", "route", "status", "latency_ms"))


def test_batch_counts_distinct_successful_counter_hits(spark):
    hits = _hits(spark, [(1, "/api/counter", 200), (1, "/api/counter", 200), (2, "/api/counter", 500),
                         (3, "/api/counter/", 200), (4, "/API/counter", 200), (5, "/api/ping", 200),
                         (6, "/api/counter", 200)])
    assert visit_count(hits).first().visit_count == 2
    assert visit_count(hits.where("false")).first().visit_count == 0


def test_stream_resumes_without_recounting(spark, scratch_dir):
    src = os.path.join(scratch_dir, "log")
    state = os.path.join(scratch_dir, "state")
    sink = os.path.join(scratch_dir, "total")
    first = _hits(spark, [(1, "/api/counter", 200), (2, "/api/counter", 200), (3, "/api/counter", 502)])
    first.write.parquet(os.path.join(src, "part=1"))
    schema = first.schema
    got = run_visit_counter(spark, src, state, sink, schema, max_files_per_trigger=1)
    assert got.first().visit_count == 2
    # A redelivered id 2 arrives with new ids 4 and 5 after the restart.
    later = _hits(spark, [(2, "/api/counter", 200), (4, "/api/counter", 200), (5, "/api/counter", 200)])
    later.write.parquet(os.path.join(src, "part=2"))
    got = run_visit_counter(spark, src, state, sink, schema, max_files_per_trigger=1)
    assert got.first().visit_count == 4
    again = run_visit_counter(spark, src, state, sink, schema)
    assert again.first().visit_count == 4


def test_stream_equals_batch_on_the_log(spark, sf001):
    from reelstat import jobs
    stream = jobs.visit_counter_stream(spark, sf001).first().visit_count
    batch = jobs.visit_counter_batch(spark, sf001).first().visit_count
    assert stream == batch > 0


def test_backend_profile_against_brute_force(spark):
    import math
    import random

    from reelstat.plans.traffic import backend_request_profile
    rng = random.Random(11)
    rows = []
    for h in range(3000):
        pod = rng.choice(["web-a1-x", "web-a1-y", "web-b2-z", None])
        status = 502 if pod is None else rng.choice([200] * 30 + [500])
        latency = None if pod is None or h % 97 == 0 else round(rng.expovariate(0.2), 3)
        rows.append((h, "/api/counter", status, pod, latency))
        if h % 50 == 0:
            rows.append((h, "/api/counter", status, pod, latency))
    df = spark.createDataFrame(rows, "hit_id long, route string, status int, pod string, latency_ms double")
    got = {r.pod: r for r in backend_request_profile(df).collect()}
    unique = {r[0]: r for r in rows}
    for pod in ["web-a1-x", "web-a1-y", "web-b2-z", None]:
        mine = [r for r in unique.values() if r[3] == pod]
        row = got[pod]
        assert row.requests == len(mine)
        assert row.server_errors == sum(1 for r in mine if r[2] >= 500)
        assert row.rollout == (None if pod is None else pod.rsplit("-", 1)[0])
        lat = sorted(r[4] for r in mine if r[4] is not None)
        if not lat:
            assert row.p95_latency_ms is None
            continue
        k = math.ceil(0.95 * len(lat))
        first, last = lat.index(row.p95_latency_ms) + 1, len(lat) - lat[::-1].index(row.p95_latency_ms)
        assert first - 1 <= k <= last + 1


def test_hourly_stream_across_batches_and_restart(spark, scratch_dir):
    from reelstat.streaming.visits import hourly_visit_counts, run_hourly_visits

    def hits(rows):
        # Made-up log lines: (id, served, received, status).
        df = spark.createDataFrame(rows, "hit_id long, a string, b string, status int")
        return df.select("hit_id", F.to_timestamp_ntz("a").alias("hit_at"),
                         F.to_timestamp_ntz("b").alias("received_at"), F.lit("p").alias("pod"),
                         F.lit("/api/counter").alias("route"), "status", F.lit(1.0).alias("latency_ms"))
    first = hits([(1, "2025-06-01 10:05:00", "2025-06-01 10:05:01", 200),
                  (2, "2025-06-01 10:50:00", "2025-06-01 10:50:00", 200),
                  (3, "2025-06-01 11:10:00", "2025-06-01 11:10:00", 500)])
    second = hits([(2, "2025-06-01 10:50:00", "2025-06-02 09:00:00", 200),
                   (4, "2025-06-01 10:59:59", "2025-06-02 09:30:00", 200),
                   (5, "2025-06-02 09:40:00", "2025-06-02 09:40:00", 200)])
    src, state, sink = (os.path.join(scratch_dir, x) for x in ("log", "state", "hours"))
    first.write.parquet(os.path.join(src, "a"))
    got = run_hourly_visits(spark, src, state, sink, first.schema)
    assert [(str(r.hour), r.visits) for r in got.collect()] == [("2025-06-01 10:00:00", 2)]
    second.write.parquet(os.path.join(src, "b"))
    got = run_hourly_visits(spark, src, state, sink, first.schema)
    want = hourly_visit_counts(first.unionByName(second))
    assert [tuple(r) for r in got.collect()] == [tuple(r) for r in want.collect()]
    assert [r.visits for r in got.collect()] == [3, 1]


def test_stream_counts_a_massively_redelivered_id_once(spark, scratch_dir):
    from reelstat.streaming.visits import running_visit_count
    rows = [(7, "/api/counter", 200)] * 5000 + [(i, "/api/counter", 200) for i in range(100, 130)]
    hot = _hits(spark, rows).repartition(4)
    src = os.path.join(scratch_dir, "log")
    hot.write.parquet(src)
    got = run_visit_counter(spark, src, os.path.join(scratch_dir, "state"),
                            os.path.join(scratch_dir, "total"), hot.schema, max_files_per_trigger=1)
    assert got.first().visit_count == 31
    stream = spark.readStream.schema(hot.schema).parquet(src)
    assert "MapInArrow" in running_visit_count(stream)._jdf.queryExecution().toString()


def _log(spark, n, start=0):
    """Made-up request lines; the last one is served ten days before the others."""
    from datetime import datetime, timedelta

    base = datetime(2025, 6, 20, 3, 40)
    rows = [(i, base + timedelta(minutes=7 * i), "/api/counter", 200) for i in range(start, start + n)]
    rows.append((start + n, base - timedelta(days=10), "/api/counter", 200))
    return spark.createDataFrame(rows, "hit_id bigint, hit_at timestamp_ntz, route string, status int")


def test_registered_streams_equal_batch_on_folders_and_single_files(spark, scratch_dir):
    from reelstat import jobs

    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        for name, files in (("many", 4), ("one", 1)):
            log = os.path.join(scratch_dir, name, "visit_hits.parquet")
            if files > 1:
                _log(spark, 40).repartition(files).write.parquet(log)
            else:
                os.makedirs(os.path.dirname(log))
                _log(spark, 40).toPandas().to_parquet(log, coerce_timestamps="us")
            folder = os.path.dirname(log)
            for zone_name in ("UTC", "Asia/Kolkata"):
                spark.conf.set("spark.sql.session.timeZone", zone_name)
                state = os.path.join(scratch_dir, f"{name}-{zone_name[:3]}")
                assert jobs.visit_counter_stream(spark, folder, f"{state}-total").first()[0] == 41
                hours = jobs.visit_hourly_stream(spark, folder, f"{state}-hours").collect()
                assert hours == jobs.visit_hourly_counts(spark, folder).collect()
                assert sum(r.visits for r in hours) == 41
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_registered_counter_resumes_from_its_state(spark, scratch_dir):
    from reelstat import jobs

    log = os.path.join(scratch_dir, "grown", "visit_hits.parquet")
    _log(spark, 10).coalesce(1).write.parquet(log)
    assert jobs.visit_counter_stream(spark, os.path.dirname(log)).first()[0] == 11
    _log(spark, 5, start=100).coalesce(1).write.mode("append").parquet(log)
    assert jobs.visit_counter_stream(spark, os.path.dirname(log)).first()[0] == 17


def test_collapsing_copies_keeps_large_ids_exact(spark):
    from reelstat.streaming.visits import collapse_copies

    ids = [2**60 + 1, 2**60 + 2, None, 2**60 + 1]
    lines = spark.createDataFrame([(i,) for i in ids], "hit_id bigint").coalesce(1)
    assert {r.hit_id for r in collapse_copies(lines).collect()} == set(ids)


def test_streams_count_a_replaced_log_file(spark, scratch_dir):
    import shutil

    from reelstat import jobs

    log = os.path.join(scratch_dir, "swap", "visit_hits.parquet")
    os.makedirs(os.path.dirname(log))
    folder = os.path.dirname(log)
    # A longer log with the old lines, one with none of them, and a call without any change.
    kept = set()
    for step, (n, start) in enumerate([(30, 0), (90, 0), (20, 500), (20, 500)]):
        lines = _log(spark, n, start).where(F.col("hit_id") < start + n)
        kept |= {row.hit_id for row in lines.collect()}
        if step < 3:
            fresh = os.path.join(scratch_dir, f"fresh-{step}.parquet")
            lines.toPandas().to_parquet(fresh, coerce_timestamps="us")
            shutil.move(fresh, log)
        total = jobs.visit_counter_stream(spark, folder, os.path.join(scratch_dir, "swap-total")).first()[0]
        hours = jobs.visit_hourly_stream(spark, folder, os.path.join(scratch_dir, "swap-hours")).collect()
        assert total == sum(r.visits for r in hours) == len(kept)
        if step < 2:
            assert total == jobs.visit_counter_batch(spark, folder).first()[0]
            assert hours == jobs.visit_hourly_counts(spark, folder).collect()


def test_a_replaced_file_in_a_folder_is_copied_once(spark, scratch_dir):
    from reelstat.streaming import copy_replaced_files

    log, state = os.path.join(scratch_dir, "parts"), os.path.join(scratch_dir, "parts-state")
    os.makedirs(log)
    schema = _log(spark, 1).schema
    for name, n in (("a", 5), ("b", 6)):
        _log(spark, n).toPandas().to_parquet(f"{log}/{name}.parquet", coerce_timestamps="us")

    def copied():
        path = copy_replaced_files(spark, log, schema, state)
        return sum(1 for f in os.listdir(path) if f.endswith(".parquet")) and spark.read.parquet(path).count()

    assert copied() == 0
    _log(spark, 9).toPandas().to_parquet(f"{log}/b.parquet", coerce_timestamps="us")
    assert copied() == 10
    assert copied() == 10
