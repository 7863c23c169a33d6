"""Request-log profiles of the web front end that serves the visit counter.

They answer the questions a load test of the counter raises: how many
visits arrive per day, how each backend instance and rollout copes (errors,
latency), and how late log lines arrive. A redelivered line is the same
request, so requests are counted once per ``hit_id``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelstat.streaming.visits import COUNTER_ROUTE, OK_STATUS

# Arrival-lag classes: label and lower bound in seconds, in increasing order.
LAG_CLASSES = [("under 1 s", 0), ("1 s to 1 min", 1), ("1 min to 1 h", 60),
               ("1 h to 1 day", 3600), ("1 day or more", 86400)]


def distinct_requests(hits: DataFrame) -> DataFrame:
    """One line per request id (copies of a redelivered line differ only in arrival time)."""
    return hits.dropDuplicates(["hit_id"])


def visit_daily_counts(hits: DataFrame) -> DataFrame:
    """Visits per day of service with the running total up to that day.

    A visit is a distinct successful counter request; late lines count on
    the day they were served. Days are few, so the running total is a window
    over the per-day table.
    """
    visits = (hits.where((F.col("route") == COUNTER_ROUTE) & (F.col("status") == OK_STATUS))
              .groupBy("hit_id").agg(F.min("hit_at").alias("hit_at")))
    daily = visits.groupBy(F.to_date("hit_at").alias("day")).agg(F.count(F.lit(1)).alias("visits"))
    running = F.sum("visits").over(Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0))
    return daily.withColumn("running_visits", running).orderBy("day")


def backend_request_profile(hits: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per backend instance: requests, server errors, error rate and latency percentiles.

    ``rollout`` is the instance name without its last part. Gateway
    failures have no instance and form the row with NULL ``pod``.
    Percentiles are approximate (rank error ``n/accuracy``) over the
    requests with a latency.
    """
    requests = distinct_requests(hits.select("hit_id", "pod", "status", "latency_ms"))
    rollout = F.regexp_extract(F.col("pod"), r"^(.*)-[^-]+$", 1)
    return (requests.groupBy(F.when(F.col("pod").isNotNull(), rollout).alias("rollout"), "pod")
            .agg(F.count(F.lit(1)).alias("requests"),
                 F.count_if(F.col("status") >= 500).alias("server_errors"),
                 F.percentile_approx("latency_ms", 0.5, accuracy).alias("p50_latency_ms"),
                 F.percentile_approx("latency_ms", 0.95, accuracy).alias("p95_latency_ms"))
            .withColumn("error_rate", F.col("server_errors") / F.col("requests"))
            .select("rollout", "pod", "requests", "server_errors", "error_rate",
                    "p50_latency_ms", "p95_latency_ms")
            .orderBy(F.asc_nulls_last("rollout"), F.asc_nulls_last("pod")))


def arrival_lag_profile(hits: DataFrame) -> DataFrame:
    """Log lines per arrival-lag class (``received_at - hit_at``), redeliveries included."""
    lag = F.timestamp_diff("MICROSECOND", F.col("hit_at"), F.col("received_at")) / F.lit(1e6)
    cls = F.lit(LAG_CLASSES[0][0])
    for label, bound in LAG_CLASSES[1:]:
        cls = F.when(lag >= bound, F.lit(label)).otherwise(cls)
    bounds = F.create_map(*[x for label, b in LAG_CLASSES for x in (F.lit(label), F.lit(b))])
    counts = (hits.select(cls.alias("lag_class"), lag.alias("lag_s"))
              .groupBy("lag_class")
              .agg(F.count(F.lit(1)).alias("lines"), F.max("lag_s").alias("max_lag_seconds")))
    total = F.sum("lines").over(Window.partitionBy())
    return (counts.withColumn("share", F.col("lines") / total)
            .withColumn("from_seconds", bounds[F.col("lag_class")].cast("bigint"))
            .select("lag_class", "from_seconds", "lines", "share", "max_lag_seconds")
            .orderBy("from_seconds"))


def counter_outages(hits: DataFrame) -> DataFrame:
    """One row per unbroken run of failed counter requests, over all instances in order of service.

    ``recovered_at`` is when the next request was served, which succeeded;
    NULL while none has. A request succeeded if any of its lines did. The
    failed requests of one outage are those with the same next success. It is
    looked up within the second, then among the seconds of the hour, then among
    the hours, so no task sorts more requests than one second has. Both are cut from
    the time's text, which no time zone shifts.
    """
    requests = (hits.where(F.col("route") == COUNTER_ROUTE).groupBy("hit_id")
                .agg(F.min("hit_at").alias("hit_at"), F.max(F.col("status") == OK_STATUS).alias("ok"))
                .withColumn("second", F.substring(F.col("hit_at").cast("string"), 1, 19))
                .withColumn("good", F.when(F.col("ok"), F.struct("hit_at", "hit_id"))))
    backwards = (Window.partitionBy("second").orderBy(F.desc("hit_at"), F.desc("hit_id"))
                 .rowsBetween(Window.unboundedPreceding, 0))
    later_seconds = (Window.partitionBy("hour").orderBy(F.desc("second"))
                     .rowsBetween(Window.unboundedPreceding, -1))
    later_hours = Window.orderBy(F.desc("hour")).rowsBetween(Window.unboundedPreceding, -1)
    seconds = (requests.groupBy("second").agg(F.min("good").alias("good"))
               .withColumn("hour", F.substring("second", 1, 13)))
    hours = (seconds.groupBy("hour").agg(F.min("good").alias("good"))
             .select("hour", F.min("good").over(later_hours).alias("next_hours")))
    later = (seconds.withColumn("in_hour", F.min("good").over(later_seconds)).join(hours, "hour")
             .select("second", F.coalesce("in_hour", "next_hours").alias("later")))
    failed = (requests.withColumn("next", F.min("good").over(backwards)).where(~F.col("ok"))
              .join(later, "second").withColumn("next", F.coalesce("next", "later")))
    return (failed.groupBy("next")
            .agg(F.min(F.struct("hit_at", "hit_id")).alias("first"), F.count(F.lit(1)).alias("lost_visits"))
            .select(F.col("first.hit_id").alias("first_hit_id"), F.col("first.hit_at").alias("started_at"),
                    F.col("next.hit_at").alias("recovered_at"), "lost_visits"))
