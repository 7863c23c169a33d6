"""The web front end's visit counter, over a request log in batch or as a stream.

A visit is a successful request to the counter route. Log lines may be
delivered more than once, so a visit is a distinct request id; lines that
arrive late, even by days, still count.

The streaming form keeps its running total in Structured Streaming state
under a checkpoint folder: a restarted query resumes from the stored total
and the set of ids already seen, so no request counts twice and none is
lost. The set of seen ids is the state that grows with the log; on a large
cluster use the RocksDB state store provider.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from reelstat.session import file_system, keep

# Route and status of a counted visit; anything else (other paths, case or
# trailing-slash variants, failed requests) is not a visit.
COUNTER_ROUTE = "/api/counter"
OK_STATUS = 200


def counter_hits(hits: DataFrame, route: str = COUNTER_ROUTE, status: int = OK_STATUS) -> DataFrame:
    """Request ids of successful counter requests (copies included)."""
    return hits.where((F.col("route") == route) & (F.col("status") == status)).select("hit_id")


def visit_count(hits: DataFrame) -> DataFrame:
    """One row, ``visit_count``: distinct successful counter requests; 0 when none."""
    return counter_hits(hits).agg(F.count_distinct("hit_id").alias("visit_count"))


def collapse_copies(lines: DataFrame) -> DataFrame:
    """Keep one line per request id within each Arrow batch of a partition.

    Streaming allows no partial aggregation before a stateful operator, so a
    request id redelivered very many times would send every copy to the one
    task that owns its state. Collapsing copies where they arrive bounds
    that to one row per batch, whatever the skew; the stateful step then
    removes the copies that remain across batches and partitions.
    """
    # Defined here so that it is shipped to the Python workers by value: they
    # need not be able to import this package.
    def first_copies(batches):
        import numpy as np

        for batch in batches:
            ids = batch.column("hit_id").dictionary_encode(null_encoding="encode").indices
            yield batch.take(np.unique(ids.to_numpy(), return_index=True)[1])

    return lines.mapInArrow(first_copies, lines.schema)


def running_visit_count(hit_stream: DataFrame, collapse: bool = True) -> DataFrame:
    """Streaming running total: each request id counts once across all batches.

    No watermark: late lines must still count, so the ids seen are kept for
    the life of the query.
    """
    hits = counter_hits(hit_stream)
    if collapse:
        hits = collapse_copies(hits)
    visits = hits.dropDuplicates(["hit_id"])
    return visits.groupBy().agg(F.count(F.lit(1)).alias("visit_count"))


def _append_total(path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        # Complete mode: the batch holds the whole running total. Each batch
        # appends its total under its id, so nothing is ever deleted and a
        # replayed batch only repeats the same row.
        (batch.select(F.col("visit_count").cast("bigint"), F.lit(batch_id).cast("bigint").alias("batch"))
         .write.mode("append").parquet(path))
    return write


def _exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = file_system(spark, path)
    return fs.exists(hadoop_path)


def read_visit_total(spark: SparkSession, sink: str) -> DataFrame:
    """One row, ``visit_count``: the latest running total written by the counter stream; 0 before any."""
    schema = "visit_count bigint, batch bigint"
    totals = spark.read.schema(schema).parquet(sink) if _exists(spark, sink) else spark.createDataFrame([], schema)
    return totals.agg(F.coalesce(F.max_by("visit_count", "batch"), F.lit(0).cast("bigint"))
                      .alias("visit_count"))


def start_visit_counter(hit_stream: DataFrame, checkpoint: str, sink: str,
                        available_now: bool = True,
                        processing_time: str | None = None) -> StreamingQuery:
    """Start the counter stream; each batch appends the running total to Parquet at ``sink``."""
    writer = (running_visit_count(hit_stream).writeStream.outputMode("complete")
              .option("checkpointLocation", checkpoint).foreachBatch(_append_total(sink)))
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def _log_files(spark: SparkSession, log: str) -> tuple[str, dict[str, str]]:
    """Folder and reader options that select the files of the log at ``log``.

    Spark streams folders only, so a single file is read as the one file of
    that name in its folder.
    """
    fs, path = file_system(spark, log)
    folder, pattern = log, "*.parquet"
    if fs.getFileStatus(path).isFile():
        folder, pattern = str(path.getParent()), path.getName()
    return folder, {"pathGlobFilter": pattern, "recursiveFileLookup": "true"}


def copy_replaced_files(spark: SparkSession, log: str, schema, state: str) -> str:
    """Copy the lines of log files that changed since the last call, and return the folder of such copies.

    A file stream knows files by name and never reads one again, so it would
    miss what a replaced file brings. Each call compares the time and length
    of all files with those noted in ``state`` by earlier calls. Lines of
    changed files are written to a new file in the returned folder, which
    :func:`read_hit_stream` reads besides the log. Old lines come again with
    them; the stream counts request ids once. It may also be called while a
    stream runs.

    Files are noted after their lines have been copied, with the time and
    length from before: whatever fails or changes in between is copied again.
    """
    folder, options = _log_files(spark, log)
    noted, copies = f"{state}/files", f"{state}/copies"
    columns = "path string, modificationTime timestamp, length bigint"
    files = spark.read.format("binaryFile").options(**options).load(folder).select("path", "modificationTime", "length")
    known = (spark.read.schema(columns).parquet(noted) if _exists(spark, noted) else spark.createDataFrame([], columns))
    version = F.struct("modificationTime", "length")
    latest = known.groupBy("path").agg(F.max(version).alias("known"))
    changed = keep(files.join(latest, "path", "left").where(F.col("known").isNull() | (F.col("known") != version)),
                   "log-files")
    replaced = [row.path for row in changed.df.where("known is not null").select("path").collect()]
    fs, path = file_system(spark, copies)
    fs.mkdirs(path)
    if replaced:
        spark.read.schema(schema).parquet(*replaced).write.mode("append").parquet(copies)
    changed.df.drop("known").write.mode("append").parquet(noted)
    changed.release()
    return copies


def read_hit_stream(spark: SparkSession, log: str, schema, max_files_per_trigger: int | None = None,
                    copies: str | None = None) -> DataFrame:
    """Stream the request log at ``log``: a folder of Parquet files, with those that appear later, or one file.

    ``copies``: the folder of replaced files' lines from :func:`copy_replaced_files`.
    However old a file's time is, it is read.
    """
    folder, options = _log_files(spark, log)
    reader = spark.readStream.schema(schema).option("maxFileAge", "36500d")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    lines = reader.options(**options).parquet(folder)
    if copies:
        lines = lines.unionByName(reader.options(pathGlobFilter="*.parquet").parquet(copies))
    return lines


def run_visit_counter(spark: SparkSession, log: str, checkpoint: str, sink: str,
                      schema, max_files_per_trigger: int | None = None) -> DataFrame:
    """Process everything available now, then return the stored running total.

    Running it again with the same ``checkpoint`` adds only lines that
    arrived since, in new files or in replaced ones; the total is never reset.
    """
    copies = copy_replaced_files(spark, log, schema, f"{checkpoint}-replaced")
    stream = read_hit_stream(spark, log, schema, max_files_per_trigger, copies)
    query = start_visit_counter(stream, checkpoint, sink)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return read_visit_total(spark, sink)


# ------------------------------------------------------------ hourly visits

def counter_hits_timed(hits: DataFrame, route: str = COUNTER_ROUTE,
                       status: int = OK_STATUS) -> DataFrame:
    """Successful counter requests with their service time (copies included)."""
    return hits.where((F.col("route") == route) & (F.col("status") == status)).select("hit_id", "hit_at")


def hourly_visit_counts(hits: DataFrame) -> DataFrame:
    """Batch form: distinct successful counter requests per hour of service."""
    visits = (counter_hits_timed(hits).groupBy("hit_id").agg(F.min("hit_at").alias("hit_at")))
    return (visits.groupBy(F.date_trunc("hour", F.col("hit_at")).cast("timestamp_ntz").alias("hour"))
            .agg(F.count(F.lit(1)).alias("visits")).orderBy("hour"))


def hourly_visit_stream(hit_stream: DataFrame) -> DataFrame:
    """Streaming visits per hour of service.

    As in the batch form every request id counts once and no line is too late
    to count, so the ids seen are kept for the life of the query.
    """
    unique = collapse_copies(counter_hits_timed(hit_stream)).dropDuplicates(["hit_id"])
    hour = F.date_trunc("hour", F.col("hit_at")).cast("timestamp_ntz")
    return unique.groupBy(hour.alias("hour")).agg(F.count(F.lit(1)).alias("visits"))


def _append_updates(path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        # Update mode: each batch holds the hours it changed, with their new
        # totals; the batch id orders revisions, and a replayed batch repeats them.
        (batch.select("hour", F.col("visits").cast("bigint"), F.lit(batch_id).cast("bigint").alias("batch"))
         .write.mode("append").parquet(path))
    return write


def read_hourly_visits(spark: SparkSession, sink: str) -> DataFrame:
    """The latest total of every hour written by :func:`start_hourly_visits`."""
    if not _exists(spark, sink):  # nothing has been counted yet
        return spark.createDataFrame([], "hour timestamp_ntz, visits bigint")
    revisions = spark.read.schema("hour timestamp_ntz, visits bigint, batch bigint").parquet(sink)
    return (revisions.groupBy("hour").agg(F.max_by("visits", "batch").alias("visits"))
            .orderBy("hour"))


def start_hourly_visits(hit_stream: DataFrame, checkpoint: str, sink: str,
                        available_now: bool = True) -> StreamingQuery:
    """Start the hourly stream; revised hourly totals are appended to Parquet at ``sink``."""
    writer = (hourly_visit_stream(hit_stream).writeStream.outputMode("update")
              .option("checkpointLocation", checkpoint).foreachBatch(_append_updates(sink)))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def run_hourly_visits(spark: SparkSession, log: str, checkpoint: str, sink: str, schema,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Process everything available now, replaced log files too, and return the hourly totals so far."""
    copies = copy_replaced_files(spark, log, schema, f"{checkpoint}-replaced")
    stream = read_hit_stream(spark, log, schema, max_files_per_trigger, copies)
    query = start_hourly_visits(stream, checkpoint, sink)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return read_hourly_visits(spark, sink)
