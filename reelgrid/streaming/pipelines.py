"""Streaming pipelines over the rating feed.

- `stream_curated_ratings`: curate row by row and append to the published
  ratings table through the exactly-once file sink.
- `stream_seasonal_summary`: running per-movie totals of in-season ratings in
  the state store; after each micro-batch the current summary (totals joined to
  the curated catalog) replaces a summary table.
- `stream_dq_monitor`: running null counts, plus the rating keys seen of each user
  in update mode, whose failing keys (seen more than once) are written batch by
  batch, so the key check covers the whole stream without rescanning it.
- `stream_daily_rating_counts`: per-movie counts per UTC day with a watermark;
  a day is emitted once the watermark passes its end, and rows later than the
  allowed lateness are dropped.
- `stream_late_arrivals`: events far behind the newest event time already seen
  in the stream, found per micro-batch with a distributed running maximum in
  arrival order (file time, file, row index from the file source's metadata).

The key monitor's state holds every rating key, since a late row must still join its
key group. The keys of a user are one entry, so a batch reads and writes one entry per
user in it; `run_available` selects the RocksDB state store, which keeps them on disk.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

from reelgrid.contracts import RATINGS_CONTRACT
from reelgrid.functions.events import utc_date
from reelgrid.operators.curate import curate_ratings
from reelgrid.operators.quality import FAIL, PASS
from reelgrid.operators.seasonal import (
    DEFAULT_MIN_COUNT,
    DEFAULT_MONTH,
    DEFAULT_SINCE_YEAR,
    best_first,
    in_season,
    min_support,
    movie_rating_totals,
)
from reelgrid.sources.catalog import attach_growing, growing_folder, publish, read_fresh, table_exists
from reelgrid.sources.files import exists
from reelgrid.streaming.source import ARRIVAL_COLUMNS, checkpoint_location, run_available


def stream_curated_ratings(spark: SparkSession, events: DataFrame, table: str, database: str) -> DataFrame:
    """Append curated rating events to `table`; returns the table as stored.

    The file sink commits each micro-batch once in its metadata log, so rows
    are neither lost nor written twice across stops and restarts.
    """
    return _append_to_table(spark, curate_ratings(events), table, database, f"{table}_append")


def _append_to_table(spark: SparkSession, rows: DataFrame, table: str, database: str, checkpoint: str) -> DataFrame:
    """Append streamed rows to `table` until none are left; returns the table as stored."""
    folder = growing_folder(spark, table, database)
    writer = rows.writeStream.format("parquet").outputMode("append")
    run_available(writer, checkpoint_location(spark, database, checkpoint), start=lambda w: w.start(folder))
    if not exists(spark, f"{folder}/_spark_metadata/0"):
        return spark.createDataFrame([], rows.schema)
    attach_growing(spark, table, rows.schema, database)
    return read_fresh(spark, table, database)


def summary_from_totals(totals: DataFrame, movies: DataFrame) -> DataFrame:
    """Per-movie rating totals joined to every catalog row of the movie and summed
    per (movieId, title, year)."""
    return (
        totals.join(movies.select("movieId", "title", "year"), "movieId", "inner")
        .groupBy("movieId", "title", "year")
        .agg(F.sum("rating_sum").alias("rating_sum"), F.sum("rating_count").cast("bigint").alias("rating_count"))
        .select(
            "movieId",
            "title",
            "year",
            F.try_divide(F.col("rating_sum"), F.col("rating_count")).alias("average_rating"),
            "rating_count",
        )
    )


def stream_seasonal_summary(
    spark: SparkSession,
    events: DataFrame,
    movies: DataFrame,
    table: str,
    database: str,
    month: int = DEFAULT_MONTH,
    since_year: int = DEFAULT_SINCE_YEAR,
    min_count: int = DEFAULT_MIN_COUNT,
) -> DataFrame:
    """Maintain the seasonal summary as ratings stream in; returns the current summary.

    State is one (sum, count) per movie, so it is bounded by the catalog, and no
    watermark is set: late rows are always counted. After each micro-batch the
    complete totals are joined to the static curated catalog and replace
    `table`.
    """
    totals = movie_rating_totals(in_season(curate_ratings(events), month, since_year))

    def write_summary(batch: DataFrame, batch_id: int) -> None:
        publish(min_support(summary_from_totals(batch, movies), min_count), table, database)

    writer = totals.writeStream.outputMode("complete").foreachBatch(write_summary)
    run_available(writer, checkpoint_location(spark, database, f"{table}_summary"))
    if not table_exists(spark, table, database):
        return spark.createDataFrame([], "movieId bigint, title string, year int, average_rating double, rating_count bigint")
    return best_first(read_fresh(spark, table, database), tie_breakers=("movieId", "title", "year"))


def stream_dq_monitor(spark: SparkSession, events: DataFrame, prefix: str, database: str) -> DataFrame:
    """Running data-quality counts of the curated rating stream, as four report rows:
    null counts of userId, movieId and rating, and rows in rating-key groups of
    size above 1 over the whole stream."""
    curated = curate_ratings(events)
    nulls_table = f"{prefix}_null_counts"
    keys_table = f"{prefix}_failing_keys"
    null_cols = RATINGS_CONTRACT.null_columns
    keys = list(RATINGS_CONTRACT.keys)

    null_totals = curated.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in null_cols])

    def write_nulls(batch: DataFrame, batch_id: int) -> None:
        publish(batch, nulls_table, database)

    run_available(
        null_totals.writeStream.outputMode("complete").foreachBatch(write_nulls),
        checkpoint_location(spark, database, nulls_table),
    )

    user, *rest = keys
    seen = curated.where(F.col(user).isNotNull()).groupBy(user).agg(F.collect_list(F.struct(*rest)).alias("seen"))

    def write_failing(batch: DataFrame, batch_id: int) -> None:
        write_batch_partition(repeated_keys(batch, user, rest), keys_table, database, batch_id)

    run_available(
        seen.writeStream.outputMode("update").foreachBatch(write_failing),
        checkpoint_location(spark, database, f"{keys_table}_by_user"),
    )

    if table_exists(spark, nulls_table, database):
        nulls = read_fresh(spark, nulls_table, database).unpivot([], list(null_cols), "subject", "violations")
    else:
        nulls = spark.createDataFrame([(c, 0) for c in null_cols], "subject string, violations bigint")
    if table_exists(spark, keys_table, database):
        # Counts only grow, so a key's highest count is its newest.
        newest = read_fresh(spark, keys_table, database).groupBy(*keys).agg(F.max("key_count").alias("key_count"))
        failing = newest.agg(F.coalesce(F.sum("key_count"), F.lit(0)).cast("bigint").alias("violations"))
    else:
        failing = spark.range(1).select(F.lit(0).cast("bigint").alias("violations"))
    report = nulls.select(
        F.lit("null_count").alias("check_name"), "subject", F.col("violations").cast("bigint").alias("violations")
    ).unionByName(
        failing.select(
            F.lit("primary_key").alias("check_name"), F.lit(",".join(keys)).alias("subject"), "violations"
        )
    )
    return report.withColumn("result", F.when(F.col("violations") == 0, F.lit(PASS)).otherwise(F.lit(FAIL)))


def repeated_keys(seen: DataFrame, user: str, rest: list[str]) -> DataFrame:
    """Keys found more than once in each user's list `seen`, with `key_count`; NULL equals NULL."""
    ordered = seen.select(user, F.sort_array("seen").alias("seen"))

    def repeated(key: Column, i: Column) -> Column:
        # Positions outside the list give NULL, which no key is.
        return key.eqNullSafe(F.get("seen", i - 1)) | key.eqNullSafe(F.get("seen", i + 1))

    failing = ordered.select(user, F.explode(F.filter("seen", repeated)).alias("key"))
    return failing.select(user, "key.*").groupBy(user, *rest).agg(F.count(F.lit(1)).alias("key_count"))


def daily_rating_counts(curated: DataFrame, lateness: str = "7 days") -> DataFrame:
    """Per-movie rating counts per UTC day of event time, with a watermark of `lateness`."""
    return (
        curated.where(F.col("timestamp").isNotNull() & F.col("movieId").isNotNull())
        .withWatermark("timestamp", lateness)
        .groupBy(F.window("timestamp", "1 day").alias("day_window"), "movieId")
        .agg(F.count(F.lit(1)).alias("row_count"), F.count("rating").alias("rating_count"))
        .select("movieId", utc_date(F.col("day_window.start")).alias("day"), "row_count", "rating_count")
    )


def stream_daily_rating_counts(
    spark: SparkSession, events: DataFrame, table: str, database: str, lateness: str = "7 days"
) -> DataFrame:
    """Append closed days of per-movie daily counts to `table`; returns the table as stored."""
    return _append_to_table(spark, daily_rating_counts(curate_ratings(events), lateness), table, database, f"{table}_daily")


# Rows per segment of a file when computing running maxima in arrival order.
ARRIVAL_CHUNK = 1_000_000


def flag_late_arrivals(
    batch: DataFrame,
    newest_before: Column,
    threshold_seconds: int,
    segment: list[Column] | None = None,
    position: Column | None = None,
) -> DataFrame:
    """Rows whose event time is more than `threshold_seconds` behind the newest event
    time seen before them: in earlier batches (`newest_before`) or earlier in
    this batch's arrival order.

    Arrival order is given by `segment` columns (ordered, contiguous runs of
    rows) and a `position` within a segment; by default a segment is an input
    partition and the position a row's place in it. The running maximum is
    computed without gathering the batch in one task: a window over the per-segment
    maxima (one row per segment) numbers the segments and gives the maximum of all
    earlier ones, and a window per segment gives the maximum before each row within
    it. Rows move with their segment's number instead of its columns (a file's path).
    """
    data_cols = [c for c in batch.columns if not c.startswith("__")]
    if segment is None:
        segment = [F.spark_partition_id()]
        position = F.monotonically_increasing_id()
    seg_cols = [f"__seg{i}" for i in range(len(segment))]
    rows = batch.select(
        *data_cols, *[c.alias(n) for c, n in zip(segment, seg_cols)], position.alias("__pos")
    ).withColumn("__epoch", F.unix_seconds("timestamp"))
    parts = rows.groupBy(*seg_cols).agg(F.max("__epoch").alias("__part_max"))
    in_order = Window.orderBy(*seg_cols)
    before_part = F.max("__part_max").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    prefix = parts.select(*seg_cols, F.row_number().over(in_order).alias("__segment"), before_part.alias("__before_part"))
    numbered = rows.join(F.broadcast(prefix), seg_cols).drop(*seg_cols)
    within = Window.partitionBy("__segment").orderBy("__pos").rowsBetween(Window.unboundedPreceding, -1)
    seen = numbered.withColumn("__newest", F.greatest(F.max("__epoch").over(within), F.col("__before_part"), newest_before))
    late = seen.where(F.col("__epoch") < F.col("__newest") - F.lit(threshold_seconds))
    return late.select(
        *data_cols,
        F.timestamp_seconds("__newest").alias("newest_seen"),
        (F.col("__newest") - F.col("__epoch")).alias("lag_seconds"),
    )


def stream_late_arrivals(
    spark: SparkSession, events: DataFrame, prefix: str, database: str, threshold_seconds: int = 86400
) -> DataFrame:
    """Flag rating events arriving more than `threshold_seconds` behind the newest
    event time already seen in the stream; returns all flagged rows. Streams
    read with `with_arrival` are ordered by file time, file and row index;
    others by input partition.

    Per micro-batch the newest event time is stored with the batch id, and the
    flagged rows are written to that batch's partition, so replaying a batch
    after a stop overwrites its own output instead of adding to it.
    """
    arrival = [c for c in ARRIVAL_COLUMNS if c in events.columns]
    curated = curate_ratings(events, keep=arrival).where(F.col("timestamp").isNotNull())
    late_table = f"{prefix}_late_arrivals"
    newest_table = f"{prefix}_newest_event"

    def process(batch: DataFrame, batch_id: int) -> None:
        before_value = None
        if table_exists(spark, newest_table, database):
            before_value = (
                read_fresh(spark, newest_table, database)
                .where(F.col("batch_id") < batch_id)
                .agg(F.max("newest_epoch"))
                .first()[0]
            )
        before = F.lit(before_value).cast("bigint")
        if arrival:
            file_time, file, row = (F.col(c) for c in ARRIVAL_COLUMNS)
            segment = [file_time, file, F.floor(row / F.lit(ARRIVAL_CHUNK))]
            flagged = flag_late_arrivals(batch, before, threshold_seconds, segment, row)
        else:
            flagged = flag_late_arrivals(batch, before, threshold_seconds)
        write_batch_partition(flagged, late_table, database, batch_id)
        newest = batch.agg(F.greatest(F.max(F.unix_seconds("timestamp")), before).alias("newest_epoch"))
        write_batch_partition(newest, newest_table, database, batch_id)

    run_available(curated.writeStream.foreachBatch(process), checkpoint_location(spark, database, late_table))
    if not table_exists(spark, late_table, database):
        return spark.createDataFrame(
            [],
            "userId bigint, movieId bigint, timestamp timestamp, rating double, month int, year int, "
            "newest_seen timestamp, lag_seconds bigint, batch_id bigint",
        )
    return read_fresh(spark, late_table, database)


def write_batch_partition(df: DataFrame, table: str, database: str, batch_id: int) -> str:
    """Write `df` as partition `batch_id` of `table`, replacing only that partition; returns its folder."""
    spark = df.sparkSession
    folder = f"{growing_folder(spark, table, database)}/batch_id={int(batch_id)}"
    df.write.mode("overwrite").parquet(folder)
    attach_growing(spark, table, StructType(df.schema.fields).add("batch_id", LongType()), database, ["batch_id"])
    return folder
