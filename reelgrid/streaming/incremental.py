"""Incremental seasonal summary: fold rating batches into stored per-movie state.

State is a table of per-movie (rating_sum, rating_count) snapshots, one
partition per applied batch id (superseded snapshots written in the same run
are dropped, keeping the two newest), and a log table with one row per applied
batch, written after the batch's snapshot. Applying batch N reads the snapshot
of the newest logged batch below N, adds the batch's in-season totals and
overwrites partition N, so replaying a batch after a stop gives the same
snapshot and nothing is counted twice. Old ratings are never rescanned: each batch costs its own rows plus
one pass over the per-movie state, which is bounded by the catalog.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelgrid.operators.curate import curate_ratings
from reelgrid.operators.seasonal import (
    DEFAULT_MIN_COUNT,
    DEFAULT_MONTH,
    DEFAULT_SINCE_YEAR,
    best_first,
    in_season,
    min_support,
    movie_rating_totals,
)
from reelgrid.sources.catalog import read_fresh, table_exists
from reelgrid.sources.files import delete_folder
from reelgrid.streaming.pipelines import summary_from_totals, write_batch_partition


class IncrementalSeasonalSummary:
    """Per-movie state of in-season rating totals, updated batch by batch."""

    def __init__(
        self,
        spark: SparkSession,
        state_table: str,
        database: str,
        month: int = DEFAULT_MONTH,
        since_year: int = DEFAULT_SINCE_YEAR,
    ):
        self.spark = spark
        self.state_table = state_table
        self.database = database
        self.month = month
        self.since_year = since_year
        self._written: dict[int, str] = {}

    @property
    def log_table(self) -> str:
        return f"{self.state_table}_log"

    def applied_batches(self) -> list[int]:
        """Ids of the batches applied so far, ascending."""
        if not table_exists(self.spark, self.log_table, self.database):
            return []
        log = read_fresh(self.spark, self.log_table, self.database)
        return sorted(r[0] for r in log.select("batch_id").distinct().collect())

    def _latest_below(self, batch_id: int | None) -> int | None:
        """The newest applied batch id below `batch_id` (any, when None)."""
        if not table_exists(self.spark, self.log_table, self.database):
            return None
        log = read_fresh(self.spark, self.log_table, self.database)
        if batch_id is not None:
            log = log.where(F.col("batch_id") < F.lit(batch_id))
        return log.agg(F.max("batch_id")).first()[0]

    def _snapshot_before(self, batch_id: int) -> DataFrame | None:
        latest = self._latest_below(batch_id)
        if latest is None:
            return None
        return (
            read_fresh(self.spark, self.state_table, self.database)
            .where(F.col("batch_id") == F.lit(latest))
            .select("movieId", "rating_sum", "rating_count")
        )

    def apply(self, ratings: DataFrame, batch_id: int) -> None:
        """Fold one batch of raw rating rows into the state as snapshot `batch_id`."""
        season = in_season(curate_ratings(ratings), self.month, self.since_year)
        totals = movie_rating_totals(season)
        before = self._snapshot_before(batch_id)
        if before is not None:
            totals = (
                before.unionByName(totals)
                .groupBy("movieId")
                .agg(F.sum("rating_sum").alias("rating_sum"), F.sum("rating_count").alias("rating_count"))
            )
        self._written[batch_id] = write_batch_partition(totals, self.state_table, self.database, batch_id)
        applied = totals.sparkSession.range(1).select(F.current_timestamp().alias("applied_at"))
        write_batch_partition(applied, self.log_table, self.database, batch_id)
        self._drop_superseded(totals.sparkSession)

    def _drop_superseded(self, spark: SparkSession, keep: int = 2) -> None:
        """Drop state snapshots this object wrote that are older than the `keep` newest.

        Only snapshots written by this object in this run are removed; the batch
        log keeps every applied batch id.
        """
        for old in sorted(self._written)[:-keep]:
            delete_folder(spark, self._written.pop(old))

    def totals(self) -> DataFrame | None:
        """Per-movie totals after the newest applied batch."""
        latest = self._latest_below(None)
        if latest is None:
            return None
        state = read_fresh(self.spark, self.state_table, self.database)
        return state.where(F.col("batch_id") == F.lit(latest)).drop("batch_id")

    def summary(self, movies: DataFrame, min_count: int = DEFAULT_MIN_COUNT) -> DataFrame:
        """The seasonal summary of everything applied so far, best first."""
        totals = self.totals()
        if totals is None:
            return self.spark.createDataFrame(
                [], "movieId bigint, title string, year int, average_rating double, rating_count bigint"
            )
        out = min_support(summary_from_totals(totals, movies), min_count)
        return best_first(out, tie_breakers=("movieId", "title", "year"))
