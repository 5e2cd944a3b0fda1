"""Spark session settings for running the jobs, from a laptop to a large cluster."""

from __future__ import annotations

from pyspark.sql import SparkSession

# Settings the jobs are designed around. Adaptive execution re-plans joins from
# measured sizes (a broadcast only when the built side is measured small),
# splits skewed shuffle partitions, and merges small ones; the advisory size
# keeps each shuffle partition well inside executor memory.
CLUSTER_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.autoBroadcastJoinThreshold": "64m",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(
    app_name: str = "reelgrid",
    master: str | None = None,
    shuffle_partitions: int | None = None,
    checkpoint_dir: str | None = None,
    extra: dict[str, str] | None = None,
) -> SparkSession:
    """A session with `CLUSTER_SETTINGS`, plus optional master, shuffle width and shared folder.

    On a cluster, leave `master` to the launcher and pass `checkpoint_dir` (or set
    `spark.checkpoint.dir`) to storage every executor shares; published tables,
    stream checkpoints and model checkpoints go there.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**CLUSTER_SETTINGS, **(extra or {})}.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    if checkpoint_dir:
        builder = builder.config("spark.checkpoint.dir", checkpoint_dir)
    return builder.getOrCreate()
