"""The rating feed as a stream, and helpers to run and checkpoint stream queries."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from reelgrid.contracts import RAW_RATINGS
from reelgrid.sources.catalog import database_folder
from reelgrid.sources.files import is_file

# Bytes of input files that one micro-batch takes, so that a first run over a long
# history is cut into steps that can be resumed.
BATCH_BYTES = 64 * 1024**3

# Streams keep their state on the executors' disks. Spark's default keeps it in the heap,
# where a state as large as the feed is mostly garbage collection and then fails.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# Columns that place a streamed row in arrival order: file time, file, row in file.
ARRIVAL_COLUMNS = ("__file_time", "__file", "__row")


def rating_stream(
    spark: SparkSession, path: str, max_files_per_trigger: int | None = None, with_arrival: bool = False
) -> DataFrame:
    """Rating events as a stream with the declared raw schema, files in arrival order.

    `path` is a folder that receives Parquet files, or one Parquet file (read
    through a one-file pattern of its folder, since a file stream watches
    folders). A micro-batch takes `max_files_per_trigger` files, or by default
    files of about `BATCH_BYTES` together.
    With `with_arrival`, each row also carries `ARRIVAL_COLUMNS` from the file
    source's metadata: the file's modification time, its path and the row's
    index in the file.
    """
    reader = spark.readStream.schema(RAW_RATINGS).option("latestFirst", "false")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    else:
        reader = reader.option("maxBytesPerTrigger", str(BATCH_BYTES))
    if is_file(spark, path):
        folder, name = os.path.split(path)
        reader = reader.option("basePath", folder)
        path = os.path.join(folder, f"{name[:-1]}[{name[-1]}]")
    events = reader.parquet(path)
    if with_arrival:
        events = events.select(
            "*",
            F.col("_metadata.file_modification_time").alias(ARRIVAL_COLUMNS[0]),
            F.col("_metadata.file_path").alias(ARRIVAL_COLUMNS[1]),
            F.col("_metadata.row_index").alias(ARRIVAL_COLUMNS[2]),
        )
    return events


def checkpoint_location(spark: SparkSession, database: str, name: str) -> str:
    """Checkpoint folder of one stream query, beside the tables of its database."""
    return os.path.join(database_folder(spark, database), "_streams", name)


def run_available(writer: DataStreamWriter, checkpoint: str, start=None) -> StreamingQuery:
    """Process everything available now in micro-batches, then stop.

    A later call with the same checkpoint processes only what arrived since. State settings
    that the session has already are kept.
    """
    w = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True)
    conf = writer._spark.conf
    added = [key for key in STATE_SETTINGS if conf.get(key, None) is None]
    for key in added:
        conf.set(key, STATE_SETTINGS[key])
    try:
        # A query takes a copy of the settings when it starts.
        query = start(w) if start is not None else w.start()
    finally:
        for key in added:
            conf.unset(key)
    query.awaitTermination()
    return query
