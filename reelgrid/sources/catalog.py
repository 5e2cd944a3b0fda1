"""Publishing curated tables under an owner prefix and reading them back.

Each owner publishes `<owner>_processed_<name>`, where the owner prefix is the
session user without its e-mail domain. A table is a view over its newest
published snapshot, a Parquet folder in the cluster's shared folder
(`spark.checkpoint.dir`). A snapshot counts once a marker file is in it, and the
markers are all that a later application needs to find the tables again:

    <shared folder>/workspaces/<database>/<table>/<snapshot>/_PUBLISHED
"""

from __future__ import annotations

import hashlib
import os
import re
import tempfile
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from reelgrid.sources import files

_NON_IDENTIFIER = re.compile(r"[^A-Za-z0-9_]")
# In a published snapshot; holds the query that the table's view shows.
_MARKER = "_PUBLISHED"
# In a snapshot stored in buckets; holds their columns and number as a clause of CREATE TABLE.
_BUCKETS = "_BUCKETS"
# The one folder of a table that grows in place instead of being replaced.
_GROWING = "rows"
# How tables are stored: times take 8 bytes instead of 12, and files are about a third smaller than with Spark's defaults.
_STORAGE = {"spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS", "spark.sql.parquet.compression.codec": "zstd"}
# A task sorts its rows by bucket before it writes them; so much of a compressed file is sorted in memory.
_BUCKET_INPUT = {"spark.sql.files.maxPartitionBytes": "64m"}
# Snapshots written by this process, by table folder, oldest first.
_WRITTEN: dict[str, list[str]] = {}
# The snapshot that each view of an application shows.
_ATTACHED: dict[tuple[str, str], str] = {}


def owner_prefix(user: str) -> str:
    """Owner prefix of a user name: the part before the first '@', with every
    character outside A-Z, a-z, 0-9 and '_' turned into '_'.

    'ann.lee-data@example.org' gives 'ann_lee_data'; 'root' gives 'root'.
    Different users can map to one prefix, so the prefix is a naming
    convention, not access control.
    """
    local = user.split("@", 1)[0]
    return _NON_IDENTIFIER.sub("_", local)


def current_owner(spark: SparkSession) -> str:
    """Owner prefix of the session user (Spark's `current_user()`)."""
    user = spark.sql("SELECT current_user() AS u").first()["u"]
    return owner_prefix(user or "")


def product_table(name: str, owner: str) -> str:
    """Table name of an owner's processed product, e.g. 'ann_lee_data_processed_movies'."""
    return f"{owner}_processed_{name}"


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by `spark.checkpoint.dir`.

    On a cluster this must be set to storage all executors share. When it is
    unset (a local run or a test), a fresh local folder is created and set as
    the checkpoint folder of this session.
    """
    conf_dir = spark.conf.get("spark.checkpoint.dir", None)
    if conf_dir:
        return conf_dir
    sc = spark.sparkContext
    current = sc.getCheckpointDir() if hasattr(sc, "getCheckpointDir") else None
    if current:
        return current
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder all executors share")
    local = tempfile.mkdtemp(prefix="reelgrid-")
    sc.setCheckpointDir(local)
    return sc.getCheckpointDir() or local


def workspace_database(spark: SparkSession, name: str = "reelgrid", scope: str | None = None) -> str:
    """The database of published tables for a name and scope, the same in every application.

    The scope (for jobs, the source folder they read) keeps the tables and stream
    checkpoints of different inputs apart. When the catalog does not know the
    database yet, the tables that earlier applications published there are attached.
    """
    db = f"{name}_{hashlib.sha256((scope or '').rstrip('/').encode()).hexdigest()[:12]}"
    if not spark.catalog.databaseExists(db):
        location = os.path.join(shared_dir(spark), "workspaces", db)
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{db}` LOCATION '{location}'")
        for table in files.folder_names(spark, location):
            attach(spark, table, db)
    return db


def database_folder(spark: SparkSession, database: str | None = None) -> str:
    return spark.catalog.getDatabase(database or spark.catalog.currentDatabase()).locationUri


def qualified(table: str, database: str | None) -> str:
    return f"`{database}`.`{table}`" if database else f"`{table}`"


def _table_folder(spark: SparkSession, table: str, database: str | None) -> str:
    return os.path.join(database_folder(spark, database), table)


@dataclass(frozen=True)
class Staged:
    """A complete snapshot that readers need not see yet."""

    spark: SparkSession
    table: str
    database: str | None
    path: str
    query: str


def _view_columns(schema: StructType, partition_by: Sequence[str]) -> str:
    """Select list of a table; the types of partition columns are not in the files, so they are stated."""
    return ", ".join(
        f"CAST(`{f.name}` AS {f.dataType.simpleString()}) AS `{f.name}`" if f.name in partition_by else f"`{f.name}`"
        for f in schema
    )


def _newest(spark: SparkSession, folder: str) -> str | None:
    """The newest published snapshot in a table's folder."""
    paths = (os.path.join(folder, name) for name in reversed(files.folder_names(spark, folder)))
    return next((path for path in paths if files.exists(spark, os.path.join(path, _MARKER))), None)


def _next_snapshot(spark: SparkSession, table: str, database: str | None) -> str:
    folder = _table_folder(spark, table, database)
    numbers = [int(name[1:10]) for name in files.folder_names(spark, folder) if name.startswith("v")]
    path = os.path.join(folder, f"v{max(numbers, default=0) + 1:09d}-{uuid.uuid4().hex[:8]}")
    _WRITTEN.setdefault(folder, []).append(path)
    return path


@contextmanager
def _storage_settings(spark: SparkSession, bucketed: bool = False) -> Iterator[None]:
    """Store what is written meanwhile as `_STORAGE` says; the session's own settings come back afterwards."""
    settings = {**_STORAGE, **(_BUCKET_INPUT if bucketed else {})}
    before = {key: spark.conf.get(key) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)


def stage(df: DataFrame, table: str, database: str | None = None, partition_by: Sequence[str] = (), bucket_by: Sequence[str] = (), buckets: int = 0) -> Staged:
    """Write `df` as the next snapshot of `table`, to be shown by `promote`.

    With `bucket_by`, rows that are equal in these columns go to the same one of `buckets` groups of
    files; `read_buckets` reads them so that Spark can group by these columns without a shuffle.
    Every task that writes rows adds a file to each of their groups.
    """
    spark = df.sparkSession
    path = _next_snapshot(spark, table, database)
    try:
        with _storage_settings(spark, bool(bucket_by)):
            if bucket_by:
                name = _bucket_table(path, database)
                df.write.bucketBy(buckets, *bucket_by).option("path", path).saveAsTable(name, format="parquet")
                # The files stay.
                spark.sql(f"DROP TABLE {name}")
                columns = ", ".join(f"`{c}`" for c in bucket_by)
                files.write_text(spark, os.path.join(path, _BUCKETS), f"CLUSTERED BY ({columns}) INTO {buckets} BUCKETS")
            else:
                df.write.partitionBy(*partition_by).parquet(path)
            if partition_by and not files.folder_names(spark, path):
                # No partition, so no file to take the schema from.
                df.limit(0).write.mode("append").parquet(path)
    except Exception:
        files.delete_folder(spark, path)
        _WRITTEN[_table_folder(spark, table, database)].remove(path)
        raise
    return Staged(spark, table, database, path, f"SELECT {_view_columns(df.schema, partition_by)} FROM parquet.`{path}`")


def _bucket_table(path: str, database: str | None) -> str:
    """The catalog's name for the files of a snapshot in buckets."""
    return qualified("buckets_" + _NON_IDENTIFIER.sub("_", os.path.basename(path)), database)


def current(spark: SparkSession, table: str, database: str | None = None) -> Staged:
    """The snapshot that readers of `table` see."""
    path = _newest(spark, _table_folder(spark, table, database))
    query = files.read_text(spark, os.path.join(path, _MARKER)) if path else f"SELECT * FROM {qualified(table, database)}"
    return Staged(spark, table, database, path or "", query)


def _bucket_clause(snapshot: Staged) -> str | None:
    marker = os.path.join(snapshot.path, _BUCKETS)
    return files.read_text(snapshot.spark, marker) if snapshot.path and files.exists(snapshot.spark, marker) else None


def bucket_count(snapshot: Staged) -> int:
    """Number of buckets that a snapshot is stored in, 0 for none."""
    clause = _bucket_clause(snapshot)
    return int(clause.split()[-2]) if clause else 0


@contextmanager
def read_buckets(*snapshots: Staged) -> Iterator[list[DataFrame]]:
    """The rows of snapshots, with buckets that Spark knows of as long as the context lasts."""
    names, found = [], []
    try:
        for snapshot in snapshots:
            spark, clause = snapshot.spark, _bucket_clause(snapshot)
            df = spark.sql(snapshot.query)
            if clause:
                name = _bucket_table(snapshot.path, snapshot.database)
                columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema)
                spark.sql(f"CREATE TABLE {name} ({columns}) USING parquet {clause} LOCATION '{snapshot.path}'")
                names.append((spark, name))
                df = spark.read.table(name)
            found.append(df)
        yield found
    finally:
        for spark, name in names:
            spark.sql(f"DROP TABLE {name}")


def stage_part(whole: Staged, table: str, columns: Sequence[str], condition: str = "true", stored_as: Mapping[str, str] | None = None) -> Staged:
    """The rows of a staged snapshot that meet a SQL condition, as a table of their own without a second copy.

    `stored_as` names the stored column of a column that has another name there.
    """
    path = _next_snapshot(whole.spark, table, whole.database)
    names = ", ".join(f"`{(stored_as or {}).get(c, c)}` AS `{c}`" for c in columns)
    return Staged(whole.spark, table, whole.database, path, f"SELECT {names} FROM ({whole.query}) WHERE {condition}")


def promote(staged: Staged, keep: int = 2) -> str:
    """Make a staged snapshot the current one; returns the table's name.

    The view moves in one catalog call, so readers always find a table. Of the snapshots
    written by this process the newest `keep` stay: two let a query that was planned on the
    earlier one finish. Snapshots of other processes are never deleted.
    """
    spark, folder = staged.spark, _table_folder(staged.spark, staged.table, staged.database)
    files.write_text(spark, os.path.join(staged.path, _MARKER), staged.query)
    attach(spark, staged.table, staged.database)
    for path in _WRITTEN[folder][:-keep]:
        files.delete_folder(spark, path)
        _WRITTEN[folder].remove(path)
    return qualified(staged.table, staged.database)


def publish(df: DataFrame, table: str, database: str | None = None, partition_by: Sequence[str] = (), keep: int = 2) -> str:
    """Write `df` as the new snapshot of `table`; returns the table's name.

    A write that fails leaves the earlier snapshot as it was, and `df` may read from the
    table that it replaces. See `promote` for `keep`.
    """
    return promote(stage(df, table, database, partition_by), keep)


def snapshots(spark: SparkSession, table: str, database: str | None = None) -> list[str]:
    """Folders of all snapshots of a table on the shared storage, oldest first, whoever wrote them."""
    folder = _table_folder(spark, table, database)
    return [os.path.join(folder, name) for name in files.folder_names(spark, folder) if name.startswith("v")]


def attach(spark: SparkSession, table: str, database: str | None = None) -> bool:
    """Let the table's name show its newest published snapshot; False when there is none."""
    path = _newest(spark, _table_folder(spark, table, database))
    if path is None:
        return False
    key = (spark.sparkContext.applicationId, qualified(table, database))
    if _ATTACHED.get(key) != path or not spark.catalog.tableExists(key[1]):
        spark.sql(f"CREATE OR REPLACE VIEW {key[1]} AS {files.read_text(spark, os.path.join(path, _MARKER))}")
        _ATTACHED[key] = path
    return True


def growing_folder(spark: SparkSession, table: str, database: str | None = None) -> str:
    """Folder of a table that streams add to; shown as a table by `attach_growing`."""
    return os.path.join(_table_folder(spark, table, database), _GROWING)


def attach_growing(
    spark: SparkSession, table: str, schema: StructType, database: str | None = None, partition_by: Sequence[str] = ()
) -> None:
    """Show the files in a table's growing folder under its name, from now on and in later applications."""
    folder = growing_folder(spark, table, database)
    marker = os.path.join(folder, _MARKER)
    if not files.exists(spark, marker):
        files.write_text(spark, marker, f"SELECT {_view_columns(schema, partition_by)} FROM parquet.`{folder}`")
    attach(spark, table, database)


def publish_product(
    df: DataFrame,
    name: str,
    owner: str,
    database: str | None = None,
    partition_by: Sequence[str] = (),
) -> str:
    """Publish an owner's processed product `<owner>_processed_<name>`."""
    return publish(df, product_table(name, owner), database, partition_by)


class ProductNotFound(LookupError):
    """An owner has not published a product of this name."""


def read_product(spark: SparkSession, name: str, owner: str, database: str | None = None) -> DataFrame:
    """The newest complete version of an owner's processed product, found by owner and name."""
    table = product_table(name, owner)
    if not table_exists(spark, table, database):
        raise ProductNotFound(f"'{owner}' has not published '{name}' (no table {table})")
    return read_fresh(spark, table, database)


def table_exists(spark: SparkSession, table: str, database: str | None = None) -> bool:
    return attach(spark, table, database) or spark.catalog.tableExists(f"{database}.{table}" if database else table)


def read_fresh(spark: SparkSession, table: str, database: str | None = None) -> DataFrame:
    """The newest snapshot of a table, also when another application published it."""
    attach(spark, table, database)
    return spark.read.table(qualified(table, database))


def register_sources(spark: SparkSession, source_dir: str, database: str, names: Sequence[str]) -> dict[str, str]:
    """Register raw Parquet sources as external tables of `database` (metadata only),
    so they can be scanned by name like any catalog table."""
    tables = {}
    for name in names:
        path = os.path.join(source_dir, f"{name}.parquet")
        table = qualified(f"source_{name}", database)
        spark.sql(f"CREATE TABLE IF NOT EXISTS {table} USING parquet LOCATION '{path}'")
        tables[name] = table
    return tables
