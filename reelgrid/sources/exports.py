"""Load CSV exports into typed tables and set damaged records aside.

Texts may hold line breaks inside quotes, so a file cannot be cut safely: each is read by
one task. Exporters should write many files of moderate size.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelgrid.sources.catalog import promote, read_fresh, stage, stage_part

BAD_RECORD = "bad_record"


def read_export(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Rows of the CSV files in `path`, each of which starts with a header line, plus `bad_record`.

    Quotes inside quoted texts are doubled. Nothing between two commas is NULL, and a pair of
    quotes is an empty text. A record with missing columns or values of another type is
    damaged: its columns are NULL and `bad_record` holds its text.
    """
    empty = uuid.uuid4().hex  # stands for a quoted empty text, which the reader would take for NULL
    read = spark.read.schema(T.StructType([*schema.fields, T.StructField(BAD_RECORD, T.StringType())])).csv(
        path, header=True, multiLine=True, lineSep="\n", quote='"', escape='"', nullValue="", emptyValue=empty, maxCharsPerColumn=-1,
        mode="PERMISSIVE", columnNameOfCorruptRecord=BAD_RECORD, enforceSchema=True,
    )
    sound = F.col(BAD_RECORD).isNull()

    def value(field: T.StructField):
        column = F.col(field.name)
        if isinstance(field.dataType, T.StringType):
            column = F.when(column == empty, "").otherwise(column)
        return F.when(sound, column).alias(field.name)

    return read.select(*map(value, schema.fields), BAD_RECORD)


def import_export(spark: SparkSession, path: str, schema: T.StructType, table: str, database: str) -> DataFrame:
    """Publish the sound records in `path` as `table` and the damaged ones as `<table>_damaged`, replacing earlier tables.

    The files are read once. Returns all records, as `read_export` does.
    """
    stored = stage(read_export(spark, path, schema), f"{table}_records", database)
    sound = stage_part(stored, table, schema.fieldNames(), f"{BAD_RECORD} IS NULL")
    damaged = stage_part(stored, f"{table}_damaged", [BAD_RECORD], f"{BAD_RECORD} IS NOT NULL")
    for snapshot in (stored, sound, damaged):
        promote(snapshot)
    return read_fresh(spark, f"{table}_records", database)
