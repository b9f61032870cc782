"""Shared pieces of the streaming jobs: file sources, batch folders and running a stream to the end."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType


def file_stream(spark: SparkSession, path: str, schema: StructType, fmt: str = "parquet",
                max_files_per_trigger: int | None = 1) -> DataFrame:
    """Landed files as a stream, oldest file first."""
    reader = spark.readStream.schema(schema).format(fmt)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(path)


def batch_path(state_dir: str, table: str, batch_id: int) -> str:
    return f"{state_dir.rstrip('/')}/{table}/batch={batch_id}"


def read_batches(spark: SparkSession, state_dir: str, table: str, schema: StructType,
                 before: int | None = None, keep_batch: bool = False) -> DataFrame:
    """All per-batch deltas of `table` (only batches before `before` when given); empty when none exist.

    With `keep_batch` the column `batch` tells which batch a row is from.
    """
    root = f"{state_dir.rstrip('/')}/{table}"
    with_batch = StructType(list(schema.fields) + [StructField("batch", LongType(), True)])
    try:
        df = spark.read.schema(with_batch).option("basePath", root).parquet(f"{root}/batch=*")
    except Exception as err:
        if "PATH_NOT_FOUND" not in str(err) and "does not exist" not in str(err):
            raise
        return spark.createDataFrame([], with_batch if keep_batch else schema)
    if before is not None:
        df = df.where(df["batch"] < before)
    return df if keep_batch else df.drop("batch")


PARTS = StructType([StructField("part", StringType(), True), StructField("batch", LongType(), True)])


def save_parts(df: DataFrame, state_dir: str, table: str, column: str, batch_id: int) -> DataFrame:
    """Save the new state of those parts of `table` whose values of `column` are in `df`, and return what was written.

    An index tells for each part which batch wrote it last, so a batch reads one version of the parts it needs, however
    many batches there were. A repeated batch writes the same folders again.
    """
    spark = df.sparkSession
    location = batch_path(state_dir, table, batch_id)
    df.write.mode("overwrite").partitionBy(column).parquet(location)
    written = spark.read.schema(df.schema).parquet(location)
    own = written.select(F.col(column).cast("string").alias("part"), F.lit(batch_id).cast("long").alias("batch")).distinct()
    index = _index(spark, state_dir, table, batch_id).unionByName(own).groupBy("part").agg(F.max("batch").alias("batch"))
    index.coalesce(1).write.mode("overwrite").parquet(batch_path(state_dir, f"{table}_index", batch_id))
    return written


def _index(spark: SparkSession, state_dir: str, table: str, before: int) -> DataFrame:
    if before == 0:
        return spark.createDataFrame([], PARTS)
    return spark.read.schema(PARTS).parquet(batch_path(state_dir, f"{table}_index", before - 1))


def latest_parts(spark: SparkSession, state_dir: str, table: str, schema: StructType, column: str, parts: list[str],
                 before: int) -> tuple[DataFrame, list[str]]:
    """The newest saved rows of the given parts, as batches before `before` left them, and the parts that have any."""
    found = _index(spark, state_dir, table, before).where(F.col("part").isin(parts)).collect()
    if not found:
        return spark.createDataFrame([], schema), []
    paths = [f"{batch_path(state_dir, table, r.batch)}/{column}={r.part}" for r in found]
    return spark.read.schema(schema).parquet(*paths), [r.part for r in found]


def run_to_end(writer, checkpoint_location: str, available_now: bool = True):
    """Start the stream, process everything landed so far, and wait for it to stop."""
    trigger = {"availableNow": True} if available_now else {"processingTime": "10 seconds"}
    query = writer.option("checkpointLocation", checkpoint_location).trigger(**trigger).start()
    if available_now:
        query.awaitTermination()
        if query.exception() is not None:
            raise query.exception()
    return query
