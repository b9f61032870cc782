"""Fixed-schema reads and whole-table writes over plain Parquet.

A table `name` under a root lives at `<root>/<name>.parquet` (a file or a folder of part files).
Plain Parquet has no in-place UPDATE, so a job computes the new state of a table and writes it whole;
`TableStore` keeps reads and writes of one run consistent.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tickerpulse.schemas import TABLES
from tickerpulse.session import fresh_subdir, warehouse_dir


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read a table with its declared schema (no inference), so filters and projections reach the scan."""
    reader = spark.read
    if name in TABLES:
        reader = reader.schema(TABLES[name])
    return reader.parquet(table_path(root, name))


#: A table may lie in folders by ranges of this many message ids, so that an update rewrites only the ranges it touches.
IDS_PER_RANGE = 1_000_000
RANGE = "id_range"
MOST_RANGE_TASKS = 10_000


def id_range() -> Column:
    return F.floor(F.col("message_id") / IDS_PER_RANGE).cast("bigint")


def by_range(rows: DataFrame, ids: DataFrame) -> DataFrame:
    """`rows`, one per message id, with the number of their range. Each range is a task's own, so no task holds more than
    `IDS_PER_RANGE` rows, however long the log.

    ids: a table with the same message ids that is cheap to read; only its lowest and highest range are looked up.
    """
    first, last = ids.agg(F.min(id_range()), F.max(id_range())).first()
    # Ids count up, so ranges lie side by side; stray ids far off share tasks with other ranges.
    tasks = min(last - first + 1, MOST_RANGE_TASKS) if first is not None else 1
    return rows.withColumn(RANGE, id_range()).repartitionById(tasks, F.pmod(F.col(RANGE), F.lit(tasks)).cast("int"))


class TableStore:
    """Reads tables from `source_root`; writes new table states under `target_root`.

    New states go to `<target_root>/_new` first, and later reads in this run return them. `publish` moves all of them to
    `<target_root>/_ready` in one step, once every one is complete, and from there into place. A run that fails before
    that step leaves the old tables as they were; after it, the next store opened on the folder finishes the moves. So a
    run may update the folder it reads. Replaced states move to `<target_root>/_previous`; nothing is deleted. Only one
    run at a time may write to a folder. Without a target root, every run writes to a new folder under the session's
    warehouse.
    """

    def __init__(self, spark: SparkSession, source_root: str, target_root: str | None = None):
        self.spark = spark
        self.source_root = source_root.rstrip("/")
        self.target_root = (target_root or fresh_subdir(warehouse_dir(spark), "run")).rstrip("/")
        self._staged: dict[str, str] = {}
        self._staged_parts: dict[str, str] = {}
        self._published: set[str] = set()
        self._schemas: dict[str, StructType] = {}
        for root in {self.source_root, self.target_root}:
            self._finish_moves(root)

    def _path(self, location: str):
        return self.spark._jvm.org.apache.hadoop.fs.Path(location)

    def _files(self, location: str):
        return self._path(location).getFileSystem(self.spark._jsc.hadoopConfiguration())

    def _names(self, folder: str) -> list[str]:
        """The names in a folder, none if it does not exist."""
        files, path = self._files(folder), self._path(folder)
        return sorted(status.getPath().getName() for status in files.listStatus(path)) if files.exists(path) else []

    def target_is_source(self) -> bool:
        """Whether both roots are one folder, however they are written."""
        full = [self._files(root).makeQualified(self._path(root)).toString() for root in (self.source_root, self.target_root)]
        return full[0] == full[1]

    def location(self, name: str) -> str:
        """Where the current state of a table lies."""
        root = self.target_root if name in self._published else self.source_root
        return self._staged.get(name) or table_path(root, name)

    def read(self, name: str, ids: DataFrame | None = None) -> DataFrame:
        """The current state of a table or, given message ids, all rows of the ranges that hold one of them.

        The latter needs a table in ranges. An update has ids in few of them, so their numbers are read back.
        """
        schema = TABLES.get(name) or self._schemas.get(name)
        df = (self.spark.read.schema(schema) if schema else self.spark.read).parquet(self.location(name))
        if ids is not None:
            df = df.where(F.col(RANGE).isin([r for (r,) in ids.select(id_range()).distinct().collect()]))
        # The number of the range is no part of the table.
        return df.select(*TABLES[name].fieldNames()) if name in TABLES else df

    def in_ranges(self, name: str) -> bool:
        """Whether the table lies in the target, in folders by ranges of ids."""
        own = name in self._staged or name in self._published or self.target_is_source()
        return own and any(n.startswith(f"{RANGE}=") for n in self._names(self.location(name)))

    def replace(self, name: str, df: DataFrame, partition_by: list[str] | None = None) -> DataFrame:
        """Write `df` as the whole new state of `name`, to be published later, and return what was written."""
        self._staged[name] = self._write(name, df, partition_by)
        self._schemas[name] = df.schema
        return self.read(name)

    def replace_ranges(self, name: str, df: DataFrame) -> None:
        """Write `df`, an update of the table's rows, in ranges of ids. Where the table lies in ranges already, `publish` puts only these in place."""
        kept = self._staged_parts if self.in_ranges(name) else self._staged
        kept[name] = self._write(name, by_range(df, self.read(name)), [RANGE])

    def _write(self, name: str, df: DataFrame, partition_by: list[str] | None) -> str:
        location = table_path(fresh_subdir(f"{self.target_root}/_new", "state"), name)
        writer = df.write
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(location)
        return location

    def append(self, name: str, rows: DataFrame) -> DataFrame:
        """Add `rows` to `name` and return the whole table after the append.

        Where the target already holds the table that is read, only the new rows are written, at once.
        """
        if self.in_ranges(name):
            rows.withColumn(RANGE, id_range()).write.mode("append").partitionBy(RANGE).parquet(self.location(name))
            return self.read(name)
        if name in self._staged or name in self._published or self.target_is_source():
            rows.write.mode("append").parquet(self._staged.get(name) or table_path(self.target_root, name))
            return self.read(name)
        return self.replace(name, self.read(name).unionByName(rows))

    def publish(self, name: str, df: DataFrame | None = None, partition_by: list[str] | None = None) -> DataFrame:
        """Put all new states in place, `df` as that of `name` among them, and return the table `name`."""
        if df is not None:
            self.replace(name, df, partition_by)
        gathered = fresh_subdir(f"{self.target_root}/_new", "publish")
        for table, location in self._staged.items():
            self._move(location, f"{gathered}/{table}.parquet")
        for table, location in self._staged_parts.items():
            for part in self._names(location):
                if "=" in part:
                    self._move(f"{location}/{part}", f"{gathered}/{table}.parts/{part}")
        if self._staged or self._staged_parts:
            self._move(gathered, fresh_subdir(f"{self.target_root}/_ready", "state"))
        self._published |= {*self._staged, *self._staged_parts}
        self._staged.clear(), self._staged_parts.clear()
        self._finish_moves(self.target_root)
        return self.read(name)

    def _finish_moves(self, root: str) -> None:
        """Moves whatever is ready into place, and what lies there to the previous states."""
        for state in self._names(f"{root}/_ready"):
            for entry in self._names(f"{root}/_ready/{state}"):
                table, kind = entry.rsplit(".", 1)
                parts = [f"/{p}" for p in self._names(f"{root}/_ready/{state}/{entry}")] if kind == "parts" else [""]
                for part in parts:
                    place, previous = f"{table_path(root, table)}{part}", f"{root}/_previous/{state}/{table}.parquet{part}"
                    if self._files(place).exists(self._path(place)):
                        self._move(place, previous)
                    self._move(f"{root}/_ready/{state}/{entry}{part}", place)

    def _move(self, old: str, new: str) -> None:
        files = self._files(new)
        files.mkdirs(self._path(new).getParent())
        if not files.rename(self._path(old), self._path(new)):
            raise OSError(f"could not move {old} to {new}")
