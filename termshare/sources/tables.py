"""The three layer tables as date-partitioned Parquet directories.

A table is a directory; every read passes the declared schema (an empty
directory has nothing to infer from) and restores the declared column order
(Spark moves the partition column last).  Every write selects columns by
name, never by position.  File-system calls go through the Hadoop
FileSystem of the path, so the same code works on local disk, HDFS or an
object store.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from termshare.schemas import LAYERS, PARTITION_COLUMN, TERMS, layer_schema


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p))


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file (and its parent folders)."""
    fs, p = _fs_path(spark, path)
    fs.create(p, True).close()


def remove_path(spark: SparkSession, path: str) -> bool:
    """Recursively delete a folder the caller created or owns as a table."""
    fs, p = _fs_path(spark, path)
    return bool(fs.delete(p, True))


def read_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a table directory with its declared schema, columns in order."""
    df = spark.read.schema(schema).option("basePath", path).parquet(path)
    return df.select(*schema.fieldNames())


def write_table(
    df: DataFrame,
    path: str,
    schema: StructType,
    mode: str = "append",
    partition_column: str | None = PARTITION_COLUMN,
) -> None:
    """Write rows by column name, partitioned by ``partition_column``.

    The rebalance hint lets adaptive execution split a date that holds too
    many rows across several tasks and merge dates that hold few, so one
    hot week neither lands in a single task nor scatters tiny files.
    """
    out = df.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])
    writer_input = out.hint("rebalance", partition_column) if partition_column else out
    w = writer_input.write.mode(mode)
    if partition_column:
        w = w.partitionBy(partition_column)
    w.parquet(path)


def publish(spark: SparkSession, prepared: str, table: str) -> None:
    """Move the data files of a prepared table into ``table``.

    Each file keeps its name and moves in one step, so publishing again after
    a stop moves only what is still there: no row is added twice.
    """
    fs, source = _fs_path(spark, prepared)
    _, target = _fs_path(spark, table)
    root = fs.makeQualified(source).toUri()
    files = fs.listFiles(source, True)
    while files.hasNext():
        path = files.next().getPath()
        if path.getName().startswith(("_", ".")):
            continue
        moved = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(target, root.relativize(path.toUri()).getPath())
        fs.mkdirs(moved.getParent())
        if not fs.rename(path, moved):
            raise OSError(f"could not move {path} to {moved}")


@dataclass(frozen=True)
class LayerTables:
    """Locations of the raw, staging and final tables under one root.

    ``given`` names Parquet tables of layers that are read in place and never
    written: such a layer holds their rows and those appended under ``root``.
    """

    root: str
    terms: tuple[str, ...] = TERMS
    given: Mapping[str, str] = field(default_factory=dict)

    def path(self, layer: str) -> str:
        if layer not in LAYERS:
            raise ValueError(f"unknown layer {layer!r}; expected one of {LAYERS}")
        return f"{self.root.rstrip('/')}/{layer}"

    def schema(self, layer: str) -> StructType:
        return layer_schema(layer, self.terms)

    def exists(self, spark: SparkSession, layer: str) -> bool:
        return layer in self.given or path_exists(spark, self.path(layer))

    def read(self, spark: SparkSession, layer: str) -> DataFrame:
        """The table's rows; an absent table reads as empty."""
        schema = self.schema(layer)
        parts = [spark.read.schema(schema).parquet(self.given[layer])] if layer in self.given else []
        if path_exists(spark, self.path(layer)):
            parts.append(read_table(spark, self.path(layer), schema))
        return reduce(DataFrame.unionAll, parts) if parts else spark.createDataFrame([], schema)

    def ensure(self, spark: SparkSession, layer: str) -> bool:
        """Create the table empty if absent; return whether it was created."""
        if self.exists(spark, layer):
            return False
        empty = spark.createDataFrame([], self.schema(layer))
        empty.write.mode("errorifexists").partitionBy(PARTITION_COLUMN).parquet(self.path(layer))
        return True

    def append(self, spark: SparkSession, layer: str, rows: DataFrame) -> None:
        self.ensure(spark, layer)
        write_table(rows, self.path(layer), self.schema(layer), "append")

    def overwrite(self, spark: SparkSession, layer: str, rows: DataFrame) -> None:
        """Replace the table's contents.  ``rows`` must not be a lazy plan
        over the same table; materialise it first."""
        self._check_own(layer)
        write_table(rows, self.path(layer), self.schema(layer), "overwrite")

    def _check_own(self, layer: str) -> None:
        if layer in self.given:
            raise ValueError(f"the {layer} table is read in place and can only be added to")

    def drop(self, spark: SparkSession, layer: str) -> bool:
        """Remove the table and its files; return whether it existed."""
        self._check_own(layer)
        if not self.exists(spark, layer):
            return False
        remove_path(spark, self.path(layer))
        return True

