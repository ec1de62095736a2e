"""Intermediate tables and output files in the folder that a cluster shares."""

from __future__ import annotations

from weakref import WeakKeyDictionary

from pyarrow import fs
from pyspark.sql import DataFrame

from termshare.session import new_work_dir

#: Folders that this process wrote for its intermediate tables.
_folders: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` as Parquet in the shared folder and read it back.

    Later steps then neither recompute it nor depend on the executor that
    made it, and a join on it gets an exchange that adaptive execution can
    split when one key is hot.
    """
    path = new_work_dir(df.sparkSession, purpose)
    df.write.option("compression", "zstd").parquet(path)
    table = df.sparkSession.read.schema(df.schema).parquet(path)
    _folders[table] = path
    return table


def discard(*tables: DataFrame) -> None:
    """Delete the files of tables that ``stored`` returned, once all that was
    made from them is itself stored."""
    for table in tables:
        context = table.sparkSession.sparkContext
        path = context._jvm.org.apache.hadoop.fs.Path(_folders.pop(table))
        path.getFileSystem(context._jsc.hadoopConfiguration()).delete(path, True)


def file_system(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URI and the path in it, for use in tasks."""
    if "://" in path or path.startswith("file:"):
        return fs.FileSystem.from_uri(path)
    return fs.LocalFileSystem(), path
