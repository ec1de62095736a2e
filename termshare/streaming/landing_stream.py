"""Incremental load of landed extract files as a restartable stream.

The landing folder is read as a file stream with an explicit schema and a
checkpoint, triggered with ``availableNow`` so that each run processes what
has landed since the last one and then stops.  Each micro-batch:

1. computes in one pass what handling its files one at a time (ordered by
   ``landed_at``, then ``file_id``) would append to raw, staging and final,
   so the earliest-landed version of a new key wins, plus the invalid rows
   with their reason;
2. writes those rows to a folder of the batch under the checkpoint;
3. moves the written files into the quarantine table and the layers, then
   marks the batch done.

A replayed batch moves only the files that are still in its folder, so a
stop at any point neither repeats nor skips rows.  No watermark: files
for old weeks still load.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termshare.plans.loads import ORDER, ordered_final_loads, ordered_staging_loads
from termshare.schemas import FINAL_SCHEMA, landing_schema
from termshare.session import reliable_checkpoint
from termshare.sources.landing import extract_quarantine, valid_landed_rows
from termshare.sources.tables import LayerTables, path_exists, publish, read_table, touch, write_table


def _file_order() -> F.Column:
    # Microseconds, since local time is ambiguous in the hour that clocks repeat.
    return F.struct(F.unix_micros("landed_at").alias("landed_us"), F.col("file_id")).alias(ORDER)


def compute_landed_batch(spark: SparkSession, tables: LayerTables, landed: DataFrame, batch_date) -> dict:
    """The rows one batch of landed files adds to each layer, computed from
    the tables as they are now, as if the files ran one at a time in
    landing order.  Empty when the batch holds no file."""
    files = landed.select("landed_at", "file_id").distinct()
    summary = files.agg(
        F.min(F.struct(F.unix_micros("landed_at").alias("landed_us"), "file_id")).alias("first"), F.count(F.lit(1)).alias("n")
    ).first()
    first, run_count = summary["first"], summary["n"]
    if first is None:
        return {}
    valid = valid_landed_rows(landed, tables.terms, keep=[_file_order()])
    run_rows = valid.withColumn("batch_date", F.lit(batch_date).cast("date"))
    first_col = F.struct(F.lit(first["landed_us"]).cast("long").alias("landed_us"), F.lit(first["file_id"]).alias("file_id"))
    raw0, staging0, final0 = (tables.read(spark, layer) for layer in ("raw", "staging", "final"))
    staged = ordered_staging_loads(raw0, staging0, run_rows, first_col, tables.terms)
    staged_rows = reliable_checkpoint(staged.staging)
    return {
        "quarantine": extract_quarantine(landed),
        "raw": staged.raw,
        "staging": staged_rows.drop("_load_run"),
        "final": ordered_final_loads(staging0, staged_rows, final0, first_col, run_count),
    }


def load_landed_batch(
    spark: SparkSession,
    tables: LayerTables,
    landed: DataFrame,
    batch_date,
    work_dir: str,
    quarantine_path: str | None = None,
    inserted_path: str | None = None,
) -> None:
    """Load one batch of landed files so that a retry repeats nothing.

    The batch's rows are first written to ``work_dir``, a folder for each
    target, and their files then move into the targets.  A retried batch
    reuses the written rows (the tables may already hold part of them).
    """
    computed = f"{work_dir}/_computed"
    targets = {"quarantine": quarantine_path, "raw": tables.path("raw"), "staging": tables.path("staging"), "final": tables.path("final"), "inserted": inserted_path}
    if not path_exists(spark, computed):
        parts = compute_landed_batch(spark, tables, landed, batch_date)
        for name, rows in parts.items():
            if name == "quarantine":
                write_table(rows, f"{work_dir}/{name}", rows.schema, "overwrite", None)
            else:
                write_table(rows, f"{work_dir}/{name}", tables.schema(name), "overwrite")
        if parts and inserted_path:
            write_table(read_table(spark, f"{work_dir}/final", FINAL_SCHEMA), f"{work_dir}/inserted", FINAL_SCHEMA, "overwrite", None)
        touch(spark, computed)
    for name, destination in targets.items():
        if destination and path_exists(spark, f"{work_dir}/{name}"):
            publish(spark, f"{work_dir}/{name}", destination)


def incremental_landing_load(
    spark: SparkSession,
    tables: LayerTables,
    landing_path: str,
    checkpoint_dir: str,
    batch_date,
    quarantine_path: str | None = None,
    inserted_path: str | None = None,
) -> None:
    """Process every landed file not yet processed, then stop.

    ``landing_path`` is a folder of files, or a pattern that matches one file
    or a folder of part files.
    """
    stream = spark.readStream.schema(landing_schema(tables.terms)).parquet(landing_path)
    batches_root = f"{checkpoint_dir.rstrip('/')}/_batches"

    def handle(batch: DataFrame, epoch_id: int) -> None:
        work_dir = f"{batches_root}/epoch={epoch_id}"
        if path_exists(spark, f"{work_dir}/_done"):
            return
        load_landed_batch(spark, tables, batch, batch_date, work_dir, quarantine_path, inserted_path)
        touch(spark, f"{work_dir}/_done")

    query = (
        stream.writeStream.foreachBatch(handle)
        .option("checkpointLocation", f"{checkpoint_dir.rstrip('/')}/stream")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
