"""Stored tables: partitioned silver and gold, upserts, compaction and the signal snapshot.

Tables are plain Parquet folders partitioned by ticker and date. Upserts and
compaction rewrite only the partitions they touch, through a staging folder
the job creates (Spark cannot overwrite a path it is reading). A table
format with a transaction log would make these atomic; Parquet alone gives
per-partition replacement and assumes a single writer per table.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlake import schemas
from marketlake.functions import ticker_list
from marketlake.sources import folders

PARTITION_COLUMNS = ["ticker", "year", "month", "day"]


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return fs.exists(hpath)


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return fs.getFileStatus(hpath).isDirectory()


def finished_runs(spark: SparkSession, folder: str) -> list[int]:
    """Numbers of the ``run=<n>`` folders below ``folder`` whose write has ended, in order."""
    if not exists(spark, folder):
        return []
    fs, hpath = _fs(spark, folder)
    names = [status.getPath().getName() for status in fs.listStatus(hpath)]
    numbers = sorted(int(name[4:]) for name in names if name.startswith("run="))
    return [n for n in numbers if exists(spark, f"{folder}/run={n}/_SUCCESS")]


def remove_own(spark: SparkSession, path: str) -> None:
    """Delete a staging folder this module created in the same run."""
    fs, hpath = _fs(spark, path)
    if fs.exists(hpath):
        fs.delete(hpath, True)


def _staging(path: str) -> str:
    return f"{path.rstrip('/')}_staging_{uuid.uuid4().hex[:12]}"


def by_partition(df: DataFrame, parts: list[str]) -> DataFrame:
    """Cluster rows by their table partition so each partition folder gets one file.

    The shuffle gets an explicit width (the session's shuffle partitions):
    adaptive execution would otherwise merge a small input into one task,
    which then writes every partition folder one after another.
    """
    width = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(width, *parts)


def _disk_path(spark: SparkSession, path: str) -> str | None:
    """``path`` as the workers' own file functions take it, or None if it lies in another kind of store."""
    fs, hpath = _fs(spark, path)
    return fs.makeQualified(hpath).toUri().getPath() if fs.getUri().getScheme() == "file" else None


def folders_on_disk(spark: SparkSession, path: str) -> str | None:
    """The disk path of a table in partition folders; None for other stores, and for tables without folders."""
    disk = _disk_path(spark, path)
    return disk if disk and os.path.isdir(disk) and folders.partition_columns(disk) else None


def _write_new(df: DataFrame, path: str, parts: list[str], order: str | None = None) -> None:
    """Write a table where none is, one file per partition; ``_SUCCESS`` tells that it is whole."""
    spark = df.sparkSession
    disk = _disk_path(spark, path)
    if disk is None:
        (_sorted(by_partition(df, parts), parts, order).write.mode("overwrite").option("partitionOverwriteMode", "static")
         .partitionBy(*parts).parquet(path))
        return
    rows = by_partition(folders.without_empty_names(df, parts), parts)
    folders.write_folders(rows.sortWithinPartitions(*parts, *([order] if order else [])), disk, parts)
    _mark(spark, f"{path}/_SUCCESS")


def _mark(spark: SparkSession, path: str) -> None:
    fs, hpath = _fs(spark, path)
    fs.create(hpath).close()


def write_partitioned(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Replace the whole table (content and schema), partitioned by ticker and date."""
    parts, spark = partition_by or PARTITION_COLUMNS, df.sparkSession
    if _disk_path(spark, path) is None:
        _write_new(df, path, parts)
        return
    new = f"{path.rstrip('/')}_new_{uuid.uuid4().hex[:12]}"
    try:
        _write_new(df, new, parts)
        # An overwrite without rows removes what the table held.
        (spark.createDataFrame([], df.schema).write.mode("overwrite").option("partitionOverwriteMode", "static")
         .option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").partitionBy(*parts).parquet(path))
        made, disk = _disk_path(spark, new), _disk_path(spark, path)
        for folder in [f.name for f in os.scandir(made) if f.is_dir()]:
            os.rename(f"{made}/{folder}", f"{disk}/{folder}")
        _mark(spark, f"{path}/_SUCCESS")
    finally:
        remove_own(spark, new)


def read_table(spark: SparkSession, path: str, schema: T.StructType, tickers=None,
               since=None, only: DataFrame | None = None, columns: list[str] | None = None) -> DataFrame:
    """Read a stored table with its declared schema; ticker and time filters prune partitions.

    ``since`` is a timestamp column expression or literal; a date predicate on
    the partition columns is added beside the timestamp predicate so whole
    day folders are skipped. ``only`` holds the partition values of the folders to read. With ``columns``, the
    others are not read from the files.
    """
    names, disk = ticker_list(tickers), folders_on_disk(spark, path)
    columns = columns or schema.fieldNames()
    few = folders.few_tickers(disk, names) if disk else None
    if few == []:
        return spark.createDataFrame([], schema).select(*columns)
    if disk is None or few:
        disk, rows = None, spark.read.schema(schema).option("basePath", path).parquet(*(few or [path]))
    else:
        rows = folders.list_folders(spark, disk, schema, names)
    if names and "ticker" in rows.columns:
        rows = rows.where(F.col("ticker").isin(names))
    if since is not None and {"year", "month", "day"} <= set(rows.columns):
        rows = rows.where(_day() >= F.to_date(since))
    if only is not None:
        if disk is None and {"year", "month", "day"} <= set(only.columns):
            first, last = only.agg(F.min(_day()), F.max(_day())).first()
            if first is not None:
                rows = rows.where(_day().between(F.lit(first), F.lit(last)))
        rows = rows.join(only, only.columns, "left_semi")
    if disk is not None:
        needed = {*columns, *rows.columns, *(["timestamp"] if since is not None else [])}
        rows = folders.read_folders(rows, disk, T.StructType([f for f in schema if f.name in needed]))
        if names:
            rows = rows.where(F.col("ticker").isin(names))
    if since is not None:
        rows = rows.where(F.col("timestamp") >= since)
    return rows.select(*columns)


def _replace_partitions(rows: DataFrame, path: str, schema: T.StructType, parts: list[str], order: str | None = None) -> None:
    """Put ``rows`` in place of all that their partitions hold, by way of a staging folder beside the table.

    ``rows`` may be read from the table itself. If the last write fails, the finished staging folder stays and
    ``recover`` puts it in place before the table is next changed.
    """
    spark, staging = rows.sparkSession, _staging(path)
    _write_new(rows, staging, parts, order)
    _put_in_place(spark, staging, path, schema, parts, order)
    remove_own(spark, staging)


def _put_in_place(spark: SparkSession, staging: str, path: str, schema: T.StructType, parts: list[str], order: str | None = None) -> None:
    disk = _disk_path(spark, path)
    if disk is not None and not folders.move_folders(spark, _disk_path(spark, staging), disk):
        return
    staged = read_table(spark, staging, schema)
    (_sorted(by_partition(staged, parts), parts, order).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy(*parts).parquet(path))


def _sorted(rows: DataFrame, parts: list[str], order: str | None) -> DataFrame:
    return rows.sortWithinPartitions(*parts, order) if order else rows


def recover(spark: SparkSession, path: str, schema: T.StructType, partition_by: list[str] | None = None) -> int:
    """Finish changes whose last write failed, from the staging folders they left; returns how many.

    A staging folder of an earlier run is marked as done, not deleted.
    """
    fs, hpath = _fs(spark, path)
    done = 0
    for status in fs.globStatus(hpath.suffix("_staging_*")) or []:
        staging = status.getPath().toString()
        if exists(spark, f"{staging}/_SUCCESS") and not exists(spark, f"{staging}/_applied"):
            _put_in_place(spark, staging, path, schema, partition_by or PARTITION_COLUMNS)
            _mark(spark, f"{staging}/_applied")
            done += 1
    return done


def _day():
    return F.make_date(*(F.col(c).cast("int") for c in ("year", "month", "day")))


def upsert(spark: SparkSession, batch: DataFrame, path: str, schema: T.StructType,
           keys: tuple[str, ...] = ("ticker", "timestamp"), partition_by: list[str] | None = None,
           removed: DataFrame | None = None) -> None:
    """Merge ``batch`` into the table on ``keys``: matched rows replaced whole, new rows added.

    ``removed`` holds keys and partition columns of rows to delete. Only partitions that these touch are read
    and rewritten (dynamic partition overwrite); all others stay as they are. A missing table is created from
    the batch. The batch must hold each key once. A change that an earlier run left unfinished is finished first.
    """
    parts = partition_by or PARTITION_COLUMNS
    batch = batch.select(*schema.fieldNames())
    if not exists(spark, path):
        write_partitioned(batch, path, parts)
        return
    recover(spark, path, schema, parts)
    named = list(dict.fromkeys([*keys, *parts]))
    replaced = batch.select(*named)
    if removed is not None:
        replaced = replaced.unionByName(removed.select(*named))
    touched = replaced.select(*parts).distinct()

    def kept(only: DataFrame) -> DataFrame:
        return read_table(spark, path, schema, only=only).join(replaced.select(*keys), list(keys), "left_anti")

    merged = kept(touched).unionByName(batch)
    emptied = []
    if removed is not None and not removed.isEmpty():
        # Only partitions that lose rows can end up without any.
        lost = removed.select(*parts).distinct()
        stored = read_table(spark, path, schema, only=lost).select(*parts).distinct()
        left = kept(lost).select(*parts).unionByName(batch.select(*parts)).distinct()
        emptied = stored.join(left, parts, "left_anti").collect()
    _replace_partitions(merged, path, schema, parts)
    _empty_partitions(spark, emptied, path, schema, parts)


def _empty_partitions(spark: SparkSession, emptied: list[T.Row], path: str, schema: T.StructType, parts: list[str]) -> None:
    """Overwrite the partitions that lost their last row; a dynamic overwrite leaves those without rows as they are."""
    rest = T.StructType([f for f in schema if f.name not in parts])
    names, disk = [folders.folder_name(parts, [row[c] for c in parts]) for row in emptied], _disk_path(spark, path)
    for folder in names if disk is None else folders.empty_folders(spark, disk, names, rest):
        spark.createDataFrame([], rest).write.mode("overwrite").parquet(f"{path}/{folder}")


def compact(spark: SparkSession, path: str, schema: T.StructType, tickers=None,
            order: str = "timestamp", partition_by: list[str] | None = None,
            only: DataFrame | None = None) -> DataFrame:
    """Rewrite partitions (all, the listed tickers', or those in ``only``) as one file each, rows in ``order``.

    ``only`` holds partition-column values (such as the partitions an upsert touched); day folders outside
    their range are not scanned. Returns per rewritten partition the row count and the number of files read back.
    """
    parts = partition_by or PARTITION_COLUMNS
    recover(spark, path, schema, parts)
    only = only if only is None else only.select(*parts).distinct()
    src = read_table(spark, path, schema, tickers, only=only)
    _replace_partitions(src, path, schema, parts, order)
    files = partition_files(spark, path, schema, tickers, parts)
    return files if only is None else files.join(only, parts, "left_semi")


def partition_files(spark: SparkSession, path: str, schema: T.StructType, tickers=None,
                    partition_by: list[str] | None = None) -> DataFrame:
    """Per partition: rows and number of data files, from the scan's file metadata."""
    parts = partition_by or PARTITION_COLUMNS
    names, disk = ticker_list(tickers), folders_on_disk(spark, path)
    if disk is not None and set(parts) <= set(folders.partition_columns(disk)) and (not names or "ticker" in parts):
        listed = folders.list_folders(spark, disk, schema, names)
        listed = listed.where(F.col("ticker").isin(names)) if names else listed
        return folders.count_files(listed, disk).groupBy(*parts).agg(F.sum("rows").alias("rows"), F.sum("files").cast("int").alias("files"))
    df = spark.read.schema(schema).parquet(path)
    if names:
        df = df.where(F.col("ticker").isin(names))
    return (df.select(*parts, F.col("_metadata.file_path").alias("_f"))
            .groupBy(*parts).agg(F.count(F.lit(1)).alias("rows"),
                                 F.count_distinct("_f").cast("int").alias("files")))


def publish_snapshot(snapshot: DataFrame, folder: str) -> None:
    """Write the snapshot as one Snappy Parquet file, replacing the previous one.

    The snapshot holds one row per ticker, so a single writer task is bounded.
    """
    (snapshot.select(*schemas.SNAPSHOT_COLUMNS).orderBy("ticker").coalesce(1)
     .write.mode("overwrite").option("compression", "snappy").parquet(folder))


def read_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Read the published snapshot; a missing file reads as an empty snapshot."""
    if not exists(spark, folder):
        return spark.createDataFrame([], schemas.SNAPSHOT)
    return spark.read.schema(schemas.SNAPSHOT).parquet(folder).orderBy("ticker")


def write_json_lines(df: DataFrame, folder: str, column: str = "json") -> None:
    df.select(column).write.mode("overwrite").text(folder)
