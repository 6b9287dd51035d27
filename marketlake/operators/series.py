"""Splitting long per-key series into row blocks so one hot key never lands in one task.

Trailing row windows only look back a fixed number of rows, so a series can be
cut into blocks of ``block_rows`` consecutive rows, each carrying the previous
``halo`` rows as warm-up. Windows then partition by (key, block) and the halo
rows are dropped afterwards. Running totals are split the same way: a
within-block running sum plus the sum of all earlier blocks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BLOCK = "_block"
HALO = "_halo"
POS = "_pos"


def add_positions(df: DataFrame, key: str, order: str, bucket: str = "day") -> DataFrame:
    """Add the 0-based position ``_pos`` of each row within its key, in ``order``.

    Rows are counted per (key, time bucket) first; a running sum over that
    small count table gives each bucket's start, and a row_number within the
    bucket completes the position. No window ever spans a whole key.
    """
    b = F.date_trunc(bucket, F.col(order))
    with_bucket = df.withColumn("_bucket", b)
    counts = with_bucket.groupBy(key, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    starts = counts.withColumn(
        "_start",
        F.coalesce(F.sum("_n").over(Window.partitionBy(key).orderBy("_bucket")
                                    .rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)),
    ).drop("_n")
    w = Window.partitionBy(key, "_bucket").orderBy(order)
    return (with_bucket.join(starts, [key, "_bucket"])
            .withColumn(POS, F.col("_start") + F.row_number().over(w) - 1)
            .drop("_bucket", "_start"))


def with_halo(df: DataFrame, block_rows: int, halo: int) -> DataFrame:
    """Assign each row to its block and copy the last ``halo`` rows of a block into the next."""
    blk = F.floor(F.col(POS) / F.lit(block_rows)).cast("bigint")
    tail = (F.col(POS) % F.lit(block_rows)) >= F.lit(block_rows - halo)
    copies = F.when(tail, F.array(F.struct(blk.alias("b"), F.lit(False).alias("h")),
                                  F.struct((blk + 1).alias("b"), F.lit(True).alias("h"))))\
        .otherwise(F.array(F.struct(blk.alias("b"), F.lit(False).alias("h"))))
    return (df.withColumn("_copy", F.explode(copies))
            .withColumn(BLOCK, F.col("_copy.b")).withColumn(HALO, F.col("_copy.h"))
            .drop("_copy"))


def block_offsets(df: DataFrame, key: str, sums: dict[str, str]) -> DataFrame:
    """Per (key, block), the totals of ``sums`` columns over all earlier blocks of the key.

    ``df`` must hold the own (non-halo) rows with ``_block``; the result is one
    small row per block.
    """
    per_block = df.groupBy(key, BLOCK).agg(*[F.sum(src).alias(name) for name, src in sums.items()])
    w = Window.partitionBy(key).orderBy(BLOCK).rowsBetween(Window.unboundedPreceding, -1)
    return per_block.select(key, BLOCK, *[F.coalesce(F.sum(name).over(w), F.lit(0.0)).alias(name)
                                          for name in sums])


def with_neighbour_rows(df: DataFrame, block_rows: int, before: int = 1, after: int = 0) -> DataFrame:
    """Blocks of ``block_rows`` rows that also carry ``before`` rows of the previous block
    and ``after`` rows of the next one, so lag/lead near block edges see their neighbours."""
    blk = F.floor(F.col(POS) / F.lit(block_rows)).cast("bigint")
    offset = F.col(POS) % F.lit(block_rows)
    own = F.struct(blk.alias("b"), F.lit(False).alias("h"))
    copies = F.array(own)
    if before:
        copies = F.when(offset >= F.lit(block_rows - before),
                        F.array_append(copies, F.struct((blk + 1).alias("b"), F.lit(True).alias("h")))).otherwise(copies)
    if after:
        copies = F.when((offset < F.lit(after)) & (blk > 0),
                        F.array_append(copies, F.struct((blk - 1).alias("b"), F.lit(True).alias("h")))).otherwise(copies)
    return (df.withColumn("_copy", F.explode(copies))
            .withColumn(BLOCK, F.col("_copy.b")).withColumn(HALO, F.col("_copy.h"))
            .drop("_copy"))


def neighbours(df: DataFrame, key: str, order: str, columns: dict[str, tuple[str, int]],
               block_rows: int | None) -> DataFrame:
    """Add lag (offset > 0) or lead (offset < 0) columns: ``{name: (source, offset)}``.

    Without ``block_rows`` this is a window keyed by ``key``; with it the
    series is split into row blocks with a halo of the needed rows, so a hot
    key spreads over many tasks. Offsets are limited to one row in blocked mode.
    """
    if not block_rows:
        w = Window.partitionBy(key).orderBy(order)
        return df.withColumns({name: (F.lag(src, off) if off > 0 else F.lead(src, -off)).over(w)
                               for name, (src, off) in columns.items()})
    before = max([off for _, off in columns.values() if off > 0], default=0)
    after = max([-off for _, off in columns.values() if off < 0], default=0)
    if before > 1 or after > 1:
        raise ValueError("blocked neighbours support offsets of one row")
    blocked = with_neighbour_rows(add_positions(df, key, order), block_rows, before, after)
    w = Window.partitionBy(key, BLOCK).orderBy(order)
    out = blocked.withColumns({name: (F.lag(src, off) if off > 0 else F.lead(src, -off)).over(w)
                               for name, (src, off) in columns.items()})
    return out.where(~F.col(HALO)).drop(BLOCK, HALO, POS)
