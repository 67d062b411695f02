"""Ordered scans within a group, split into bounded blocks.

Log order is offset order, so many operators need "the previous record of
this key" or "the largest time so far in this partition".  A plain window
partitioned by key or partition sends a whole key (or partition) to one
task; one hot product key, or one busy partition, would then be a single
unbounded task.  These helpers instead cut each group into blocks of
``block_size`` consecutive positions:

1. the window runs within (group, block), which bounds every task's sort;
2. a per-(group, block) summary is aggregated with partial aggregation;
3. a window over the summaries (one row per block, so tiny) carries each
   block's predecessor state;
4. the carry is joined back on (group, block), which keeps the partitioning
   of step 1, so only the small summary side is shuffled.

Results equal the unblocked window for every block size; the tests run with
blocks of a few rows to exercise the seams.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.session import stage

DEFAULT_BLOCK = 1 << 20

_BLK = "__blk"


def _block(order_col: str, block_size: int) -> Column:
    return F.floor(F.col(order_col) / F.lit(block_size)).cast("long")


def _join_carry(df: DataFrame, carry: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Left-join per-block carry columns on the (group, block) keys."""
    renamed = carry.select(*[F.col(k).alias(f"__key_{i}") for i, k in enumerate(keys)],
                           *[c for c in carry.columns if c not in keys])
    cond = [F.col(k).eqNullSafe(F.col(f"__key_{i}")) for i, k in enumerate(keys)]
    joined = df.join(renamed, cond, "left")
    return joined.drop(*[f"__key_{i}" for i in range(len(keys))])


def previous_in_group(df: DataFrame, group: Sequence[str], order_col: str,
                      cols: Sequence[str], prefix: str = "prev_",
                      block_size: int = DEFAULT_BLOCK) -> DataFrame:
    """Add ``prefix + c`` = c of the previous row (by order_col) of the group.

    Also adds ``prefix + order_col`` (null on a group's first row).
    """
    group = list(group)
    fields = [order_col] + [c for c in cols if c != order_col]
    df = df.withColumn(_BLK, _block(order_col, block_size))
    w = Window.partitionBy(*group, _BLK).orderBy(order_col)
    lagged = df.select("*", *[F.lag(c).over(w).alias(f"{prefix}{c}") for c in fields])

    last = df.groupBy(*group, _BLK).agg(
        F.max_by(F.struct(*fields), F.col(order_col)).alias("__last"))
    wb = Window.partitionBy(*group).orderBy(_BLK)
    carry = last.select(*group, _BLK, F.lag("__last").over(wb).alias("__carry"))

    joined = _join_carry(lagged, carry, [*group, _BLK])
    first_in_block = F.col(f"{prefix}{order_col}").isNull()
    return joined.select(
        *[c for c in lagged.columns if not c.startswith(prefix) and c != _BLK],
        *[F.when(first_in_block, F.col("__carry").getField(c)).otherwise(F.col(f"{prefix}{c}"))
          .alias(f"{prefix}{c}") for c in fields],
    )


_SCAN_AGGS = {"max": F.max, "min": F.min, "sum": F.sum}
_COMBINE = {"max": F.greatest, "min": F.least}


def running_in_group(df: DataFrame, group: Sequence[str], order_col: str,
                     value: Column | str, out: str, how: str = "max",
                     inclusive: bool = True,
                     block_size: int = DEFAULT_BLOCK) -> DataFrame:
    """Add ``out`` = running max/min/sum of ``value`` in order_col order.

    ``inclusive`` counts the current row; otherwise only earlier rows (null
    when there are none).  Rows with equal order_col are all counted when
    inclusive (a RANGE frame), so ties see each other.
    """
    group = list(group)
    agg = _SCAN_AGGS[how]
    value = F.col(value) if isinstance(value, str) else value
    df = df.withColumn("__v", value).withColumn(_BLK, _block(order_col, block_size))
    w = Window.partitionBy(*group, _BLK).orderBy(order_col)
    frame = (w.rangeBetween(Window.unboundedPreceding, Window.currentRow) if inclusive
             else w.rowsBetween(Window.unboundedPreceding, -1))
    within = df.withColumn("__in", agg("__v").over(frame))

    per_block = df.groupBy(*group, _BLK).agg(agg("__v").alias("__b"))
    wb = Window.partitionBy(*group).orderBy(_BLK).rowsBetween(Window.unboundedPreceding, -1)
    carry = per_block.select(*group, _BLK, agg("__b").over(wb).alias("__carry"))

    joined = _join_carry(within, carry, [*group, _BLK])
    if how == "sum":
        total = F.coalesce(F.col("__in"), F.lit(0)) + F.coalesce(F.col("__carry"), F.lit(0))
        if not inclusive:
            total = F.when(F.col("__in").isNotNull() | F.col("__carry").isNotNull(), total)
    else:
        total = _COMBINE[how](F.col("__in"), F.col("__carry"))
    return joined.select(*[c for c in df.columns if c not in ("__v", _BLK)], total.alias(out))


def number_in_order(df: DataFrame, group: str, order: Sequence[str], out: str) -> DataFrame:
    """Add ``out`` = 0, 1, 2 and so on within each ``group``, in ``order``.

    Rows are cut into contiguous slices of the whole order, and each slice
    starts where the slices before it end, so no group meets in one task.
    """
    order = [group, *order]
    slices = stage(df.repartitionByRange(*order).withColumn("__slice", F.spark_partition_id()))
    sizes = slices.groupBy(group, "__slice").agg(F.count(F.lit(1)).alias("__size"))
    before = Window.partitionBy(group).orderBy("__slice")
    starts = sizes.select(group, "__slice", (F.sum("__size").over(before) - F.col("__size")).alias("__start"))
    within = F.row_number().over(Window.partitionBy(group, "__slice").orderBy(*order)) - 1
    numbered = _join_carry(slices.withColumn("__within", within), starts, [group, "__slice"])
    return numbered.select(*df.columns, (F.col("__start") + F.col("__within")).alias(out))


def first_position_at_or_above(points: DataFrame, queries: DataFrame,
                               group: Sequence[str], point_value: str, point_pos: str,
                               query_value: str, out: str,
                               bucket_width: int) -> DataFrame:
    """For each query, the smallest ``point_pos`` among its group's points
    whose ``point_value`` is at least the query's ``query_value``.

    This is an as-of search run as a suffix minimum over values sorted in
    descending order.  Of equal values only the smallest position counts, and
    equal queries are answered once, so a busy moment is combined before the
    shuffle.  Values are cut into buckets of ``bucket_width``: a window sorts
    at most that many whole-number values of one group, twice, however many
    rows have them.  A per-bucket minimum over higher buckets is carried in.
    Returns ``queries`` with ``out`` (null when no point reaches the value).
    """
    group = list(group)
    bucket = F.floor(F.col("__val") / F.lit(bucket_width)).cast("long")
    pts = (points.groupBy(*group, F.col(point_value).alias("__val")).agg(F.min(point_pos).alias("__pos"))
           .withColumn(_BLK, bucket))
    asked = queries.select(*group, F.col(query_value).alias("__val")).distinct().withColumn(_BLK, bucket)
    both = pts.withColumn("__kind", F.lit(0)).unionByName(
        asked.withColumn("__kind", F.lit(1)), allowMissingColumns=True)
    # Descending value; at equal value, points come before queries (>=).
    w = (Window.partitionBy(*group, _BLK).orderBy(F.col("__val").desc(), F.col("__kind"))
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    within = both.withColumn("__in", F.min("__pos").over(w)).where(F.col("__kind") == 1)

    # Every bucket that holds a query or a point; the carry is the minimum
    # over all strictly higher buckets of the group.
    w_up = Window.partitionBy(*group).orderBy(F.col(_BLK).desc()).rowsBetween(
        Window.unboundedPreceding, -1)
    bounds = both.groupBy(*group, _BLK).agg(F.min("__pos").alias("__b")).select(
        *group, _BLK, F.min("__b").over(w_up).alias("__carry"))
    found = _join_carry(within, bounds, [*group, _BLK]).select(
        *group, "__val", F.least("__in", "__carry").alias(out))
    return _join_carry(queries.withColumn("__val", F.col(query_value)), found, [*group, "__val"]).drop("__val")
