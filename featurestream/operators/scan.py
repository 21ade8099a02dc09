"""Running maxima in a total order, spread evenly over tasks.

A window function over the whole order, or over one large segment of it (a
popular content id), would run in one task. Here the rows are range-partitioned
on the order into slices of equal size. A window function runs within each
slice, and the best value of the earlier slices, one row for each slice and
segment, is joined to it. Everything stays on the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from featurestream.session import settle

SMALLEST_SLICE = 4 << 20
#: Event tables are compressed about tenfold, so a slice is a few hundred MB in a task's memory at most.
LARGEST_SLICE = 8 << 20


def default_slices(rows: DataFrame) -> int:
    """How many slices to cut ``rows`` into, by the size of the tables behind them; runs no job."""
    spark = rows.sparkSession
    leaves = rows._jdf.queryExecution().optimizedPlan().collectLeaves()
    leaves = [leaves.apply(k) for k in range(leaves.size())]
    # frames that were written in between have partitions already, but no size to go by
    ready = [leaf for leaf in leaves if leaf.getClass().getSimpleName() == "LogicalRDD"]
    size = sum(int(str(leaf.stats().sizeInBytes())) for leaf in leaves if leaf not in ready)
    each = max(SMALLEST_SLICE, min(LARGEST_SLICE, size // spark.sparkContext.defaultParallelism))
    return max(1, -(-size // each) + sum(leaf.rdd().getNumPartitions() for leaf in ready))


def slice_rows(rows: DataFrame, order: list[str], slices: int | None = None) -> DataFrame:
    """``rows`` with ``_slice``, rising in ``order``; rows that tie in the order share a slice.

    The slices are settled: later steps see the same ones, also after an
    executor is lost.
    """
    ranged = rows.repartitionByRange(slices or default_slices(rows), *order)
    return settle(ranged.withColumn("_slice", F.spark_partition_id()))


def with_earlier_slices(sliced: DataFrame, segment: list[str], value: str) -> DataFrame:
    """``sliced`` with ``_carried``: the greatest ``value`` of the row's segment in earlier slices."""
    earlier = Window.partitionBy(*segment).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    best = sliced.groupBy(*segment, "_slice").agg(F.max(value).alias("_slice_max"))
    carried = best.select(*segment, "_slice", F.max("_slice_max").over(earlier).alias("_carried"))
    if not segment:
        return sliced.join(F.broadcast(carried), "_slice")  # one row for each slice
    names = {c: f"_of_{c}" for c in segment}
    carried = carried.where("_carried is not null").withColumnsRenamed(names | {"_slice": "_in"})
    same = [sliced[c] == carried[n] for c, n in names.items()]
    return sliced.join(carried, [*same, sliced["_slice"] == carried["_in"]], "left").drop("_in", *names.values())


def running_max(
    rows: DataFrame, segment: list[str], order: list[str], value: str, slices: int | None = None, earlier: bool = False
) -> DataFrame:
    """``rows`` with ``running_max``: the greatest ``value`` of the segment up to the row.

    The row itself counts unless only ``earlier`` ones are asked for.
    """
    tagged = with_earlier_slices(slice_rows(rows, [*segment, *order], slices), segment, value)
    upto = Window.partitionBy("_slice", *segment).orderBy(*order).rowsBetween(Window.unboundedPreceding, -int(earlier))
    best = F.greatest(F.max(value).over(upto), F.col("_carried"))
    return tagged.withColumn("running_max", best).drop("_slice", "_carried")


def carry_forward(
    rows: DataFrame, at: Column, states: DataFrame, since: Column, value: Column, segment: list[str], name: str
) -> DataFrame:
    """``rows`` with ``name``: the greatest ``value`` of the segment's states since ``at`` or before.

    An as-of join in linear time: rows and states of a segment (none: all) are
    put in one order, states first where they tie, and the best state is
    carried forward. Null where there is no state yet or a segment column is
    null.
    """
    row = F.struct(*(F.col(f"`{c}`") for c in rows.columns)).alias("_row")
    both = rows.select(*segment, at.alias("_at"), F.lit(1).alias("_kind"), row).unionByName(
        states.dropna(subset=segment or None, how="any" if segment else "all").select(
            *segment, since.alias("_at"), F.lit(0).alias("_kind"), value.alias("_value")
        ),
        allowMissingColumns=True,
    )
    found = running_max(both, segment, ["_at", "_kind"], "_value").where("_kind = 1")
    return found.select("_row.*", F.col("running_max").alias(name))
