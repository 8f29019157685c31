"""The row before or after each row of its series, for series of any length."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Length of a slice of a series, in the unit of its order.
SLICE = 86_400


def with_neighbour(rows: DataFrame, keys: list[str], at: str, fields: list[str], name: str, after: bool = False, length: int = SLICE,
                   least: int = 1) -> DataFrame:
    """``rows`` with the struct ``name``: the ``fields`` of the row before (or ``after``) in the order of ``at``.

    A series is the rows with equal ``keys``, which must not be null; ``at`` is a whole number, once per
    series.  The first row (or last) gets null.  Series of fewer than ``least`` rows are left out.  Rows are put in
    order within slices of ``length``, so a series with a large part of all rows is spread over many tasks; only one
    row per slice is looked at across slices.
    """
    part, value = "_slice", F.struct(*fields)
    # Dealt out once, for the ends of the slices as well as for the order inside them.
    rows = rows.withColumn(part, F.floor(F.col(at) / F.lit(length))).where(F.col(part).isNotNull()).repartition(*keys, part)
    inside = Window.partitionBy(*keys, part).orderBy(at)
    series = Window.partitionBy(*keys)
    step, end = (F.lead, F.min_by) if after else (F.lag, F.max_by)
    ends = rows.groupBy(*keys, part).agg(end(value, F.col(at)).alias("_end"), F.count("*").alias("_rows"))
    beyond = ends.select(*keys, part, step("_end").over(series.orderBy(part)).alias("_beyond"), F.sum("_rows").over(series).alias("_rows"))
    found = F.coalesce(step(value).over(inside), F.col("_beyond"))
    return rows.join(beyond.where(F.col("_rows") >= least).drop("_rows"), [*keys, part]).withColumn(name, found).drop(part, "_beyond")
