"""Packet statistics: count, max, min, mean and population deviation.

All statistics come from one ``agg`` call, so a report scans its input once;
Spark computes them as a partial aggregate on each map task and merges the
partials after the shuffle, which also absorbs a hot sender.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowsight.schema import MEASURE


def measure_exprs(measure: Column | str = MEASURE, prefix: str = "", suffix: str = "_fwd") -> list[Column]:
    """max, min, avg and population stddev of a measure read as double; nulls ignored.

    The deviation divides by the count (0 for one value).  All four are null
    when no value is present.
    """
    m = (F.col(measure) if isinstance(measure, str) else measure).cast("double")
    return [
        F.max(m).alias(f"{prefix}max{suffix}"),
        F.min(m).alias(f"{prefix}min{suffix}"),
        F.avg(m).alias(f"{prefix}avg{suffix}"),
        F.stddev_pop(m).alias(f"{prefix}std{suffix}"),
    ]


def packet_stats(flows: DataFrame, keys: list[str] | tuple[str, ...], measure: str = MEASURE,
                 count_name: str = "n", suffix: str = "_fwd") -> DataFrame:
    """Per key: row count (rows with a null measure included) and measure statistics."""
    return flows.groupBy(*keys).agg(F.count(F.lit(1)).alias(count_name), *measure_exprs(measure, suffix=suffix))


def count_by_key(df: DataFrame, keys: list[str] | tuple[str, ...], name: str = "n") -> DataFrame:
    """Rows per key, repeats counted; null keys form their own group."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def moment_exprs(measure: Column | str) -> list[Column]:
    """measured, mean, squares (of the deviations from the mean), max and min of a measure; nulls ignored.

    Such rows of several parts of the data can be merged with ``merged_moments``.
    """
    m = (F.col(measure) if isinstance(measure, str) else measure).cast("double")
    return [F.count(m).alias("measured"), F.coalesce(F.avg(m), F.lit(0.0)).alias("mean"),
            F.coalesce(F.var_pop(m) * F.count(m), F.lit(0.0)).alias("squares"), F.max(m).alias("max"), F.min(m).alias("min")]


def merged_moments() -> Column:
    """Aggregate of partial rows: a struct of measured, mean and squares over all of them.

    Means are merged pair by pair, which stays exact where sums of squares would not.
    """
    parts = F.collect_list(F.when(F.col("measured") > 0, F.struct("measured", "mean", "squares")))
    none = F.struct(F.lit(0).cast("bigint").alias("measured"), F.lit(0.0).alias("mean"), F.lit(0.0).alias("squares"))

    def add(a: Column, b: Column) -> Column:
        n, apart = a["measured"] + b["measured"], b["mean"] - a["mean"]
        return F.struct(n.alias("measured"), (a["mean"] + apart * b["measured"] / n).alias("mean"),
                        (a["squares"] + b["squares"] + apart * apart * a["measured"] * b["measured"] / n).alias("squares"))

    return F.aggregate(parts, none, add)
