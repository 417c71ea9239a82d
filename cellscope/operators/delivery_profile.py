"""A profile of a table that is kept up to date by delivery, from mergeable sketches.

The store holds one small row for each delivery day and column: counts, a sum, a sketch of the distinct
values and one of the ranks, each over all lines up to the end of that day. A new delivery is merged
with the newest stored day; lines that were profiled before are not read again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

DISTINCT_BITS = 14  # of the HyperLogLog sketch: a standard error of 0.8%
RANK_SIZE = 1000  # of the KLL sketch: ranks within 0.4%

STATE = "day date, column string, lines bigint, present bigint, total double, distinct binary, ranks binary"


def delivery_states(lines: DataFrame, numeric: list[str], text: list[str]) -> DataFrame:
    """``STATE`` rows for the lines of each day of ``ingested_at`` (UTC) by itself."""

    def state(c: str) -> F.Column:
        whole = F.col(c).cast("bigint") if c in numeric else F.lit(None).cast("bigint")
        return F.struct(
            F.lit(c).alias("column"), F.count("*").alias("lines"), F.count(c).alias("present"), F.sum(whole.cast("double")).alias("total"),
            F.hll_sketch_agg(c, DISTINCT_BITS).alias("distinct"), F.kll_sketch_agg_bigint(whole, RANK_SIZE).alias("ranks"),
        )

    day = F.to_date(F.to_utc_timestamp("ingested_at", F.current_timezone()))
    days = lines.groupBy(day.alias("day")).agg(F.array(*map(state, [*numeric, *text])).alias("states"))
    return days.where("day is not null").select("day", F.inline("states"))


def update_profile(spark: SparkSession, store: str, lines: DataFrame, numeric: list[str], text: list[str], first: bool = False) -> None:
    """Add the days of ``lines`` to the profile under ``store``. Days up to the newest stored one stay as
    they are, so a repeated update changes nothing. ``first`` starts a new store."""
    states, newest = delivery_states(lines, numeric, text), None
    if not first:
        stored = spark.read.schema(STATE).parquet(store)
        newest = stored.agg(F.max("day")).first()[0]
    if newest is not None:
        states = states.where(F.col("day") > F.lit(newest)).unionByName(stored.where(F.col("day") == F.lit(newest)))
    so_far = Window.partitionBy("column").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    running = states.select(
        "day", "column", *[F.sum(c).over(so_far).alias(c) for c in ("lines", "present", "total")],
        F.hll_union_agg("distinct").over(so_far).alias("distinct"), F.kll_merge_agg_bigint("ranks", RANK_SIZE).over(so_far).alias("ranks"),
    )
    added = running if newest is None else running.where(F.col("day") > F.lit(newest))
    added.write.mode("append").parquet(store)


def read_profile(spark: SparkSession, store: str) -> DataFrame:
    """day, column, lines, missing, approx_distinct, mean and approx_median over all lines up to that day;
    the last two are null for text columns and where no value exists."""
    has_values = F.col("total").isNotNull()
    return spark.read.schema(STATE).parquet(store).select(
        "day", "column", "lines", (F.col("lines") - F.col("present")).alias("missing"), F.hll_sketch_estimate("distinct").alias("approx_distinct"),
        (F.col("total") / F.col("present")).alias("mean"),
        F.when(has_values, F.kll_sketch_get_quantile_bigint("ranks", F.lit(0.5))).cast("double").alias("approx_median"),
    )
