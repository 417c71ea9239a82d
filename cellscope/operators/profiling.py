"""Dataset profiling operators: shapes, nulls, summaries, counts, histograms and crosstabs.

Each profile is one aggregate over the table (partial aggregation before the shuffle) and a
small result; nothing is collected to the driver except where a scalar feeds the next step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cellscope.functions.common import normalise_name
from cellscope.functions.ranking import ordered_rank, running_total


def table_info(df: DataFrame) -> DataFrame:
    """Row count and, per column in schema order, its type name and non-null count."""
    fields = df.schema.fields
    counts = df.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count(F.col(f.name)).alias(f"_nn{i}") for i, f in enumerate(fields)],
    )
    entries = [
        F.struct(
            F.lit(i + 1).alias("position"),
            F.lit(f.name).alias("column"),
            F.lit(f.dataType.simpleString()).alias("data_type"),
            F.col(f"_nn{i}").alias("non_null"),
        )
        for i, f in enumerate(fields)
    ]
    return counts.select(F.explode(F.array(*entries)).alias("e"), "_rows").select(
        "e.position", "e.column", "e.data_type", "e.non_null", F.col("_rows").alias("rows")
    )


def null_counts(df: DataFrame) -> DataFrame:
    """Missing values per column; NaN counts as missing in float and double columns."""
    exprs = []
    for f in df.schema.fields:
        c = F.col(f.name)
        miss = c.isNull()
        if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            miss = miss | F.isnan(c)
        exprs.append(F.count_if(miss).alias(f.name))
    counts = df.agg(*exprs)
    return counts.unpivot([], [f.name for f in df.schema.fields], "column", "missing").select(
        "column", F.col("missing").cast("bigint")
    )


def describe_numeric(df: DataFrame, columns: list[str]) -> DataFrame:
    """Count, mean, sample deviation, min, interpolated quartiles and max of numeric columns.

    Quartiles are exact: position p*(n-1) in sorted order, interpolated between the two values
    around it. Values are counted first and then placed by a distributed running total, so that no
    task holds all values of a column.
    """
    long = df.select(
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).cast("double").alias("v")) for c in columns])
        ).alias("e")
    ).select("e.column", "e.v").where(F.col("v").isNotNull())
    stats = long.groupBy("column").agg(
        F.count("v").alias("n"),
        F.avg("v").alias("mean"),
        F.stddev_samp("v").alias("stddev"),
        F.min("v").alias("min"),
        F.max("v").alias("max"),
    )
    counts = long.groupBy("column", "v").agg(F.count(F.lit(1)).alias("_copies"))
    placed = running_total(counts, [F.col("column"), F.col("v")], "_copies", "_before")
    firsts = placed.groupBy("column").agg(F.min("_before").alias("_first"), F.sum("_copies").alias("_n"))
    # One row per described column.
    placed = placed.join(F.broadcast(firsts), "column").withColumn("_before", F.col("_before") - F.col("_first"))

    def value_at(position: F.Column) -> F.Column:
        here = (F.col("_before") <= position) & (position < F.col("_before") + F.col("_copies"))
        return F.max(F.when(here, F.col("v")))

    ends = []
    for q in (25, 50, 75):
        at = (F.col("_n") - 1) * F.lit(q / 100)
        ends += [value_at(F.floor(at)).alias(f"_low{q}"), value_at(F.ceil(at)).alias(f"_high{q}")]
    quartiles = placed.groupBy("column").agg(*ends)

    def interpolated(q: int) -> F.Column:
        at = (F.col("n") - 1) * F.lit(q / 100)
        low, high = F.col(f"_low{q}"), F.col(f"_high{q}")
        return (low + (high - low) * (at - F.floor(at))).alias(f"q{q}")

    order = F.array_position(F.array(*[F.lit(c) for c in columns]), F.col("column"))
    return stats.join(quartiles, "column").select(
        "column", F.col("n").cast("bigint"), "mean",
        F.when(F.col("n") > 1, F.col("stddev")).alias("stddev"), "min",
        interpolated(25), interpolated(50), interpolated(75), "max",
    ).orderBy(order)


def value_counts(df: DataFrame, column: str, out: str = "value") -> DataFrame:
    """Rows per non-null value, largest first (ties by value), with a 1-based rank."""
    counts = df.where(F.col(column).isNotNull()).groupBy(F.col(column).alias(out)).agg(
        F.count(F.lit(1)).alias("n")
    )
    # Distinct values can be many (names, patients): ranked without a single-partition window.
    ranked = ordered_rank(counts, [F.desc("n"), F.asc(out)], "_pos")
    return ranked.withColumn("rank", (F.col("_pos") + 1).cast("int")).drop("_pos")


def class_shares(cells: DataFrame, targets: list[str]) -> DataFrame:
    """Percentage of cells per class value of each target, rounded half up to one decimal."""
    long = cells.select(
        F.explode(F.array(*[F.struct(F.lit(t).alias("target"), F.col(t).cast("int").alias("value")) for t in targets])).alias("e")
    ).select("e.target", "e.value")
    counts = long.where(F.col("value").isNotNull()).groupBy("target", "value").agg(F.count(F.lit(1)).alias("n"))
    # The counts table holds one row per (target, class): the share's window runs over it alone.
    total = F.sum("n").over(Window.partitionBy("target"))
    return counts.select("target", "value", "n", F.round(F.lit(100.0) * F.col("n") / total, 1).alias("pct"))


def histogram(df: DataFrame, column: str, bins: int = 10) -> DataFrame:
    """``bins`` equal-width bins from min to max, the last bin closed, empty bins kept.

    A constant column is widened to ``[v - 0.5, v + 0.5]``. Min and max are two scalars from
    one aggregate; they enter the binning expression as literals.
    """
    v = F.col(column).cast("double")
    vals = df.select(v.alias("v")).where(F.col("v").isNotNull())
    lo, hi = vals.agg(F.min("v"), F.max("v")).first()
    spark = df.sparkSession
    if lo is None:
        lo, hi = 0.0, 1.0
    if lo == hi:
        lo, hi = lo - 0.5, hi + 0.5
    width = (hi - lo) / bins
    binned = vals.select(
        F.least(F.floor((F.col("v") - F.lit(lo)) / F.lit(width)), F.lit(bins - 1)).cast("int").alias("bin")
    )
    counts = binned.groupBy("bin").agg(F.count(F.lit(1)).alias("n"))
    grid = spark.range(bins).select(F.col("id").cast("int").alias("bin"))
    return (
        grid.join(counts, "bin", "left")
        .select(
            "bin",
            (F.lit(lo) + F.col("bin") * F.lit(width)).alias("lower"),
            F.when(F.col("bin") == bins - 1, F.lit(hi))
            .otherwise(F.lit(lo) + (F.col("bin") + 1) * F.lit(width))
            .alias("upper"),
            F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"),
        )
    )


def crosstab(df: DataFrame, row: str, col: str, values: list, names: list[str]) -> DataFrame:
    """Two-way counts, zero-filled, no margins; ``values`` of ``col`` become columns ``names``."""
    counts = df.groupBy(row).agg(
        *[F.count_if(F.col(col) == F.lit(v)).alias(n) for v, n in zip(values, names)]
    )
    return counts.where(F.col(row).isNotNull())


def distinct_by_group(df: DataFrame, id_col: str, keys: list[str]) -> DataFrame:
    """Distinct ``id_col`` per group of ``keys``, rows with a null key left out."""
    cond = None
    for k in keys:
        c = F.col(k).isNotNull()
        cond = c if cond is None else cond & c
    return df.where(cond).groupBy(*keys).agg(F.count_distinct(id_col).alias("n_cells"))


def label_dictionary(labels: DataFrame, code_col: str = "cellType", name_col: str = "cellTypeName") -> DataFrame:
    """Code-to-name dictionary from the data, flagging pairs that are not one-to-one.

    Names are compared trimmed and lower-cased. Per code, the name seen on most lines wins
    (ties to the smaller string).
    """
    pairs = (
        labels.where(F.col(code_col).isNotNull() & F.col(name_col).isNotNull())
        .groupBy(F.col(code_col).alias("cell_type"), normalise_name(F.col(name_col)).alias("name"))
        .agg(F.count(F.lit(1)).alias("lines"))
    )
    codes_per_name = pairs.groupBy("name").agg(F.count(F.lit(1)).alias("n_codes"))
    per_code = pairs.join(codes_per_name, "name").groupBy("cell_type").agg(
        F.min(F.struct((-F.col("lines")).alias("neg"), F.col("name"))).alias("top"),
        F.count(F.lit(1)).cast("int").alias("n_names"),
        F.max("n_codes").alias("max_codes"),
    )
    return per_code.select(
        "cell_type",
        F.col("top.name").alias("cell_type_name"),
        "n_names",
        ((F.col("n_names") == 1) & (F.col("max_codes") == 1)).alias("one_to_one"),
    )


def approx_distinct_per_group(df: DataFrame, key: str, id_col: str, rsd: float = 0.02) -> DataFrame:
    """HyperLogLog++ distinct count of ``id_col`` per ``key`` (relative error about ``rsd``)."""
    return df.where(F.col(key).isNotNull()).groupBy(key).agg(
        F.approx_count_distinct(id_col, rsd).alias("approx")
    )


def approx_quantiles(df: DataFrame, column: str, qs: list[float], accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles (Greenwald-Khanna sketch) of a column, one row per q."""
    sketch = df.agg(F.percentile_approx(column, F.array(*[F.lit(q) for q in qs]), accuracy).alias("vals"))
    return sketch.select(
        F.posexplode(F.arrays_zip(F.array(*[F.lit(q) for q in qs]).alias("q"), F.col("vals").alias("v"))).alias("i", "e")
    ).select(F.col("e.q").alias("q"), F.col("e.v").cast("double").alias("value"))


def preview_rows(df: DataFrame, key: str, offset: int = 0, n: int = 5) -> DataFrame:
    """Rows at positions ``offset .. offset+n-1`` in ``key`` order, with their position.

    ``orderBy(...).limit`` runs as a top-k per partition and a final merge of at most
    ``offset + n`` rows per partition, not as a global sort.
    """
    top = df.orderBy(key).limit(offset + n)
    w = Window.orderBy(key)
    return (
        top.withColumn("position", (F.row_number().over(w) - 1).cast("bigint"))
        .where(F.col("position") >= offset)
    )
