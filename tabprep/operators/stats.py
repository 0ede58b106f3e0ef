"""Descriptive statistics: modes, medians, percentiles, correlations and probabilities."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabprep.operators.order_stats import exact_quantiles
from tabprep.operators.profile import column_stats


def modes(df: DataFrame, columns: list[str]) -> dict:
    """Most frequent non-null value per column, the smallest on ties: {column: (value, count)}.

    Values are counted with a distributed group-by (map-side combined, so a hot value costs
    one row per task), and a second aggregation keeps the smallest value of the highest count;
    nothing holds a column's whole vocabulary.
    """
    out = {}
    by_type: dict = {}
    for c in columns:
        by_type.setdefault(df.schema[c].dataType.simpleString(), []).append(c)
    for cols in by_type.values():
        pairs = F.explode(F.array(*[F.struct(F.lit(c).alias("_c"), F.col(c).alias("_v"))
                                    for c in cols])).alias("_p")
        counts = (df.select(pairs).select("_p._c", "_p._v").where(F.col("_v").isNotNull())
                  .groupBy("_c", "_v").agg(F.count(F.lit(1)).alias("_n")))
        best = counts.groupBy("_c").agg(F.min(F.struct((-F.col("_n")).alias("_less"), "_v")).alias("_best")).collect()
        found = {r["_c"]: (r["_best"]["_v"], -int(r["_best"]["_less"])) for r in best}
        for c in cols:
            out[c] = found.get(c, (None, 0))
    return out


def mode_report(df: DataFrame, column: str) -> DataFrame:
    """One row: mode (smallest on ties) and its row_count; null and 0 when all are null."""
    value, count = modes(df, [column])[column]
    dtype = df.schema[column].dataType.simpleString()
    return df.sparkSession.createDataFrame([(value, count)], f"mode {dtype}, row_count bigint")


def medians(df: DataFrame, columns: list[str]) -> DataFrame:
    """One row per column: its exact interpolated median (null when it has no value)."""
    qs = exact_quantiles(df, columns, [0.5])
    return df.sparkSession.createDataFrame([(c, qs[c][0]) for c in columns],
                                           "column_name string, median double")


def percentiles(df: DataFrame, columns: list[str]) -> DataFrame:
    """One row per column: q1, median, q3 (interpolated at p(n - 1)) and iqr."""
    qs = exact_quantiles(df, columns, [0.25, 0.5, 0.75])
    rows = []
    for c in columns:
        q1, med, q3 = qs[c]
        rows.append((c, q1, med, q3, None if q1 is None else q3 - q1))
    return df.sparkSession.createDataFrame(
        rows, "column_name string, q1 double, median double, q3 double, iqr double")


def column_statistics(df: DataFrame, columns: list[str]) -> DataFrame:
    """Per column: n, mean, sample variance and std (null under two values), min and max."""
    stats = column_stats(df, columns)
    dtype = df.schema[columns[0]].dataType.simpleString() if columns else "double"
    rows = [(c, s["n"], s["mean"], s["var"], s["std"], s["min"], s["max"])
            for c, s in stats.items()]
    return df.sparkSession.createDataFrame(
        rows, f"column_name string, n bigint, mean double, variance double, std double, "
              f"min {dtype}, max {dtype}")


def pearson(a: Column, b: Column) -> Column:
    """Pearson r over rows where both are non-null; null when either is constant or n < 2.

    Built from the covariance and the two population deviations of the complete pairs, with a
    guarded division, so a constant column gives null rather than an error or NaN.
    """
    both = a.isNotNull() & b.isNotNull()
    x, y = F.when(both, a.cast("double")), F.when(both, b.cast("double"))
    cov, sx, sy = F.covar_pop(x, y), F.stddev_pop(x), F.stddev_pop(y)
    r = F.try_divide(cov, sx * sy)
    clipped = F.greatest(F.lit(-1.0), F.least(F.lit(1.0), r))
    return F.when((F.count(x) >= 2) & (sx > 0) & (sy > 0), clipped)


def correlations_with(df: DataFrame, target: str, features: list[str]) -> DataFrame:
    """One row per feature: pairs (both non-null) and r with ``target``; one aggregation."""
    aggs = []
    for f in features:
        aggs += [F.count_if(F.col(f).isNotNull() & F.col(target).isNotNull()).alias(f"{f}__n"),
                 pearson(F.col(f), F.col(target)).alias(f"{f}__r")]
    wide = df.agg(*aggs)
    return wide.select(F.explode(F.array(*[
        F.struct(F.lit(f).alias("feature"), F.col(f"{f}__n").alias("pairs"), F.col(f"{f}__r").alias("r"))
        for f in features])).alias("_s")).select("_s.*")


def correlation_matrix(df: DataFrame, columns: list[str]) -> DataFrame:
    """One row per ordered pair (column_a, column_b) with Pearson r; the diagonal is 1."""
    aggs = []
    pairs = []
    for i, a in enumerate(columns):
        for b in columns[i:]:
            pairs.append((a, b))
            aggs.append(pearson(F.col(a), F.col(b)).alias(f"{a}__{b}"))
    wide = df.agg(*aggs)
    cells = []
    for a, b in pairs:
        r = F.col(f"{a}__{b}")
        if a == b:
            r = F.when(r.isNotNull(), F.lit(1.0))
        cells.append(F.struct(F.lit(a).alias("column_a"), F.lit(b).alias("column_b"), r.alias("r")))
        if a != b:
            cells.append(F.struct(F.lit(b).alias("column_a"), F.lit(a).alias("column_b"), r.alias("r")))
    return wide.select(F.explode(F.array(*cells)).alias("_s")).select("_s.*")


def probabilities(df: DataFrame, events: dict[str, Column]) -> DataFrame:
    """One row per event: hits (a null never satisfies) and hits / all rows; one pass."""
    aggs = [F.count(F.lit(1)).alias("_n")]
    aggs += [F.count_if(F.coalesce(p, F.lit(False))).alias(f"_h{i}") for i, p in enumerate(events.values())]
    wide = df.agg(*aggs)
    return wide.select(F.explode(F.array(*[
        F.struct(F.lit(name).alias("event"), F.col(f"_h{i}").alias("hits"),
                 F.try_divide(F.col(f"_h{i}").cast("double"), F.col("_n").cast("double")).alias("probability"))
        for i, name in enumerate(events)])).alias("_s")).select("_s.*")
