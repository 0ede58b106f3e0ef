"""Jobs over the student statistics table ``exam_results`` (key ``student_id``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabprep.operators import clean, outliers, split, stats
from tabprep.operators.joint_impute import impute_jointly
from tabprep.operators.stages import MinMaxScaler, RobustScaler
from tabprep.sources.tables import load_table

TABLE = "exam_results"
SCORES = ["study_hours", "attendance", "assignment_score", "exam_score"]
FEATURES = ["study_hours", "attendance", "assignment_score"]


def exam_results(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, TABLE)


def hard_workers_passing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Students who studied over five hours and scored at least 50."""
    return clean.filter_rows(exam_results(spark, data_dir),
                             (F.col("study_hours") > 5) & (F.col("exam_score") >= 50))


def minmax_scaled_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    df = exam_results(spark, data_dir)
    return MinMaxScaler(inputCols=SCORES).fit(df).transform(df).select("student_id", *SCORES)


def robust_scaled_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    df = exam_results(spark, data_dir)
    return RobustScaler(inputCols=SCORES).fit(df).transform(df).select("student_id", *SCORES)


def exam_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every student in one of five shuffled folds (seed 42)."""
    return split.kfold(exam_results(spark, data_dir), 5, 42).select("student_id", "fold")


def exam_repeated_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two independent shuffles of five folds: one row per (student, repeat)."""
    return (split.repeated_kfold(exam_results(spark, data_dir), 5, 2, 42)
            .select("student_id", F.col("repeat").cast("int").alias("repeat"), "fold"))


def exam_zscore_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    return outliers.zscore_outliers(exam_results(spark, data_dir), "exam_score", ["student_id"], 2.0)


def exam_zscores(spark: SparkSession, data_dir: str) -> DataFrame:
    return outliers.zscores(exam_results(spark, data_dir), "exam_score", ["student_id"])


def exam_outlier_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return outliers.outlier_report(exam_results(spark, data_dir), SCORES)


def exam_column_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.column_statistics(exam_results(spark, data_dir), SCORES)


def exam_score_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.mode_report(exam_results(spark, data_dir), "exam_score")


def exam_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.percentiles(exam_results(spark, data_dir), ["exam_score", "attendance"])


def exam_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.correlations_with(exam_results(spark, data_dir), "exam_score", FEATURES)


def exam_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.probabilities(exam_results(spark, data_dir), {
        "pass": F.col("exam_score") >= 50,
        "score_80": F.col("exam_score") >= 80,
        "hours_over_5": F.col("study_hours") > 5,
    })


def exam_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return outliers.histogram(exam_results(spark, data_dir), "exam_score", 10)


def exam_box_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return outliers.box_summary(exam_results(spark, data_dir), "exam_score")


def assignment_exam_density(spark: SparkSession, data_dir: str) -> DataFrame:
    return outliers.scatter_density(exam_results(spark, data_dir), "assignment_score", "exam_score")


def student_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Student numbers and exam scores; an unknown column name fails the job."""
    return clean.select_columns(load_table(spark, data_dir, "exam_results"), ["student_id", "exam_score"])


def completed_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every student's results with gaps filled from the student's other values."""
    return impute_jointly(exam_results(spark, data_dir).select("student_id", *SCORES), SCORES)


# Reference SQL (DuckDB, tables as views by name) for the jobs above -----------------------------

def _union(parts):
    return "\nUNION ALL\n".join(parts)


HARD_WORKERS_PASSING_SQL = "SELECT * FROM exam_results WHERE study_hours > 5 AND exam_score >= 50"

MINMAX_SCALED_SCORES_SQL = (
    "WITH s AS (SELECT " + ", ".join(f"MIN({c}) AS lo_{c}, MAX({c}) AS hi_{c}" for c in SCORES)
    + " FROM exam_results)\nSELECT student_id, " + ", ".join(
        f"(CAST({c} AS DOUBLE) - lo_{c}) / CASE WHEN hi_{c} = lo_{c} THEN 1 ELSE hi_{c} - lo_{c} END AS {c}"
        for c in SCORES) + " FROM exam_results, s")

ROBUST_SCALED_SCORES_SQL = (
    "WITH s AS (SELECT " + ", ".join(
        f"QUANTILE_CONT({c}, 0.5) AS m_{c}, QUANTILE_CONT({c}, 0.75) - QUANTILE_CONT({c}, 0.25) AS r_{c}"
        for c in SCORES) + " FROM exam_results)\nSELECT student_id, " + ", ".join(
        f"({c} - m_{c}) / CASE WHEN r_{c} = 0 THEN 1 ELSE r_{c} END AS {c}" for c in SCORES)
    + " FROM exam_results, s")

EXAM_ZSCORES_SQL = """
WITH s AS (SELECT AVG(exam_score) AS m, STDDEV_POP(exam_score) AS sd FROM exam_results)
SELECT student_id, exam_score, CASE WHEN s.sd > 0 THEN (exam_score - s.m) / s.sd END AS z
FROM exam_results, s
"""

EXAM_ZSCORE_OUTLIERS_SQL = f"SELECT * FROM ({EXAM_ZSCORES_SQL}) WHERE ABS(z) > 2"

EXAM_OUTLIER_REPORT_SQL = _union([f"""
SELECT '{c}' AS column_name, COUNT({c}) AS n,
       COUNT(*) FILTER (WHERE s.sd > 0 AND ABS(({c} - s.m) / s.sd) > 2) AS z_outliers,
       COUNT(*) FILTER (WHERE {c} < s.q1 - 1.5 * (s.q3 - s.q1) OR {c} > s.q3 + 1.5 * (s.q3 - s.q1)) AS iqr_outliers
FROM exam_results, (SELECT AVG({c}) AS m, STDDEV_POP({c}) AS sd, QUANTILE_CONT({c}, 0.25) AS q1,
                           QUANTILE_CONT({c}, 0.75) AS q3 FROM exam_results) s""" for c in SCORES])

EXAM_COLUMN_STATISTICS_SQL = _union([f"""
SELECT '{c}' AS column_name, COUNT({c}) AS n, AVG({c}) AS mean, VAR_SAMP({c}) AS variance,
       STDDEV_SAMP({c}) AS std, MIN({c}) AS min, MAX({c}) AS max FROM exam_results""" for c in SCORES])

EXAM_SCORE_MODE_SQL = """
SELECT exam_score AS mode, COUNT(*) AS row_count FROM exam_results WHERE exam_score IS NOT NULL
GROUP BY exam_score ORDER BY COUNT(*) DESC, exam_score LIMIT 1
"""

EXAM_PERCENTILES_SQL = _union([f"""
SELECT '{c}' AS column_name, QUANTILE_CONT({c}, 0.25) AS q1, QUANTILE_CONT({c}, 0.5) AS median,
       QUANTILE_CONT({c}, 0.75) AS q3, QUANTILE_CONT({c}, 0.75) - QUANTILE_CONT({c}, 0.25) AS iqr
FROM exam_results""" for c in ["exam_score", "attendance"]])

EXAM_CORRELATIONS_SQL = _union([f"""
SELECT '{f}' AS feature, COUNT(*) FILTER (WHERE {f} IS NOT NULL AND exam_score IS NOT NULL) AS pairs,
       CASE WHEN STDDEV_POP(CASE WHEN exam_score IS NOT NULL THEN {f} END) > 0
             AND STDDEV_POP(CASE WHEN {f} IS NOT NULL THEN exam_score END) > 0
            THEN CORR({f}, exam_score) END AS r
FROM exam_results""" for f in FEATURES])

EXAM_PROBABILITIES_SQL = """
SELECT 'pass' AS event, COUNT(*) FILTER (WHERE exam_score >= 50) AS hits,
       COUNT(*) FILTER (WHERE exam_score >= 50) / COUNT(*) AS probability FROM exam_results
UNION ALL
SELECT 'score_80', COUNT(*) FILTER (WHERE exam_score >= 80), COUNT(*) FILTER (WHERE exam_score >= 80) / COUNT(*)
FROM exam_results
UNION ALL
SELECT 'hours_over_5', COUNT(*) FILTER (WHERE study_hours > 5), COUNT(*) FILTER (WHERE study_hours > 5) / COUNT(*)
FROM exam_results
"""

EXAM_HISTOGRAM_SQL = """
WITH r AS (SELECT CAST(MIN(exam_score) AS DOUBLE) AS lo0, CAST(MAX(exam_score) AS DOUBLE) AS hi0 FROM exam_results),
e AS (SELECT CASE WHEN lo0 = hi0 THEN lo0 - 0.5 ELSE lo0 END AS lo,
             CASE WHEN lo0 = hi0 THEN hi0 + 0.5 ELSE hi0 END AS hi FROM r),
w AS (SELECT lo, hi, (hi - lo) / 10 AS w FROM e),
bins AS (SELECT CAST(i AS INTEGER) AS bin, lo + (i - 1) * w AS lower, lo + i * w AS upper FROM w, range(1, 11) t(i)),
x AS (SELECT 1 + (SELECT COUNT(*) FROM range(1, 10) t(i) WHERE CAST(exam_score AS DOUBLE) >= w.lo + i * w.w) AS bin
      FROM exam_results, w WHERE exam_score IS NOT NULL)
SELECT b.bin, b.lower, b.upper, COUNT(x.bin) AS count FROM bins b LEFT JOIN x ON x.bin = b.bin
GROUP BY b.bin, b.lower, b.upper
"""

EXAM_BOX_SUMMARY_SQL = """
WITH q AS (SELECT QUANTILE_CONT(exam_score, 0.25) AS q1, QUANTILE_CONT(exam_score, 0.5) AS med,
                  QUANTILE_CONT(exam_score, 0.75) AS q3 FROM exam_results),
f AS (SELECT q1, med, q3, q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi FROM q)
SELECT f.q1, f.med AS median, f.q3,
       MIN(exam_score) FILTER (WHERE exam_score >= f.lo AND exam_score <= f.hi) AS low_whisker,
       MAX(exam_score) FILTER (WHERE exam_score >= f.lo AND exam_score <= f.hi) AS high_whisker,
       COUNT(*) FILTER (WHERE exam_score < f.lo OR exam_score > f.hi) AS outliers
FROM exam_results, f WHERE exam_score IS NOT NULL GROUP BY f.q1, f.med, f.q3
"""

ASSIGNMENT_EXAM_DENSITY_SQL = """
SELECT assignment_score, exam_score, COUNT(*) AS count FROM exam_results
WHERE assignment_score IS NOT NULL AND exam_score IS NOT NULL GROUP BY assignment_score, exam_score
"""

STUDENT_SCORES_SQL = "SELECT student_id, exam_score FROM exam_results"
