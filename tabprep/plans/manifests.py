"""Jobs over landed manifest CSV lines (``manifest_lines``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tabprep.operators.clean import to_numeric
from tabprep.session import fresh_path
from tabprep.sources import manifest
from tabprep.sources.tables import load_table

TABLE = "manifest_lines"


def manifest_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, TABLE)


def ingest_manifests(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Typed passenger rows from valid manifest lines; invalid lines go to a quarantine table.

    Both are written under ``out_dir`` (default: a fresh folder in the shared checkpoint
    folder) as ``passengers`` and ``quarantine``; the typed table is read back and returned.
    """
    typed, quarantine = manifest.ingest(manifest_lines(spark, data_dir))
    out = out_dir or fresh_path(spark, "manifest-ingest")
    typed.write.mode("overwrite").parquet(f"{out}/passengers")
    quarantine.write.mode("overwrite").parquet(f"{out}/quarantine")
    return spark.read.parquet(f"{out}/passengers")


def manifest_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return manifest.file_audit(manifest_lines(spark, data_dir))


def late_manifest_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return manifest.late_files(manifest_lines(spark, data_dir))


def manifest_age_fare(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Age and fare of twelve-field data lines as doubles.

    Lines with other text there are set aside first, in the table ``not_numbers`` under ``out_dir``
    (default: a fresh folder in the shared checkpoint folder).
    """
    numbers, aside = manifest.split_numbers(manifest_lines(spark, data_dir))
    aside.write.mode("overwrite").parquet(f"{out_dir or fresh_path(spark, 'to-numeric')}/not_numbers")
    return to_numeric(numbers, ["age", "fare"])


def scan_manifests(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Column types that the values of every manifest file suggest, with values and nulls.

    The lines are also written as one typed table, ``lines`` under ``out_dir`` (default: a fresh
    folder in the shared checkpoint folder).
    """
    lines = manifest_lines(spark, data_dir)
    out = out_dir or fresh_path(spark, "manifest-scan")
    manifest.column_types(lines).write.mode("overwrite").parquet(f"{out}/types")
    types = spark.read.parquet(f"{out}/types")
    manifest.typed_by_values(lines, types).write.mode("overwrite").parquet(f"{out}/lines")
    return types


# Reference SQL (DuckDB, tables as views by name) for the jobs above -----------------------------

_FIELD = r'(?:"(?:[^"]|"")*"|[^,"]*)'
_CLEAN = r"regexp_replace(regexp_replace(text, '^\x{FEFF}', ''), '\r$', '')"
_VALID_SHAPE = f"regexp_full_match({_CLEAN}, '{_FIELD}(?:,{_FIELD}){{11}}')"
_NULLS = ("'', 'NA', 'N/A', 'NaN', 'nan', 'null', 'NULL', 'None', 'n/a', '<NA>', '#N/A', '#NA', "
          "'-NaN', '-nan', '1.#IND', '1.#QNAN', '-1.#IND', '-1.#QNAN'")
_INTS = [0, 1, 2, 6, 7]
_NUMS = [5, 9]


def _field(i: int) -> str:
    raw = f"f[{i + 1}]"
    unq = f"CASE WHEN starts_with({raw}, '\"') THEN replace({raw}[2:-2], '\"\"', '\"') ELSE {raw} END"
    return f"CASE WHEN ({unq}) IN ({_NULLS}) THEN NULL ELSE ({unq}) END"


PARSED_LINES_SQL = f"""
parsed AS (
  SELECT *, {_VALID_SHAPE} AS shape_ok,
         CASE WHEN {_VALID_SHAPE}
              THEN regexp_extract_all({_CLEAN}, '(?:^|,)("(?:[^"]|"")*"|[^,"]*)', 1) END AS f
  FROM lines),
fields AS (
  SELECT *, {", ".join(f"{_field(i)} AS v{i}" for i in range(12))} FROM parsed),
checked AS (
  SELECT *, shape_ok
     AND {" AND ".join(f"(v{i} IS NULL OR regexp_full_match(v{i}, '[+-]?[0-9]+'))" for i in _INTS)}
     AND {" AND ".join(f"(v{i} IS NULL OR regexp_full_match(v{i}, '[+-]?(?:[0-9]+[.]?[0-9]*|[.][0-9]+)(?:[eE][+-]?[0-9]+)?'))" for i in _NUMS)}
     AS valid
  FROM fields)"""

MANIFEST_FILE_AUDIT_SQL = f"""
WITH per_line AS (
  SELECT file_name, line_no, COUNT(*) FILTER (WHERE line_no = 1) AS landings, MIN(landed_at) AS first,
         MAX(landed_at) AS last, arg_min(text, (landed_at, line_id)) AS text
  FROM manifest_lines GROUP BY file_name, line_no),
lines AS (SELECT * FROM per_line),{PARSED_LINES_SQL}
SELECT file_name, CAST(SUM(landings) AS BIGINT) AS landings, COUNT(*) AS lines,
       COUNT(*) FILTER (WHERE line_no <> 1 AND {_CLEAN} <> '') AS data_lines,
       COUNT(*) FILTER (WHERE line_no <> 1 AND {_CLEAN} <> '' AND valid) AS valid,
       COUNT(*) FILTER (WHERE line_no <> 1 AND {_CLEAN} <> '' AND NOT valid) AS invalid,
       MIN(first) AS first_landed, MAX(last) AS last_landed
FROM checked GROUP BY file_name
"""

LATE_MANIFEST_FILES_SQL = f"""
WITH lines AS (
  SELECT file_name, line_no, MIN(landed_at) AS landed_at, arg_min(text, (landed_at, line_id)) AS text
  FROM manifest_lines GROUP BY file_name, line_no),{PARSED_LINES_SQL},
files AS (
  SELECT file_name, CAST(try_strptime(regexp_extract(file_name, '^manifest_([0-9]{{8}})_[0-9]{{7}}[.]csv$', 1), '%Y%m%d') AS DATE) AS file_day,
         CAST(MAX(landed_at) AS DATE) AS landed_day,
         COUNT(*) FILTER (WHERE line_no <> 1 AND {_CLEAN} <> '' AND valid) AS passengers
  FROM checked GROUP BY file_name),
late AS (SELECT *, CAST(landed_day - file_day AS INTEGER) AS days_late FROM files WHERE file_day IS NOT NULL),
shared AS (SELECT *, SUM(passengers) OVER (ORDER BY days_late) / NULLIF(SUM(passengers) OVER (), 0) AS arrived_share FROM late)
SELECT file_name, file_day, landed_day, days_late, passengers, arrived_share FROM shared WHERE days_late >= 1
"""

INGEST_MANIFESTS_SQL = f"""
WITH lines AS (
  SELECT file_name, line_no, arg_min(text, (landed_at, line_id)) AS text FROM manifest_lines
  GROUP BY file_name, line_no
  HAVING line_no <> 1 AND {_CLEAN.replace("text", "arg_min(text, (landed_at, line_id))")} <> ''),{PARSED_LINES_SQL}
SELECT file_name, line_no, CAST(v0 AS BIGINT) AS passenger_id, CAST(v1 AS BIGINT) AS survived,
       CAST(v2 AS BIGINT) AS pclass, v3 AS name, v4 AS sex, CAST(v5 AS DOUBLE) AS age,
       CAST(v6 AS BIGINT) AS sib_sp, CAST(v7 AS BIGINT) AS parch, v8 AS ticket, CAST(v9 AS DOUBLE) AS fare,
       v10 AS cabin, v11 AS embarked
FROM checked WHERE valid
"""

MANIFEST_DAILY_QUALITY_SQL = f"""
WITH lines AS (
  SELECT file_name, line_no, MIN(landed_at) AS landed_at, arg_min(text, (landed_at, line_id)) AS text
  FROM manifest_lines GROUP BY file_name, line_no
  HAVING line_no <> 1 AND {_CLEAN.replace("text", "arg_min(text, (landed_at, line_id))")} <> ''),{PARSED_LINES_SQL}
SELECT CAST(landed_at AS DATE) AS day, COUNT(*) FILTER (WHERE valid) AS rows,
       COUNT(*) FILTER (WHERE valid AND v5 IS NULL) AS null_age,
       COUNT(*) FILTER (WHERE valid AND v9 IS NULL) AS null_fare,
       COUNT(*) FILTER (WHERE valid AND v11 IS NULL) AS null_embarked,
       COUNT(*) FILTER (WHERE NOT valid) AS invalid
FROM checked GROUP BY 1
"""

MANIFEST_AGE_FARE_SQL = f"""
WITH lines AS (SELECT * FROM manifest_lines WHERE line_no <> 1 AND {_CLEAN} <> ''),{PARSED_LINES_SQL}
SELECT line_id, CAST(v5 AS DOUBLE) AS age, CAST(v9 AS DOUBLE) AS fare FROM checked
WHERE shape_ok AND {" AND ".join(f"(v{i} IS NULL OR regexp_full_match(v{i}, '[+-]?(?:[0-9]+[.]?[0-9]*|[.][0-9]+)(?:[eE][+-]?[0-9]+)?'))" for i in _NUMS)}
"""

SCAN_MANIFESTS_SQL = f"""
WITH lines AS (
  SELECT file_name, line_no, arg_min(text, (landed_at, line_id)) AS text FROM manifest_lines
  GROUP BY file_name, line_no),{PARSED_LINES_SQL},
used AS (SELECT *, shape_ok AND line_no <> 1 AND {_CLEAN} <> '' AS used FROM checked),
cells AS (
  {" UNION ALL ".join(f"SELECT file_name, {i + 1} AS position, '{name}' AS column_name, used, CASE WHEN used THEN v{i} END AS v FROM used"
                      for i, (name, _, _) in enumerate(manifest.MANIFEST_FIELDS))})
SELECT file_name, position, column_name,
       CASE WHEN COUNT(v) > 0 AND COUNT(v) = COUNT(*) FILTER (WHERE regexp_full_match(v, '[+-]?[0-9]+')
                                                              AND TRY_CAST(v AS BIGINT) IS NOT NULL) THEN 'bigint'
            WHEN COUNT(v) = COUNT(*) FILTER (WHERE regexp_full_match(v, '[+-]?(?:[0-9]+[.]?[0-9]*|[.][0-9]+)(?:[eE][+-]?[0-9]+)?'))
            THEN 'double' ELSE 'string' END AS data_type,
       COUNT(v) AS non_null, COUNT(*) FILTER (WHERE used) - COUNT(v) AS null_count
FROM cells GROUP BY file_name, position, column_name
"""
