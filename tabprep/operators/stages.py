"""Fitted stages as ``pyspark.ml`` estimators and models that can be saved and reloaded.

Each estimator computes its statistics with one or a few aggregations over the fit rows; its
model applies them as literal column expressions, so applying a model does not shuffle (the
one exception is label coding of a vocabulary too large to inline, which joins a code table).
The fitted values are stored as a JSON parameter, which ``DefaultParamsWritable`` writes next
to the stage's metadata; a ``Pipeline`` of these stages saves and loads like any other.
"""

from __future__ import annotations

import json

from pyspark.ml import Estimator, Model
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import (
    DefaultParamsReadable, DefaultParamsReader, DefaultParamsWritable, DefaultParamsWriter,
)
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabprep.functions.columns import is_floating_type, present
from tabprep.operators.order_stats import exact_quantiles
from tabprep.operators.profile import column_stats
from tabprep.operators.ranking import rank_rows
from tabprep.operators.sizing import BROADCAST_ROW_LIMIT
from tabprep.operators.stats import modes
from tabprep.session import fresh_path


class _HasColumns(Params):
    inputCols = Param(Params._dummy(), "inputCols", "columns the stage reads and rewrites",
                      typeConverter=TypeConverters.toListString)

    def getInputCols(self) -> list[str]:
        return self.getOrDefault(self.inputCols)


class _Fitted(Model, _HasColumns, DefaultParamsReadable, DefaultParamsWritable):
    """A model holding per-column fitted values as JSON."""

    fitted = Param(Params._dummy(), "fitted", "fitted values per column, as JSON",
                   typeConverter=TypeConverters.toString)

    def __init__(self, inputCols=None, fitted=None):
        super().__init__()
        if inputCols is not None:
            self._set(inputCols=inputCols)
        if fitted is not None:
            self._set(fitted=json.dumps(fitted))

    def values(self) -> dict:
        return json.loads(self.getOrDefault(self.fitted))

    def _rewrite(self, df: DataFrame, exprs: dict) -> DataFrame:
        return df.select(*[exprs[c].alias(c) if c in exprs else F.col(c) for c in df.columns])


class _ColumnsEstimator(Estimator, _HasColumns, DefaultParamsReadable, DefaultParamsWritable):
    def __init__(self, inputCols=None):
        super().__init__()
        if inputCols is not None:
            self._set(inputCols=inputCols)


# Imputation -----------------------------------------------------------------------------------

class MedianImputerModel(_Fitted):
    """Fills nulls (and NaN) with the fitted median; the columns become double."""

    def _transform(self, df):
        fills = self.values()
        exprs = {}
        for c in self.getInputCols():
            x = F.when(present(df, c), F.col(c).cast("double"))
            exprs[c] = F.coalesce(x, F.lit(fills[c]).cast("double"))
        return self._rewrite(df, exprs)


class MedianImputer(_ColumnsEstimator):
    """Median imputation with the exact interpolated median of each column."""

    def _fit(self, df):
        cols = self.getInputCols()
        qs = exact_quantiles(df, cols, [0.5])
        return MedianImputerModel(inputCols=cols, fitted={c: qs[c][0] for c in cols})


class ModeImputerModel(_Fitted):
    """Fills nulls with the fitted most frequent value."""

    def _transform(self, df):
        fills = self.values()
        exprs = {c: F.coalesce(F.col(c), F.lit(fills[c]).cast(df.schema[c].dataType))
                 for c in self.getInputCols()}
        return self._rewrite(df, exprs)


class ModeImputer(_ColumnsEstimator):
    """Most-frequent imputation; ties go to the smallest value (code-point order for text)."""

    def _fit(self, df):
        cols = self.getInputCols()
        found = modes(df, cols)
        return ModeImputerModel(inputCols=cols, fitted={c: found[c][0] for c in cols})


# Scaling --------------------------------------------------------------------------------------

class AffineScalerModel(_Fitted):
    """(x - shift) / scale per column, as double; null stays null."""

    def _transform(self, df):
        fitted = self.values()
        exprs = {}
        for c in self.getInputCols():
            shift, scale = fitted[c]
            x = F.when(present(df, c), F.col(c).cast("double")) if is_floating_type(df.schema[c].dataType) \
                else F.col(c).cast("double")
            exprs[c] = (x - F.lit(shift)) / F.lit(scale) if shift is not None else F.lit(None).cast("double")
        return self._rewrite(df, exprs)


class StandardScaler(_ColumnsEstimator):
    """Centre on the mean and divide by the population deviation (0 becomes 1)."""

    def _fit(self, df):
        cols = self.getInputCols()
        s = column_stats(df, cols)
        fitted = {c: (s[c]["mean"], (s[c]["std_pop"] or 1.0) if s[c]["mean"] is not None else None)
                  for c in cols}
        return AffineScalerModel(inputCols=cols, fitted=fitted)


class MinMaxScaler(_ColumnsEstimator):
    """(x - min) / (max - min); a constant column maps to 0."""

    def _fit(self, df):
        cols = self.getInputCols()
        s = column_stats(df, cols)
        fitted = {}
        for c in cols:
            lo, hi = s[c]["min"], s[c]["max"]
            fitted[c] = (None, None) if lo is None else (float(lo), float(hi - lo) or 1.0)
        return AffineScalerModel(inputCols=cols, fitted=fitted)


class RobustScaler(_ColumnsEstimator):
    """(x - median) / (q3 - q1), quartiles interpolated; an IQR of 0 becomes 1."""

    def _fit(self, df):
        cols = self.getInputCols()
        qs = exact_quantiles(df, cols, [0.25, 0.5, 0.75])
        fitted = {}
        for c in cols:
            q1, med, q3 = qs[c]
            fitted[c] = (None, None) if med is None else (med, (q3 - q1) or 1.0)
        return AffineScalerModel(inputCols=cols, fitted=fitted)


# Encoding -------------------------------------------------------------------------------------

# Most levels kept inline in a fitted stage.  The codes of larger vocabularies are a table that is
# saved with the stage and joined; the result is the same.
MAX_LEVELS = 1000


def sorted_levels(df: DataFrame, column: str, limit: int | None = None) -> list | None:
    """Distinct non-null values in ascending (code-point) order, or None if over ``limit``.

    A distributed distinct, then a top-(limit + 1) sort; at most limit + 1 values are fetched.
    """
    limit = MAX_LEVELS if limit is None else limit
    rows = (df.where(F.col(column).isNotNull()).select(column).distinct()
            .orderBy(column).limit(limit + 1).collect())
    if len(rows) > limit:
        return None
    return [r[0] for r in rows]


def level_lookup(levels: list, column: str):
    """Code of each value: its position in ``levels``; null for null or unseen values."""
    if not levels:
        return F.lit(None).cast("long")
    table = F.create_map(*[x for i, v in enumerate(levels) for x in (F.lit(v), F.lit(i).cast("long"))])
    return F.when(F.col(column).isNotNull(), F.try_element_at(table, F.col(column)))


def code_table(df: DataFrame, column: str) -> tuple[str, int]:
    """Write (value, code) for every distinct non-null value, codes in sorted order from 0.

    Codes come from a distributed sort (``rank_rows``), and the table is written to a fresh
    folder under the shared checkpoint folder.  Returns (path, number of levels).
    """
    values = df.where(F.col(column).isNotNull()).select(F.col(column).alias("value")).distinct()
    ranked = rank_rows(values, [F.asc("value")], "_rank")
    path = fresh_path(df.sparkSession, "codes")
    ranked.select("value", (F.col("_rank").cast("long") - 1).alias("code")).write.parquet(path)
    return path, df.sparkSession.read.parquet(path).count()


class _CodesWriter(DefaultParamsWriter):
    """Saves the code tables of large vocabularies in the stage's own folder."""

    def saveImpl(self, path: str) -> None:
        super().saveImpl(path)
        spark = SparkSession.active()
        for c, v in self.instance.values().items():
            if isinstance(v, dict):
                spark.read.parquet(v["table"]).write.parquet(_codes_folder(path, self.instance, c))


class _CodesReader(DefaultParamsReader):
    def load(self, path: str):
        model = super().load(path)
        values = {c: v | {"table": _codes_folder(path, model, c)} if isinstance(v, dict) else v
                  for c, v in model.values().items()}
        return model._set(fitted=json.dumps(values))


def _codes_folder(path: str, model: _Fitted, column: str) -> str:
    return f"{path}/codes-{model.getInputCols().index(column)}"


class LabelEncoderModel(_Fitted):
    """Replaces each value by its position among the fitted sorted levels (long).

    Small vocabularies are a literal lookup inside generated code; a large one is a code
    table joined on the value (broadcast when it is proven small, else a shuffle join).
    """

    def write(self):
        return _CodesWriter(self)

    @classmethod
    def read(cls):
        return _CodesReader(cls)

    def _transform(self, df):
        fitted = self.values()
        inline = {c: level_lookup(v, c) for c, v in fitted.items()
                  if c in self.getInputCols() and isinstance(v, list)}
        out = self._rewrite(df, inline)
        for c in self.getInputCols():
            v = fitted[c]
            if isinstance(v, list):
                continue
            codes = (df.sparkSession.read.parquet(v["table"])
                     .select(F.col("value").alias(f"_value_{c}"), F.col("code").alias(f"_code_{c}")))
            if v["size"] <= BROADCAST_ROW_LIMIT:
                codes = F.broadcast(codes)
            joined = out.join(codes, out[c] == codes[f"_value_{c}"], "left")
            out = joined.select(*[F.col(f"_code_{c}").alias(c) if name == c else F.col(name)
                                  for name in out.columns])
        return out


def _fit_codes(df: DataFrame, columns: list[str]) -> dict:
    """Per column its sorted levels, or where the table of their codes is and how many it has."""
    fitted = {}
    for c in columns:
        levels = sorted_levels(df, c)
        if levels is None:
            path, size = code_table(df, c)
            fitted[c] = {"table": path, "size": size}
        else:
            fitted[c] = levels
    return fitted


class LabelEncoder(_ColumnsEstimator):
    """Codes 0..k-1 in sorted order of the raw values (case and white space count)."""

    def _fit(self, df):
        return LabelEncoderModel(inputCols=self.getInputCols(), fitted=_fit_codes(df, self.getInputCols()))


class OneHotModel(LabelEncoderModel):
    """Appends ``<column>_onehot``: (size, index) of one indicator per fitted level.

    The indicator at ``index`` is 1 and all others are 0; for unseen values and null, index is null
    and all are 0.  This form is as small for a million levels as for three.
    """

    def levels(self) -> dict:
        """The levels in order, per column with at most MAX_LEVELS of them."""
        return {c: v for c, v in self.values().items() if isinstance(v, list)}

    def _transform(self, df):
        fitted = self.values()
        columns = self.getInputCols()
        names = {c: f"{c}_onehot" for c in columns}
        copies = df.withColumns({names[c]: F.col(c) for c in columns})
        coded = LabelEncoderModel(inputCols=list(names.values()),
                                  fitted={names[c]: fitted[c] for c in columns}).transform(copies)
        size = {c: len(fitted[c]) if isinstance(fitted[c], list) else fitted[c]["size"] for c in columns}
        return coded.withColumns({names[c]: F.struct(F.lit(size[c]).cast("long").alias("size"),
                                                     F.col(names[c]).alias("index")) for c in columns})


class OneHotEncoder(_ColumnsEstimator):
    """One indicator per distinct fitted value, in sorted order; unseen values are all zero."""

    def _fit(self, df):
        return OneHotModel(inputCols=self.getInputCols(), fitted=_fit_codes(df, self.getInputCols()))


def explode_onehot(df: DataFrame, column: str, levels: list, keep: list[str]) -> DataFrame:
    """One row per input row and level: ``keep`` columns, level and indicator."""
    return (df.select(*keep, F.col(f"{column}_onehot.index").alias("_index"),
                      F.posexplode(F.array(*[F.lit(v) for v in levels])).alias("_at", "level"))
            .select(*keep, "level", F.coalesce(F.col("_index") == F.col("_at"), F.lit(False)).cast("int")
                    .alias("indicator")))
