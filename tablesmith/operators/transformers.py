"""Custom ``pyspark.ml`` stages for preparation pipelines.

Each stage emits plain column expressions, so a fitted pipeline stays one projection; fitted
state is held in params, so stages save, load and cross-validate like built-in ones.
"""

from __future__ import annotations

from pyspark import keyword_only
from pyspark.ml import Estimator, Model, Transformer
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasInputCols
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablesmith.operators.outliers import iqr_fences, zscore, zscore_stats
from tablesmith.operators.stats import mode_of


class _Cols(HasInputCols, DefaultParamsReadable, DefaultParamsWritable):
    pass


class ZeroToNull(Transformer, _Cols):
    """Treat zeros in the input columns as missing."""

    @keyword_only
    def __init__(self, inputCols=None):
        super().__init__()
        self._set(**self._input_kwargs)

    def _transform(self, df: DataFrame) -> DataFrame:
        return df.withColumns({c: F.when(F.col(c) != 0, F.col(c)) for c in self.getInputCols()})


class LogTransformer(Transformer, _Cols):
    """Replace each input column by its natural log (null for values <= 0)."""

    @keyword_only
    def __init__(self, inputCols=None):
        super().__init__()
        self._set(**self._input_kwargs)

    def _transform(self, df: DataFrame) -> DataFrame:
        return df.withColumns({c: F.log(F.col(c)) for c in self.getInputCols()})


class DropMissingRows(Transformer, _Cols):
    """Drop rows with a null in any input column (all columns when none are given)."""

    @keyword_only
    def __init__(self, inputCols=None):
        super().__init__()
        self._set(**self._input_kwargs)

    def _transform(self, df: DataFrame) -> DataFrame:
        cols = self.getOrDefault(self.inputCols) if self.isSet(self.inputCols) else None
        return df.dropna(subset=cols)


class ZScoreOutlierRemover(Transformer, _Cols):
    """Keep rows whose every |z| is at most ``threshold``, with statistics from the table being
    transformed; rows with a null in an input column are dropped."""

    threshold = Param(Params._dummy(), "threshold", "largest absolute z kept",
                      typeConverter=TypeConverters.toFloat)

    @keyword_only
    def __init__(self, inputCols=None, threshold=3.0):
        super().__init__()
        self._setDefault(threshold=3.0)
        self._set(**self._input_kwargs)

    def _transform(self, df: DataFrame) -> DataFrame:
        cols = self.getInputCols()
        stats = zscore_stats(df, cols)
        keep = F.lit(True)
        for c in cols:
            keep = keep & F.col(c).isNotNull() & (F.abs(zscore(stats, c)) <= self.getOrDefault(self.threshold))
        return df.where(keep)


class IQROutlierRemover(Estimator, _Cols):
    """Fit interquartile fences on the training table; the model drops rows with any value
    strictly outside them (nulls keep the row)."""

    factor = Param(Params._dummy(), "factor", "fence width in IQRs", typeConverter=TypeConverters.toFloat)

    @keyword_only
    def __init__(self, inputCols=None, factor=1.5):
        super().__init__()
        self._setDefault(factor=1.5)
        self._set(**self._input_kwargs)

    def _fit(self, df: DataFrame) -> "IQROutlierModel":
        cols = self.getInputCols()
        fences = df.sparkSession.range(1).select(
            iqr_fences(df, cols, self.getOrDefault(self.factor)).alias("f")).first()["f"]
        lows = [float(fences[f"lo_{c}"]) for c in cols]
        highs = [float(fences[f"hi_{c}"]) for c in cols]
        return IQROutlierModel(inputCols=cols, lows=lows, highs=highs)


class IQROutlierModel(Model, _Cols):
    lows = Param(Params._dummy(), "lows", "lower fences", typeConverter=TypeConverters.toListFloat)
    highs = Param(Params._dummy(), "highs", "upper fences", typeConverter=TypeConverters.toListFloat)

    @keyword_only
    def __init__(self, inputCols=None, lows=None, highs=None):
        super().__init__()
        self._set(**self._input_kwargs)

    def _transform(self, df: DataFrame) -> DataFrame:
        bad = F.lit(False)
        for c, lo, hi in zip(self.getInputCols(), self.getOrDefault(self.lows), self.getOrDefault(self.highs)):
            bad = bad | F.coalesce((F.col(c) < lo) | (F.col(c) > hi), F.lit(False))
        return df.where(~bad)


class ModeImputer(Estimator, _Cols):
    """Fill nulls with each column's most frequent value (ties to the smallest); works on text,
    which MLlib's ``Imputer`` rejects."""

    @keyword_only
    def __init__(self, inputCols=None):
        super().__init__()
        self._set(**self._input_kwargs)

    def _fit(self, df: DataFrame) -> "ModeImputerModel":
        modes = []
        for c in self.getInputCols():
            row = mode_of(df, c).first()
            modes.append(None if row is None else str(row["mode"]))
        return ModeImputerModel(inputCols=self.getInputCols(), fills=[m or "" for m in modes],
                                present=[m is not None for m in modes])


class ModeImputerModel(Model, _Cols):
    fills = Param(Params._dummy(), "fills", "fill value per column (as text)",
                  typeConverter=TypeConverters.toListString)
    present = Param(Params._dummy(), "present", "whether a column had any value",
                    typeConverter=TypeConverters.toList)

    @keyword_only
    def __init__(self, inputCols=None, fills=None, present=None):
        super().__init__()
        self._set(**self._input_kwargs)

    def _transform(self, df: DataFrame) -> DataFrame:
        types = dict(df.dtypes)
        out = {}
        for c, v, ok in zip(self.getInputCols(), self.getOrDefault(self.fills), self.getOrDefault(self.present)):
            if ok:
                out[c] = F.coalesce(F.col(c), F.lit(v).cast(types[c]))
        return df.withColumns(out)


class MedianImputer(Estimator, _Cols):
    """Fill nulls with each column's exact median (linear interpolation) over the training
    table; MLlib's ``Imputer`` median is approximate."""

    @keyword_only
    def __init__(self, inputCols=None):
        super().__init__()
        self._set(**self._input_kwargs)

    def _fit(self, df: DataFrame) -> "MedianImputerModel":
        from tablesmith.operators.stats import exact_quantiles

        cols = self.getInputCols()
        long = df.select(F.explode(F.array(*[
            F.struct(F.lit(c).alias("c"), F.col(c).cast("double").alias("v")) for c in cols
        ])).alias("_kv")).select("_kv.*")
        med = {r["c"]: r["m"] for r in exact_quantiles(long, "v", [0.5], "c", ["m"]).collect()}
        return MedianImputerModel(inputCols=cols, medians=[float(med.get(c) or 0.0) for c in cols],
                                  present=[c in med for c in cols])


class MedianImputerModel(Model, _Cols):
    medians = Param(Params._dummy(), "medians", "fill value per column",
                    typeConverter=TypeConverters.toListFloat)
    present = Param(Params._dummy(), "present", "whether a column had any value",
                    typeConverter=TypeConverters.toList)

    @keyword_only
    def __init__(self, inputCols=None, medians=None, present=None):
        super().__init__()
        self._set(**self._input_kwargs)

    def _transform(self, df: DataFrame) -> DataFrame:
        return df.withColumns({
            c: F.coalesce(F.col(c).cast("double"), F.lit(m))
            for c, m, ok in zip(self.getInputCols(), self.getOrDefault(self.medians),
                                self.getOrDefault(self.present)) if ok
        })


class Standardizer(Estimator, _Cols):
    """Centre and scale columns with the training mean and population deviation (a constant
    column is scaled by 1), unlike MLlib's scaler, which divides by n - 1."""

    @keyword_only
    def __init__(self, inputCols=None):
        super().__init__()
        self._set(**self._input_kwargs)

    def _fit(self, df: DataFrame) -> "StandardizerModel":
        from tablesmith.operators.scaling import fit_column_stats

        st = fit_column_stats(df, self.getInputCols())
        cols = self.getInputCols()
        return StandardizerModel(inputCols=cols, means=[float(st.mean[c] or 0.0) for c in cols],
                                 scales=[float(st.scale[c]) for c in cols])


class StandardizerModel(Model, _Cols):
    means = Param(Params._dummy(), "means", "column means", typeConverter=TypeConverters.toListFloat)
    scales = Param(Params._dummy(), "scales", "column scales", typeConverter=TypeConverters.toListFloat)

    @keyword_only
    def __init__(self, inputCols=None, means=None, scales=None):
        super().__init__()
        self._set(**self._input_kwargs)

    def _transform(self, df: DataFrame) -> DataFrame:
        return df.withColumns({
            c: (F.col(c).cast("double") - m) / s
            for c, m, s in zip(self.getInputCols(), self.getOrDefault(self.means), self.getOrDefault(self.scales))
        })

    def inverse(self, df: DataFrame) -> DataFrame:
        """Undo the scaling."""
        return df.withColumns({
            c: F.col(c) * s + m
            for c, m, s in zip(self.getInputCols(), self.getOrDefault(self.means), self.getOrDefault(self.scales))
        })
