"""Window operators on regular time series: lags, trailing statistics,
inter-quartile anomaly bands, gap-free resampling and decomposition.

Every window is ``partitionBy(series keys).orderBy(time)`` over a gap-free
grid, so frames that count rows are frames of fixed time length.  The series
keys spread work across tasks; a series is as long as its time span divided
by its step, which does not grow with the data volume.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from metricforge.functions.timecols import time_grid


def gap_free_grid(df: DataFrame, ts: str, seconds: int, by: list[str] | None = None,
                  name: str = "ts") -> DataFrame:
    """Every interval start from the first to the last ``ts`` of ``df`` (per
    ``by`` key), ``seconds`` apart.  ``ts`` must already be interval starts."""
    by = by or []
    bounds = df.groupBy(*by).agg(F.min(ts).alias("_lo"), F.max(ts).alias("_hi"))
    return bounds.select(*by, F.explode(time_grid(F.col("_lo"), F.col("_hi"), seconds)).alias(name))


def fill_grid(grid: DataFrame, values: DataFrame, on: list[str], zero_cols: list[str]) -> DataFrame:
    """Left-join values onto the grid; ``zero_cols`` become 0 where missing."""
    out = grid.join(values, on, "left")
    return out.withColumns({c: F.coalesce(F.col(c), F.lit(0)) for c in zero_cols})


def iqr_bands(series: DataFrame, by: list[str], ts: str = "ts", value: str = "value",
              a: float = 3.0, n: int = 6, smooth: str = "trailing") -> DataFrame:
    """Rolling inter-quartile anomaly band.

    q25, q75: interpolated quartiles of the previous ``n`` values (current row
    excluded), NULL unless all ``n`` exist and are non-null.  Raw bounds are
    q75 + a*IQR and q25 - a*IQR; ``top``/``bottom`` average them over the
    current and previous n - 1 rows (``smooth="trailing"``) or over a centred
    frame (``smooth="centered"``), NULL unless every bound in the frame
    exists.  ``flagged`` is a strict comparison, false when anything is NULL.
    """
    w = Window.partitionBy(*by).orderBy(ts)
    prev = w.rowsBetween(-n, -1)
    if smooth == "trailing":
        frame = w.rowsBetween(-(n - 1), 0)
    else:
        frame = w.rowsBetween(-(n // 2), (n - 1) // 2)
    frame_len = n  # both frames hold n rows
    v = F.col(value)
    q = F.percentile(v, F.array(F.lit(0.25), F.lit(0.75))).over(prev)
    full = F.count(v).over(prev) == n
    out = (series
           .withColumn("_q", F.when(full, q))
           .withColumn("q25", F.col("_q")[0])
           .withColumn("q75", F.col("_q")[1])
           .withColumn("_up", F.col("q75") + F.lit(a) * (F.col("q75") - F.col("q25")))
           .withColumn("_lo", F.col("q25") - F.lit(a) * (F.col("q75") - F.col("q25"))))
    out = (out
           .withColumn("top", F.when(F.count("_up").over(frame) == frame_len, F.avg("_up").over(frame)))
           .withColumn("bottom", F.when(F.count("_lo").over(frame) == frame_len, F.avg("_lo").over(frame)))
           .withColumn("flagged", F.coalesce((v > F.col("top")) | (v < F.col("bottom")), F.lit(False)))
           .drop("_q", "_up", "_lo"))
    return out


def relative_change(value: str, by: list[str], ts: str = "ts") -> Column:
    """|1 - value / previous value|; NULL when either is NULL or previous is 0."""
    prev = F.lag(value).over(Window.partitionBy(*by).orderBy(ts))
    return F.when(prev != 0, F.abs(F.lit(1.0) - F.col(value) / prev))


def lags(df: DataFrame, col: str, n: int, by: list[str], ts: str = "ts", prefix: str = "lag_") -> DataFrame:
    """``lag_1`` ... ``lag_n`` of ``col`` per series (NULL before the series starts)."""
    w = Window.partitionBy(*by).orderBy(ts)
    return df.withColumns({f"{prefix}{k}": F.lag(col, k).over(w) for k in range(1, n + 1)})


def trailing_mean(col: str, n: int, by: list[str], ts: str = "ts") -> Column:
    """Mean of the previous ``n`` values, current row excluded; NULL until
    all ``n`` exist."""
    frame = Window.partitionBy(*by).orderBy(ts).rowsBetween(-n, -1)
    return F.when(F.count(col).over(frame) == n, F.avg(col).over(frame))
