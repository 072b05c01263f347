"""Trend estimation for each monthly index, and the common factor of each publisher's indices.

Both are small linear algebra problems, one per series or publisher. Spark aggregates each input to
one row per month, which bounds its size, and solves the problems in parallel.
"""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    array_min,
    array_size,
    arrays_zip,
    col,
    collect_list,
    inline,
    pandas_udf,
    posexplode,
    sort_array,
    struct,
)

from macrofeeds.functions.dates import month_index
from macrofeeds.plans.feeds.pmi import SERIES_BY_CODE
from macrofeeds.plans.histories.indices import (
    NEUTRAL_PMI_LEVEL,
    build_monthly_panel,
    get_monthly_values,
)
from macrofeeds.plans.histories.stored import load_index_history
from macrofeeds.session import materialize
from macrofeeds.workspace import Workspace

MONTHLY_SMOOTHING = 14_400
MIN_TREND_MONTHS = 3
MIN_FACTOR_MONTHS = 24
INDICES = list(SERIES_BY_CODE.values())
WEIGHTS_SCHEMA = ", ".join(["host string", *[f"{index} double" for index in INDICES]])


def hodrick_prescott_trend(values: np.ndarray, smoothing: float) -> np.ndarray:
    """Compute the trend of evenly spaced `values`, giving missing values (NaN) zero weight.

    The normal equations are pentadiagonal, so banded Gaussian elimination takes linear time.
    """
    n, is_observed = len(values), ~np.isnan(values)
    mean = values[is_observed].mean()
    penalties = np.full(n - 2, float(smoothing))
    main_diag = [*(is_observed + np.convolve(penalties, [1, 4, 1])), 1.0, 1.0]
    off_diag1 = [*np.convolve(penalties, [-2, -2]), 0.0, 0.0]
    off_diag2 = [*penalties, 0.0, 0.0]
    trend = [*np.where(is_observed, values - mean, 0.0), 0.0, 0.0]
    for row in range(n):
        multiplier1 = off_diag1[row] / main_diag[row]
        multiplier2 = off_diag2[row] / main_diag[row]
        main_diag[row + 1] -= multiplier1 * off_diag1[row]
        off_diag1[row + 1] -= multiplier1 * off_diag2[row]
        main_diag[row + 2] -= multiplier2 * off_diag2[row]
        trend[row + 1] -= multiplier1 * trend[row]
        trend[row + 2] -= multiplier2 * trend[row]
    for row in reversed(range(n)):
        trend[row] -= off_diag1[row] * trend[row + 1] + off_diag2[row] * trend[row + 2]
        trend[row] /= main_diag[row]
    return mean + np.array(trend[:n])


def pmi_trend(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute each index's Hodrick-Prescott trend, which also interpolates missing months."""

    @pandas_udf("actual array<double>, trend array<double>")
    def fit_trends(months: pd.Series, actuals: pd.Series) -> pd.DataFrame:
        grids = [np.full(np.ptp(month_indexes) + 1, np.nan) for month_indexes in months]
        for grid, month_indexes, values in zip(grids, months, actuals):
            grid[month_indexes - month_indexes.min()] = values
        trends = [hodrick_prescott_trend(grid, MONTHLY_SMOOTHING) for grid in grids]
        return pd.DataFrame({"actual": grids, "trend": trends})

    reading = struct(month_index(col("month")).alias("month"), "actual")
    return (
        get_monthly_values(load_index_history(Workspace(spark, data_dir, out_dir)))
        .groupBy("url")
        .agg(F.min("month").alias("start"), collect_list(reading).alias("readings"))
        .where(array_size("readings") >= MIN_TREND_MONTHS)
        .withColumn("fit", fit_trends("readings.month", "readings.actual"))
        .select("url", "start", posexplode(arrays_zip("fit.actual", "fit.trend")))
        .select(
            "url", add_months("start", "pos").alias("month"), "col.actual", "col.trend"
        )
    )


def first_principal_component(panel: np.ndarray) -> dict:
    """Compute the first principal component of the standardized columns.

    The sign is chosen so that the weights have a positive sum.
    """
    scaled = panel / np.abs(panel).max(axis=0)
    standardized = (scaled - scaled.mean(axis=0)) / scaled.std(axis=0, ddof=1)
    eigenvalues, eigenvectors = np.linalg.eigh(standardized.T @ standardized)
    weights = eigenvectors[:, -1] * (1 if eigenvectors[:, -1].sum() > 0 else -1)
    explained_variance_ratio = min(eigenvalues[-1] / eigenvalues.sum(), 1.0)
    return {
        "weights": weights,
        "explained": explained_variance_ratio,
        "scores": standardized @ weights,
    }


def pmi_common_factor(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute a monthly activity factor per publisher: 50 plus its first principal component.

    A publisher needs at least 24 months with all six indices present, and no index may be constant.
    Each publisher's weights are written to a table.
    """
    workspace = Workspace(spark, data_dir, out_dir)

    @pandas_udf("weights array<double>, explained double, scores array<double>")
    def fit_pca(panels: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(
            [first_principal_component(np.stack(panel)) for panel in panels]
        )

    all_indices_vary = array_min(
        array(*[F.min(index) < F.max(index) for index in INDICES])
    )
    monthly_panel = sort_array(
        collect_list(struct("month", array(*INDICES).alias("indices")))
    )
    fitted_df = materialize(
        build_monthly_panel(
            load_index_history(workspace).where(col("url").like("%/%.json"))
        )
        .dropna()
        .groupBy("host")
        .agg(monthly_panel.alias("panel"), all_indices_vary.alias("varying"))
        .where(col("varying") & (array_size("panel") >= MIN_FACTOR_MONTHS))
        .select("host", "panel.month", fit_pca("panel.indices").alias("fit"))
    )
    weight_cols = [
        col("fit.weights")[i].alias(index) for i, index in enumerate(INDICES)
    ]
    workspace.table("pmi_common_factor/weights", WEIGHTS_SCHEMA).replace(
        fitted_df.select("host", *weight_cols)
    )
    scored_df = fitted_df.select(
        "host", "fit.explained", inline(arrays_zip("month", "fit.scores"))
    )
    factor = (col("scores") + NEUTRAL_PMI_LEVEL).alias("factor")
    return scored_df.select("host", "month", factor, "explained")


JOBS = (pmi_trend, pmi_common_factor)
