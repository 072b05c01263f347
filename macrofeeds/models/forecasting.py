"""Forecasting with one linear model pooled across all series, backtested on the end of each.

The model predicts the change from the last known value, using the differences between that value
and means over earlier windows. This makes series of any level comparable and lets short series
benefit from the history of long ones.
"""

from collections.abc import Mapping, Sequence

from pyspark.ml import Pipeline
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    avg,
    coalesce,
    col,
    collect_list,
    datediff,
    forall,
    last,
    sort_array,
    when,
    zeroifnull,
)

from macrofeeds.functions.arrays import median_of_sorted
from macrofeeds.functions.numbers import is_finite
from macrofeeds.operators.calendar import day_range_window, month_range_window
from macrofeeds.plans.histories.indices import get_monthly_values
from macrofeeds.plans.histories.levels import SERIES_KEYS, get_daily_levels
from macrofeeds.plans.histories.stored import LEVEL_HISTORY, load_index_history
from macrofeeds.session import materialize
from macrofeeds.workspace import Workspace

HOLDOUT_MONTHS = 12
HOLDOUT_DAYS = 90
HORIZON_DAYS = 30
WARM_UP_DAYS = 500
UNBOUNDED_PRECEDING = Window.unboundedPreceding


def _backtest(
    workspace: Workspace,
    job: str,
    examples: DataFrame,
    keys: Sequence[str],
    features: Mapping[str, Column],
) -> DataFrame:
    """Fit and save a model on the `examples` that are not `held_out`, and predict the holdout set.

    Features that are null for lack of history are filled with zero. If there is no training data,
    the prediction falls back to the `baseline`.
    """
    baseline = col("baseline")
    examples = materialize(
        examples.withColumns(
            {name: zeroifnull(value) for name, value in features.items()}
        )
        .where(baseline.isNotNull())
        .select(*keys, "actual", "baseline", "held_out", *features)
        .withColumn("change", col("actual") - baseline)
    )
    all_finite = forall(
        array("change", *features), lambda value: is_finite(value * value)
    )
    train_df = examples.where(~col("held_out") & all_finite)
    holdout_df = examples.where("held_out")
    if train_df.isEmpty():
        return holdout_df.select(
            *keys, "actual", "baseline", baseline.alias("predicted")
        )
    stages = [
        VectorAssembler(
            inputCols=list(features), outputCol="features", handleInvalid="keep"
        ),
        LinearRegression(labelCol="change", solver="normal", regParam=0.05),
    ]
    model = Pipeline(stages=stages).fit(train_df)
    workspace.save_model(job, model)
    # Distributed floating-point sums are order-dependent; round to six decimals for reproducibility.
    predicted = F.round(baseline + col("prediction"), 6)
    predicted = (
        when(is_finite(predicted), predicted).otherwise(baseline).alias("predicted")
    )
    return model.transform(holdout_df).select(*keys, "actual", "baseline", predicted)


def pmi_next_reading(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Backtest one-month-ahead forecasts on the last twelve months of each index."""
    workspace = Workspace(spark, data_dir, out_dir)

    def rolling_mean(start: int, end: int) -> Column:
        return avg("actual").over(month_range_window(["url"]).rangeBetween(start, end))

    last_month = F.max("month").over(Window.partitionBy("url"))
    examples = get_monthly_values(load_index_history(workspace)).withColumns(
        {
            "baseline": rolling_mean(-1, -1),
            "held_out": col("month") > add_months(last_month, -HOLDOUT_MONTHS),
        }
    )
    baseline = col("baseline")
    features = {
        "month_before": rolling_mean(-2, -2) - baseline,
        "last_quarter": rolling_mean(-3, -1) - baseline,
        "last_year": rolling_mean(-12, -1) - baseline,
        "long_run": rolling_mean(UNBOUNDED_PRECEDING, -1) - baseline,
    }
    return _backtest(
        workspace, "pmi_next_reading", examples, ["url", "month"], features
    )


def reservoir_level_forecast(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Backtest 30-day-ahead forecasts on the last 90 days of each level series with enough history."""
    workspace = Workspace(spark, data_dir, out_dir)
    day_window = day_range_window(SERIES_KEYS)
    series_window = Window.partitionBy(*SERIES_KEYS)

    def rolling_mean(start: int, end: int) -> Column:
        return avg("level").over(day_window.rangeBetween(start, end))

    def rolling_median(start: int, end: int) -> Column:
        return median_of_sorted(
            sort_array(collect_list("level").over(day_window.rangeBetween(start, end)))
        )

    cutoff = -HORIZON_DAYS
    examples = get_daily_levels(LEVEL_HISTORY.read(workspace)).withColumns(
        {
            "actual": col("level"),
            "baseline": last("level").over(
                day_window.rangeBetween(UNBOUNDED_PRECEDING, cutoff)
            ),
            "held_out": datediff(F.max("day").over(series_window), "day")
            < HOLDOUT_DAYS,
            "age_days": datediff("day", F.min("day").over(series_window)),
            # Use a median because the last known reading may be a collection error.
            "recent": rolling_median(cutoff - 4, cutoff),
        }
    )
    recent_level = coalesce("recent", "baseline")
    features = {
        "spike": recent_level - col("baseline"),
        "last_month": rolling_mean(cutoff - 40, cutoff - 20) - recent_level,
        "last_quarter": rolling_mean(cutoff - 100, cutoff - 80) - recent_level,
        "long_run": rolling_mean(UNBOUNDED_PRECEDING, cutoff) - recent_level,
        "same_season": rolling_mean(-380, -350)
        - rolling_mean(-380 + cutoff, -350 + cutoff),
        "opposite_season": rolling_mean(-197, -167)
        - rolling_mean(-197 + cutoff, -167 + cutoff),
    }
    keys = [*SERIES_KEYS, "day", "age_days"]
    predictions = _backtest(
        workspace, "reservoir_level_forecast", examples, keys, features
    )
    return predictions.where(col("age_days") >= WARM_UP_DAYS).drop("age_days")


JOBS = (pmi_next_reading, reservoir_level_forecast)
