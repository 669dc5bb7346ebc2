"""One-month-ahead popularity forecasting, using a single linear model over the recent readings of all tracks."""

from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    greatest,
    lead,
    least,
    lit,
    log,
    row_number,
    when,
)

from tunelake.functions.dates import month_index
from tunelake.functions.missing import clip, null_to_zero
from tunelake.functions.vectors import total
from tunelake.models.training import L2_REG_PARAM, Predictor
from tunelake.plans.readings import (
    is_valid_snapshot,
    get_reading_series,
    timeline_window,
)
from tunelake.runtime.scratch import materialize, stores_result

_LOOKBACK_READINGS = 5
# An increase of more than this many points between consecutive readings decays faster than a normal increase.
_SPIKE_THRESHOLD = 8


def _clip_popularity(column_name: str) -> Column:
    return clip(col(column_name).cast("double"), 0, 100)


def _build_series(track_snapshots: DataFrame, target_month: Column) -> DataFrame:
    """Build the popularity time series. Tracks missing the target month get a null row so they are forecast too."""
    month = col("snapshot_month")
    ends_before_target = lead(month).over(timeline_window()).isNull() & (
        month < target_month
    )
    return (
        get_reading_series(track_snapshots)
        .withColumn(
            "months",
            when(ends_before_target, array(month, target_month)).otherwise(
                array(month)
            ),
        )
        .withColumn("month", explode("months"))
        .select("id", "month", when(col("month") == month, col("popularity")))
        .toDF("id", "snapshot_month", "popularity")
    )


def _add_lag_features(series_df: DataFrame) -> DataFrame:
    """Add lag features from earlier readings, dropping each track's first row."""
    month = month_index("snapshot_month")
    lag_columns = {
        f"older_{lag}": F.lag("popularity", lag + 1)
        for lag in range(1, _LOOKBACK_READINGS + 1)
    }
    return series_df.select(
        col("id").alias("track_id"),
        "snapshot_month",
        F.lag("popularity").over(timeline_window()).alias("last_popularity"),
        col("popularity").alias("actual_popularity"),
        (month - F.lag(month).over(timeline_window())).alias("months_ahead"),
        row_number().over(timeline_window()).alias("position"),
        *[
            column.over(timeline_window()).alias(name)
            for name, column in lag_columns.items()
        ],
    ).filter(col("last_popularity").isNotNull())


def _build_features() -> list[Column]:
    latest = _clip_popularity("last_popularity")
    deltas = [
        null_to_zero(latest - _clip_popularity(f"older_{lag}"))
        for lag in range(1, _LOOKBACK_READINGS + 1)
    ]
    delta_from_mean = total(deltas) / least(
        col("position") - 1, lit(_LOOKBACK_READINGS + 1)
    )
    spike = greatest(deltas[0] - _SPIKE_THRESHOLD, lit(0))
    return [
        latest,
        delta_from_mean,
        log("months_ahead"),
        1 / col("position"),
        *deltas,
        spike,
    ]


@stores_result
def forecast_popularity(track_snapshots: DataFrame) -> DataFrame:
    """Forecast the latest month's popularity for every track with a prior reading, training on earlier months only."""
    latest_month = (
        track_snapshots.filter(is_valid_snapshot())
        .agg(F.max("snapshot_month"))
        .first()[0]
    )
    month = col("snapshot_month")
    target_month = lit(latest_month).cast("date")
    lagged_df = materialize(
        _add_lag_features(_build_series(track_snapshots, target_month))
    )

    delta = _clip_popularity("actual_popularity") - _clip_popularity("last_popularity")
    train_df = lagged_df.filter(month < target_month).select(
        array(*_build_features()).alias("inputs"), delta.alias("label")
    )
    model = Predictor.fit(LinearRegression(regParam=L2_REG_PARAM), train_df)
    forecast = clip(
        _clip_popularity("last_popularity") + model.linear_score(_build_features()),
        0,
        100,
    )
    return lagged_df.filter(month == target_month).select(
        "track_id",
        month,
        "last_popularity",
        "actual_popularity",
        forecast.alias("forecast_popularity"),
    )
