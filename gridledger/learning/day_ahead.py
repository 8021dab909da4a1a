"""Day-ahead price forecasting and cheap-hour classification.

Both models are linear and shared by all zones. Prices are normalized by each zone's recent price
level, so the models generalize across periods and zones with different volatility and prices.
"""

import logging
import math

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.ml.util import MLWritable
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridledger.functions.numeric import array_mean, percent, zero_if_null
from gridledger.functions.times import (
    HOURS_OF_DAY,
    add_hours,
    date_key,
    is_weekend,
    utc_midnight,
)
from gridledger.models.current import COMPARISON_DECIMALS, build_daily_price_curves
from gridledger.models.views import Views
from gridledger.operators.ordered import rows_before
from gridledger.sinks.scratch import materialize
from gridledger.sinks.store import Store
from gridledger.sinks.table import collect_date_keys

log = logging.getLogger(__name__)

HISTORY_DAYS = 28
CHEAP_HOURS = 7
# The most recent 1 / DAYS_PER_TEST_DAY of all days is held out as the test set.
DAYS_PER_TEST_DAY = 5

# Added to a zone's price level to keep normalized values stable when prices are near 0.
LEVEL_FLOOR_EUR = 5.0
# Time constant, in hours, of the exponential decay of last night's deviation from the baseline.
FADE_HOURS = 8
# Clipping bound for normalized features and labels, since a spike is a poor predictor of other hours.
SPIKE_LIMIT = 1.5
RIDGE_PENALTY = 1e-4


def _with_baseline_prices(curves: DataFrame) -> DataFrame:
    """Add the baseline `usual`: each hour's rolling mean over the zone's prior days with prices.

    The current day is excluded. The mean uses the difference of two cumulative sums, so its cost
    doesn't grow with the window size.
    """
    zone_window = Window.partitionBy("bidding_zone").orderBy("utc_day")
    prior_window = rows_before(["bidding_zone"], ["utc_day"])
    cumulative_cols = {
        name: F.array(
            *(agg_fn(F.col("prices")[hour]).over(prior_window) for hour in HOURS_OF_DAY)
        )
        for name, agg_fn in {"sums": F.sum, "counts": F.count}.items()
    }

    def rolling_total(name: str) -> Column:
        lagged_totals = F.coalesce(
            F.lag(name, HISTORY_DAYS).over(zone_window), F.array()
        )
        return F.zip_with(
            name, lagged_totals, lambda total, lagged: total - F.zeroifnull(lagged)
        )

    baseline = F.zip_with(rolling_total("sums"), rolling_total("counts"), F.try_divide)
    return curves.withColumns(cumulative_cols).select(
        *curves.columns, baseline.alias("usual")
    )


def hours_with_history(curves: DataFrame) -> DataFrame:
    """Return one row per priced hour, with features from prior days and an `is_test` flag."""
    days = sorted(collect_date_keys(curves, "utc_day"))
    first_test_day = days[-math.ceil(len(days) / DAYS_PER_TEST_DAY)] if days else 0

    zone_window = Window.partitionBy("bidding_zone").orderBy("utc_day")
    is_consecutive = F.lag("utc_day").over(zone_window) == F.date_sub("utc_day", 1)
    deviations = F.array_compact(
        F.zip_with("yesterday", "usual", lambda price, mean: price - mean)
    )
    ranked_hours = F.sort_array(F.transform("prices", _price_hour_sort_key))
    previous_day_prices = F.when(is_consecutive, F.lag("prices").over(zone_window))
    with_baseline = _with_baseline_prices(
        curves.withColumn("yesterday", previous_day_prices)
    )
    daily_features = with_baseline.withColumns(
        {
            "usual_mean": array_mean("usual"),
            "level": zero_if_null(array_mean(F.transform("usual", F.abs)))
            + LEVEL_FLOOR_EUR,
            "day_departure": array_mean(deviations),
            "night_departure": F.try_element_at(deviations, F.lit(-1)),
            "last_cheap": ranked_hours[CHEAP_HOURS - 1],
            "is_test": date_key("utc_day") >= first_test_day,
        }
    )
    return (
        materialize(daily_features)
        .select("*", F.posexplode("prices").alias("hour", "actual_eur"))
        .filter(F.col("actual_eur").isNotNull())
        .withColumns(
            {
                "hour_start": add_hours(utc_midnight("utc_day"), F.col("hour")),
                "naive_eur": F.get("yesterday", "hour"),
                "usual_eur": F.get("usual", "hour"),
            }
        )
    )


def _price_hour_sort_key(price: Column, hour: Column) -> Column:
    return F.struct(price.alias("price"), hour.alias("hour"))


def _scale_and_clip(difference: Column) -> Column:
    ratio = zero_if_null(difference / F.col("level"))
    return F.greatest(F.lit(-SPIKE_LIMIT), F.least(ratio, F.lit(SPIKE_LIMIT)))


def feature_columns() -> list[Column]:
    """Return the model features. To avoid leakage, none uses prices from the target day."""
    shape = _scale_and_clip(F.col("usual_eur") - F.col("usual_mean"))
    same_hour_dev = _scale_and_clip(F.col("naive_eur") - F.col("usual_eur"))
    day_dev = _scale_and_clip(F.col("day_departure"))
    night_dev = _scale_and_clip(F.col("night_departure"))
    decay = F.exp(-F.col("hour") / FADE_HOURS)
    weekend = is_weekend("utc_day").cast("double")
    after_weekend = is_weekend(F.date_sub("utc_day", 1)).cast("double")
    return [
        *(shape, same_hour_dev, decay),
        *(day_dev, day_dev * decay, night_dev, night_dev * decay),
        *(
            weekend,
            weekend * shape,
            after_weekend,
            after_weekend * shape,
            after_weekend * decay,
        ),
    ]


def _training_set(
    examples: DataFrame, label: Column, neutral_labels: list[float]
) -> DataFrame:
    """Label the examples and add zero-vector rows, so an empty history yields a neutral model."""
    num_features = len(feature_columns())
    neutral_rows = examples.sparkSession.range(1, numPartitions=1).select(
        array_to_vector(F.lit([0.0] * num_features)), F.explode(F.lit(neutral_labels))
    )
    return examples.select("features", label.cast("double").alias("label")).union(
        neutral_rows
    )


def _load_hourly_features(spark: SparkSession, data_dir: str) -> DataFrame:
    curves = materialize(
        build_daily_price_curves(Views(spark, data_dir).hourly_prices())
    )
    features = array_to_vector(F.array(*feature_columns()))
    return hours_with_history(curves).withColumn("features", features)


def _save_model(store: Store, name: str, model: MLWritable, metrics: DataFrame) -> None:
    """Save a model to a new directory and publish its test metrics along with the model path."""
    path = store.new_folder("models", name)
    model.save(path)
    stored = store.publish(
        "models", f"{name}_scores", metrics.withColumn("model_path", F.lit(path))
    )
    log.info("%s on held-out days: %s", name, stored.first().asDict())


def price_forecast(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Forecast each held-out day's hourly prices, alongside a naive previous-day forecast."""
    baseline = F.coalesce("usual_eur", "naive_eur")
    features = _load_hourly_features(spark, data_dir).filter(
        F.col("naive_eur").isNotNull()
    )
    deviation = _scale_and_clip(F.col("actual_eur") - baseline)
    regression = LinearRegression(
        solver="normal", regParam=RIDGE_PENALTY, standardization=False
    )
    model = regression.fit(
        _training_set(features.filter("not is_test"), deviation, [0.0])
    )

    forecast = model.transform(features.filter("is_test")).select(
        "bidding_zone",
        "hour_start",
        "actual_eur",
        "naive_eur",
        (baseline + F.col("prediction") * F.col("level")).alias("predicted_eur"),
    )
    metrics = forecast.agg(
        F.avg(F.abs(F.col("predicted_eur") - F.col("actual_eur"))).alias(
            "model_error_eur"
        ),
        F.avg(F.abs(F.col("naive_eur") - F.col("actual_eur"))).alias("naive_error_eur"),
    )
    _save_model(Store(spark, out_dir), "price_forecast", model, metrics)
    return forecast


def _score_held_out_hours(store: Store, data_dir: str) -> DataFrame:
    """Fit and save the cheap-hour classifier, and score the hours of the complete test days."""
    is_cheap = _price_hour_sort_key(F.col("actual_eur"), F.col("hour")) <= F.col(
        "last_cheap"
    )
    features = _load_hourly_features(store.spark, data_dir).filter("is_complete")
    regression = LogisticRegression(regParam=RIDGE_PENALTY, tol=1e-4)
    model = regression.fit(
        _training_set(features.filter("not is_test"), is_cheap, [0.0, 1.0])
    )

    predictions = model.transform(features.filter("is_test")).select(
        "bidding_zone",
        "utc_day",
        "hour_start",
        "actual_eur",
        is_cheap.alias("is_cheap"),
        vector_to_array("probability")[1].alias("cheap_score"),
    )
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="cheap_score", numBins=0)
    auc = evaluator.evaluate(
        predictions.withColumn("label", F.col("is_cheap").cast("double"))
    )
    metrics = store.spark.range(1, numPartitions=1).select(
        F.lit(auc).alias("area_under_roc")
    )
    _save_model(store, "cheap_hour_classifier", model, metrics)
    return predictions


def cheap_hour_classifier(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Predict a day ahead the probability that each held-out hour is among its day's 7 cheapest."""
    return _score_held_out_hours(Store(spark, out_dir), data_dir).drop(
        "utc_day", "actual_eur"
    )


def load_shift_backtest(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Backtest the cost of running flexible load in the hours predicted to be cheapest.

    The cost mart picks cheap hours in hindsight. `captured_pct` is the percentage of that optimal
    saving that the day-ahead plan achieved on the held-out days.
    """
    score_window = Window.partitionBy("bidding_zone", "utc_day").orderBy(
        F.desc("cheap_score"), "hour_start"
    )
    price = F.col("actual_eur")
    flat = F.avg(price)
    planned, hindsight = (
        F.avg(F.when(F.col(flag), price)) for flag in ("is_planned", "is_cheap")
    )
    max_saving = F.round(flat - hindsight, COMPARISON_DECIMALS)
    return (
        _score_held_out_hours(Store(spark, out_dir), data_dir)
        .withColumn("is_planned", F.row_number().over(score_window) <= CHEAP_HOURS)
        .groupBy("bidding_zone")
        .agg(
            F.count("*").alias("hour_count"),
            flat.alias("flat_price_eur"),
            planned.alias("planned_price_eur"),
            hindsight.alias("hindsight_price_eur"),
            percent(flat - planned, max_saving).alias("captured_pct"),
        )
    )
