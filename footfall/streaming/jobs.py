"""File-based streaming jobs. Each job processes all available data, stops, and returns its output table.

Rerun a job with the same ``output`` to resume after an interruption or to process new files. A rerun is rejected if
its settings would change the result. To run a job continuously, build its flow with
:mod:`footfall.streaming.flows` and start it directly.
"""

from pyspark.sql import DataFrame, SparkSession

from footfall.defaults import HOLDOUT_HORIZON, NEXT_HOURS_HORIZON, TRAINING_DAYS
from footfall.models.forecaster import Forecaster
from footfall.models.learners import Learner, resolve_learner
from footfall.models.matrix import is_forecast_row
from footfall.operators.features import STANDARD, select_rows_for_grid_fill
from footfall.operators.rules import rule_forecast
from footfall.periods import DaySelection, Horizon
from footfall.plans.outputs import require_same_settings
from footfall.plans.shared import prepare_training, read_routes
from footfall.sources import files
from footfall.sources.inputs import Inputs, read_table, get_feed_times
from footfall.sources.schemas import CHECKS, FLIGHTS, GATES, READINGS, UPDATES
from footfall.sources.workspace import output_path
from footfall.streaming import flows
from footfall.streaming.feeds import BatchingConfig, open_feed


def stream_slot_rollup(
    spark: SparkSession,
    inputs: Inputs,
    batching: BatchingConfig = BatchingConfig(),
    output: str | None = None,
) -> DataFrame:
    """Incrementally aggregate Wi-Fi readings into ten-minute slots."""
    folder = output_path(spark, output, "stream_slot_rollup")
    return flows.build_slot_rollup_flow(
        open_feed(spark, inputs, READINGS, folder, batching), folder
    ).drain()


def stream_dedupe_readings(
    spark: SparkSession,
    inputs: Inputs,
    batching: BatchingConfig = BatchingConfig(),
    output: str | None = None,
) -> DataFrame:
    """Deduplicate incoming readings across all batches and quarantine invalid ones."""
    folder = output_path(spark, output, "stream_dedupe_readings")
    return flows.build_deduplication_flow(
        open_feed(spark, inputs, READINGS, folder, batching), folder
    ).drain()


def stream_tod_forecast(
    spark: SparkSession,
    inputs: Inputs,
    horizon: Horizon = NEXT_HOURS_HORIZON,
    batching: BatchingConfig = BatchingConfig(),
    output: str | None = None,
) -> DataFrame:
    """Update the main time-of-day forecast as Wi-Fi readings arrive."""
    folder = output_path(spark, output, f"stream_tod_forecast_{horizon.name}")
    return flows.build_tod_forecast_flow(
        open_feed(spark, inputs, READINGS, folder, batching), horizon, folder
    ).drain()


def stream_flight_lead_counts(
    spark: SparkSession,
    inputs: Inputs,
    batching: BatchingConfig = BatchingConfig(),
    output: str | None = None,
) -> DataFrame:
    """Update upcoming departure counts per area as flight records arrive. Records are additive, not upserts."""
    folder = output_path(spark, output, "stream_flight_lead_counts")
    times = get_feed_times(inputs)
    require_same_settings(spark, folder, times=times)
    flights = open_feed(spark, inputs, FLIGHTS, folder, batching)
    return flows.flight_lead_counts(
        flights, read_table(spark, inputs, GATES), folder, times=times
    ).drain()


def stream_security_rate(
    spark: SparkSession,
    inputs: Inputs,
    batching: BatchingConfig = BatchingConfig(),
    output: str | None = None,
) -> DataFrame:
    """Update each area's security rate as checks arrive, using a startup snapshot of flights and gates."""
    folder = output_path(spark, output, "stream_security_rate")
    times = get_feed_times(inputs)
    require_same_settings(spark, folder, times=times)
    checks = open_feed(spark, inputs, CHECKS, folder, batching)
    return flows.security_rate(
        checks, read_routes(spark, inputs), folder, times
    ).drain()


def stream_slots_with_security_rate(
    spark: SparkSession,
    inputs: Inputs,
    batching: BatchingConfig = BatchingConfig(),
    output: str | None = None,
) -> DataFrame:
    """Join the Wi-Fi and security streams to enrich each access point's slots with its area's security rate."""
    folder = output_path(spark, output, "stream_slots_with_security_rate")
    times = get_feed_times(inputs)
    require_same_settings(spark, folder, times=times)
    readings, checks = (
        open_feed(spark, inputs, name, folder, batching) for name in (READINGS, CHECKS)
    )
    return flows.build_security_rate_flow(
        readings, checks, read_routes(spark, inputs), folder, times
    ).drain()


def stream_forecast_error(
    spark: SparkSession,
    inputs: Inputs,
    horizon: Horizon = NEXT_HOURS_HORIZON,
    batching: BatchingConfig = BatchingConfig(),
    output: str | None = None,
) -> DataFrame:
    """Evaluate the main forecast per area as readings for its horizon arrive in ``wifi_updates``.

    The forecast is generated once from ``wifi_readings`` and reused on restart.
    """
    folder = output_path(spark, output, f"stream_forecast_error_{horizon.name}")
    forecast_path = files.join(folder, "issued_forecast")
    if not files.is_complete(spark, forecast_path):
        forecast = rule_forecast(
            read_table(spark, inputs, READINGS), horizon, "tod_mean"
        )
        forecast.write.parquet(files.prepare_output_path(spark, forecast_path))
        files.mark_complete(spark, forecast_path)
    updates = open_feed(spark, inputs, UPDATES, folder, batching)
    return flows.build_forecast_error_flow(
        updates, spark.read.parquet(forecast_path), horizon, folder
    ).drain()


def stream_model_forecast(
    spark: SparkSession,
    inputs: Inputs,
    model: str | Learner = "forest",
    horizon: Horizon = HOLDOUT_HORIZON,
    days: DaySelection = TRAINING_DAYS,
    batching: BatchingConfig = BatchingConfig(),
    output: str | None = None,
) -> DataFrame:
    """Rescore the forecast grid with a trained model as security checks arrive.

    The model is trained once before streaming starts and reloaded on restart. ``batch_prediction`` uses the checks
    available at training time, for comparison with the streaming ``prediction``.
    """
    learner = resolve_learner(model)
    folder = output_path(spark, output, f"stream_model_forecast_{horizon.name}")
    times = get_feed_times(inputs)
    require_same_settings(spark, folder, model=learner, days=days, times=times)
    model_path = files.join(folder, "model")
    grid_path = files.join(folder, "grid")
    if files.is_complete(spark, grid_path):
        forecaster = Forecaster.load(spark, model_path)
    else:
        features, training_data = prepare_training(
            spark, inputs, horizon, days, STANDARD, learner.validation_rows()
        )
        forecaster = Forecaster.fit(training_data, learner, STANDARD, days)
        forecaster.save(spark, model_path)
        grid_features = forecaster.predict(
            select_rows_for_grid_fill(features), "batch_prediction"
        )
        grid_features.drop("security_rate").write.parquet(
            files.prepare_output_path(spark, grid_path)
        )
        files.mark_complete(spark, grid_path)

    grid_features = spark.read.parquet(grid_path)
    checks = open_feed(spark, inputs, CHECKS, folder, batching)
    forecast = flows.build_model_forecast_flow(
        checks, read_routes(spark, inputs), forecaster, grid_features, folder, times
    ).drain()
    batch_predictions = grid_features.filter(is_forecast_row()).select(
        "ap_tag", "slot", "batch_prediction"
    )
    return forecast.join(batch_predictions, ["ap_tag", "slot"]).select(
        *forecast.columns, "batch_prediction"
    )
