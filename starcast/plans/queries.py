"""End-to-end batch jobs that run on a folder of typed tables and its next delivery.

Each job writes to `output`, which defaults to scratch storage, and returns what it wrote. Jobs
that fit boosted models use the quick preset unless `settings` overrides it.
"""

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starcast.features.sides import SideTables
from starcast.models.baselines import ProfileModel
from starcast.models.settings import FULL, QUICK, BlendSettings
from starcast.operators.stacking import stack_tables
from starcast.plans import continued
from starcast.plans.resumable import ResumableRun
from starcast.session import run_concurrently
from starcast.sources import delivery
from starcast.sources.delivery import open_delivery
from starcast.sources.predictions import read_predictions_csv, write_predictions_csv
from starcast.sources.tables import open_dataset
from starcast.storage import files
from starcast.storage.scratch import create_scratch_folder, write_scratch_table

DELIVERY = "delivery"
# The merge queries submit the delivery this many times to simulate scheduler retries.
ATTEMPTS = 2


def write_predictions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the profile model's predictions to CSV in request order, and read them back."""
    dataset = open_dataset(spark, data_dir)
    path = output or create_scratch_folder(spark, "predictions")
    write_predictions_csv(ProfileModel.of(dataset).predict(dataset.requests), path)
    return read_predictions_csv(spark, path)


def resume_stopped_run(
    spark: SparkSession,
    data_dir: str,
    settings: BlendSettings = QUICK,
    output: str | None = None,
) -> DataFrame:
    """Stop the job after model A, then resume it from the same working directory."""
    work_dir = output or create_scratch_folder(spark, "run")
    ResumableRun(spark, data_dir, work_dir, settings).start(stop_after="model_a")
    resumed_run = ResumableRun(spark, data_dir, work_dir, settings)
    resumed_run.start()
    return resumed_run.predictions()


def continue_training(
    spark: SparkSession,
    data_dir: str,
    settings: BlendSettings = QUICK,
    output: str | None = None,
) -> DataFrame:
    """Save model B, extend it on only the delivered ratings, and return both stages' RMSE curves.

    The default learning rate applies to every tree, including the first, regardless of the preset.
    """
    dataset = open_dataset(spark, data_dir)
    folder = output or create_scratch_folder(spark, "models")
    fit_settings = replace(settings.model_b, learning_rate=FULL.model_b.learning_rate)
    side_tables = SideTables.of(dataset).computed_once()
    holdout_df = write_scratch_table(
        side_tables.attach(dataset.labelled_requests), "held-out"
    )
    new_dataset = (
        open_delivery(spark, data_dir, [delivery.TRAINING_FILE]).parsed_once().dataset()
    )
    base_dir = files.join(folder, "base")
    update_dir = files.join(folder, "update")
    curves = {
        "base": continued.train_stage(
            dataset.ratings, side_tables, holdout_df, fit_settings, base_dir
        ),
        "update": continued.train_stage(
            new_dataset.ratings,
            side_tables,
            holdout_df,
            fit_settings,
            update_dir,
            start_from=base_dir,
        ),
    }
    return stack_tables(
        curve.select(F.lit(k).alias("stage"), "*") for k, curve in curves.items()
    )


def _if_delivered(column: str, default: object) -> Column:
    """Return `column` for rows written by the delivery batch, and `default` for all others."""
    return F.when(F.col("batch_name") == DELIVERY, F.col(column)).otherwise(default)
