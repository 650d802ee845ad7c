"""A gradient-boosted model that starts from the mean label and supports incremental training.

MLlib's booster has no warm start and does not apply shrinkage to its first tree. Here each round
fits one tree to the current residuals, so the learning rate applies to every tree.
"""

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starcast.functions.errors import rmse
from starcast.models.boosting import BoostedModel, needs_packing
from starcast.models.settings import BoostingSettings
from starcast.storage import files
from starcast.storage.outputs import require_empty
from starcast.storage.scratch import checkpoint

MANIFEST = "stages.json"
# Packed rows are reused for this many rounds. Each round's thresholds refine their bins.
ROUNDS_PER_PACKING = 20


@dataclass(frozen=True)
class StagedModel:
    """An additive model that predicts `start` plus the sum of its stages' predictions."""

    start: float
    stages: tuple[BoostedModel, ...] = ()

    def extended(
        self, training: DataFrame, settings: BoostingSettings
    ) -> "StagedModel":
        """Return a copy with one more stage, fitted to the output of `prepare_training_data`."""
        df = self._residuals(training)
        models = []
        row_cnt = training.count()
        rounds_per_fit = ROUNDS_PER_PACKING if needs_packing(row_cnt) else 1
        for start_round in range(0, settings.rounds, rounds_per_fit):
            df = checkpoint(df) if models or self.stages else df
            rounds = min(rounds_per_fit, settings.rounds - start_round)
            fit_settings = replace(
                settings, rounds=rounds, seed=settings.seed + start_round
            )
            models.append(BoostedModel.fit_shrunk(df, row_cnt, fit_settings))
            residual = F.col("label") - F.col("step")
            df = (
                models[-1]
                .predict(df, "step")
                .withColumn("label", residual)
                .drop("step")
            )
        stage = BoostedModel.summed(
            training.sparkSession, models, settings.learning_rate
        )
        return StagedModel(self.start, (*self.stages, stage))

    def predict(self, df: DataFrame) -> DataFrame:
        """Add a `prediction` column to a DataFrame of features."""
        df = df.withColumn("prediction", F.lit(self.start))
        for stage in self.stages:
            total = F.col("prediction") + F.col("step")
            df = stage.predict(df, "step").withColumn("prediction", total).drop("step")
        return df

    def rmse_from(
        self, base_model: "StagedModel", labelled_df: DataFrame
    ) -> list[float | None]:
        """Return the RMSE of `base_model`, then after each added round (None for empty input)."""
        (baseline,) = base_model.predict(labelled_df).agg(rmse()).first()
        curve = [baseline]
        for index, stage in list(enumerate(self.stages))[len(base_model.stages) :]:
            df = StagedModel(self.start, self.stages[:index])._residuals(labelled_df)
            curve += (
                [None] * stage.settings.rounds
                if baseline is None
                else stage.rmse_by_round(df)
            )
        return curve

    def save(self, spark: SparkSession, folder: str) -> None:
        """Save the model to a new or empty folder. A partially written model cannot be loaded."""
        require_empty(spark, folder)
        for index, stage in enumerate(self.stages):
            stage.save(spark, files.join(folder, f"stage-{index}"))
        manifest = {"start": self.start, "stage_cnt": len(self.stages)}
        files.publish_json(spark, folder, MANIFEST, manifest)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "StagedModel":
        """Load a model written by `save`."""
        if not files.exists(spark, files.join(folder, MANIFEST)):
            raise FileNotFoundError(f"There is no complete model in {folder}.")
        manifest = files.read_json(spark, files.join(folder, MANIFEST))
        paths = (
            files.join(folder, f"stage-{index}")
            for index in range(manifest["stage_cnt"])
        )
        return cls(
            manifest["start"], tuple(BoostedModel.load(spark, path) for path in paths)
        )

    def _residuals(self, labelled_df: DataFrame) -> DataFrame:
        residual = F.col("label") - F.col("prediction")
        return (
            self.predict(labelled_df).withColumn("label", residual).drop("prediction")
        )
