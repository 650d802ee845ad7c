"""A resumable four-stage prediction job that skips completed stages on restart.

Each stage writes to a new folder and is then recorded in the working directory's journal with a
fingerprint of its inputs and settings. An interrupted stage has no entry, and a stage whose inputs
or settings changed has a stale fingerprint; both are rerun.
"""

import hashlib
import json
import logging
from collections.abc import Callable
from dataclasses import asdict, dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from starcast.features.sides import FEATURES, SideTables
from starcast.models.blended import BlendedModel
from starcast.models.boosting import BoostedModel, prepare_training_data
from starcast.models.settings import FULL, BlendSettings, BoostingSettings
from starcast.session import map_concurrently
from starcast.sources.delivery import ALL_FILES
from starcast.sources.predictions import write_predictions_csv
from starcast.sources.tables import PAIR_KEYS, open_dataset, table_path
from starcast.storage import files
from starcast.storage.journal import Journal

log = logging.getLogger(__name__)

STAGES = ("features", "model_a", "model_b", "predictions")


@dataclass(frozen=True)
class ResumableRun:
    """A prediction run on the typed tables in `data_dir` that saves its progress in `work_dir`."""

    spark: SparkSession
    data_dir: str
    work_dir: str
    settings: BlendSettings = FULL

    def start(self, stop_after: str = STAGES[-1]) -> list[str]:
        """Run any missing or stale stages through `stop_after`, and return their names."""
        builders: dict[str, Callable[[str], None]] = {
            "features": self._build_features,
            "model_a": lambda folder: self._fit(self.settings.model_a, folder),
            "model_b": lambda folder: self._fit(self.settings.model_b, folder),
            "predictions": self._predict,
        }
        fingerprints = self._fingerprints()
        executed_stages = []
        for stage in STAGES[: STAGES.index(stop_after) + 1]:
            version, completed_stages = self._journal.latest()
            if self._is_reusable(completed_stages.get(stage), fingerprints[stage]):
                log.info("Reusing stage %s", stage)
                continue
            name = files.unique_name(stage)
            builders[stage](files.join(self.work_dir, name))
            entry = {
                "folder": name,
                "made_from": fingerprints[stage],
                "size": self._size(name),
            }
            self._journal.add({**completed_stages, stage: entry}, after=version)
            executed_stages.append(stage)
        return executed_stages

    def predictions(self) -> DataFrame:
        """Return the most recently completed predictions, one row per request."""
        return self.spark.read.parquet(self._output("predictions", "table"))

    def predictions_csv(self) -> str:
        """Return the folder that holds the most recently completed predictions as CSV."""
        return self._output("predictions", "csv")

    def _build_features(self, folder: str) -> None:
        dataset = open_dataset(self.spark, self.data_dir)
        side_tables = SideTables.of(dataset).computed_once()
        inputs = {"training": dataset.ratings, "scoring": dataset.requests}

        def write_features(name: str) -> None:
            side_tables.attach(inputs[name]).write.parquet(files.join(folder, name))

        map_concurrently(self.spark, write_features, inputs)

    def _fit(self, settings: BoostingSettings, folder: str) -> None:
        features_df = self.spark.read.parquet(self._output("features", "training"))
        model = BoostedModel.fit(
            prepare_training_data(features_df), settings, row_cnt=features_df.count()
        )
        model.save(self.spark, folder)

    def _predict(self, folder: str) -> None:
        model_dirs = (self._output("model_a"), self._output("model_b"))
        models = map_concurrently(
            self.spark, partial(BoostedModel.load, self.spark), model_dirs
        )
        features_df = self.spark.read.parquet(self._output("features", "scoring"))
        scored_df = BlendedModel(*models, self.settings.alpha).predict(features_df)
        parquet_path = files.join(folder, "table")
        scored_df.select("line_no", *PAIR_KEYS, "prediction").write.parquet(
            parquet_path
        )
        write_predictions_csv(
            self.spark.read.parquet(parquet_path), files.join(folder, "csv")
        )

    def _fingerprints(self) -> dict[str, str]:
        table_paths = [table_path(self.data_dir, file.table) for file in ALL_FILES]
        features = _compute_digest(
            FEATURES, files.fingerprint_files(self.spark, table_paths)
        )
        model_a = _compute_digest(features, asdict(self.settings.model_a))
        model_b = _compute_digest(features, asdict(self.settings.model_b))
        predictions = _compute_digest(model_a, model_b, self.settings.alpha)
        return dict(zip(STAGES, (features, model_a, model_b, predictions), strict=True))

    def _is_reusable(self, entry: dict | None, fingerprint: str) -> bool:
        if entry is None or entry["made_from"] != fingerprint:
            return False
        return entry["size"] == self._size(entry["folder"])

    def _size(self, name: str) -> int:
        return files.total_size(self.spark, files.join(self.work_dir, name))

    def _output(self, stage: str, *path_parts: str) -> str:
        completed_stages = self._journal.latest()[1]
        if stage not in completed_stages:
            raise FileNotFoundError(
                f"Stage {stage} has not been completed in {self.work_dir}."
            )
        return files.join(self.work_dir, completed_stages[stage]["folder"], *path_parts)

    @property
    def _journal(self) -> Journal:
        return Journal(self.spark, files.join(self.work_dir, "journal"))


def _compute_digest(*parts: object) -> str:
    return hashlib.sha256(json.dumps(parts, sort_keys=True).encode()).hexdigest()
