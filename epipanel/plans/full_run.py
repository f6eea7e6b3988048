"""Run the five pipeline stages in order, from landed feed documents to a fitted model."""

import json
import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from epipanel.errors import ValidationError
from epipanel.plans import cleaning, features, ingestion, training, validation
from epipanel.sources import filesystem
from epipanel.sources.tables import create_small_dataframe
from epipanel.spec import DIABETES_OBESITY, PanelSpec

log = logging.getLogger(__name__)

STAGES = ("ingest", "validate", "clean", "features", "train")

StageMetrics = Mapping[str, float]


class FullRun:
    """A resumable pipeline run whose stages pass data through tables in a single folder.

    A progress file records the run's completed stages and their metrics. It is trimmed to the
    preceding stages before a stage starts, and updated after the stage's final write. This
    prevents a partially written table, or a stale one from a previous run, from being treated
    as complete. An error in any stage aborts the run.
    """

    def __init__(
        self,
        spark: SparkSession,
        documents_path: str,
        folder: str,
        spec: PanelSpec = DIABETES_OBESITY,
        layout: str = "table",
    ):
        self.spark = spark
        self.documents_path = documents_path
        self.spec = spec
        self.layout = layout
        self.raw_path = filesystem.join_path(folder, "raw.parquet")
        self.verdicts_path = filesystem.join_path(folder, "verdicts.parquet")
        self.clean_path = filesystem.join_path(folder, "clean.parquet")
        self.features_path = filesystem.join_path(folder, "features.parquet")
        self.report_path = filesystem.join_path(folder, "exploration.parquet")
        self.models_path = filesystem.join_path(folder, "models")
        self.progress_path = filesystem.join_path(folder, "progress.json")

    def start(self, stop_after: str = STAGES[-1]) -> DataFrame:
        """Run from the first stage, overwriting existing stage tables, and return stage metrics."""
        return self._advance({}, stop_after)

    def resume(self, stop_after: str = STAGES[-1]) -> DataFrame:
        """Run the remaining stages of the latest run and return the metrics of all stages."""
        return self._advance(self.finished_stages(), stop_after)

    def finished_stages(self) -> dict[str, StageMetrics]:
        """Return the recorded stages, up to the last one whose tables are all still committed."""
        feature_paths = [self.features_path, features.scaler_path(self.features_path)]
        required_paths = {
            "ingest": [self.raw_path, ingestion.completeness_path(self.raw_path)],
            "validate": [self.raw_path, self.verdicts_path],
            "clean": [self.clean_path],
            "features": [*feature_paths, self.report_path],
            "train": [
                *feature_paths,
                self.report_path,
                training.versions_path(self.models_path),
            ],
        }
        progress = self._read_progress()
        for stage in reversed(list(progress)):
            if all(
                filesystem.is_committed(self.spark, path)
                for path in required_paths[stage]
            ):
                break
            del progress[stage]
        return progress

    def _advance(self, progress: dict[str, StageMetrics], stop_after: str) -> DataFrame:
        steps = [
            self._ingest,
            self._validate,
            self._clean,
            self._build_features,
            self._train,
        ]
        for stage, step in list(zip(STAGES, steps))[
            len(progress) : STAGES.index(stop_after) + 1
        ]:
            log.info("Starting stage %s", stage)
            self._write_progress(progress)
            progress[stage] = step()
            self._write_progress(progress)
        rows = [
            (stage, metric, float(value))
            for stage, metrics in progress.items()
            for metric, value in metrics.items()
        ]
        return create_small_dataframe(
            self.spark, rows, "stage string, metric string, value double"
        )

    def _ingest(self) -> StageMetrics:
        result = ingestion.ingest(
            self.spark, self.documents_path, self.raw_path, self.spec, self.layout
        )
        return {"fetches": result.n_complete, "rows": result.raw.n_rows}

    def _validate(self) -> StageMetrics:
        counts = validation.validate_each_fetch(
            self.spark, self.raw_path, self.verdicts_path, self.spec
        ).observed
        if not counts["n_passed"]:
            raise ValidationError(
                f"No fetch passed validation; see {self.verdicts_path}"
            )
        return {"fetches": counts["n_passed"], "rows": counts["passed_rows"]}

    def _clean(self) -> StageMetrics:
        clean_table = cleaning.clean_passed_fetches(
            self.spark, self.raw_path, self.verdicts_path, self.clean_path, self.spec
        )
        return {"rows": clean_table.n_rows}

    def _build_features(self) -> StageMetrics:
        result = features.build_features(
            self.spark, self.clean_path, self.features_path, self.spec
        )
        features.explore(self.spark, self.features_path, self.report_path, self.spec)
        return {"rows": result.features.n_rows}

    def _train(self) -> StageMetrics:
        run = training.train(
            self.spark, self.features_path, self.models_path, self.spec
        )
        return {
            "rows": run.fit.n_rows,
            "rmse": run.fit.rmse,
            "r2": run.fit.r2,
            **run.model.terms,
        }

    def _write_progress(self, progress: Mapping[str, StageMetrics]) -> None:
        filesystem.write_text(
            self.spark, self.progress_path, json.dumps(progress, indent=2)
        )

    def _read_progress(self) -> dict[str, StageMetrics]:
        if not filesystem.exists(self.spark, self.progress_path):
            return {}
        try:
            return json.loads(filesystem.read_text(self.spark, self.progress_path))
        except json.JSONDecodeError:
            log.warning(
                "%s was cut off, so no stage counts as finished", self.progress_path
            )
            return {}
