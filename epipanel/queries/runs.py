"""End-to-end pipeline runs that train a model using only the feed documents as input."""

from pyspark.sql import DataFrame, SparkSession

from epipanel.plans.features import read_features
from epipanel.plans.full_run import FullRun
from epipanel.sources.dataset import table_path
from epipanel.sources.scratch import new_scratch_path


def run_all_stages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline without interruption and return per-stage metrics."""
    documents_path = table_path(data_dir, "feed_documents")
    run_dir = new_scratch_path(spark, "run")
    return FullRun(spark, documents_path, run_dir).start()


def resume_stopped_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop a run after the clean stage, resume it and return the feature table."""
    documents_path = table_path(data_dir, "feed_documents")
    run_dir = new_scratch_path(spark, "run")
    FullRun(spark, documents_path, run_dir).start(stop_after="clean")
    resumed_run = FullRun(spark, documents_path, run_dir)
    resumed_run.resume()
    return read_features(spark, resumed_run.features_path)
