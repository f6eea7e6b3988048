"""Command-line interface for the library's batch jobs, streaming jobs and queries."""

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from epipanel.errors import DataError
from epipanel.plans import (
    cleaning,
    features,
    ingestion,
    inspection,
    maintenance,
    scoring,
    training,
    validation,
)
from epipanel.plans.full_run import STAGES, FullRun
from epipanel.queries.catalog import QUERIES
from epipanel.session import build_session
from epipanel.sources.dataset import stream_schemas
from epipanel.sources.tables import read_parquet, write_table
from epipanel.spec import DIABETES_OBESITY, PanelSpec
from epipanel.streaming import feeds, monitors, revisions
from epipanel.streaming.runtime import read_stream
from epipanel.streaming.scoring import score_stream

# Job parameters ending in "path" become positional CLI arguments.
JOBS = {
    "ingest": ingestion.ingest,
    "extract-records": ingestion.extract_records,
    "load-exports": ingestion.load_exports,
    "preview": inspection.preview_table,
    "correlate": inspection.correlate_candidates,
    "vif": inspection.measure_collinearity,
    "validate": validation.validate,
    "validate-fetches": validation.validate_each_fetch,
    "validate-exports": validation.validate_each_export,
    "quarantine": validation.quarantine,
    "clean": cleaning.clean,
    "sort": features.sort_core,
    "features": features.build_features,
    "explore": features.explore,
    "widen": features.widen,
    "fit-scaler": features.fit_scaler,
    "train": training.train,
    "challenge": training.challenge,
    "scale": scoring.apply_saved_scaler,
    "score": scoring.score,
    "upsert": maintenance.upsert,
    "refresh-lags": maintenance.refresh_lags,
    "history": maintenance.write_history,
}

# Maps each command to (start function, streaming source table, *required static tables).
STREAMS = {
    "stream-ingest": (feeds.ingest_stream, "feed_documents"),
    "stream-join": (feeds.join_stream, "observations"),
    "stream-duplicates": (monitors.watch_duplicate_keys, "observations"),
    "stream-statistics": (monitors.track_period_statistics, "observations"),
    "stream-faults": (monitors.count_update_faults, "panel_updates"),
    "stream-upsert": (revisions.upsert_stream, "panel_updates", "clean_panel"),
    "stream-trends": (revisions.trend_stream, "panel_updates", "clean_panel"),
    "stream-refit": (revisions.refit_stream, "panel_updates", "clean_panel"),
    "stream-score": (score_stream, "scoring_rows", "model_versions"),
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command. Return exit code 1 on invalid input so that calling scripts can stop."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("epipanel").setLevel(logging.INFO)
    try:
        spec = (
            PanelSpec.from_json(args.study.read_text())
            if args.study
            else DIABETES_OBESITY
        )
        result = args.handler(build_session(args.master), args, spec)
        if isinstance(result, DataFrame):
            output_df = (
                write_table(result, args.output).frame if args.output else result
            )
            output_df.show(args.show, truncate=40)
    except (DataError, FileNotFoundError) as error:
        print(f"error: {error}", file=sys.stderr)
        return 1
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="epipanel", description="Indicator panels on Spark"
    )
    subparsers = parser.add_subparsers(dest="command", metavar="command", required=True)

    def add_command(
        name: str, summary: str, handler: Callable
    ) -> argparse.ArgumentParser:
        command = subparsers.add_parser(name, help=summary, description=summary)
        command.add_argument(
            "--master", help="Spark master; by default that of spark-submit"
        )
        command.add_argument(
            "--show", type=int, default=20, metavar="N", help="rows to print"
        )
        command.add_argument(
            "--output", help="also write a printed table here, whole, as Parquet"
        )
        command.set_defaults(handler=handler, study=None)
        if handler is not _run_query:
            command.add_argument(
                "--study", type=Path, help="JSON description of another study"
            )
        return command

    run = add_command(
        "run", "Run all five stages, from landed feeds to a fitted model.", _run_stages
    )
    run.add_argument("documents_path")
    run.add_argument("folder")
    run.add_argument(
        "--resume", action="store_true", help="skip the stages that have finished"
    )
    run.add_argument("--stop-after", choices=STAGES, default=STAGES[-1])
    _add_layout_option(run)

    for name, job in JOBS.items():
        _add_parameters(add_command(name, _get_docstring_summary(job), _run_job), job)

    for name, (start_stream, *table_names) in STREAMS.items():
        command = add_command(name, _get_docstring_summary(start_stream), _run_stream)
        for path_arg in [*table_names, "folder"]:
            command.add_argument(path_arg)
        command.add_argument(
            "--interval", help='keep running, with a batch every "1 minute", say'
        )
        command.add_argument("--files-per-batch", type=int, metavar="N")

    query = add_command(
        "query", "Run a ready-made query over a data folder.", _run_query
    )
    query.add_argument("name", choices=QUERIES, metavar="name", help=", ".join(QUERIES))
    query.add_argument("data_dir")
    return parser


def _add_parameters(command: argparse.ArgumentParser, job: Callable) -> None:
    for parameter in inspect.signature(job).parameters:
        if parameter.endswith("path"):
            command.add_argument(parameter)
        elif parameter == "labels":
            command.add_argument(parameter, nargs="+")
        elif parameter == "layout":
            _add_layout_option(command)
        elif parameter == "strict":
            command.add_argument(
                "--strict", action="store_true", help="fail rather than set aside"
            )


def _add_layout_option(command: argparse.ArgumentParser) -> None:
    help_text = "whether the input is a Parquet table of texts or a folder of files"
    command.add_argument(
        "--layout", choices=["table", "files"], default="table", help=help_text
    )


def _get_docstring_summary(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0].replace("``", "")


def _run_stages(
    spark: SparkSession, args: argparse.Namespace, spec: PanelSpec
) -> DataFrame:
    pipeline = FullRun(spark, args.documents_path, args.folder, spec, args.layout)
    return (
        pipeline.resume(args.stop_after)
        if args.resume
        else pipeline.start(args.stop_after)
    )


def _run_job(spark: SparkSession, args: argparse.Namespace, spec: PanelSpec) -> object:
    job = JOBS[args.command]
    arg_values = vars(args) | {"spec": spec}
    parameters = inspect.signature(job).parameters
    return job(
        spark, **{name: arg_values[name] for name in parameters if name in arg_values}
    )


def _run_stream(
    spark: SparkSession, args: argparse.Namespace, spec: PanelSpec
) -> DataFrame:
    start_stream, source_table, *static_tables = STREAMS[args.command]
    schema = stream_schemas(spec)[source_table]
    stream_df = read_stream(
        spark, getattr(args, source_table), schema, args.files_per_batch
    )
    static_dfs = [read_parquet(spark, getattr(args, name)) for name in static_tables]
    return start_stream(
        stream_df, *static_dfs, args.folder, spec, args.interval
    ).finish()


def _run_query(
    spark: SparkSession, args: argparse.Namespace, _: PanelSpec
) -> DataFrame:
    return QUERIES[args.name](spark, args.data_dir)
