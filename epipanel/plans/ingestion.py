"""Jobs that ingest landed feed documents and CSV exports into typed tables."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, when

from epipanel.errors import IncompleteFetchError
from epipanel.functions.numeric import parse_number, parse_whole_number
from epipanel.operators.ingest import (
    check_feed_completeness,
    join_fetch_records,
    parse_feeds,
)
from epipanel.operators.joins import LookupTable
from epipanel.operators.verdicts import find_unloadable_exports
from epipanel.plans.job import writes_to
from epipanel.sources.csv_exports import parse_export_cells, read_exports
from epipanel.sources.feeds import (
    ALL_FIELDS,
    flatten_records,
    parse_documents,
    read_documents,
)
from epipanel.sources.filesystem import sibling_path
from epipanel.sources.scratch import materialize, new_scratch_path
from epipanel.sources.tables import (
    SplitTables,
    WrittenTable,
    write_quarantine,
    write_table,
)
from epipanel.spec import DIABETES_OBESITY, PanelSpec

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class IngestResult:
    raw: WrittenTable
    completeness: WrittenTable
    n_complete: int
    n_incomplete: int


def completeness_path(raw_path: str) -> str:
    return sibling_path(raw_path, "completeness")


@writes_to("raw_path")
def ingest(
    spark: SparkSession,
    documents_path: str,
    raw_path: str,
    spec: PanelSpec = DIABETES_OBESITY,
    layout: str = "table",
    strict: bool = False,
) -> IngestResult:
    """Join the two feeds of every complete fetch into the raw table.

    Each feed's status is written to a sibling completeness table. Incomplete fetches are skipped;
    with ``strict``, they raise ``IncompleteFetchError`` and the existing raw table is unchanged.
    """
    records = _stage_records(read_documents(spark, documents_path, layout), spec)
    feed_statuses = check_feed_completeness(
        records.filter("record_no IS NULL OR record_no = 1"), spec
    )
    if strict and (failure := feed_statuses.filter(col("status") != "ok").first()):
        raise IncompleteFetchError(
            f"Fetch {failure.fetch_id}: {failure.indicator_code} {failure.status}"
        )
    report = write_table(
        feed_statuses, completeness_path(raw_path), complete=count_if("fetch_complete")
    )
    raw_table = write_table(join_fetch_records(records, spec), raw_path)

    n_complete = report.observed["complete"] // len(spec.feeds)
    n_incomplete = report.n_rows // len(spec.feeds) - n_complete
    if n_incomplete:
        log.warning(
            "%d fetches are incomplete and gave no rows; see %s",
            n_incomplete,
            report.path,
        )
    return IngestResult(raw_table, report, n_complete, n_incomplete)


@writes_to("records_path")
def extract_records(
    spark: SparkSession, documents_path: str, records_path: str, layout: str = "table"
) -> WrittenTable:
    """Extract and write the records of all valid documents in a single pass.

    The table is partitioned by document status. Records are written to ``status=ok``, and each
    invalid document is written as one placeholder row in the partition for its error status.
    """
    parsed_df = parse_documents(read_documents(spark, documents_path, layout))
    columns = ["document_id", "record_no", "fetch_id", *ALL_FIELDS, "status"]
    records = flatten_records(parsed_df, keep_empty=True).select(*columns)
    unusable_count = count_if(col("status") != "ok")
    table = write_table(
        records, records_path, partition_by=["status"], unusable=unusable_count
    )
    if n_unusable := table.observed["unusable"]:
        log.warning("Set %d unusable documents aside in %s", n_unusable, records_path)
    return table


@writes_to("panel_path")
def load_exports(
    spark: SparkSession,
    exports_path: str,
    panel_path: str,
    spec: PanelSpec = DIABETES_OBESITY,
    layout: str = "table",
) -> SplitTables:
    """Load the core columns of CSV exports into one typed table; unparseable values become null.

    An entire file is rejected if it has an unsupported format, a missing core column or a
    non-integer period. Each file is parsed once, and its cells are materialized to a scratch table.
    """
    exports = read_exports(spark, exports_path, layout)
    cells = materialize(parse_export_cells(exports, spec.core), "cells").frame
    rejected_files = write_quarantine(
        find_unloadable_exports(cells, spec),
        sibling_path(panel_path, "refused"),
        "files",
    )
    flagged_df = LookupTable(rejected_files.frame, ["file_id"]).attach_to(cells)
    typed_df = flagged_df.filter("is_row AND reason IS NULL").select(
        "file_id",
        spec.entity,
        parse_whole_number(col(spec.period)).alias(spec.period),
        *[parse_number(col(name)).alias(name) for name in spec.measures],
    )
    return SplitTables(write_table(typed_df, panel_path), rejected_files)


def _stage_records(documents: DataFrame, spec: PanelSpec) -> DataFrame:
    """Parse each document body once and write the records to a scratch table partitioned by feed.

    Later passes can then prune the partitions and columns they do not need.
    """
    code = col("indicator_code")
    records = flatten_records(parse_feeds(documents, spec), keep_empty=True)
    staging_df = records.withColumn(
        "indicator_code", when(code.isin(spec.feed_codes), code)
    )
    path = new_scratch_path(documents.sparkSession, "records")
    return write_table(staging_df, path, partition_by=["indicator_code"]).frame
