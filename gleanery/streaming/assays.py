"""Streaming ingestion that loads each assay file exactly once."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gleanery.operators.incremental import prune_to_incoming_scope
from gleanery.operators.joins import find_unmatched
from gleanery.plans.assays import (
    FILE_KEY,
    unpivot_assay_files,
    filter_landed_assays,
    read_assay_files,
)
from gleanery.plans.runs import JobOutputs
from gleanery.stores import FileStore
from gleanery.streaming.runner import process_available, read_landing_stream
from gleanery.workspace import cached

LANDED_FILE_SCHEMA = "site_id bigint, file_name string, fetch_id bigint"
RECORDS_SCHEMA = (
    f"{LANDED_FILE_SCHEMA}, record_no int, column_name string, field_text string"
)
LEDGER_SCHEMA = f"{LANDED_FILE_SCHEMA}, outcome string, n_columns int, n_records bigint, reason string"


def load_micro_batch(
    fetches: DataFrame, records: FileStore, ledger: FileStore, tag: str
) -> None:
    """Load the first fetch of each file not yet in the ledger, and record its outcome there."""
    new_fetches = filter_landed_assays(fetches)
    if ledger.exists():
        new_fetches = find_unmatched(
            new_fetches,
            prune_to_incoming_scope(ledger.read(), new_fetches, FILE_KEY),
            FILE_KEY,
        )
    first_fetches = new_fetches.groupBy(*FILE_KEY).agg(
        F.min("fetch_id").alias("fetch_id"), F.min_by("body", "fetch_id").alias("body")
    )
    with cached(read_assay_files(first_fetches)) as parsed_files:
        # Write the ledger last so that a retry after a failure selects the same files.
        records.append(unpivot_assay_files(parsed_files), tag)
        ledger_entries = parsed_files.selectExpr(
            "*",
            "if(reason IS NULL, 'loaded', 'rejected') AS outcome",
            "if(reason IS NULL, size(header), NULL) AS n_columns",
            "if(reason IS NULL, size(rows), NULL) AS n_records",
        )
        ledger.append(ledger_entries, tag)


def ingest_assay_files(
    csv_files: DataFrame, records: FileStore, ledger: FileStore, checkpoint: str
) -> None:
    """Append the records of each new file in the stream, skipping duplicate files."""
    process_available(
        csv_files,
        checkpoint,
        lambda fetches, tag: load_micro_batch(fetches, records, ledger, tag),
    )


def stream_landed_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the assay files that have landed since the last run, and return the file ledger."""
    outputs = JobOutputs(spark, out_dir)
    records = outputs.parquet("assay_records", RECORDS_SCHEMA)
    ledger = outputs.parquet("assay_ledger", LEDGER_SCHEMA)
    checkpoint = outputs.checkpoint("assay_ledger")
    csv_files = read_landing_stream(spark, data_dir, "csv_files", checkpoint)
    ingest_assay_files(csv_files, records, ledger, checkpoint)
    return ledger.read().drop("reason")
