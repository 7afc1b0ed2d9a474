"""Tests for streaming jobs across multiple micro-batches, failures and restarts."""

import random
import shutil
from pathlib import Path

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from gleanery.sources.tables import FETCH_LOG_SCHEMAS, SCHEMAS
from gleanery.stores import ParquetStore
from gleanery.streaming import assays, equities, fuel, health
from gleanery.streaming.runner import read_landing_stream
from tests.brute_force import streams as slow
from tests.helpers import assert_same_rows


def make_ordered_splitter(column):
    def split_at_median(table):
        median = pc.approximate_median(table[column])
        in_first_half = pc.less_equal(table[column], median)
        return [table.filter(in_first_half), table.filter(pc.invert(in_first_half))]

    return split_at_median


def in_any_order(table):
    indices = random.Random(7).sample(range(len(table)), len(table))
    return [table.take(indices[0::2]), table.take(indices[1::2])]


JOBS = {
    assays.stream_landed_files: (["csv_files"], make_ordered_splitter("fetch_id")),
    fuel.stream_new_rows: (["fuel_batches"], make_ordered_splitter("batch_id")),
    fuel.stream_fuel_reports: (["fuel_reports"], in_any_order),
    equities.stream_weekly_bars: (["equity_quotes"], in_any_order),
    health.stream_fetch_health: (list(FETCH_LOG_SCHEMAS), in_any_order),
}


def delete_last_checkpoint_commit(out_dir):
    """Simulate a crash between writing a micro-batch and committing it to the checkpoint."""
    (commits_dir,) = Path(out_dir).glob("progress/*/commits")
    last_commit = max(commits_dir.glob("[0-9]*"))
    last_commit.unlink()
    last_commit.with_name(f".{last_commit.name}.crc").unlink(missing_ok=True)


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_output_is_unaffected_by_batching_restarts_and_replays(
    spark, data_set, tmp_path, job
):
    source_dir = data_set("awkward")
    landing_dir = tmp_path / "landing"
    out_dir = tmp_path / "out"
    table_names, split = JOBS[job]
    landing_dir.mkdir()
    shutil.copy(f"{source_dir}/fuel_history.parquet", landing_dir)
    for batch_index in (0, 1):
        for name in table_names:
            (landing_dir / f"{name}.parquet").mkdir(exist_ok=True)
            batch = split(pq.read_table(f"{source_dir}/{name}.parquet"))[batch_index]
            pq.write_table(
                batch, landing_dir / f"{name}.parquet" / f"{batch_index}.parquet"
            )
        job(spark, landing_dir, out_dir)
    delete_last_checkpoint_commit(out_dir)
    expected = list(getattr(slow, job.__name__)(source_dir))
    assert_same_rows(job(spark, landing_dir, out_dir), expected)
    assert_same_rows(job(spark, landing_dir, out_dir), expected)


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_uncommitted_writes_and_compaction_do_not_double_count(
    spark, data_set, tmp_path, job
):
    source_dir = data_set("awkward")
    landing_dir = tmp_path / "landing"
    out_dir = tmp_path / "out"
    (name, *_), split = JOBS[job]
    shutil.copytree(source_dir, landing_dir, ignore=shutil.ignore_patterns(f"{name}.*"))
    store = ParquetStore(spark, landing_dir / f"{name}.parquet", SCHEMAS[name])
    batches = split(pq.read_table(f"{source_dir}/{name}.parquet"))
    first_df, second_df = (
        spark.createDataFrame(batch, SCHEMAS[name]) for batch in batches
    )

    def append_without_committing(df):
        store.append(df)
        max(landing_dir.glob("*/_commits/0*")).unlink()

    append_without_committing(first_df)
    job(spark, landing_dir, out_dir)
    store.append(first_df)
    append_without_committing(second_df)
    job(spark, landing_dir, out_dir)
    store.append(second_df)
    store.compact()
    assert_same_rows(
        job(spark, landing_dir, out_dir), getattr(slow, job.__name__)(source_dir)
    )


def test_new_stream_does_not_require_loads_replaced_by_compaction(
    spark, data_set, awkward_table, tmp_path
):
    store = ParquetStore(
        spark, tmp_path / "equity_quotes.parquet", SCHEMAS["equity_quotes"]
    )
    store.append(awkward_table("equity_quotes"))
    store.compact()
    shutil.rmtree(*store.unused_loads())
    expected = slow.stream_weekly_bars(data_set("awkward"))
    assert_same_rows(equities.stream_weekly_bars(spark, tmp_path), expected)


def test_failure_before_ledger_write_does_not_duplicate_records(
    spark, data_set, tmp_path
):
    class FailingStore(ParquetStore):
        def append(self, df, tag=""):
            raise OSError("stopped")

    files_df = read_landing_stream(
        spark, data_set("awkward"), "csv_files", tmp_path / "progress"
    )
    records_store = ParquetStore(spark, tmp_path / "records", assays.RECORDS_SCHEMA)

    def run_ingest(ledger_cls):
        ledger = ledger_cls(spark, tmp_path / "ledger", assays.LEDGER_SCHEMA)
        assays.ingest_assay_files(
            files_df, records_store, ledger, tmp_path / "progress"
        )

    with pytest.raises(StreamingQueryException):
        run_ingest(FailingStore)
    run_ingest(ParquetStore)
    first_version_df = (
        records_store.read()
        .filter("file_name = 'AAA.CSV'")
        .select("column_name", "field_text")
    )
    assert_same_rows(first_version_df, [("old", "1")])


def test_backlog_can_be_processed_one_file_per_micro_batch(
    spark, data_set, awkward_table, tmp_path
):
    awkward_table("equity_quotes").repartition(3).write.parquet(
        f"{tmp_path}/equity_quotes.parquet"
    )
    checkpoint_dir = tmp_path / "progress"
    quotes_df = read_landing_stream(
        spark, tmp_path, "equity_quotes", checkpoint_dir, files_per_delivery=1
    )
    store = equities.open_bar_store(spark, tmp_path / "bars")
    equities.ingest_quotes(quotes_df, store, checkpoint_dir)
    assert len(list(tmp_path.glob("bars/0*"))) == 3
    assert_same_rows(
        equities.read_bars(store), slow.stream_weekly_bars(data_set("awkward"))
    )
