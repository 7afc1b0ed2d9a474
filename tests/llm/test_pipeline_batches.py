import pytest

import corpus_pipeline
from gleanery.llm import tasks
from gleanery.session import settings
from gleanery.workspace import materialize
from tests.llm.samples import generate_text

MAX_BATCH_BYTES_CONF_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


@pytest.fixture(autouse=True)
def no_limit(spark):
    with settings(spark, {MAX_BATCH_BYTES_CONF_KEY: "64m"}):
        spark.conf.unset(MAX_BATCH_BYTES_CONF_KEY)
        yield


@pytest.fixture(scope="module")
def one_document(spark):
    rows = [(0, generate_text(0, 2000, line_words=20), "north")]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string")


@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_stage_splits_large_partition_into_small_arrow_batches(
    spark, monkeypatch, one_document, name
):
    original_slices = tasks.slices

    def slice_with_size_check(batches, max_bytes):
        for texts in batches:
            if texts.nbytes > 2 << 20:
                raise MemoryError(f"a batch of {texts.nbytes} bytes")
            yield from original_slices([texts], max_bytes)

    monkeypatch.setattr(tasks, "slices", slice_with_size_check)
    monkeypatch.setattr(tasks, "SMALL_CORPUS_BYTES_PER_CORE", 0)
    duplicates_df = one_document.selectExpr(
        "explode(sequence(0L, 299L)) AS doc_id", "text", "lang"
    )
    result_df = dict(corpus_pipeline.STAGES)[name](
        spark, materialize(duplicates_df), ""
    )
    retained_ids = {row.doc_id for row in result_df.select("doc_id").collect()}
    assert retained_ids == (
        {0} if name in ("line_dedup", "jaccard_join") else set(range(300))
    )


def test_stage_preserves_session_batch_limit(spark, one_document):
    spark.conf.set(MAX_BATCH_BYTES_CONF_KEY, "8m")
    assert corpus_pipeline.keep_good_quality(spark, one_document, "").count() == 1
    assert spark.conf.get(MAX_BATCH_BYTES_CONF_KEY) == "8m"


def test_pipeline_does_not_leak_batch_limit_into_session(spark, one_document, tmp_path):
    one_document.write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).first().doc_id == 0
    assert spark.conf.get(MAX_BATCH_BYTES_CONF_KEY, None) is None
