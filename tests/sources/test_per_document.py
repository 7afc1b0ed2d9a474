import pyarrow as pa
from pyspark.sql import functions as F

from gleanery.sources.per_document import map_documents


def test_results_do_not_accumulate_in_worker_memory(spark):
    def make_large_result(row_id):
        return "x" * 50_000, pa.total_allocated_bytes(), row_id

    result_col = map_documents(
        make_large_result, "id", "struct<text: string, held: bigint, number: bigint>"
    )
    df = spark.range(1000, numPartitions=1).select("id", result_col.alias("result"))
    memory_growth = F.max("result.held") - F.min("result.held")
    growth_bytes, n_matched = df.agg(
        memory_growth, F.expr("count_if(result.number = id)")
    ).first()
    assert n_matched == 1000 and growth_bytes < 10_000_000
