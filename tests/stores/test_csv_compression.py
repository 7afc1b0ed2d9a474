import gzip

from gleanery.stores import CsvStore
from tests.helpers import assert_same_rows


def test_csv_store_defaults_to_gzip_and_reads_mixed_compression(spark, tmp_path):
    df = spark.range(2000, numPartitions=1).selectExpr(
        "id", "repeat('reports/', 15) AS url"
    )
    store = CsvStore(spark, tmp_path, "id bigint, url string")
    store.append(df)
    (gzip_file,) = tmp_path.glob("*/part-*.csv.gz")
    CsvStore(spark, tmp_path, store.schema, compression="none").append(df)
    (plain_file,) = tmp_path.glob("*/part-*.csv")
    assert gzip.decompress(gzip_file.read_bytes()) == plain_file.read_bytes()
    assert gzip_file.stat().st_size < plain_file.stat().st_size / 10
    assert_same_rows(store.read(), df.union(df))
