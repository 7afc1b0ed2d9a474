"""Default run dates and output locations shared by the built-in queries."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gleanery.sources.tables import SCHEMAS
from gleanery.stores import CsvStore, DatabaseTable, ParquetStore, RunLog, Store
from gleanery.workspace import create_scratch_dir

# Default run dates. Jobs take dates as arguments, not from the clock, so runs are reproducible.
PREVIOUS_RUN_DATE = date(2019, 4, 1)
RUN_DATE = date(2019, 6, 15)
RUN_DATES = (PREVIOUS_RUN_DATE, RUN_DATE)


class JobOutputs:
    """A job's output stores and run log, under `out_dir` or in a new shared scratch directory.

    If a JDBC URL is given as `database`, the job's main tables are stored there.
    """

    def __init__(
        self,
        spark: SparkSession,
        out_dir: str | None = None,
        database: str | None = None,
    ):
        self.spark = spark
        self.database = database
        self.folder = str(out_dir or create_scratch_dir(spark, "job")).rstrip("/")
        self.log = RunLog(spark, self.path("log"))

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}"

    def checkpoint(self, name: str) -> str:
        """Return the checkpoint location for the stream that writes to table `name`."""
        return self.path(f"progress/{name}")

    def parquet(
        self, name: str, schema: str, seed_rows: DataFrame | None = None
    ) -> ParquetStore:
        return ParquetStore(self.spark, self.path(name), schema, seed_rows)

    def table(self, name: str, schema: str, split_by: str = "site_id") -> Store:
        """Return the store for a main table: the database if configured, otherwise Parquet."""
        if self.database:
            return DatabaseTable(
                self.spark, self.database, name, schema, split_by=split_by
            )
        return self.parquet(name, schema)

    def landing(
        self, log_name: str, prior_fetches: DataFrame | None = None
    ) -> ParquetStore:
        """Return a fetch log for the job's own requests, optionally seeded with `prior_fetches`."""
        seed_rows = prior_fetches and prior_fetches.withColumn("error", F.lit(None))
        return self.parquet(
            f"{log_name}.parquet", f"{SCHEMAS[log_name]}, error string", seed_rows
        )

    def csv(self, name: str, schema: str) -> CsvStore:
        return CsvStore(self.spark, self.path(name), schema)

    def publish(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite the derived table `name` with `df`, even if it is empty, and read it back."""
        table = ParquetStore(self.spark, self.path(name), df.schema.toNullable())
        table.overwrite(df)
        return table.read()
