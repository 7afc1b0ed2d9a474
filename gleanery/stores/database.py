"""A store backed by a SQL database over JDBC.

Each Spark task commits its own inserts, so a failed job leaves a partial write, and a task retried
after committing inserts duplicates. Rows are therefore written to a staging table first. Once the
row count is validated, a single transaction copies them to the target table.
"""

import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gleanery.functions.columns import quoted
from gleanery.session import is_local
from gleanery.stores.base import Store
from gleanery.workspace import cached

JDBC_URL_CONF_KEY = "spark.gleanery.jdbcUrl"
MAX_STAGING_ATTEMPTS = 3
JDBC_FETCH_SIZE = 10_000


def get_jdbc_url(spark: SparkSession, local_db_name: str = "gleanery") -> str:
    """Return the configured JDBC URL, falling back to an in-memory Derby database in local mode."""
    if url := spark.conf.get(JDBC_URL_CONF_KEY, None):
        return url
    if not is_local(spark):
        raise RuntimeError(
            f"set {JDBC_URL_CONF_KEY} to a database that all executors can reach"
        )
    # Prevent embedded Derby from writing a log file to the working directory.
    spark._jvm.System.setProperty(
        "derby.stream.error.method", "java.io.Writer.nullWriter"
    )
    return f"jdbc:derby:memory:{local_db_name};create=true"


class DatabaseTable(Store):
    """The table `name` in the database at `url`. Reading a missing table raises an error.

    `name` is used verbatim in SQL. `options` are Spark's JDBC options, such as user and password.
    At most `connections` tasks access the database concurrently; reads are range-partitioned on
    the numeric or date column `split_by`.
    """

    def __init__(
        self,
        spark: SparkSession,
        url: str,
        name: str,
        schema: str | StructType,
        *,
        split_by: str | None = None,
        batch_size: int = 100,
        connections: int = 8,
        options: Mapping[str, str] | None = None,
    ):
        super().__init__(spark, schema)
        self.name = name
        self.split_by = split_by
        self.options = {
            **(options or {}),
            "url": url,
            "batchsize": str(batch_size),
            "numPartitions": str(connections),
            "preferTimestampNTZ": "true",
        }
        self._jdbc = spark._jvm.org.apache.spark.sql.execution.datasources.jdbc
        self._dialect = spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(url)

    def exists(self) -> bool:
        return self._has_table(self.name)

    def read(self) -> DataFrame:
        read_options = {
            "fetchsize": JDBC_FETCH_SIZE,
            **self.options,
            "dbtable": self.name,
        }
        reader = self.spark.read.format("jdbc").options(**read_options)
        if self.split_by:
            column = self._dialect.quoteIdentifier(self.split_by)
            lower_bound, upper_bound = self._ask(
                f"SELECT MIN({column}), MAX({column}) FROM {self.name}"
            )
            if lower_bound is not None:
                reader.options(
                    partitionColumn=self.split_by,
                    lowerBound=lower_bound,
                    upperBound=upper_bound,
                )
        df = self._conform(reader.load())
        # Databases often ignore case and trailing spaces, so wrap string columns in an expression
        # to prevent predicate pushdown. Filters on dates and integers are still pushed down.
        string_cols = [name for name, dtype in df.dtypes if dtype == "string"]
        return df.withColumns(
            {name: F.expr(f"concat({quoted(name)}, '')") for name in string_cols}
        )

    def append(self, df: DataFrame) -> int:
        return self._publish(df)

    def replace(self, df: DataFrame) -> int:
        return self._publish(df, f"DELETE FROM {self.name}")

    def recreate(self) -> None:
        self._drop(self.name)
        self._create(self.name, self._no_rows())

    def _publish(self, df: DataFrame, *pre_statements: str) -> int:
        with cached(self._conform(df)) as cached_df:
            if not (row_count := cached_df.count()):
                return 0
            columns = ", ".join(map(self._dialect.quoteIdentifier, self.schema.names))
            with self._staged(cached_df, row_count) as staging_table:
                if not self.exists():
                    self._create(self.name, self._no_rows())
                insert_sql = f"INSERT INTO {self.name} ({columns}) SELECT {columns} FROM {staging_table}"
                self._run(*pre_statements, insert_sql)
        return row_count

    @contextmanager
    def _staged(self, df: DataFrame, expected_count: int) -> Iterator[str]:
        for _ in range(MAX_STAGING_ATTEMPTS):
            staging_table = f"staging_{uuid.uuid4().hex[:20]}"
            try:
                self._create(staging_table, df)
                if (
                    int(self._ask(f"SELECT COUNT(*) FROM {staging_table}")[0])
                    == expected_count
                ):
                    yield staging_table
                    return
            finally:
                self._drop(staging_table)
        raise RuntimeError(
            f"could not stage exactly {expected_count} rows for {self.name}"
        )

    def _create(self, table: str, df: DataFrame) -> None:
        df.write.format("jdbc").options(**self.options, dbtable=table).save()

    def _drop(self, table: str) -> None:
        if self._has_table(table):
            self._run(f"DROP TABLE {table}")

    def _has_table(self, table: str) -> bool:
        with self._connection() as connection:
            return self._jdbc.JdbcUtils.tableExists(connection, self._settings(table))

    def _ask(self, query: str) -> list[str | None]:
        """Execute a single-row query and return its values as strings."""
        with self._connection() as connection:
            result = connection.createStatement().executeQuery(query)
            result.next()
            return [
                result.getString(i + 1)
                for i in range(result.getMetaData().getColumnCount())
            ]

    def _run(self, *statements: str) -> None:
        """Execute statements in a single transaction."""
        with self._connection() as connection:
            for statement in statements:
                connection.createStatement().executeUpdate(statement)
            connection.commit()

    def _settings(self, table: str) -> JavaObject:
        scala_options = self.spark._jvm.PythonUtils.toScalaMap(
            {**self.options, "dbtable": table}
        )
        return self._jdbc.JdbcOptionsInWrite(scala_options)

    @contextmanager
    def _connection(self) -> Iterator[JavaObject]:
        connection = self._dialect.createConnectionFactory(
            self._settings(self.name)
        ).apply(-1)
        try:
            connection.setAutoCommit(False)
            yield connection
        finally:
            connection.rollback()
            connection.close()
