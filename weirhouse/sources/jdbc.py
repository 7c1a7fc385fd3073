"""Bulk writes to and parallel reads from a relational database over JDBC."""

import os
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from weirhouse.session import is_single_process

URL_CONFIG_KEY = "spark.weirhouse.database.url"

# In-memory Derby, which is bundled with Spark. It needs no server but is not visible to other processes.
_EMBEDDED_URL = "jdbc:derby:memory:weirhouse;create=true"


def get_jdbc_url(spark: SparkSession) -> str:
    """Return the URL set in ``URL_CONFIG_KEY``, falling back to an embedded database in single-process sessions."""
    if url := spark.conf.get(URL_CONFIG_KEY, None):
        return url
    if not is_single_process(spark):
        raise RuntimeError(
            f"Set {URL_CONFIG_KEY} to a database that all executors can reach."
        )
    # Prevent Derby from writing its log to the working directory.
    spark._jvm.System.getProperties().putIfAbsent("derby.stream.error.file", os.devnull)
    return _EMBEDDED_URL


@dataclass(frozen=True)
class Database:
    """A JDBC URL and its ``options``, such as ``user``. ``connections`` limits concurrent connections per job."""

    url: str = field(repr=False)
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8

    def reload(self, df: DataFrame, table: str) -> None:
        """Drop the table if it exists, recreate it with the DataFrame's schema and insert the rows."""
        self._write(df, table, "overwrite")

    def append(self, df: DataFrame, table: str) -> None:
        """Append the rows to the table.

        Each task runs in one transaction, so a failed task is rolled back. A task lost just after committing is
        retried and inserts duplicates, so add a unique key to the table if duplicates are unacceptable.
        """
        self._write(df, table, "append")

    def read_table(
        self, spark: SparkSession, table: str, *, split_by: str
    ) -> DataFrame:
        """Read a table in parallel, range-partitioned on an integer, date or timestamp column."""
        dialect = spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(self.url)
        column = dialect.quoteIdentifier(split_by)
        lower_bound, upper_bound = self._read(
            spark, f"(SELECT MIN({column}) lo, MAX({column}) hi FROM {table}) bounds"
        ).first()
        if lower_bound is None:
            return self._read(spark, table)
        return self._read(
            spark,
            table,
            partitionColumn=split_by,
            lowerBound=lower_bound,
            upperBound=upper_bound,
        )

    def read_query(
        self, spark: SparkSession, query: str, *, split_by: str
    ) -> DataFrame:
        """Read the result of a query in the database's SQL dialect, partitioned as in ``read_table``."""
        return self.read_table(spark, f"({query}) query_rows", split_by=split_by)

    def _read(self, spark: SparkSession, table: str, **options: object) -> DataFrame:
        return (
            spark.read.format("jdbc").options(**self._settings(table), **options).load()
        )

    def _write(self, df: DataFrame, table: str, mode: str) -> None:
        df.write.format("jdbc").options(**self._settings(table)).mode(mode).save()

    def _settings(self, table: str) -> dict[str, object]:
        batch_options = {"batchsize": 10_000, "fetchsize": 10_000}
        return {
            **batch_options,
            **self.options,
            "url": self.url,
            "dbtable": table,
            "numPartitions": self.connections,
        }
