"""Stored tables that are hash-partitioned by key, so changing a few keys rewrites only a few buckets."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, pmod, struct, xxhash64

from weirhouse.plans.workspace import materialise, temporary_steps
from weirhouse.warehouse.stored import StoredTable

NUM_BUCKETS_CONFIG_KEY = "spark.weirhouse.table.buckets"


class BucketedTable:
    """A table stored at ``path`` and bucketed by the ``key`` column.

    The bucket count is fixed at creation. It is read from ``NUM_BUCKETS_CONFIG_KEY`` and defaults to the number of
    shuffle partitions. ``apart`` names a boolean column whose true and false rows are stored in separate buckets.
    Batch IDs work as in ``StoredTable``.
    """

    def __init__(
        self, spark: SparkSession, path: str, key: str, *, apart: str | None = None
    ) -> None:
        num_buckets = spark.conf.get(NUM_BUCKETS_CONFIG_KEY, None) or spark.conf.get(
            "spark.sql.shuffle.partitions"
        )
        self.key = key
        self._apart = apart
        self._stored = StoredTable(
            spark, path, partition_by=f"bucket_of_{int(num_buckets)}"
        )

    @property
    def last_batch(self) -> int | None:
        """The ID of the last committed batch, if any."""
        return self._stored.last_batch

    def exists(self) -> bool:
        """Return whether the table has a committed version, even an empty one."""
        return self._stored.exists()

    def read(self) -> DataFrame:
        """Read the current snapshot of the table."""
        return self._stored.read().drop(self._stored.partition_by)

    def read_keys(self, keys_df: DataFrame) -> DataFrame:
        """Read the rows whose key appears in ``keys_df``. Other buckets are pruned before file listing."""
        keys_df = keys_df.select(self.key)
        lookup_df = (
            keys_df.withColumn(self._apart, explode(lit([False, True])))
            if self._apart
            else keys_df
        )
        df = self._stored.read_partitions(
            self._stored.partitions_of(self._placed(lookup_df))
        )
        return df.join(keys_df, self.key, "left_semi").select(
            *df.drop(self._stored.partition_by).columns
        )

    def append(self, df: DataFrame, batch: int | None = None) -> int:
        """Append rows to the table and return the number written."""
        return self._stored.append(self._placed(df), batch)

    @temporary_steps()
    def exchange(
        self, old_df: DataFrame, new_df: DataFrame, batch: int | None = None
    ) -> None:
        """Replace the existing rows in ``old_df`` with those in ``new_df``. Neither may contain duplicates.

        Rows present in both are left unchanged, and only buckets with deleted rows are rewritten.
        """
        signed_df = old_df.withColumn("_sign", lit(-1)).unionByName(
            new_df.withColumn("_sign", lit(1))
        )
        diff_df = (
            signed_df.groupBy(*old_df.columns)
            .agg(F.sum("_sign").alias("_sign"))
            .filter(col("_sign") != 0)
        )
        diff_df = materialise(self._placed(diff_df), "difference")
        deletes_df, inserts_df = (
            diff_df.filter(col("_sign") == sign).drop("_sign") for sign in (-1, 1)
        )
        affected_buckets = self._stored.partitions_of(deletes_df)
        row_struct = struct(*old_df.columns)
        retained_df = self._stored.read_partitions(affected_buckets).join(
            deletes_df.select(row_struct.alias("_gone")),
            row_struct == col("_gone"),
            "left_anti",
        )
        self._stored.replace_partitions(
            retained_df.unionByName(inserts_df), affected_buckets, batch
        )

    def _placed(self, df: DataFrame) -> DataFrame:
        column = self._stored.partition_by
        num_buckets = int(column.rpartition("_")[2])
        bucket = pmod(xxhash64(col(self.key).cast("string")), num_buckets).cast("int")
        return df.withColumn(
            column,
            (
                bucket + num_buckets * col(self._apart).cast("int")
                if self._apart
                else bucket
            ),
        )
