"""Parquet tables with snapshot reads and atomic writes.

A job can modify a table while reading it, and a failed write leaves the table unchanged. Plain Parquet guarantees
neither: an overwrite deletes the old files first, and a retried append duplicates rows. Each change is therefore
written to a new subdirectory and committed through a small manifest that lists the active directories. Concurrent
writers are not supported.
"""

import uuid
from collections.abc import Callable, Iterable, Sequence
from dataclasses import asdict, dataclass
from typing import Any

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count
from pyspark.sql.types import BooleanType, DateType, IntegralType, StructType

from weirhouse.filesystem import FileSystem
from weirhouse.sources.formats import PARQUET
from weirhouse.sources.layout import NULL_PARTITION_VALUE, rebalance_by
from weirhouse.warehouse.pointer import VersionedPointer


@dataclass(frozen=True)
class _Manifest:
    schema: dict[str, Any] | None = None
    partition_by: str | None = None
    folders: Sequence[str] = ()
    last_batch: int | None = None


class StoredTable:
    """A manifest-based Parquet table at ``path``, created on first write.

    ``partition_by`` names a date, integer or boolean column used to partition a new table, so that a change rewrites
    only the affected partitions. Every write returns the number of rows written and accepts an optional ``batch`` ID
    for idempotency. Batch IDs must increase, and an already committed batch is skipped.
    """

    def __init__(
        self, spark: SparkSession, path: str, partition_by: str | None = None
    ) -> None:
        self.spark = spark
        self.path = path
        self._unwritten = _Manifest(partition_by=partition_by)
        self._pointer = VersionedPointer(spark, path)

    def __repr__(self) -> str:
        return f"StoredTable({self.path!r})"

    @property
    def partition_by(self) -> str | None:
        """The partition column, if any. It is fixed when the table is created."""
        return self._listing().partition_by

    @property
    def last_batch(self) -> int | None:
        """The ID of the last committed batch, if any."""
        return self._listing().last_batch

    @property
    def folders(self) -> list[str]:
        """The data subdirectories listed in the current manifest."""
        return list(self._listing().folders)

    def exists(self) -> bool:
        """Return whether the table has a committed version, even an empty one."""
        return self._listing().schema is not None

    def has_batch(self, batch: int | None) -> bool:
        """Return whether this batch or a later one has been committed."""
        return (
            batch is not None
            and (last_batch := self.last_batch) is not None
            and batch <= last_batch
        )

    def read(self) -> DataFrame:
        """Read the current snapshot of the table. Later writes do not affect the returned DataFrame."""
        return self._read(self._listing(), lambda folder: True)

    def read_partitions(self, values: Iterable[Any]) -> DataFrame:
        """Read the partitions in ``values``, which may include ``None``. Others are pruned before file listing."""
        return self._read(self._listing(), self._is_among(values))

    def partitions_of(self, df: DataFrame) -> list[Any]:
        """Return the distinct partition values in ``df``."""
        return [value for (value,) in df.select(self.partition_by).distinct().collect()]

    def append(self, df: DataFrame, batch: int | None = None) -> int:
        """Append ``df`` to the table."""
        return self._write(df, batch, keep=lambda folder: True)

    def replace(self, df: DataFrame, batch: int | None = None) -> int:
        """Overwrite the entire table with ``df``."""
        return self._write(df, batch, keep=lambda folder: False)

    def replace_partitions(
        self, df: DataFrame, values: Iterable[Any], batch: int | None = None
    ) -> int:
        """Drop the partitions in ``values`` and append ``df``, which may also contain rows for other partitions."""
        is_dropped = self._is_among(values)
        return self._write(df, batch, keep=lambda folder: not is_dropped(folder))

    def _is_among(self, values: Iterable[Any]) -> Callable[[str], bool]:
        column = self.partition_by
        if column is None:
            raise ValueError(f"The table at {self.path} has no partitions.")
        partition_names = {
            f"{column}={_format_partition_value(value)}" for value in values
        }
        return lambda folder: folder.rpartition("/")[2] in partition_names

    def _read(
        self, manifest: _Manifest, folder_filter: Callable[[str], bool]
    ) -> DataFrame:
        if manifest.schema is None:
            raise FileNotFoundError(f"There is no table at {self.path}.")
        schema = StructType.fromJson(manifest.schema).toNullable()
        paths = [
            f"{self.path}/{folder}"
            for folder in manifest.folders
            if folder_filter(folder)
        ]
        return PARQUET.read(self.spark, paths, schema, basePath=self.path).select(
            *schema.names
        )

    def _write(
        self, df: DataFrame, batch: int | None, keep: Callable[[str], bool]
    ) -> int:
        if self.has_batch(batch):
            return 0
        manifest = self._listing()
        retained_folders = [folder for folder in manifest.folders if keep(folder)]
        if retained_folders:
            df = self._conformed(df, StructType.fromJson(manifest.schema))
        folder_name = f"_write=w{uuid.uuid4().hex}"
        num_rows, new_folders = self._write_folder(
            df, folder_name, manifest.partition_by
        )
        new_manifest = _Manifest(
            schema=df.schema.jsonValue(),
            partition_by=manifest.partition_by,
            folders=retained_folders + new_folders,
            last_batch=manifest.last_batch if batch is None else batch,
        )
        self._pointer.set(asdict(new_manifest))
        return num_rows

    def _write_folder(
        self, df: DataFrame, name: str, partition_by: str | None
    ) -> tuple[int, list[str]]:
        columns = [partition_by] if partition_by else []
        if partition_by:
            data_type = df.schema[partition_by].dataType
            if not isinstance(data_type, (DateType, IntegralType, BooleanType)):
                raise ValueError(
                    f"The partition column {partition_by} must be a date, whole number or boolean."
                )
            # A boolean column has too few partitions to justify a shuffle.
            df = (
                df
                if isinstance(data_type, BooleanType)
                else rebalance_by(df, partition_by)
            )
        observation = Observation()
        PARQUET.write(
            df.observe(observation, count("*").alias("rows")),
            f"{self.path}/{name}",
            partition_by=columns,
        )
        num_rows = observation.get["rows"]
        if not num_rows:
            return 0, []
        return num_rows, (
            FileSystem(self.spark, self.path).glob(self.path, f"{name}/*=*")
            if partition_by
            else [name]
        )

    def _conformed(self, df: DataFrame, schema: StructType) -> DataFrame:
        expected_dtypes = {
            field.name: field.dataType.simpleString() for field in schema
        }
        if dict(df.dtypes) != expected_dtypes:
            raise ValueError(
                f"The table at {self.path} has the columns {expected_dtypes}, not {dict(df.dtypes)}."
            )
        return df.select(*schema.names)

    def _listing(self) -> _Manifest:
        manifest_dict = self._pointer.get()
        return _Manifest(**manifest_dict) if manifest_dict else self._unwritten


def _format_partition_value(value: Any) -> str:
    if value is None:
        return NULL_PARTITION_VALUE
    return str(value).lower() if isinstance(value, bool) else str(value)
