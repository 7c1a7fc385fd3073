"""Warehouse audit log with one row per load or correction, whether it succeeds or fails."""

import datetime as dt
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from weirhouse.plans.literals import create_literal_table
from weirhouse.warehouse.stored import StoredTable

AUDIT_SCHEMA = """
    audit_id bigint, job_name string, source_table string, target_table string,
    load_start_time timestamp_ntz, load_end_time timestamp_ntz,
    records_inserted bigint, records_updated bigint, records_deleted bigint,
    load_status string, error_message string, executed_by string, execution_date date
"""


@dataclass
class RowCounts:
    """Number of rows affected by a load. Counts that do not apply remain ``None``."""

    inserted: int | None = None
    updated: int | None = None
    deleted: int | None = None


class AuditLog:
    """Audit log backed by a warehouse's ``load_audit`` table. ``execution_date`` defaults to each load's start date."""

    def __init__(
        self,
        spark: SparkSession,
        warehouse: str,
        execution_date: dt.date | None = None,
        executed_by: str = "ETL_LOAD",
    ) -> None:
        self._table = StoredTable(spark, f"{warehouse}/load_audit")
        self._execution_date = execution_date
        self._executed_by = executed_by

    def read(self) -> DataFrame:
        """Return all audit records. ``audit_id`` is sequential, starting at 1."""
        return self._table.read()

    @contextmanager
    def record(
        self, job_name: str, source_table: str | None, target_table: str
    ) -> Iterator[RowCounts]:
        """Time the enclosed block and append an audit record. Exceptions are recorded and re-raised."""
        counts = RowCounts()
        start_time = _utc_now()
        error_message = None
        try:
            yield counts
        except BaseException as exc:
            error_message = f"{type(exc).__name__}: {exc}"
            raise
        finally:
            audit_id = (self._table.last_batch or 0) + 1
            row = (
                audit_id,
                job_name,
                source_table,
                target_table,
                start_time,
                max(start_time, _utc_now()),
                counts.inserted,
                counts.updated,
                counts.deleted,
                "FAILED" if error_message else "SUCCESS",
                error_message,
                self._executed_by,
                self._execution_date or start_time.date(),
            )
            self._table.append(
                create_literal_table(self._table.spark, [row], AUDIT_SCHEMA),
                batch=audit_id,
            )


def _utc_now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
