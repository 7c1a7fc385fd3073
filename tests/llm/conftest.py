"""Fixtures that load the sample corpus into Python objects."""

import duckdb
import pytest


@pytest.fixture(scope="session")
def sample_texts(sql: duckdb.DuckDBPyConnection) -> dict[int, str | None]:
    return dict(
        sql.sql("SELECT doc_id, text FROM documents ORDER BY doc_id").fetchall()
    )
