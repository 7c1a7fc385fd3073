"""Atomic commits using a small, versioned pointer file that references the completed output."""

import json
import uuid
from bisect import bisect_left
from typing import Any

from pyspark.sql import SparkSession

from weirhouse.filesystem import FileSystem


class VersionedPointer:
    """A versioned JSON pointer stored under ``folder``. Concurrent writers are not supported.

    Not all storage systems can overwrite a file atomically, so each commit creates a file with the next version
    number. Only the latest version is read.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._files = FileSystem(spark, folder)
        self._folder = f"{folder}/_published"
        self._seen: tuple[int, Any] = 0, None

    def get(self) -> Any:
        """Return the latest committed value, or ``None`` if there is none."""
        return self._latest()[1]

    def set(self, value: Any) -> None:
        """Commit a JSON-serializable value as the next version."""
        version = self._latest()[0] + 1
        temp_path = f"{self._folder}/{uuid.uuid4().hex}.draft"
        self._files.create_text(self._path(version), json.dumps(value), draft=temp_path)
        self._seen = version, value

    def _latest(self) -> tuple[int, Any]:
        """Return the latest version and its value.

        Versions are contiguous, so an exponential search finds the latest without listing the directory.
        """
        cached_version, step = self._seen[0], 1
        while not self._is_free(cached_version + step):
            step *= 2
        if step > 1:
            version = (
                bisect_left(
                    range(cached_version + step),
                    True,
                    cached_version + step // 2 + 1,
                    key=self._is_free,
                )
                - 1
            )
            self._seen = version, json.loads(self._files.read_text(self._path(version)))
        return self._seen

    def _is_free(self, version: int) -> bool:
        return not self._files.exists(self._path(version))

    def _path(self, version: int) -> str:
        return f"{self._folder}/{version}.json"
