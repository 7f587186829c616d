"""Atomic output commits using marker files.

Each write attempt gets a new numbered folder and commits by writing a marker file to it. Readers
see only committed folders, so partial writes are harmless. Retries need no delete or rename,
which object stores cannot do atomically. Concurrent writers are not supported.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import SparkSession

from milepost.sources import files

FINISHED_MARKER = "_FINISHED"


@dataclass(frozen=True)
class Attempts:
    """Write attempts stored as numbered folders under ``path``."""

    spark: SparkSession
    path: str

    def finished(self) -> Iterator[str]:
        """Yield the folders of committed attempts, newest first."""
        for number in sorted(self._numbers(), reverse=True):
            if files.exists(self.spark, f"{self._folder(number)}/{FINISHED_MARKER}"):
                yield self._folder(number)

    def latest(self) -> str | None:
        """Return the folder of the latest committed attempt, or ``None`` if there is none."""
        return next(self.finished(), None)

    @contextmanager
    def new(self) -> Iterator[str]:
        """Yield a new attempt folder and commit it if the block exits without an exception."""
        folder = self._folder(max(self._numbers(), default=0) + 1)
        yield folder
        files.write_text(self.spark, f"{folder}/{FINISHED_MARKER}", "")

    def _numbers(self) -> list[int]:
        return [
            int(name)
            for name in files.list_names(self.spark, self.path)
            if name.isdecimal()
        ]

    def _folder(self, number: int) -> str:
        return f"{self.path}/{number:06d}"
