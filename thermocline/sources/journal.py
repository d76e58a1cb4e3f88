"""An append-only log for job metadata: manifests, step outcomes and trained models."""

import json

from pyspark.sql import SparkSession

from thermocline.sources import files


class Journal:
    """A directory of immutable, atomically written JSON entries, numbered from 1."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self._known = 0

    def __len__(self) -> int:
        # Exponential search stays fast when a stream has written too many entries to list.
        stride = 1
        while stride:
            if files.exists(
                self.spark,
                f"{self.folder}/{_format_entry_filename(self._known + stride)}",
            ):
                self._known += stride
                stride *= 2
            else:
                stride //= 2
        return self._known

    def entries(self) -> list[dict]:
        return [self._read(number) for number in range(1, len(self) + 1)]

    def latest(self) -> dict | None:
        number = len(self)
        return self._read(number) if number else None

    def add(self, entry: dict, number: int | None = None) -> None:
        """Append an entry, or raise ``FileExistsError`` if entry ``number`` already exists."""
        filename = _format_entry_filename(number or len(self) + 1)
        files.publish_text(self.spark, self.folder, filename, json.dumps(entry))

    def _read(self, number: int) -> dict:
        return json.loads(
            files.read_text(
                self.spark, f"{self.folder}/{_format_entry_filename(number)}"
            )
        )


def _format_entry_filename(number: int) -> str:
    return f"{number:010d}.json"
