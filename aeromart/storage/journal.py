"""A small versioned JSON document with atomic updates. Each version is a new, sequentially numbered file."""

import json
from typing import Any

from pyspark.sql import SparkSession

from aeromart.storage.files import create_text_file, file_finder, read_text


class Journal:
    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def read(self) -> dict[str, Any]:
        """Return the latest version with its ``number``, using exponential search to avoid listing the folder."""
        exists = file_finder(self.spark, self.folder)
        low, high = 0, 1
        while exists(_file_name(high)):
            low, high = high, 2 * high
        while high - low > 1:
            mid = (low + high) // 2
            low, high = (mid, high) if exists(_file_name(mid)) else (low, mid)
        return (
            json.loads(read_text(self.spark, f"{self.folder}/{_file_name(low)}"))
            if low
            else {"number": 0}
        )

    def write(self, version: dict[str, Any]) -> None:
        """Commit the version following the one last read. Fails if a concurrent writer committed it first."""
        create_text_file(
            self.spark,
            f"{self.folder}/{_file_name(version['number'])}",
            json.dumps(version),
        )

    def update(self, **entries: Any) -> None:
        latest = self.read()
        if latest | entries != latest:
            self.write(latest | entries | {"number": latest["number"] + 1})


def _file_name(number: int) -> str:
    return f"{number:010}.json"
