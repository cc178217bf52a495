"""Which folders of a table count: a numbered list that is replaced in one step.

Writers put new data into folders of their own and then publish a list that names
them. Readers take the newest list, so they see all of a change or nothing of it, and
data of a writer that failed never appear. Two writers that publish at the same time
get different numbers: the second one starts again from the first one's list.
"""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.sql import SparkSession


class LiveFolders:
    """The list in ``path``: {"folders": names of live folders, "triggers": last trigger per run}."""

    def __init__(self, spark: SparkSession, path: str):
        self.jvm = spark.sparkContext._jvm
        self.path = path
        root = self._path()
        self.fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        self.fs.mkdirs(root)

    def _path(self, number: int | None = None):
        return self.jvm.org.apache.hadoop.fs.Path(self.path if number is None else f"{self.path}/{number:012}.json")

    def _newest(self) -> tuple[int, dict]:
        numbers = sorted((int(f.getPath().getName()[:12]) for f in self.fs.listStatus(self._path()) if f.getPath().getName().endswith(".json")), reverse=True)
        for number in numbers:
            stream = self.fs.open(self._path(number))
            try:
                text = bytes(self.jvm.org.apache.commons.io.IOUtils.toByteArray(stream)).decode()
            finally:
                stream.close()
            if text.endswith("\n"):  # else its writer stopped midway
                return numbers[0], json.loads(text)
        return (numbers[0] if numbers else 0), {"folders": [], "triggers": {}}

    def read(self) -> dict:
        return self._newest()[1]

    def publish(self, change: Callable[[dict], dict]) -> None:
        """Replace the list by ``change`` of it; called again if another writer was faster."""
        while True:
            number, current = self._newest()
            target = self._path(number + 1)
            try:
                out = self.fs.create(target, False)
            except Exception:
                if self.fs.exists(target):
                    continue
                raise
            try:
                out.write(bytearray((json.dumps(change(current)) + "\n").encode()))
            finally:
                out.close()
            return
