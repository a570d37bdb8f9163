"""Which files readers of a folder use, said by one small file that is replaced in a single step.

``_versions/<number>.json`` lists them; readers take the highest number. Writers put data into new
folders first and then publish the next number, so a change is seen whole or not at all, also if it
breaks off. Folders are never written again, so readers that have started keep what they know. Old
folders stay until the storage's own rules remove them.

Of two writers that end at once, one takes the number and the other goes on top of it. A local disk
promises that within one process only.
"""

from __future__ import annotations

import json
import threading
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

_one_at_a_time = threading.Lock()


def write_partitioned(df: DataFrame, path: str, partition_by, mode: str = "append") -> None:
    """Write rows by partition; ``overwrite`` replaces the whole table, partitions without new rows included.

    The *rebalance* sends each partition value to few tasks, and so to few files, but splits a hot one.
    """
    (df.hint("rebalance", *partition_by).sortWithinPartitions(*partition_by).write.mode(mode)
     .option("partitionOverwriteMode", "static").partitionBy(*partition_by).parquet(path))


class Versions:
    """A folder whose readers follow its current version."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()

    def path(self, *names: str):
        return self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path("/".join([self.root, *names]))

    def names_in(self, *names: str) -> list[str]:
        """What lies directly in a folder; nothing if it doesn't exist."""
        path = self.path(*names)
        fs = path.getFileSystem(self._conf)
        return [status.getPath().getName() for status in fs.listStatus(path)] if fs.exists(path) else []

    def current(self) -> tuple[int, dict]:
        """The number of the version that readers use, 0 if there is none, and what it says."""
        numbers = [int(name[:-len(".json")]) for name in self.names_in("_versions") if name[0].isdigit()]
        if not numbers:
            return 0, {}
        path = self.path("_versions", f"{max(numbers):012}.json")
        stream = path.getFileSystem(self._conf).open(path)
        try:
            return max(numbers), json.loads(self.spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
        finally:
            stream.close()

    def change(self, edit: Callable[[dict], dict]) -> None:
        """Publish ``edit`` of the current version as the next one; again if another writer was first."""
        while True:
            number, now = self.current()
            if self._publish(number + 1, edit(now)):
                return

    def _publish(self, number: int, content: dict) -> bool:
        jvm = self.spark.sparkContext._jvm
        draft, final = self.path("_versions", f"_{uuid.uuid4().hex}.json"), self.path("_versions", f"{number:012}.json")
        fs = draft.getFileSystem(self._conf)
        stream = fs.create(draft, False)
        stream.write(bytearray(json.dumps(content).encode()))
        stream.close()
        plain = self.spark.sparkContext._gateway.new_array(jvm.org.apache.hadoop.fs.Options.Rename, 0)
        with _one_at_a_time:
            if fs.exists(final):
                return False
            try:
                jvm.org.apache.hadoop.fs.FileContext.getFileContext(fs.getUri(), self._conf).rename(
                    fs.makeQualified(draft), fs.makeQualified(final), plain)
            except Exception as error:
                if "FileAlreadyExists" in str(error):
                    return False
                raise
        return True
