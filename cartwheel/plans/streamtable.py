"""A partitioned table that a stream appends to, and whose small files can be merged meanwhile.

Every micro-batch is a load of its own: ``load=<id>/year=.../*.parquet``. The table's version (see
``versions``) says which loads each partition is read from. A merge writes a partition's rows to one
new load and puts that in place of those it has read; batches that came meanwhile stay beside it.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .versions import Versions, write_partitioned

#: Data that a merged file holds at most, as it is stored.
FILE_BYTES = 128 << 20


class StreamTable(Versions):
    """One table; ``parts`` are its partition columns."""

    def __init__(self, spark: SparkSession, root: str, parts: tuple[str, ...]):
        super().__init__(spark, root)
        self.parts = parts

    def _files(self, load: str) -> dict[str, list[int]]:
        """Sizes of a load's data files by partition folder."""
        files, folder = {}, self.path(f"load={load}")
        found = folder.getFileSystem(self._conf).listFiles(folder, True)
        start = len(folder.toUri().getPath()) + 1
        while found.hasNext():
            status = found.next()
            partition, _, name = status.getPath().toUri().getPath()[start:].rpartition("/")
            if name.endswith(".parquet"):
                files.setdefault(partition, []).append(status.getLen())
        return files

    def append(self, df: DataFrame, batch: int) -> None:
        """Add a micro-batch. One that was added before, and comes again after a restart, changes nothing."""
        if batch <= self.current()[1].get("batch", -1):
            return
        load = f"b{batch}-{uuid.uuid4().hex}"
        write_partitioned(df, f"{self.root}/load={load}", self.parts, "error")
        files = self._files(load)

        def added(now: dict) -> dict:
            loads = now.get("loads", {})
            return {"batch": batch, "schema": df.schema.jsonValue(), "loads": loads | {
                partition: {**loads.get(partition, {}), load: sizes} for partition, sizes in files.items()}}

        self.change(added)

    def read(self, schema: T.StructType | None = None) -> DataFrame:
        """The table as it is now; ``schema`` may name further columns, which are NULL."""
        now = self.current()[1]
        if not now:
            return self.spark.createDataFrame([], schema or T.StructType())
        schema = schema or T.StructType.fromJson(now["schema"])
        return self._rows(schema, now["loads"])

    def _rows(self, schema: T.StructType, loads: dict[str, dict]) -> DataFrame:
        paths = [f"{self.root}/load={load}/{partition}" for partition, own in loads.items() for load in own]
        if not paths:
            return self.spark.createDataFrame([], schema)
        fields = [f for f in schema.fields if f.name not in self.parts]
        stored = T.StructType([*fields, T.StructField("load", T.StringType()), *(schema[name] for name in self.parts)])
        return self.spark.read.schema(stored).option("basePath", self.root).parquet(*paths).select(*schema.names)

    def merge(self) -> int:
        """Merge the files of each partition that has more than it needs, one for each started ``FILE_BYTES``.

        Returns the number of partitions merged.
        """
        now = self.current()[1]
        many = {}
        for partition, own in now.get("loads", {}).items():
            sizes = [size for load in own.values() for size in load]
            if len(sizes) > -(-sum(sizes) // FILE_BYTES):
                many[partition] = own
        if not many:
            return 0
        load = f"m{uuid.uuid4().hex}"
        files = max(-(-sum(map(sum, own.values())) // FILE_BYTES) for own in many.values())
        rows = self._rows(T.StructType.fromJson(now["schema"]), many)
        # A partition goes to as many tasks as the largest one needs files; mostly that is one.
        share = F.pmod(F.xxhash64("kafka_partition", "kafka_offset"), F.lit(files))
        (rows.repartition(*self.parts, share).sortWithinPartitions(*self.parts)
         .write.partitionBy(*self.parts).parquet(f"{self.root}/load={load}"))
        merged = self._files(load)

        def replaced(latest: dict) -> dict:
            loads = dict(latest["loads"])
            for partition, own in many.items():
                loads[partition] = {load: merged[partition], **{l: s for l, s in loads[partition].items() if l not in own}}
            return latest | {"loads": loads}

        self.change(replaced)
        return len(many)
