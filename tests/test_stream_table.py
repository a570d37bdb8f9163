"""A table that a stream appends to while its files are merged."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from cartwheel.plans import streamtable
from cartwheel.plans.streamtable import StreamTable


def rows(spark, start: int, end: int):
    """Made-up rows over three categories, one of them null and one with characters that folder names escape."""
    name = F.when(F.col("id") % 3 == 0, None).when(F.col("id") % 3 == 1, "a/b=c {x}*").otherwise("plain")
    return spark.range(start, end, numPartitions=3).select(
        "id", name.alias("category"), F.lit(0).alias("kafka_partition"), F.col("id").alias("kafka_offset"))


def files(table: StreamTable) -> dict:
    own = table.read().select("category", "_metadata.file_path").groupBy("category").agg(F.count_distinct("file_path").alias("n"))
    return {r.category: r.n for r in own.collect()}


def ids(df) -> list[int]:
    return sorted(r.id for r in df.collect())


def test_merge_keeps_every_row_once(spark, scratch, monkeypatch):
    table = StreamTable(spark, f"{scratch}/t", ("category",))
    for batch in range(3):
        table.append(rows(spark, 10 * batch, 10 * batch + 10), batch)
    table.append(rows(spark, 0, 10), 2)  # sent again after a restart
    assert ids(table.read()) == list(range(30)) and set(files(table).values()) == {3}
    reader, want = table.read(), sorted(map(str, table.read().collect()))

    # A batch that comes while files are merged stays beside them.
    files_of = table._files
    monkeypatch.setattr(table, "_files", lambda load: (
        monkeypatch.undo(), StreamTable(spark, table.root, ("category",)).append(rows(spark, 30, 40), 3), files_of(load))[2])
    assert table.merge() == 3
    assert ids(table.read()) == list(range(40)) and set(files(table).values()) == {2}
    assert sorted(map(str, reader.collect())) == want
    assert table.merge() == 3 and set(files(table).values()) == {1}
    number = table.current()[0]
    assert table.merge() == 0 and table.current()[0] == number
    assert ids(table.read()) == list(range(40))


def test_a_merge_that_breaks_off_changes_nothing(spark, scratch, monkeypatch):
    table = StreamTable(spark, f"{scratch}/t", ("category",))
    for batch in range(2):
        table.append(rows(spark, 10 * batch, 10 * batch + 10), batch)

    def stop(load):
        raise RuntimeError("made to break off")

    monkeypatch.setattr(table, "_files", stop)
    with pytest.raises(RuntimeError, match="made to break off"):
        table.merge()
    monkeypatch.undo()
    assert ids(table.read()) == list(range(20))


def test_large_partitions_get_several_files(spark, scratch, monkeypatch):
    table = StreamTable(spark, f"{scratch}/t", ("category",))
    for batch in range(2):
        table.append(rows(spark, 3000 * batch, 3000 * batch + 3000), batch)
    largest = max(size for own in table.current()[1]["loads"].values() for sizes in own.values() for size in sizes)
    monkeypatch.setattr(streamtable, "FILE_BYTES", largest + 10)
    table.merge()
    assert all(1 < n <= 3 for n in files(table).values()) and ids(table.read()) == list(range(6000))
