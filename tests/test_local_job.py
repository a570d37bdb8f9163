"""The local variant of the streaming job."""

from __future__ import annotations

from pyspark.sql import functions as F

from cartwheel.streaming import local_job


def test_preview_reads_only_its_first_rows(spark, capsys):
    batch = spark.range(0, 1000, 1, 4).select(F.expr("IF(id < 250, id, raise_error('read in vain'))").alias("id"))
    local_job.print_preview(batch, 7)
    assert "Batch: 7" in capsys.readouterr().out
