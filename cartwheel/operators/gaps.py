"""Log records that never arrived: holes in the offsets of a topic's partitions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Offsets whose order one task settles; a log has few partitions, each with very many records.
BLOCK = 1 << 20


def lost_offsets(records: DataFrame) -> DataFrame:
    """Runs of offsets that are missing between landed ones, with the event times at both sides.

    ``records`` have topic, kafka_partition, kafka_offset and event_ts; repeated ones don't matter.
    """
    log = ["topic", "kafka_partition"]
    landed = records.select(*log, F.struct(F.col("kafka_offset").alias("at"), F.col("event_ts").alias("ts")).alias("here"),
                            F.expr(f"kafka_offset DIV {BLOCK}").alias("block"))
    within = landed.select(*log, "here", F.lead("here").over(Window.partitionBy(*log, "block").orderBy("here.at")).alias("next"))
    first = F.lead("first").over(Window.partitionBy(*log).orderBy("block"))
    between = (landed.groupBy(*log, "block").agg(F.min("here").alias("first"), F.max("here").alias("here"))
               .select(*log, "here", first.alias("next")))
    return (within.unionByName(between).where("next.at - here.at > 1")
            .selectExpr(*log, "here.at + 1 AS first_lost", "next.at - 1 AS last_lost", "next.at - here.at - 1 AS lost",
                        "here.ts AS ts_before", "next.ts AS ts_after"))
