"""Data-quality profile of the landed tables, per event day."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import eventtime


def _profile(df: DataFrame, table_name: str, id_cols: list[str]) -> DataFrame:
    """total_rows, null_ids and duplicates per date.

    duplicates = total_rows - distinct ids, where every row with a NULL
    ``event_id`` shares one id.
    """
    null_id = F.col("event_id").isNull()
    return (df.groupBy("date")
            .agg(F.count(F.lit(1)).alias("total_rows"),
                 F.count_if(null_id).alias("null_ids"),
                 F.count_distinct(*[F.col(c) for c in id_cols]).alias("_ids"))
            .select(F.lit(table_name).alias("table_name"), "date", "total_rows", "null_ids",
                    (F.col("total_rows") - F.col("_ids")
                     - F.when(F.col("null_ids") > 0, 1).otherwise(0)).alias("duplicates")))


def quality_profile(activity: DataFrame, purchases: DataFrame) -> DataFrame:
    """Rows, rows without an id and duplicate ids per table and event date (NULL date included).

    Inputs are the landed (raw wire) tables; ``order_items`` counts one row per
    element of ``items`` with id (event_id, position).
    """
    ts = eventtime.event_time(F.col("timestamp"))
    a = activity.select("event_id", F.to_date(ts).alias("date"))
    p = purchases.select("event_id", "items", F.to_date(ts).alias("date"))
    lines = p.select("event_id", "date", F.posexplode("items").alias("line_no", "_l")).drop("_l")
    return (_profile(a, "activity", ["event_id"])
            .unionByName(_profile(p.drop("items"), "purchases", ["event_id"]))
            .unionByName(_profile(lines, "order_items", ["event_id", "line_no"])))
