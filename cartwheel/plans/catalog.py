"""Catalog registration of the lake folders, so SQL users can query them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from . import daily, lake

PROCESSED_DB = "ecommerce_processed"
CURATED_DB = "ecommerce_curated"
REPORTS_DB = "ecommerce_reports"


def register_table(spark: SparkSession, database: str, name: str, path: str,
                   partition_by=()) -> str:
    """Create (once) an external Parquet table over ``path`` and discover its partitions."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    qualified = f"{database}.{name}"
    if spark.catalog.tableExists(qualified) and _location(spark, qualified) != _normalized(spark, path):
        # Same name, another folder: re-point it (external table, no data is touched).
        spark.sql(f"DROP TABLE {qualified}")
    # Columns and partitioning are discovered from the folder itself.
    spark.sql(f"CREATE TABLE IF NOT EXISTS {qualified} USING parquet LOCATION '{path}'")
    if partition_by:
        spark.catalog.recoverPartitions(qualified)
    return qualified


_PARTITIONS = {"user_activity": lake.PROCESSED_PARTITIONS, "purchases": lake.PROCESSED_PARTITIONS,
               "order_items": lake.ITEMS_PARTITIONS}


def register_lake(spark: SparkSession, lake_root: str, databases=(PROCESSED_DB, CURATED_DB)) -> list[str]:
    """Register the processed and curated folders; rerunning picks up new partitions."""
    tables = []
    if PROCESSED_DB in databases:
        tables += [register_table(spark, PROCESSED_DB, name, lake.path_of(lake_root, rel), _PARTITIONS[name])
                   for name, rel in lake.PROCESSED.items()]
    if CURATED_DB in databases:
        tables += daily.curated_tables(spark, lake_root).register(CURATED_DB)
    return tables


def _location(spark: SparkSession, qualified: str) -> str:
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {qualified}").collect()
    return next((r.data_type for r in rows if r.col_name == "Location"), "")


def _normalized(spark: SparkSession, path: str) -> str:
    jvm = spark.sparkContext._jvm
    hp = jvm.org.apache.hadoop.fs.Path(path)
    fs = hp.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.makeQualified(hp).toString()


def partition_summary(spark: SparkSession, tables: list[str]) -> DataFrame:
    """One row per table with the number of partitions the catalog knows."""
    rows = []
    for qualified in tables:
        database, name = qualified.split(".", 1)
        rows.append((database, name, spark.sql(f"SHOW PARTITIONS {qualified}").count()))
    return spark.createDataFrame(rows, "database string, table_name string, partitions bigint")


def scan_day(spark: SparkSession, table: str, day) -> DataFrame:
    """One processing day of a year/month/day-partitioned catalog table (partitions pruned)."""
    return spark.table(table).where(lake.day_filter(day))


def publish_result(df: DataFrame, database: str, name: str, path: str) -> str:
    """Store a result as Parquet and expose it as a catalog table."""
    df.write.mode("overwrite").parquet(path)
    spark = df.sparkSession
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    qualified = f"{database}.{name}"
    spark.sql(f"DROP TABLE IF EXISTS {qualified}")
    spark.catalog.createTable(qualified, path=path, source="parquet")
    return qualified


