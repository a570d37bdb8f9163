"""Day-partitioned tables that change together, or not at all.

Layout under a root::

    <table>/load=<id>/date=<day>/*.parquet   one folder for each load, never written again
    _versions/<number>.json                  which load each day of each table is read from

A load writes its rows to new folders, all tables side by side, and then publishes a new version (see
``versions``). So readers see it in all tables or in none, also while it runs, after it broke off, and
when it removes a day's last rows.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Iterable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .versions import Versions, write_partitioned

NO_DAY = "__HIVE_DEFAULT_PARTITION__"


class DayTables(Versions):
    """The tables of one root. ``column`` is their partition column, a date."""

    def __init__(self, spark: SparkSession, root: str, column: str = "date"):
        super().__init__(spark, root)
        self.column = column

    # ---- loads --------------------------------------------------------------
    def _write(self, name: str, df: DataFrame, load: str) -> list[str]:
        """Write a table's new rows; returns the days that have any."""
        write_partitioned(df, f"{self.root}/{name}/load={load}", [self.column], "error")
        start = f"{self.column}="
        return [found[len(start):] for found in self.names_in(name, f"load={load}") if found.startswith(start)]

    def replace(self, tables: dict[str, DataFrame], days: Iterable | None = None) -> str:
        """Replace some days of some tables, or the whole tables, as one change; returns the load's id.

        A day without new rows loses its old ones. Rows of other days in the frames are left out. The day
        None stands for the rows without one.
        """
        days = None if days is None else {None if day is None else dt.date.fromisoformat(str(day)) for day in days}
        load = f"l{uuid.uuid4().hex}"
        if days is not None:
            wanted = F.col(self.column).isin(sorted(days - {None}))
            if None in days:
                wanted = wanted | F.col(self.column).isNull()
            tables = {name: df.where(wanted) for name, df in tables.items()}
        with ThreadPoolExecutor(max_workers=len(tables)) as pool:
            written = {name: pool.submit(self._write, name, df, load) for name, df in tables.items()}
            written = {name: future.result() for name, future in written.items()}
        gone = None if days is None else {NO_DAY if day is None else str(day) for day in days}

        def loaded(now: dict) -> dict:
            for name, df in tables.items():
                kept = {} if gone is None or name not in now else {d: l for d, l in now[name]["loads"].items() if d not in gone}
                now[name] = {"schema": df.schema.jsonValue(), "loads": kept | dict.fromkeys(written[name], load)}
            return now

        self.change(loaded)
        return load

    # ---- readers ------------------------------------------------------------
    def read(self, name: str, days: Iterable[dt.date] | None = None) -> DataFrame:
        """A table as it is now, or some days of it, whose folders alone are then listed.

        Filters on the partition column choose the folders that are read.
        """
        table = self.current()[1][name]
        if days is not None:
            wanted = {str(day) for day in days}
            table = table | {"loads": {day: load for day, load in table["loads"].items() if day in wanted}}
        return self._frame(name, table)

    def _frame(self, name: str, table: dict) -> DataFrame:
        schema = T.StructType.fromJson(table["schema"])
        if not table["loads"]:
            return self.spark.createDataFrame([], schema)
        paths = [f"{self.root}/{name}/load={load}/{self.column}={day}" for day, load in table["loads"].items()]
        return self._stored(name, schema, paths).select(*schema.names)

    def _stored(self, name: str, schema: T.StructType, paths: list[str]) -> DataFrame:
        inside = [field for field in schema.fields if field.name != self.column]
        stored = T.StructType([*inside, T.StructField("load", T.StringType()), schema[self.column]])
        return self.spark.read.schema(stored).option("basePath", f"{self.root}/{name}").parquet(*paths)

    def history(self, name: str) -> DataFrame:
        """The rows of every load of a table, also those replaced since, with the id of the load."""
        schema = T.StructType.fromJson(self.current()[1][name]["schema"])
        return self._stored(name, schema, [f"{self.root}/{name}"])

    def days(self, name: str) -> list[dt.date]:
        """The days that a table has rows of, but for rows without one."""
        return [dt.date.fromisoformat(day) for day in self.current()[1][name]["loads"] if day != NO_DAY]

    def counts(self) -> DataFrame:
        """Rows stored for each table and day."""
        out = None
        for name, table in self.current()[1].items():
            own = (self._frame(name, table).groupBy(self.column).agg(F.count("*").alias("rows"))
                   .select(F.lit(name).alias("table_name"), self.column, "rows"))
            out = own if out is None else out.unionByName(own)
        return out

    def register(self, database: str) -> list[str]:
        """Show the tables as they are now in the catalog. After a load, register them again."""
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
        names = []
        for name, table in self.current()[1].items():
            qualified = f"{database}.{name}"
            columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in T.StructType.fromJson(table["schema"]).fields)
            self.spark.sql(f"DROP TABLE IF EXISTS {qualified}")  # an external table: its files stay
            self.spark.sql(f"CREATE TABLE {qualified} ({columns}) USING parquet PARTITIONED BY ({self.column}) "
                           f"LOCATION '{self.root}/{name}'")
            parts = [f"PARTITION ({self.column}={'null' if day == NO_DAY else repr(day)}) "
                     f"LOCATION '{self.root}/{name}/load={load}/{self.column}={day}'" for day, load in table["loads"].items()]
            for start in range(0, len(parts), 500):
                self.spark.sql(f"ALTER TABLE {qualified} ADD {' '.join(parts[start:start + 500])}")
            names.append(qualified)
        return names
