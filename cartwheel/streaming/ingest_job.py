"""The main streaming ingest job.

Two hops, each query with its own checkpoint:

1. From the log (``feed``): parse and check every record once, into the checked log (see
   ``plans.ingest``).
2. From the checked log (a file-sink folder, read as a stream through its commit log, so each
   trigger sees whole upstream batches in order): land valid events, still nested, in the
   hour-partitioned raw tables; route every invalid record to the dead-letter sink; enrich into
   the processed ``user_activity``, ``purchases`` and ``order_items`` tables; and aggregate paid
   sales per 5 minutes and activity per 10 minutes behind a 5-minute event-time watermark,
   appended once each window is final.

Ingest counts are read from the checked log, so they hold after any number of restarts.

The processed tables take each micro-batch as a load (see ``plans.streamtable``), the other sinks
are Parquet file sinks. In both, a replayed batch is a no-op, so stopping and restarting with the
same checkpoints writes nothing twice and loses nothing.

A bounded replay (backfill, test) ends with ``finish()``: it appends one end
marker per topic, far in the future, to a control folder the window queries
also read. The marker moves the watermark past every real window, so all of
them are emitted; its own window never closes and never shows in the output.
"""

from __future__ import annotations

import threading
import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery, StreamingQueryListener

from ..operators import enrich, windows
from ..plans import ingest, lake
from ..sources import schemas

WATERMARK = "5 minutes"
ROW_TRIGGER = "30 seconds"
SALES_TRIGGER = "5 minutes"
FUNNEL_TRIGGER = "10 minutes"
END_MARKER_TIME = "2999-01-01T00:00:00Z"

ROW_SINKS = ("raw_activity", "user_activity", "raw_purchases", "purchases", "order_items",
             "dead_letters")
WINDOW_SINKS = ("sales_windows", "funnel_windows")


class _IngestListener(StreamingQueryListener):
    """Collects the late rows that each query dropped, per batch id."""

    def __init__(self, prefix: str):
        self.prefix = prefix
        self.dropped: dict[tuple[str, int], int] = {}
        self.lock = threading.Lock()

    def onQueryStarted(self, event):
        pass

    def onQueryProgress(self, event):
        self.take(event.progress)

    def take(self, progress) -> None:
        name = progress.name or ""
        if not name.startswith(self.prefix):
            return
        short = name[len(self.prefix) + 1:]
        late = sum(int(op.numRowsDroppedByWatermark or 0) for op in progress.stateOperators)
        with self.lock:
            self.dropped[(short, progress.batchId)] = late

    def onQueryIdle(self, event):
        pass

    def onQueryTerminated(self, event):
        pass


def marker_record(topic: str) -> dict:
    """A complete, valid, paid event of ``topic`` at the far-future end-marker time."""
    device = {"device_type": "end", "os": "end", "browser": "end", "app_version": "end",
              "screen_resolution": "end"}
    geo = {"country": "end", "country_code": "end", "city": "end", "state": "end",
           "latitude": 0.0, "longitude": 0.0, "timezone": "UTC"}
    common = {"event_id": "__end_of_input__", "timestamp": END_MARKER_TIME, "user_id": "end",
              "session_id": "end", "device": device, "geo": geo}
    if topic == schemas.TOPIC_ACTIVITY:
        body = dict(common, event_type="page_view", anonymous=True, page_url="end",
                    session_duration_sec=0, page_views_in_session=0, is_bounce=False)
    else:
        body = dict(common, event_type="purchase", order_id="end", items=[], item_count=0,
                    subtotal=0.0, tax=0.0, shipping_cost=0.0, discount_amount=0.0,
                    order_total=0.0, shipping_method="end", estimated_delivery_days=0,
                    warehouse_id="end", is_gift=False, customer_order_count=0,
                    customer_total_spend=0.0,
                    payment={"method": "end", "provider": "end", "last_four": None,
                             "transaction_id": "end", "currency": "end", "status": "success"})
    return body


class IngestJob:
    """Builds, starts, drains and stops the ingest queries over one log source.

    ``source`` is a streaming frame of log records (``sources.feed``);
    ``out_root`` receives the lake folders; ``checkpoint_root`` holds one
    checkpoint per query. ``triggers`` maps a sink name (or ``"rows"``) to a
    processing-time interval; ``available_now`` instead drains what is there.

    Each micro-batch writes files for every state partition of the window queries, however few
    rows it has. So there is one partition per core, whatever the session's shuffles use, unless
    ``state_partitions`` says otherwise. A checkpoint keeps the number it began with.
    """

    def __init__(self, spark: SparkSession, source: DataFrame, out_root: str, checkpoint_root: str,
                 triggers: dict | None = None, available_now: bool = False, state_partitions: int | None = None):
        self.spark, self.source = spark, source
        self.out_root, self.checkpoint_root = out_root.rstrip("/"), checkpoint_root.rstrip("/")
        self.triggers = {"rows": ROW_TRIGGER, "sales_windows": SALES_TRIGGER,
                         "funnel_windows": FUNNEL_TRIGGER, **(triggers or {})}
        self.available_now = available_now
        self.state_partitions = state_partitions or spark.sparkContext.defaultParallelism
        self.queries: dict[str, StreamingQuery] = {}
        self._listener = None
        self._registered = False
        self._tag = f"ingest_{abs(hash(self.checkpoint_root)) % 10**8}"

    # ---- locations --------------------------------------------------------
    def path(self, sink: str) -> str:
        rel = {"raw_activity": lake.RAW[schemas.TOPIC_ACTIVITY],
               "raw_purchases": lake.RAW[schemas.TOPIC_PURCHASES],
               "checked_log": "checked_log", "dead_letters": "dead_letters", "sales_windows": "windows/sales",
               "funnel_windows": "windows/funnel", **lake.PROCESSED}[sink]
        return f"{self.out_root}/{rel}"

    def read(self, sink: str) -> DataFrame:
        """What a sink holds."""
        if sink in lake.PROCESSED:
            return lake.stream_table(self.spark, self.out_root, sink).read()
        return self.spark.read.parquet(self.path(sink))

    def control_path(self, topic: str) -> str:
        return f"{self.checkpoint_root}/_control/{topic}"

    # ---- query definitions ------------------------------------------------
    def _log(self) -> DataFrame:
        return self.spark.readStream.schema(ingest.CHECKED_LOG).parquet(self.path("checked_log"))

    def _control_stream(self, topic: str) -> DataFrame:
        schema = schemas.ACTIVITY_LANDED if topic == schemas.TOPIC_ACTIVITY else schemas.PURCHASE_LANDED
        return self.spark.readStream.schema(schema).parquet(self.control_path(topic))

    def _windows_input(self, topic: str) -> DataFrame:
        both = ingest.events_of(self._log(), topic).unionByName(self._control_stream(topic))
        enriched = (enrich.enrich_activity(both) if topic == schemas.TOPIC_ACTIVITY
                    else enrich.enrich_purchases(both))
        return enriched.withWatermark("event_ts", WATERMARK)

    # ---- lifecycle --------------------------------------------------------
    def _mkdirs(self, *paths: str) -> None:
        jvm = self.spark.sparkContext._jvm
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        for p in paths:
            hp = jvm.org.apache.hadoop.fs.Path(p)
            hp.getFileSystem(conf).mkdirs(hp)

    def _start(self, name: str, df: DataFrame, partition_by=(), trigger_key: str = "rows") -> None:
        if partition_by:  # otherwise every task of a micro-batch would write a file to every folder
            df = df.repartition(*partition_by)
        writer = (df.writeStream.queryName(f"{self._tag}_{name}").format("parquet")
                  .option("path", self.path(name))
                  .option("checkpointLocation", f"{self.checkpoint_root}/{name}")
                  .outputMode("append"))
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        self._run(name, writer, trigger_key)

    def _start_windows(self, name: str, df: DataFrame) -> None:
        """Start a query with state. It takes the session's settings as they are when it starts."""
        conf, key = self.spark.conf, "spark.sql.shuffle.partitions"
        before = conf.get(key)
        conf.set(key, str(self.state_partitions))
        try:
            self._start(name, df, trigger_key=name)
        finally:
            conf.set(key, before)

    def _start_table(self, name: str, df: DataFrame) -> None:
        """Append to a processed table, whose files can be merged while the stream runs."""
        table = lake.stream_table(self.spark, self.out_root, name)
        self._run(name, df.writeStream.queryName(f"{self._tag}_{name}")
                  .option("checkpointLocation", f"{self.checkpoint_root}/{name}").foreachBatch(table.append), "rows")

    def _run(self, name: str, writer: DataStreamWriter, trigger_key: str) -> None:
        writer = (writer.trigger(availableNow=True) if self.available_now
                  else writer.trigger(processingTime=self.triggers[trigger_key]))
        self.queries[name] = writer.start()

    def start_log_hop(self) -> None:
        """Hop 1: the checked log."""
        self._start("checked_log", ingest.checked_log(self.source))

    def start_table_hop(self) -> None:
        """Hop 2: raw and processed tables, dead letters and windowed aggregates from the checked log."""
        if lake.exists(self.spark, self.control_path(schemas.TOPIC_ACTIVITY) + "/_SUCCESS"):
            raise ValueError("this replay was finished: its windows are closed and would drop every further event")
        self._mkdirs(self.control_path(schemas.TOPIC_ACTIVITY), self.control_path(schemas.TOPIC_PURCHASES))
        activity, purchases = (ingest.events_of(self._log(), topic) for topic in (schemas.TOPIC_ACTIVITY, schemas.TOPIC_PURCHASES))
        self._start("raw_activity", lake.with_raw_partitions(activity), lake.RAW_PARTITIONS)
        self._start("raw_purchases", lake.with_raw_partitions(purchases), lake.RAW_PARTITIONS)
        self._start("dead_letters", ingest.dead_letters_of(self._log()))
        enriched_p = enrich.enrich_purchases(purchases)
        self._start_table("user_activity", enrich.enrich_activity(activity))
        self._start_table("purchases", enriched_p)
        self._start_table("order_items", lake.order_items_table(enriched_p))
        self._start_windows("sales_windows", windows.sales_windows(self._windows_input(schemas.TOPIC_PURCHASES), distinct="steps"))
        self._start_windows("funnel_windows", windows.funnel_windows(self._windows_input(schemas.TOPIC_ACTIVITY), distinct="steps"))

    def listen(self) -> None:
        if self._listener is None:
            self._listener = _IngestListener(self._tag)
        if not self._registered:
            self.spark.streams.addListener(self._listener)
            self._registered = True

    def start(self) -> "IngestJob":
        self.listen()
        self._mkdirs(self.path("checked_log"))
        self.start_log_hop()
        if self.available_now:  # the second hop ends with what the checked log holds by then
            self.drain()
        self.start_table_hop()
        return self

    def await_any(self, timeout: float | None = None) -> None:
        """Block until any query of this job ends (the job ends when one of its queries ends)."""
        end = None if timeout is None else time.monotonic() + timeout
        while all(q.isActive for q in self.queries.values()) and (end is None or time.monotonic() < end):
            time.sleep(0.5)
        for q in self.queries.values():
            if q.exception():
                raise q.exception()

    def counts(self) -> DataFrame:
        """Valid activity, valid purchases and invalid records so far, restarts included."""
        return ingest.counts_of(self.spark.read.schema(ingest.CHECKED_LOG).parquet(self.path("checked_log")))

    def drain(self, names=None) -> None:
        """Process everything currently available, hop 1 before hop 2."""
        for n in [n for n in ("checked_log", *ROW_SINKS, *WINDOW_SINKS) if n in self.queries]:
            if names is None or n in names:
                q = self.queries[n]
                if self.available_now:
                    q.awaitTermination()
                else:
                    q.processAllAvailable()

    def finish(self) -> None:
        """End a bounded replay: drain, then flush every window with the end markers."""
        self.drain()
        for topic in (schemas.TOPIC_ACTIVITY, schemas.TOPIC_PURCHASES):
            body = marker_record(topic)
            fields = schemas.ACTIVITY_LANDED if topic == schemas.TOPIC_ACTIVITY else schemas.PURCHASE_LANDED
            record = {name: body.get(name) for name in fields.fieldNames()}
            record.update(kafka_partition=-1, kafka_offset=-1)
            (self.spark.createDataFrame([record], fields).coalesce(1)
             .write.mode("append").parquet(self.control_path(topic)))
        for n in WINDOW_SINKS:
            if n in self.queries and not self.available_now:
                # one batch moves the watermark, the next emits the closed windows
                self.queries[n].processAllAvailable()
                self.queries[n].processAllAvailable()

    def collect_progress(self) -> None:
        """Fold the queries' recent progress into the dropped rows (events arrive asynchronously)."""
        if self._listener is None:
            return
        for q in self.queries.values():
            for progress in q.recentProgress:
                self._listener.take(progress)

    def stop(self) -> None:
        self.collect_progress()
        for q in self.queries.values():
            if q.isActive:
                q.stop()
        if self._listener is not None and self._registered:
            self.spark.streams.removeListener(self._listener)
            self._registered = False

    def open_groups(self) -> dict[str, int]:
        """Groups of windows that are still open, for each window query."""
        last = {n: self.queries[n].lastProgress for n in WINDOW_SINKS}
        return {n: sum(op.numRowsTotal for op in progress.stateOperators) if progress else 0 for n, progress in last.items()}

    def dropped_by_watermark(self) -> dict[str, int]:
        """Rows each window query dropped as too late, as the engine reports them."""
        seen = self._listener.dropped if self._listener else {}
        return {n: sum(v for (q, _), v in seen.items() if q == n) for n in WINDOW_SINKS}
