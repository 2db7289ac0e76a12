"""Live jobs over the gateway log stream, all fed by one parse per micro-batch.

``GatewayLogStream`` validates each micro-batch once, replays its arrival
order against the high-water mark left by earlier batches (so late messages
are the same as in a batch run, however the stream is split into batches),
and hands the marked rows to its handlers:

* event-time windows close when the high-water mark minus the watermark
  delay passes their last millisecond, which is exactly when no further
  message can be on time for them;
* every Kafka partition has an arrival clock, the broker time it has been read
  to (every message advances it, not only errors). Arrival-time windows close
  when the slowest clock is past them. Partitions that are ``idle_ms`` behind
  the fastest don't hold windows open; what comes from them later corrects the
  windows it belongs to.

Each handler adds the batch to its counts of the windows that are still open,
emits those that closed, and leaves the rest to the next batch. ``drain``
closes every remaining window when the input has ended.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gatewatch.functions.time import SLIDE_WINDOW_MS, TUMBLE_MS, epoch_ms, window_start_ms
from gatewatch.operators import (alerts, credentials, export, gauges, geo, lateness, logs,
                                 segments, traffic)
from gatewatch.sources.sinks import kafka_sink_options
from gatewatch.streaming.state import BATCH, BatchTables

BIG = 2 ** 62
IDLE_MS = 60_000
# What the clocks of a stream are read from; every handler gets these columns.
CLOCK_COLUMNS = ["topic", "kafka_partition", "kafka_ts", "event_ms"]
TRAFFIC_COLUMNS = ["namespace", "request_uri_host", "client_ip", "http_status"]


@dataclass
class BatchContext:
    batch_id: int
    marked: DataFrame          # validated rows + window_ts, high_water_ms, is_late; see Handler.columns
    event_closed_before: int   # event windows with window_ts <= this closed earlier
    event_closed: int          # ... and now
    arrival_closed_before: int
    arrival_closed: int
    tables: BatchTables
    geo: DataFrame | None
    delay_ms: int


def _between(col: str, low: int, high: int):
    return (F.col(col) > F.lit(low)) & (F.col(col) <= F.lit(high))


def _arrival_closed(arrival_hw: int | None, size_ms: int = TUMBLE_MS) -> int:
    """Last window_ts of the arrival windows before the one holding ``arrival_hw``."""
    if arrival_hw is None:
        return -BIG
    return arrival_hw - (arrival_hw % size_ms) - 1


@dataclass
class Publisher:
    """Publishes result rows as JSON messages (null fields left out).

    Messages of a micro-batch always land in ``<name>_messages`` under the
    state root; with brokers they are also sent to ``topic``.
    """
    brokers: str | None = None
    topic: str | None = None

    def publish(self, rows: DataFrame, keys: list[str], tables: BatchTables, name: str,
                batch_id: int) -> None:
        messages = export.json_messages(rows, keys)
        tables.write(f"{name}_messages", messages, batch_id)
        if self.brokers and self.topic:
            (messages.select(F.col("message").alias("value")).write.format("kafka")
             .options(**kafka_sink_options(self.brokers, self.topic)).save())


class Handler:
    """One result of the live job. ``columns`` are those of the marked rows that it reads;
    each micro-batch moves and writes only what one of its handlers needs."""
    name = "handler"
    publisher: Publisher | None = None
    columns: list[str] = []

    def process(self, ctx: BatchContext) -> None:
        raise NotImplementedError

    def output(self, tables: BatchTables) -> DataFrame:
        raise NotImplementedError


class LateRecords(Handler):
    """Writes the whole validated record of every late message."""
    name = "late"
    columns = [*lateness.LATE_COLUMNS, "is_late"]

    def __init__(self, publisher: Publisher | None = None):
        self.publisher = publisher

    def process(self, ctx):
        late = ctx.marked.where("is_late").select(*lateness.LATE_COLUMNS)
        ctx.tables.write(self.name, late, ctx.batch_id)
        if self.publisher:
            self.publisher.publish(late, ["kafka_partition", "kafka_offset"], ctx.tables,
                                   self.name, ctx.batch_id)

    def output(self, tables):
        schema = T.StructType([f for f in LATE_SCHEMA.fields])
        return tables.read(self.name, schema).drop(BATCH)


class EventLeaderboard(Handler):
    """Top N traffic keys per event-time window over on-time messages, geolocated."""
    name = "event_board"
    columns = [*TRAFFIC_COLUMNS, "is_late"]

    def __init__(self, top_n: int = 10, publisher: Publisher | None = None):
        self.top_n, self.publisher = top_n, publisher

    def process(self, ctx):
        open_windows = ctx.tables.state(f"{self.name}_counts", COUNTS_SCHEMA, ctx.batch_id).where(
            F.col("window_ts") > ctx.event_closed_before)
        counts = traffic.merge_counts(open_windows, traffic.traffic_counts(ctx.marked.where(~F.col("is_late"))))
        closing = ctx.tables.leave(f"{self.name}_counts", counts, ctx.batch_id).where(
            _between("window_ts", ctx.event_closed_before, ctx.event_closed))
        board = traffic.rank_with_other(closing, self.top_n)
        if ctx.geo is not None:
            board = geo.add_geo(board, ctx.geo, no_address=traffic.is_other_row(top_n=self.top_n))
        ctx.tables.write(self.name, board, ctx.batch_id)
        board = ctx.tables.read(self.name, EVENT_BOARD_SCHEMA, ctx.batch_id + 1) \
            .where(F.col(BATCH) == ctx.batch_id).drop(BATCH)
        ctx.tables.write(f"{self.name}_gauges", gauges.gauge_rows(traffic.count_totals(closing), board), ctx.batch_id)
        if self.publisher:
            self.publisher.publish(board, ["window_ts", "rank"], ctx.tables, self.name,
                                   ctx.batch_id)

    def output(self, tables):
        return tables.read(self.name, EVENT_BOARD_SCHEMA).drop(BATCH)


class ArrivalLeaderboard(Handler):
    """Top N traffic keys per arrival window; optionally errors only and rule labels.

    Messages that come after their window was emitted correct it: the window is
    emitted again with all its messages, and ``output`` has its newest version.
    """
    columns = TRAFFIC_COLUMNS

    def __init__(self, name: str, top_n: int, errors_only: bool = False,
                 rules: segments.RuleSet | None = None, publisher: Publisher | None = None):
        self.name, self.top_n, self.errors_only, self.rules = name, top_n, errors_only, rules
        self.publisher = publisher

    def process(self, ctx):
        rows = ctx.marked.where(F.col("http_status") >= 400) if self.errors_only else ctx.marked
        open_windows = ctx.tables.state(f"{self.name}_counts", COUNTS_SCHEMA, ctx.batch_id).where(
            F.col("window_ts") > ctx.arrival_closed_before)
        counts = ctx.tables.leave(f"{self.name}_counts", traffic.merge_counts(
            open_windows, traffic.traffic_counts(rows, traffic.ARRIVAL_CLOCK)), ctx.batch_id)
        closing = ctx.tables.leave(f"{self.name}_closing", traffic.merge_counts(
            counts.where(F.col("window_ts") <= ctx.arrival_closed), self._emitted(ctx, counts)), ctx.batch_id)
        ctx.tables.write_parts(f"{self.name}_emitted", closing, "window_ts", ctx.batch_id)
        board = traffic.rank_with_other(closing, self.top_n)
        if self.rules is not None:
            board = segments.apply_segments(board, self.rules)
        if ctx.geo is not None:
            board = geo.add_geo(board, ctx.geo, no_address=traffic.is_other_row(top_n=self.top_n))
        ctx.tables.write(self.name, board, ctx.batch_id)
        if self.publisher:
            written = ctx.tables.read(self.name, self._schema(), ctx.batch_id + 1) \
                .where(F.col(BATCH) == ctx.batch_id).drop(BATCH)
            self.publisher.publish(written, ["window_ts", "rank"], ctx.tables, self.name,
                                   ctx.batch_id)

    def _emitted(self, ctx: BatchContext, counts: DataFrame) -> DataFrame:
        """Earlier counts of the windows that this batch corrects."""
        late = counts.where(F.col("window_ts") <= ctx.arrival_closed_before).select("window_ts").distinct().collect()
        schema = T.StructType([f for f in COUNTS_SCHEMA if f.name != "window_ts"])
        versions = ctx.tables.read_parts(f"{self.name}_emitted", schema, "window_ts", [r[0] for r in late])
        return _newest(versions.where(F.col(BATCH) < ctx.batch_id))

    def _schema(self):
        return SEGMENTED_BOARD_SCHEMA if self.rules is not None else EVENT_BOARD_SCHEMA

    def output(self, tables):
        return _newest(tables.read(self.name, self._schema())).select(self._schema().names)


class IngestCounter(Handler):
    """Messages per arrival window and a running total that survives restarts.

    A message that comes after its window was written counts in the totals of
    the windows written later, and in a table of stragglers by window.
    """
    name = "ingest_counter"

    def process(self, ctx):
        counts = (traffic.with_window(ctx.marked, traffic.ARRIVAL_CLOCK)
                  .groupBy("window_ts").agg(F.count(F.lit(1)).alias("ingested")))
        closed = F.col("window_ts") <= F.lit(ctx.arrival_closed_before)
        ctx.tables.write(f"{self.name}_stragglers", counts.where(closed), ctx.batch_id)
        # Windows written earlier are kept as one sum, under a time before all others.
        schema = T.StructType([T.StructField("window_ts", T.LongType()),
                               T.StructField("ingested", T.LongType())])
        so_far = (ctx.tables.state(f"{self.name}_counts", schema, ctx.batch_id).unionByName(counts)
                  .groupBy(F.when(closed, F.lit(-BIG)).otherwise(F.col("window_ts")).alias("window_ts"))
                  .agg(F.sum("ingested").cast("bigint").alias("ingested")))
        so_far = ctx.tables.leave(f"{self.name}_counts", so_far, ctx.batch_id)
        closing = so_far.where(_between("window_ts", ctx.arrival_closed_before, ctx.arrival_closed))
        before = so_far.where(F.col("window_ts") == -BIG).agg(F.sum("ingested")).collect()[0][0] or 0
        running = Window.orderBy("window_ts").rowsBetween(Window.unboundedPreceding, 0)
        out = closing.withColumn("ingested_total",
                                 (F.lit(before) + F.sum("ingested").over(running)).cast("bigint"))
        ctx.tables.write(self.name, out, ctx.batch_id)

    def output(self, tables):
        return tables.read(self.name, INGEST_SCHEMA).drop(BATCH)


class ErrorRateAlerts(Handler):
    name = "error_rate_alerts"
    columns = ["client_ip", "http_status", "is_late"]

    def __init__(self, min_requests: int = 2, min_failure_rate: float = 0.5):
        self.min_requests, self.min_failure_rate = min_requests, min_failure_rate

    def process(self, ctx):
        closing = _address_counts(ctx, self.name, ctx.event_closed_before)
        ctx.tables.write(self.name, alerts.rate_alerts(closing, self.min_requests,
                                                       self.min_failure_rate), ctx.batch_id)

    def output(self, tables):
        return tables.read(self.name, RATE_SCHEMA).drop(BATCH)


class FailureSpikeAlerts(Handler):
    """Keeps per-address window counts as state; a closing window reads the
    address's prior minute from it."""
    name = "failure_spike_alerts"
    columns = ["client_ip", "http_status", "is_late"]

    def __init__(self, prior_ms: int = 60_000, **thresholds):
        self.prior_ms, self.thresholds = prior_ms, thresholds

    def process(self, ctx):
        span = _address_counts(ctx, self.name, ctx.event_closed_before - self.prior_ms)
        history = alerts.with_prior(span, prior_ms=self.prior_ms).where(
            _between("window_ts", ctx.event_closed_before, ctx.event_closed))
        ctx.tables.write(self.name, alerts.spike_alerts(history, **self.thresholds), ctx.batch_id)

    def output(self, tables):
        return tables.read(self.name, SPIKE_SCHEMA).drop(BATCH)


class SharedCredentials(Handler):
    """Top shared credentials per sliding window with resets kept across restarts.

    A message counts in a sliding window ending at E unless E - 1 is at or
    below its high-water mark minus the delay (the window had closed when it
    arrived); it still counts in its other windows. Messages are counted once
    for all windows that they share, and only these counts are copied. The last leaderboard of
    earlier batches is read back from the batch tables, so resets are
    emitted once even across restarts.
    """
    name = "shared_credentials"
    columns = ["kafka_offset", "client_ip", "auth_sub", "entity_id", "request_uri_host", "consumer_username",
               "consumer_tags", "high_water_ms"]

    def __init__(self, top_n: int = 50, size_ms: int = SLIDE_WINDOW_MS,
                 slide_ms: int = TUMBLE_MS, publisher: Publisher | None = None,
                 include_oidc: bool = False):
        self.top_n, self.size_ms, self.slide_ms = top_n, size_ms, slide_ms
        self.publisher, self.include_oidc = publisher, include_oidc

    def process(self, ctx):
        pane, slide = window_start_ms("event_ms", self.slide_ms), F.lit(self.slide_ms)
        closed = window_start_ms(F.col("high_water_ms") - ctx.delay_ms + 1, self.slide_ms)
        rows = (credentials.credential_rows(ctx.marked, self.include_oidc)
                .withColumn("open", F.struct((F.greatest(pane, closed) + slide).alias("first"),
                                             (pane + F.lit(self.size_ms)).alias("last")))
                .where("open.first <= open.last"))
        fresh = (credentials.usage_parts(rows, "open")
                 .withColumn("window_ts", F.explode(F.sequence("open.first", "open.last", slide))))
        parts = (ctx.tables.state(f"{self.name}_parts", CRED_PARTS_SCHEMA, ctx.batch_id)
                 .where(F.col("window_ts") > ctx.event_closed_before + 1)
                 .unionByName(fresh.select(CRED_PARTS_SCHEMA.names)))
        closing = (ctx.tables.leave(f"{self.name}_parts", parts, ctx.batch_id)
                   .where(_between("window_ts", ctx.event_closed_before + 1, ctx.event_closed + 1)))
        kept = credentials.top_shared_credentials(credentials.merge_usage(closing), self.top_n)
        kept = ctx.tables.leave(f"{self.name}_kept", kept.select(KEPT_SCHEMA.names), ctx.batch_id)
        previous = ctx.tables.state(f"{self.name}_last", KEPT_SCHEMA, ctx.batch_id)
        boards = previous.unionByName(kept)
        last = boards.agg(F.max("window_ts")).collect()[0][0]
        ctx.tables.leave(f"{self.name}_last", boards.where(F.col("window_ts") == F.lit(last)), ctx.batch_id)
        out = credentials.credential_addresses(boards, ctx.geo).where(
            _between("window_ts", ctx.event_closed_before + 1, ctx.event_closed + 1))
        ctx.tables.write(self.name, out, ctx.batch_id)
        if self.publisher:
            written = ctx.tables.read(self.name, CRED_BOARD_SCHEMA, ctx.batch_id + 1) \
                .where(F.col(BATCH) == ctx.batch_id).drop(BATCH)
            self.publisher.publish(written, ["window_ts", "auth_sub", "client_ip", "is_reset"],
                                   ctx.tables, self.name, ctx.batch_id)

    def output(self, tables):
        return tables.read(self.name, CRED_BOARD_SCHEMA).drop(BATCH)


def _address_counts(ctx: BatchContext, name: str, after: int) -> DataFrame:
    """On-time counts per address of the closed windows after ``after``; open ones are kept as state."""
    parts = (ctx.tables.state(f"{name}_counts", ADDRESS_SCHEMA, ctx.batch_id).where(F.col("window_ts") > after)
             .unionByName(alerts.address_windows(ctx.marked.where(~F.col("is_late"))).select(ADDRESS_SCHEMA.names)))
    merged = (parts.groupBy("window_ts", "client_ip")
              .agg(*[F.sum(c).cast("bigint").alias(c)
                     for c in ["request_count", "failure_count", "success_count"]]))
    return ctx.tables.leave(f"{name}_counts", merged, ctx.batch_id).where(_between("window_ts", after, ctx.event_closed))


def _newest(versions: DataFrame) -> DataFrame:
    """Of each window, the rows that the newest batch wrote, without ``batch_id``."""
    newest = versions.groupBy("window_ts").agg(F.max(BATCH).alias(BATCH))
    return versions.join(newest, ["window_ts", BATCH], "left_semi").drop(BATCH)


class GatewayLogStream:
    """One parse per micro-batch, shared by every handler.

    Use ``process`` as the ``foreachBatch`` function of a stream of landed
    log rows (the ``access_logs`` columns), and call ``drain`` once the input
    has ended to close the windows still open.
    """

    def __init__(self, spark: SparkSession, state_root: str, handlers: list[Handler],
                 delay_ms: int = lateness.WATERMARK_DELAY_MS,
                 geo_dimension: Callable[[], DataFrame] | None = None, idle_ms: int = IDLE_MS):
        self.idle_ms = idle_ms
        self.spark = spark
        self.tables = BatchTables(spark, state_root)
        self.handlers = handlers
        self.delay_ms = delay_ms
        self.geo_dimension = geo_dimension

    def _marks(self, before: int) -> tuple[int | None, int | None]:
        rows = self.tables.state("marks", MARKS_SCHEMA, before).collect()
        return tuple(rows[0]) if rows else (None, None)

    def _slowest_clock(self, valid: DataFrame, batch_id: int) -> int | None:
        """Broker time that all partitions have been read to, idle ones aside."""
        topic = F.col("topic") if "topic" in valid.columns else F.lit(None).cast("string")
        read = valid.select(topic.alias("topic"), "kafka_partition", epoch_ms("kafka_ts").alias("arrival_ms"))
        clocks = (self.tables.state("clocks", CLOCKS_SCHEMA, batch_id).unionByName(read)
                  .groupBy("topic", "kafka_partition").agg(F.max("arrival_ms").alias("arrival_ms")))
        times = [r[0] for r in self.tables.leave("clocks", clocks, batch_id).select("arrival_ms").collect()]
        return min((t for t in times if t >= max(times) - self.idle_ms), default=None)

    def _run(self, ctx_marked: DataFrame, batch_id: int, event_hw, arrival_hw,
             prior_event, prior_arrival, final: bool) -> None:
        before_e = -BIG if prior_event is None else prior_event - self.delay_ms
        before_a = _arrival_closed(prior_arrival)
        now_e = BIG if final else (-BIG if event_hw is None else event_hw - self.delay_ms)
        now_a = BIG if final else _arrival_closed(arrival_hw)
        ctx = BatchContext(batch_id, ctx_marked, before_e, now_e, before_a, now_a, self.tables,
                           self.geo_dimension() if self.geo_dimension else None, self.delay_ms)
        for handler in self.handlers:
            handler.process(ctx)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        """``foreachBatch`` function for landed log rows (the ``access_logs`` columns)."""
        newest = self.tables.state("clocks", CLOCKS_SCHEMA, batch_id).agg(F.max("arrival_ms")).first()[0]
        fresh = self.tables.not_seen_before(logs.valid_copies(batch), logs.MESSAGE_KEY, batch_id, newest)
        self.process_valid(fresh, batch_id, replays=True)

    def process_valid(self, valid: DataFrame, batch_id: int, replays: bool = False) -> None:
        """Run every handler on a micro-batch of validated log rows.

        With ``replays`` they may hold copies of a message, which count once.
        The marked rows are written once, with the columns that the handlers read.
        """
        prior_event, prior_arrival = self._marks(batch_id)
        marked = lateness.with_lateness(valid, self.delay_ms, seed=prior_event, replays=replays)
        needed = {*CLOCK_COLUMNS, *(c for handler in self.handlers for c in handler.columns)}
        marked = self.tables.leave("marked", marked.select(*[c for c in marked.columns if c in needed]), batch_id)
        top = marked.agg(F.max("event_ms")).first()[0], self._slowest_clock(marked, batch_id)
        event_hw = max([v for v in (prior_event, top[0]) if v is not None], default=None)
        arrival_hw = max([v for v in (prior_arrival, top[1]) if v is not None], default=None)
        self._run(marked, batch_id, event_hw, arrival_hw, prior_event, prior_arrival, False)
        self.tables.leave("marks", self.spark.createDataFrame(
            [(event_hw, arrival_hw)], MARKS_SCHEMA), batch_id)

    def drain(self) -> None:
        """Close every open window once the input has ended.

        Results go to the batch id after the last processed batch, so running
        ``drain`` twice writes the same rows once.
        """
        drain_id = max(self.tables.committed_batches("marks"), default=-1) + 1
        prior_event, prior_arrival = self._marks(drain_id)
        empty = self.spark.createDataFrame([], MARKED_SCHEMA)
        self._run(empty, drain_id, prior_event, prior_arrival, prior_event, prior_arrival, True)

    def output(self, handler: Handler) -> DataFrame:
        return handler.output(self.tables)


# Schemas of the per-batch tables.
_L, _I, _S, _B, _D = T.LongType(), T.IntegerType(), T.StringType(), T.BooleanType(), T.DoubleType()


def _schema(*fields) -> T.StructType:
    return T.StructType([T.StructField(n, t) for n, t in fields])


MARKS_SCHEMA = _schema(("event_hw", _L), ("arrival_hw", _L))
CLOCKS_SCHEMA = _schema(("topic", _S), ("kafka_partition", _I), ("arrival_ms", _L))
COUNTS_SCHEMA = _schema(("window_ts", _L), ("namespace", _S), ("request_uri_host", _S),
                        ("client_ip", _S), ("success", _S), ("request_count", _L))
_GEO = [("geo_success", _B), ("geo_country", _S), ("geo_region", _S), ("geo_city", _S),
        ("geo_org", _S), ("geo_isp", _S)]
_BOARD = [("window_ts", _L), ("rank", _I), ("namespace", _S), ("request_uri_host", _S),
          ("client_ip", _S), ("success", _S), ("request_count", _L)]
EVENT_BOARD_SCHEMA = _schema(*_BOARD, *_GEO)
SEGMENTED_BOARD_SCHEMA = _schema(*_BOARD, ("segment_ip", _S), ("segment_phase", _S), *_GEO)
INGEST_SCHEMA = _schema(("window_ts", _L), ("ingested", _L), ("ingested_total", _L))
ADDRESS_SCHEMA = _schema(("window_ts", _L), ("client_ip", _S), ("request_count", _L),
                         ("failure_count", _L), ("success_count", _L))
RATE_SCHEMA = _schema(("window_ts", _L), ("client_ip", _S), ("request_count", _L),
                      ("failure_count", _L), ("failure_rate", _D))
SPIKE_SCHEMA = _schema(("window_ts", _L), ("client_ip", _S), ("request_count", _L),
                       ("failure_count", _L), ("prior_request_count", _L),
                       ("prior_success_count", _L), ("prior_failure_count", _L))
_FIRST = T.StructType([T.StructField("request_uri_host", _S),
                       T.StructField("consumer_username", _S),
                       T.StructField("consumer_tags", _S)])
_ARRIVAL = T.StructType([T.StructField("kafka_ts", T.TimestampType()),
                         T.StructField("kafka_partition", _I),
                         T.StructField("kafka_offset", _L)])
CRED_PARTS_SCHEMA = T.StructType([
    T.StructField("window_ts", _L), T.StructField("auth_sub", _S),
    T.StructField("auth_type", _S), T.StructField("n", _L),
    T.StructField("pane_ips", T.ArrayType(_S)), T.StructField("arrival", _ARRIVAL),
    T.StructField("first", _FIRST)])
KEPT_SCHEMA = T.StructType([
    T.StructField("window_ts", _L), T.StructField("rank", _I), T.StructField("auth_sub", _S),
    T.StructField("auth_type", _S), T.StructField("request_count", _L),
    T.StructField("ips", T.ArrayType(_S)), T.StructField("ip_count", _I),
    T.StructField("request_uri_host", _S), T.StructField("consumer_username", _S),
    T.StructField("consumer_tags", _S)])
CRED_BOARD_SCHEMA = T.StructType([
    T.StructField("window_ts", _L), T.StructField("auth_sub", _S), T.StructField("auth_type", _S),
    T.StructField("client_ip", _S), T.StructField("ips", T.ArrayType(_S)),
    T.StructField("request_count", _L), T.StructField("rank", _I),
    T.StructField("request_uri_host", _S), T.StructField("consumer_username", _S),
    T.StructField("consumer_tags", _S), T.StructField("is_reset", _B),
    *[T.StructField(n, t) for n, t in _GEO]])
_LOG = [("kafka_partition", _I), ("kafka_offset", _L), ("kafka_ts", T.TimestampType()),
        ("client_ip", _S), ("request_uri_host", _S), ("started_at", _L), ("namespace", _S),
        ("datacenter", _S), ("consumer_tags", _S), ("entity_id", _S), ("header_host", _S),
        ("auth_jti", _S), ("auth_sub", _S), ("http_status", _I), ("consumer_username", _S),
        ("latency_ms", _I), ("event_ms", _L)]
LATE_SCHEMA = _schema(*_LOG, ("window_ts", _L), ("high_water_ms", _L))
MARKED_SCHEMA = _schema(*_LOG, ("event_time", T.TimestampType()), ("high_water_ms", _L),
                        ("window_ts", _L), ("is_late", _B))
