"""Batch queries over a folder of stored gateway tables.

Each function takes a session and the folder holding the tables
(``<folder>/<table>.parquet``) and returns a lazy DataFrame; nothing is
computed until the caller writes or collects it. The whole-job functions
return the rows their streaming or scheduled counterparts write to their
result tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gatewatch.operators import (alerts, approx, break_ins, breakdowns, credentials, export, findings, gauges,
                                 geo, investigation, lateness, lines, logs, losses, rule_index,
                                 segments, traffic)
from gatewatch.plans import backfill, clean_up, corrections, response
from gatewatch.session import new_folder, stored
from gatewatch.sources.tables import (ACCESS_LOGS, GATEWAY_LINES, GEO_FEED, GEO_PROVIDER,
                                      SEGMENT_RULES, read_table)
from gatewatch.streaming.sources import select_topics

EVENT_TOP_N = 10
ARRIVAL_TOP_N = 10
ERROR_TOP_N = 15
CREDENTIAL_TOP_N = 50

# What traffic keys and their event-time windows are made from.
TRAFFIC_COLUMNS = ["event_ms", "namespace", "request_uri_host", "client_ip", "http_status"]


def load_valid_logs(spark: SparkSession, folder: str) -> DataFrame:
    """Validated, de-duplicated log rows of the stored landed table."""
    return logs.valid_access_logs(read_table(spark, folder, ACCESS_LOGS), landed_rows(spark, folder))


def landed_rows(spark: SparkSession, folder: str) -> int:
    """Rows of the landed table, counted from the footers of its files."""
    return read_table(spark, folder, ACCESS_LOGS).count()


def landed_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    """Arrival times of the landed table as stored, a cheap source of
    lateness block boundaries (no de-duplication needed for that)."""
    return read_table(spark, folder, ACCESS_LOGS).select("kafka_ts")


def lateness_inputs(spark: SparkSession, folder: str) -> dict:
    """Input of the lateness replay: validated rows with their replayed copies, which
    the replay removes, and raw arrival times for the block boundaries."""
    return {"valid": logs.valid_copies(read_table(spark, folder, ACCESS_LOGS)), "replays": True,
            "boundary_source": landed_arrivals(spark, folder)}


def load_geo_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """The geo dimension built from the stored changelog (latest answer per address)."""
    return geo.geo_latest(read_table(spark, folder, GEO_FEED))


def load_rules(spark: SparkSession, folder: str) -> segments.RuleSet:
    """The stored segment rule set."""
    return segments.load_rules(read_table(spark, folder, SEGMENT_RULES))


# Validation -----------------------------------------------------------------

def valid_access_logs(spark: SparkSession, folder: str) -> DataFrame:
    """One typed row per distinct landed message carrying the required fields."""
    return load_valid_logs(spark, folder)


def rejected_access_logs(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct landed messages without start time, latencies or response, with the reason."""
    return logs.rejected_access_logs(read_table(spark, folder, ACCESS_LOGS))


# Traffic --------------------------------------------------------------------

def traffic_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Messages per traffic key and 15-second event-time window."""
    return traffic.traffic_counts(load_valid_logs(spark, folder), rows=landed_rows(spark, folder))


def arrival_traffic_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Messages per traffic key and 15-second arrival window."""
    return traffic.traffic_counts(load_valid_logs(spark, folder), traffic.ARRIVAL_CLOCK, rows=landed_rows(spark, folder))


def top_traffic(spark: SparkSession, folder: str) -> DataFrame:
    """Top 10 traffic keys plus 'other' per event-time window, every valid message counted."""
    return traffic.top_traffic(load_valid_logs(spark, folder), EVENT_TOP_N)


def top_errors(spark: SparkSession, folder: str) -> DataFrame:
    """Top 15 error-causing keys plus 'other' per arrival window."""
    return traffic.top_errors(load_valid_logs(spark, folder), ERROR_TOP_N)


def window_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct keys, requests and distinct addresses per event-time window."""
    return traffic.window_totals(load_valid_logs(spark, folder))


def namespace_error_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Requests, errors and error share per namespace and event-time window."""
    return traffic.namespace_error_rates(load_valid_logs(spark, folder))


# Credentials ------------------------------------------------------------------

def credential_identity(spark: SparkSession, folder: str) -> DataFrame:
    """Subject and type of every authenticated message (JWT first, then OIDC)."""
    return credentials.credential_identity(load_valid_logs(spark, folder), include_oidc=True)


def credential_usage(spark: SparkSession, folder: str) -> DataFrame:
    """Requests and exact address sets per subject and 5-minute sliding window."""
    return credentials.credential_usage(load_valid_logs(spark, folder), rows=landed_rows(spark, folder))


def top_shared_credentials(spark: SparkSession, folder: str) -> DataFrame:
    """Top 50 credentials used from several addresses per sliding window."""
    return credentials.leading_credentials(load_valid_logs(spark, folder), CREDENTIAL_TOP_N,
                                           rows=landed_rows(spark, folder))


def shared_credentials(spark: SparkSession, folder: str) -> DataFrame:
    """Top shared credentials as one row per address, with zero reset rows."""
    return credentials.credential_addresses(_stored_leaders(load_valid_logs(spark, folder), landed_rows(spark, folder)))


def _stored_leaders(valid: DataFrame, rows: int) -> DataFrame:
    """The leading credentials, written once because several steps read them."""
    return stored(credentials.leading_credentials(valid, CREDENTIAL_TOP_N, rows=rows), "credential_board")


# Geolocation -----------------------------------------------------------------

def parse_geo_answers(spark: SparkSession, folder: str) -> DataFrame:
    """Every usable geo changelog message as a typed answer."""
    return geo.parse_geo_answers(read_table(spark, folder, GEO_FEED))


def rejected_geo_answers(spark: SparkSession, folder: str) -> DataFrame:
    """Geo changelog messages that cannot be used, with the reason."""
    return geo.rejected_geo_answers(read_table(spark, folder, GEO_FEED))


def geo_latest(spark: SparkSession, folder: str) -> DataFrame:
    """The current geo answer per address."""
    return load_geo_dimension(spark, folder)


def geo_enrich(spark: SparkSession, folder: str) -> DataFrame:
    """Geo columns (or placeholders) for every client address in the logs."""
    return geo.geo_enrich(load_valid_logs(spark, folder), load_geo_dimension(spark, folder))


def geo_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Log addresses without a geo answer, looked up in the provider table.

    What is found goes to a changelog table in the checkpoint folder.
    """
    return backfill.append_missing_answers(*_backfill_inputs(spark, folder), new_folder(spark, "geo_changelog"))


def _backfill_inputs(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    return (load_valid_logs(spark, folder), read_table(spark, folder, GEO_FEED),
            read_table(spark, folder, GEO_PROVIDER))


def geo_backfill_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """The geo answer per address after looking up those that had none, with its source."""
    logs_in, feed, provider = _backfill_inputs(spark, folder)
    appended = new_folder(spark, "geo_changelog")
    backfill.append_missing_answers(logs_in, feed, provider, appended)
    return backfill.refresh_dimension(feed, appended, new_folder(spark, "geo_dimension"))


def geo_owner_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Consecutive answers of an address whose country or ISP changed."""
    return geo.geo_owner_changes(parse_geo_answers(spark, folder))


# Rules -------------------------------------------------------------------------

def segment_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Rule labels for every distinct (address, host) pair in the logs."""
    return segments.segment_labels(load_valid_logs(spark, folder), load_rules(spark, folder))


def rule_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Per labelling rule: requests it matches, requests it labels, and the rule that hides it."""
    return rule_index.rule_coverage(load_valid_logs(spark, folder), read_table(spark, folder, SEGMENT_RULES))


# Lateness -----------------------------------------------------------------------

def late_records(spark: SparkSession, folder: str) -> DataFrame:
    """Messages that arrived after their event-time window closed (1-second watermark)."""
    return lateness.late_records(**lateness_inputs(spark, folder))


def late_share_by_datacenter(spark: SparkSession, folder: str) -> DataFrame:
    """Messages and late messages per datacenter."""
    return lateness.late_share_by_datacenter(**lateness_inputs(spark, folder))


def late_corrections(spark: SparkSession, folder: str) -> DataFrame:
    """Traffic keys that the published event-time leaderboard counted too low, after correcting it."""
    marked = lateness.with_lateness(**lateness_inputs(spark, folder))
    marked = stored(marked.select("window_ts", "is_late", *TRAFFIC_COLUMNS), "marked")
    board = new_folder(spark, "leaderboard")
    corrections.publish_windows(_event_time_board(spark, folder, marked.where("NOT is_late")), board)
    return corrections.correct_leaderboard(marked, load_geo_dimension(spark, folder), board, EVENT_TOP_N)


# Alerts ---------------------------------------------------------------------------

def error_rate_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Address windows with at least 2 requests and at least half failing."""
    return alerts.error_rate_alerts(load_valid_logs(spark, folder))


def failure_spike_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Failing address windows after a healthy prior minute."""
    return alerts.failure_spike_alerts(load_valid_logs(spark, folder))


def distributed_failure_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Hosts where unusually many addresses fail at once."""
    return alerts.distributed_failure_alerts(load_valid_logs(spark, folder))


def credential_country_switches(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials that move between countries within five minutes."""
    return findings.credential_country_switches(load_valid_logs(spark, folder),
                                                load_geo_dimension(spark, folder))


def lost_message_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per partition: offsets that never landed, and redeliveries."""
    return losses.lost_message_report(read_table(spark, folder, ACCESS_LOGS))


def address_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Addresses that any detector found, with the reasons, the period and the location."""
    # Every detector reads the logs, so they are written once, without what none of them needs.
    # The lateness replay drops replayed copies as well, so rows are shuffled once for both.
    valid = stored(lateness.with_lateness(**lateness_inputs(spark, folder)).select(
        *lateness.ARRIVAL_ORDER, *TRAFFIC_COLUMNS, "auth_sub", "consumer_username", "consumer_tags", "is_late"), "valid_logs")
    return findings.address_findings(
        traffic.top_traffic(valid.where("NOT is_late"), EVENT_TOP_N).where(F.col("rank") <= EVENT_TOP_N),
        traffic.top_errors(valid, ERROR_TOP_N).where(F.col("rank") <= ERROR_TOP_N),
        _stored_leaders(valid, landed_rows(spark, folder)), alerts.failure_spike_alerts(valid), alerts.error_rate_alerts(valid),
        load_geo_dimension(spark, folder))


def break_in_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Successful requests after a series of refused ones from the same address."""
    return break_ins.break_in_alerts(load_valid_logs(spark, folder), rows=landed_rows(spark, folder))


def gateway_block_list(spark: SparkSession, folder: str) -> DataFrame:
    """Timed blocks of attacking addresses, sent to the gateway and kept in a table."""
    blocks = response.blocks_from_logs(load_valid_logs(spark, folder), load_rules(spark, folder))
    table = new_folder(spark, "gateway_blocks")
    response.publish_blocks(blocks, table, messages=new_folder(spark, "block_messages"))
    return spark.read.schema(blocks.schema).parquet(table)


# Clean-up -----------------------------------------------------------------------------

def remove_retried_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Messages that repeat an earlier request under a new offset, taken out of the logs."""
    copies = logs.valid_copies(read_table(spark, folder, ACCESS_LOGS))
    return clean_up.remove_retries(copies, new_folder(spark, "retried_messages"))


def recover_rejected_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Requests found in malformed messages: batched, single-quoted or both."""
    return clean_up.land_recovered(rejected_log_lines(spark, folder), new_folder(spark, "recovered_lines"))


# Whole leaderboard jobs -------------------------------------------------------------

def load_on_time_logs(spark: SparkSession, folder: str) -> DataFrame:
    return lateness.on_time(**lateness_inputs(spark, folder))


def top_traffic_event_time(spark: SparkSession, folder: str) -> DataFrame:
    """Event-time leaderboard over on-time messages, geolocated."""
    return _event_time_board(spark, folder, load_on_time_logs(spark, folder))


def _event_time_board(spark: SparkSession, folder: str, on_time: DataFrame) -> DataFrame:
    board = traffic.top_traffic(on_time, EVENT_TOP_N)
    return geo.add_geo(board, load_geo_dimension(spark, folder),
                       no_address=traffic.is_other_row(top_n=EVENT_TOP_N))


def top_traffic_arrival_segmented(spark: SparkSession, folder: str) -> DataFrame:
    """Arrival-time leaderboard, labelled by the rule set after ranking, geolocated."""
    board = traffic.top_traffic(load_valid_logs(spark, folder), ARRIVAL_TOP_N,
                                clock=traffic.ARRIVAL_CLOCK)
    labelled = segments.apply_segments(board, load_rules(spark, folder))
    return geo.add_geo(labelled, load_geo_dimension(spark, folder),
                       no_address=traffic.is_other_row(top_n=ARRIVAL_TOP_N))


def top_error_sources(spark: SparkSession, folder: str) -> DataFrame:
    """The error leaderboard with geo columns."""
    board = traffic.top_errors(load_valid_logs(spark, folder), ERROR_TOP_N)
    return geo.add_geo(board, load_geo_dimension(spark, folder),
                       no_address=traffic.is_other_row(top_n=ERROR_TOP_N))


def shared_credential_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Shared-credential rows (live and reset) with geo columns."""
    return credentials.credential_addresses(_stored_leaders(load_valid_logs(spark, folder), landed_rows(spark, folder)),
                                            load_geo_dimension(spark, folder))


# Gauges and exports -------------------------------------------------------------------

def ingest_counter(spark: SparkSession, folder: str) -> DataFrame:
    """Messages per arrival window and the running total."""
    return gauges.ingest_counter(load_valid_logs(spark, folder))


def output_counter(spark: SparkSession, folder: str) -> DataFrame:
    """Event-time leaderboard rows per window and the running total."""
    return gauges.output_counter(top_traffic_event_time(spark, folder))


def latest_leaderboard(spark: SparkSession, folder: str) -> DataFrame:
    """The newest event-time leaderboard and its size."""
    on_time = load_on_time_logs(spark, folder)
    newest = F.broadcast(on_time.agg(F.max("window_ts").alias("window_ts")))  # one row
    rows = on_time.join(newest, "window_ts", "left_semi")
    return gauges.latest_leaderboard(_event_time_board(spark, folder, rows))


def running_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Running request totals of the event-time leaderboard, per window and overall."""
    return gauges.running_totals(top_traffic_event_time(spark, folder))


def publish_results_json(spark: SparkSession, folder: str) -> DataFrame:
    """Leaderboard rows as JSON messages without null fields."""
    return export.leaderboard_messages(top_traffic(spark, folder))


# Reference SQL (DuckDB) for the whole-job leaderboards, over views named
# after the stored tables.
_GEO_JOIN = "LEFT JOIN geo g ON r.client_ip = g.ip"

TOP_TRAFFIC_EVENT_TIME_SQL = f"""
WITH {logs.VALID_CTE}, {lateness.ON_TIME_CTE}, {geo.GEO_CTES},
{traffic.board_ctes(traffic.counts_sql(traffic.WINDOW_EVENT_SQL, "NOT is_late", "flagged"), 10)}
SELECT r.*, {geo.geo_columns_sql("r.client_ip IS NULL OR r.rank = 11")}
FROM board r {_GEO_JOIN}
"""

TOP_ERROR_SOURCES_SQL = f"""
WITH {logs.VALID_CTE}, {geo.GEO_CTES},
{traffic.board_ctes(traffic.counts_sql(traffic.WINDOW_ARRIVAL_SQL, "http_status >= 400"), 15)}
SELECT r.*, {geo.geo_columns_sql("r.client_ip IS NULL OR r.rank = 16")}
FROM board r {_GEO_JOIN}
"""

TOP_TRAFFIC_ARRIVAL_SEGMENTED_SQL = f"""
WITH {logs.VALID_CTE}, {geo.GEO_CTES},
{traffic.board_ctes(traffic.counts_sql(traffic.WINDOW_ARRIVAL_SQL), 10)},
pairs AS (SELECT DISTINCT client_ip, request_uri_host FROM board),
{segments.SEGMENT_MATCHES_CTE}
SELECT r.*, l.segment_ip, l.segment_phase,
       {geo.geo_columns_sql("r.client_ip IS NULL OR r.rank = 11")}
FROM board r
LEFT JOIN labelled l ON r.client_ip IS NOT DISTINCT FROM l.client_ip
 AND r.request_uri_host IS NOT DISTINCT FROM l.request_uri_host
{_GEO_JOIN}
"""

SHARED_CREDENTIAL_ALERTS_SQL = f"""
WITH {geo.GEO_CTES}
SELECT r.*, {geo.geo_columns_sql()}
FROM ({credentials.SHARED_CREDENTIALS_SQL}) r {_GEO_JOIN}
"""


ADDRESS_FINDINGS_SQL = f"""
WITH {geo.GEO_CTES},
found AS (
  SELECT 'traffic' AS detector, client_ip, window_ts, NULL AS subject
  FROM ({TOP_TRAFFIC_EVENT_TIME_SQL}) WHERE rank <= 10
  UNION ALL SELECT 'error', client_ip, window_ts, NULL FROM ({TOP_ERROR_SOURCES_SQL}) WHERE rank <= 15
  UNION ALL SELECT 'credential', client_ip, window_ts, auth_sub
  FROM ({credentials.SHARED_CREDENTIALS_SQL}) WHERE NOT is_reset
  UNION ALL SELECT 'spike', client_ip, window_ts, NULL FROM ({alerts.FAILURE_SPIKE_ALERTS_SQL})
  UNION ALL SELECT 'rate', client_ip, window_ts, NULL FROM ({alerts.ERROR_RATE_ALERTS_SQL})),
counts AS (
  SELECT client_ip, CAST(count(DISTINCT detector) AS INTEGER) AS detectors,
         {", ".join(f"count(DISTINCT window_ts) FILTER (WHERE detector = '{d}') AS {c}"
                    for d, c in findings.DETECTORS.items())},
         count(DISTINCT subject) AS shared_subjects,
         min(window_ts) AS first_window_ts, max(window_ts) AS last_window_ts
  FROM found WHERE client_ip IS NOT NULL GROUP BY client_ip)
SELECT r.*, {geo.geo_columns_sql()}
FROM counts r {_GEO_JOIN}
"""


def _over_board(body: str) -> str:
    """Reference SQL over the event-time leaderboard view ``board``."""
    return f"WITH board AS ({TOP_TRAFFIC_EVENT_TIME_SQL})\n{body}"


OUTPUT_COUNTER_SQL = _over_board(gauges.OUTPUT_COUNTER_SQL_BODY)
LATEST_LEADERBOARD_SQL = _over_board(gauges.LATEST_LEADERBOARD_SQL_BODY)
RUNNING_TOTALS_SQL = _over_board(gauges.RUNNING_TOTALS_SQL_BODY)
INGEST_COUNTER_SQL = f"WITH {logs.VALID_CTE}\n{gauges.INGEST_COUNTER_SQL_BODY}"


# Raw gateway lines -------------------------------------------------------------------

def _lines(spark: SparkSession, folder: str) -> DataFrame:
    """The stored raw message table."""
    return read_table(spark, folder, GATEWAY_LINES)


def parse_log_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Typed log rows of the raw messages that parse and carry the required fields."""
    return lines.parse_log_lines(_lines(spark, folder))


def rejected_log_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Raw messages that cannot become log rows, with the reason."""
    return lines.rejected_log_lines(_lines(spark, folder))


def ingest_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per topic: messages, landed rows, rejects per reason and redeliveries."""
    return lines.ingest_quality_report(_lines(spark, folder))


def rejects_by_window(spark: SparkSession, folder: str) -> DataFrame:
    """Rejected raw messages per topic, reason and arrival window."""
    return lines.rejects_by_window(_lines(spark, folder))


# Investigation, estimates and breakdowns -----------------------------------------------

def ip_activity_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Per address over the whole input: volume, failures, hosts, subjects, period."""
    return investigation.ip_activity_profiles(load_valid_logs(spark, folder))


def credential_ip_history(spark: SparkSession, folder: str) -> DataFrame:
    """Per subject over the whole input: requests, addresses and widest spread."""
    return investigation.credential_ip_history(load_valid_logs(spark, folder))


def leaked_credential_exposure(spark: SparkSession, folder: str) -> DataFrame:
    """Namespaces and hosts that shared credentials reached while they were on the leaderboard."""
    return investigation.leaked_credential_exposure(load_valid_logs(spark, folder), CREDENTIAL_TOP_N)


def linked_credential_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Subjects grouped through shared client addresses."""
    return investigation.linked_credential_groups(load_valid_logs(spark, folder))


def approx_distinct_ips_per_window(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct addresses per event-time window."""
    return approx.approx_distinct_ips_per_window(load_valid_logs(spark, folder))


def approx_credential_spread(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct addresses per subject and sliding window."""
    return approx.approx_credential_spread(load_valid_logs(spark, folder))


def approx_top_talkers(spark: SparkSession, folder: str) -> DataFrame:
    """Addresses sending at least 1% of all messages, with approximate counts."""
    return approx.approx_top_talkers(load_valid_logs(spark, folder))


def arrival_delay_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Arrival-delay minimum, p50, p95, p99 and maximum per datacenter."""
    return approx.arrival_delay_quantiles(load_valid_logs(spark, folder))


def traffic_by_country(spark: SparkSession, folder: str) -> DataFrame:
    """Requests, errors and distinct addresses per country and event-time window."""
    return breakdowns.traffic_by_country(load_valid_logs(spark, folder),
                                         load_geo_dimension(spark, folder))


def traffic_by_phase(spark: SparkSession, folder: str) -> DataFrame:
    """Requests and errors per segment phase and address group per arrival window."""
    return breakdowns.traffic_by_phase(load_valid_logs(spark, folder), load_rules(spark, folder))


# Whole ingest and geo jobs, as the rows they land -------------------------------------

def ingest_gateway_lines(spark: SparkSession, folder: str, topics: str | None = None,
                         pattern: str | None = None) -> DataFrame:
    """Typed rows landed from the log topics (a topic list, else a topic pattern, else all)."""
    return lines.parse_log_lines(select_topics(_lines(spark, folder), topics, pattern))


def geo_dimension_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """The dimension after reading the whole changelog: the latest answer per address."""
    return geo.geo_latest(read_table(spark, folder, GEO_FEED))


def gauge_samples(spark: SparkSession, folder: str) -> DataFrame:
    """Gauge values of the event-time job as (metric, window_ts, labels, value) rows:
    keys and requests per window before ranking, and the newest leaderboard.

    Several gauges read the counts and the leaderboard, so both are written once."""
    counts = stored(traffic.traffic_counts(load_on_time_logs(spark, folder)), "counts")
    board = stored(geo.add_geo(traffic.rank_with_other(counts, EVENT_TOP_N), load_geo_dimension(spark, folder),
                               no_address=traffic.is_other_row(top_n=EVENT_TOP_N)), "board")
    rows = gauges.gauge_rows(traffic.count_totals(counts), board)
    return rows.withColumn("labels", F.to_json("labels"))


def geo_backfill_changelog(spark: SparkSession, folder: str) -> DataFrame:
    """Changelog messages the backfill appends: one JSON answer per stored address."""
    valid, feed, provider = _backfill_inputs(spark, folder)
    return geo.backfill_messages(geo.resolve_missing(valid, geo.geo_latest(feed), provider))
