"""Command line: list the batch queries, run one over a folder of tables, run
a job that keeps tables up to date, or start the live jobs.

    python -m gatewatch list
    python -m gatewatch run top_traffic_event_time --tables /data/gateway --out /data/out/q1
    python -m gatewatch ingest --tables /data/gateway --landed /data/logs --quarantine /data/rejects
    python -m gatewatch backfill --tables /data/gateway --changelog /data/answers --dimension /data/geo
    python -m gatewatch follow --files /data/incoming --state-root ... --checkpoint-root ...
    python -m gatewatch start --state-root ... --checkpoint-root ... --brokers host:9092
"""

from __future__ import annotations

import argparse
import sys

from gatewatch.plans import batch
from gatewatch.sources.tables import GATEWAY_LINES, GEO_FEED, GEO_PROVIDER, read_table

# Batch queries that can be run by name: each takes (spark, folder of tables).
BATCH_QUERIES = (
    "valid_access_logs", "rejected_access_logs", "parse_log_lines", "rejected_log_lines",
    "ingest_quality_report", "rejects_by_window", "ingest_gateway_lines",
    "traffic_counts", "arrival_traffic_counts", "top_traffic", "top_errors", "window_totals",
    "namespace_error_rates", "traffic_by_country", "traffic_by_phase",
    "top_traffic_event_time", "top_traffic_arrival_segmented", "top_error_sources",
    "late_records", "late_share_by_datacenter", "credential_identity", "credential_usage",
    "top_shared_credentials", "shared_credentials", "shared_credential_alerts",
    "credential_ip_history", "linked_credential_groups", "ip_activity_profiles",
    "error_rate_alerts", "failure_spike_alerts", "parse_geo_answers", "rejected_geo_answers",
    "geo_latest", "geo_dimension_refresh", "geo_enrich", "geo_backfill",
    "geo_backfill_changelog", "geo_backfill_refresh", "late_corrections", "geo_owner_changes", "segment_labels", "rule_coverage", "ingest_counter",
    "output_counter", "latest_leaderboard", "running_totals", "gauge_samples",
    "publish_results_json", "approx_distinct_ips_per_window", "approx_credential_spread",
    "approx_top_talkers", "arrival_delay_quantiles", "address_findings",
    "distributed_failure_alerts", "credential_country_switches", "lost_message_report",
    "break_in_alerts", "gateway_block_list", "leaked_credential_exposure", "remove_retried_messages",
    "recover_rejected_lines",
)


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="gatewatch")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the batch queries")
    run = sub.add_parser("run", help="run a batch query and write its rows")
    run.add_argument("query", choices=BATCH_QUERIES)
    run.add_argument("--tables", required=True, help="folder holding <table>.parquet")
    run.add_argument("--out", required=True, help="output folder")
    run.add_argument("--format", choices=["parquet", "json"], default="parquet")
    ingest = sub.add_parser("ingest", help="land raw gateway messages that haven't landed yet")
    fill = sub.add_parser("backfill", help="look up addresses without a geo answer and refresh the dimension")
    for job, tables in ((ingest, ("landed", "quarantine")), (fill, ("changelog", "dimension"))):
        for name in ("tables", *tables):
            job.add_argument(f"--{name}", required=True)
    follow = sub.add_parser("follow", help="follow a folder of JSON-lines log files")
    for name in ("files", "state-root", "checkpoint-root"):
        follow.add_argument(f"--{name}", required=True)
    start = sub.add_parser("start", help="start the live jobs")
    start.add_argument("--state-root", required=True)
    start.add_argument("--checkpoint-root", required=True)
    start.add_argument("--brokers")
    start.add_argument("--log-topics")
    start.add_argument("--log-topic-pattern", default=None)
    start.add_argument("--geo-topic", default="siem-ip")
    start.add_argument("--group", default="siem")
    start.add_argument("--lines-path", help="folder of stored raw messages when no brokers")
    start.add_argument("--geo-path", help="folder of the stored geo changelog when no brokers")
    start.add_argument("--rules", help="Parquet table of segment rules")
    start.add_argument("--watermark-delay-ms", type=int, default=1000)
    return parser


def main(argv: list[str] | None = None) -> int:
    args = _parser().parse_args(argv)
    if args.command == "list":
        width = max(len(name) for name in BATCH_QUERIES)
        for name in BATCH_QUERIES:
            doc = (getattr(batch, name).__doc__ or "").strip().split("\n")[0]
            print(f"{name:<{width}}  {doc}")
        return 0
    from gatewatch.session import build_session
    spark = build_session("gatewatch")
    if args.command == "run":
        rows = getattr(batch, args.query)(spark, args.tables)
        rows.write.mode("overwrite").format(args.format).save(args.out)
        return 0
    if args.command == "ingest":
        from gatewatch.plans.jobs import land_lines
        land_lines(spark, read_table(spark, args.tables, GATEWAY_LINES), args.landed, args.quarantine)
        return 0
    if args.command == "backfill":
        from gatewatch.plans import backfill
        feed = read_table(spark, args.tables, GEO_FEED)
        backfill.append_missing_answers(batch.load_valid_logs(spark, args.tables), feed,
                                        read_table(spark, args.tables, GEO_PROVIDER), args.changelog)
        backfill.refresh_dimension(feed, args.changelog, args.dimension)
        return 0
    if args.command == "follow":
        from gatewatch.streaming.files import LogFileStream, follow_log_files
        LogFileStream(spark, args.state_root).start(follow_log_files(spark, args.files),
                                                    args.checkpoint_root).awaitTermination()
        return 0
    from gatewatch.operators.segments import load_rules
    from gatewatch.plans.jobs import JobConfig, start_all_jobs
    config = JobConfig(
        state_root=args.state_root, checkpoint_root=args.checkpoint_root, brokers=args.brokers,
        log_topics=args.log_topics, log_topic_pattern=args.log_topic_pattern,
        geo_topic=args.geo_topic, group=args.group, lines_path=args.lines_path,
        geo_path=args.geo_path, watermark_delay_ms=args.watermark_delay_ms,
        rules=load_rules(spark.read.parquet(args.rules)) if args.rules else [])
    started = start_all_jobs(spark, config)
    spark.streams.awaitAnyTermination()
    return 0 if started else 1


if __name__ == "__main__":
    sys.exit(main())
