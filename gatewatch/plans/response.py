"""Answering attacks: blocks for the gateway, from the alerts on its logs."""

from __future__ import annotations

from pyspark.sql import DataFrame

from gatewatch.operators import alerts, break_ins, segments
from gatewatch.operators.export import json_messages
from gatewatch.session import path_exists, stored
from gatewatch.sources.sinks import publish_messages


def blocks_from_logs(valid: DataFrame, rules: segments.RuleSet, block_ms: int = break_ins.BLOCK_MS) -> DataFrame:
    """Blocks for addresses with failure spikes or break-ins (see ``break_ins.block_list``).

    The result is stored, and so are the log columns that the alerts share.
    """
    valid = stored(valid.select("kafka_partition", "kafka_offset", "kafka_ts", "client_ip", "auth_sub",
                                "request_uri_host", "event_ms", "http_status"), "alert_input")
    return stored(break_ins.block_list(alerts.failure_spike_alerts(valid), break_ins.break_in_alerts(valid, rows=valid.count()),
                                       segments.segment_labels(valid, rules), block_ms), "blocks")


def publish_blocks(blocks: DataFrame, table: str, brokers: str | None = None, topic: str | None = None,
                   messages: str | None = None) -> None:
    """Send each block as a JSON message and add it to the table at ``table``.

    Messages go to ``topic``, or to text files at ``messages`` without
    ``brokers``. Blocks in the table aren't sent again, so running the job
    again changes nothing. A block that has grown since is sent again with its
    new end. Blocks are sent before they are recorded: a stop in between may
    send a block twice, but loses none.
    """
    if path_exists(blocks.sparkSession, table):
        known = blocks.sparkSession.read.schema(blocks.schema).parquet(table)
        blocks = stored(blocks.join(known, blocks.columns, "left_anti"), "new_blocks")
        if blocks.isEmpty():
            return
    out = json_messages(blocks, ["client_ip"])
    if brokers:
        publish_messages(out, brokers, topic, key="client_ip")
    else:
        out.select("message").write.mode("append").text(messages)
    blocks.write.mode("append").parquet(table)
