"""Large inputs get more partitions than the session's shuffles have, so a task's share stays the same."""

from gatewatch import session
from gatewatch.operators import break_ins, traffic
from gatewatch.operators.logs import valid_access_logs
from tests.builders import log, logs_frame

# Made-up messages; each is delivered twice.
ROWS = 2 * [log(i, f"ip{i % 7}", 1_000_000 + 400 * i, status=(401, 401, 403, 200)[i // 7 % 4], sub=f"user{i % 3}",
                partition=i % 2) for i in range(200)]


def same_rows_in_more_tasks(spark, monkeypatch, query):
    landed = logs_frame(spark, ROWS)
    few = query(valid_access_logs(landed), 0)
    monkeypatch.setattr(session, "TASK_ROWS", 20)
    many = query(valid_access_logs(landed, len(ROWS)), len(ROWS))
    assert many.rdd.getNumPartitions() >= len(ROWS) // 20
    assert sorted(map(str, many.collect())) == sorted(map(str, few.collect())) and few.count()


def test_merged_counts(spark, monkeypatch):
    def merged(valid, rows):
        return traffic.merge_counts(*[traffic.traffic_counts(valid.where(f"kafka_partition = {p}"), rows=rows) for p in (0, 1)])

    same_rows_in_more_tasks(spark, monkeypatch, merged)


def test_break_in_alerts(spark, monkeypatch):
    same_rows_in_more_tasks(spark, monkeypatch, lambda valid, rows: break_ins.break_in_alerts(valid, rows=rows))
