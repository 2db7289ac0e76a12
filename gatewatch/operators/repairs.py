"""Finding repeated requests, and requests inside malformed messages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gatewatch.functions.json import JSON_OPTIONS
from gatewatch.operators.credentials import arrival_key
from gatewatch.operators.lines import LINE_KEY, REASON_MALFORMED, classify_lines, typed_rows
from gatewatch.operators.logs import LOG_COLUMNS, MESSAGE_KEY, VALID_CTE
from gatewatch.session import stored

# Where and when a message arrived; all other columns describe the request.
DELIVERY = ["kafka_partition", "kafka_offset", "kafka_ts"]


def retried_messages(valid: DataFrame) -> DataFrame:
    """Messages that hold the same request as one that arrived before them.

    Requests are the same if all columns but those of the delivery are equal,
    nulls included. One row per repeat: its place, the place of the first
    message with that request, and the whole milliseconds between the two.

    Requests are compared by a 256-bit hash. The first arrival of each is found
    before the shuffle too, so a request sent very often doesn't fill a task.

    ``valid`` may hold replayed copies of a message (see ``logs.valid_copies``).
    They have the same request and arrival, so only those among the repeats are
    dropped, and whole rows are never shuffled.
    """
    # Empty text and null differ in JSON: null fields are left out.
    request = F.unhex(F.sha2(F.to_json(F.struct(*[c for c in LOG_COLUMNS if c not in DELIVERY])), 256))
    sent = stored(valid.select(request.alias("request"), arrival_key().alias("arrival")), "requests")
    first = (sent.groupBy("request").agg(F.min("arrival").alias("first"), F.count("*").alias("copies"))
             .where("copies > 1").drop("copies"))
    micros = F.unix_micros("arrival.kafka_ts") - F.unix_micros("first.kafka_ts")
    return sent.join(first, "request").where("arrival > first").select(
        "arrival.kafka_partition", "arrival.kafka_offset", F.col("first.kafka_partition").alias("first_partition"),
        F.col("first.kafka_offset").alias("first_offset"), F.floor(micros / 1000).alias("delay_ms")
    ).dropDuplicates(MESSAGE_KEY)


def recovered_lines(rejected: DataFrame) -> DataFrame:
    """Log rows for the requests held by malformed messages, with their place ``item`` in the message.

    A message may hold one JSON object or an array of them. It is read as it
    is and, if that fails, with apostrophes as double quotes. Text after the
    object or array is ignored. An array counts only if each of its elements
    would have landed as a message.
    """
    broken = rejected.where((F.col("reason") == REASON_MALFORMED) & F.col("value").isNotNull())
    texts = F.array("value", F.translate("value", "'", '"'))
    objects = (broken.select(*LINE_KEY, "kafka_ts", F.posexplode(texts).alias("attempt", "text"))
               .select(*LINE_KEY, "kafka_ts", "attempt", F.posexplode(_objects(F.col("text"))).alias("item", "value")))
    message = Window.partitionBy(*LINE_KEY)
    read = (classify_lines(objects)
            .withColumn("failed", F.count("reason").over(Window.partitionBy(*LINE_KEY, "attempt")))
            .where("failed = 0").withColumn("usable", F.min("attempt").over(message)).where("attempt = usable"))
    return typed_rows(read, "item").select(*LINE_KEY, "item", "kafka_ts", *[c for c in LOG_COLUMNS if c not in DELIVERY])


def _objects(text: Column) -> Column:
    """The elements of a JSON array as texts, or the text itself if it starts with an object.

    Null if the array has an element that is no object.
    """
    elements = F.from_json(text, "array<string>", JSON_OPTIONS)
    shapes = F.from_json(text, "array<map<string,string>>", JSON_OPTIONS)
    whole = (F.size(elements) == F.size(shapes)) & F.forall(shapes, lambda shape: shape.isNotNull())
    return (F.when(text.rlike(r"^\s*\{"), F.array(text))
            .when(text.rlike(r"^\s*\[") & whole, elements))


# Reference SQL (DuckDB) over a view named access_logs.
_REQUEST = ", ".join(c for c in LOG_COLUMNS if c not in DELIVERY)
RETRIED_MESSAGES_SQL = f"""
WITH {VALID_CTE},
ordered AS (
  SELECT *, first_value(struct_pack(p := kafka_partition, o := kafka_offset, t := kafka_ts)) OVER w AS f,
         row_number() OVER w AS copy
  FROM valid WINDOW w AS (PARTITION BY {_REQUEST} ORDER BY kafka_ts, kafka_partition, kafka_offset))
SELECT kafka_partition, kafka_offset, f.p AS first_partition, f.o AS first_offset,
       (epoch_us(kafka_ts) - epoch_us(f.t)) // 1000 AS delay_ms
FROM ordered WHERE copy > 1
"""
