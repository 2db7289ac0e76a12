"""Document fingerprints by winnowing.

Every run of ``GRAM`` words is hashed, and of every ``WINDOW`` consecutive
hashes the smallest is kept, the rightmost one of equals. Two texts that share
``GRAM + WINDOW - 1`` consecutive words therefore share a kept hash, and
nothing shorter than ``GRAM`` words can match.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

GRAM = 3
WINDOW = 4
# Words, cut after every 32 code points so that text without blanks has some too.
WORD = r"[^\x20\x09-\x0D]{1,32}"
LAST = (1 << 31) - 1


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once per row, not at each use in a lambda."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _positions(length: Column) -> Column:
    return F.sequence(F.lit(0), F.greatest(length, F.lit(1)) - 1)


def winnow(text: Column, gram: int = GRAM, window: int = WINDOW) -> Column:
    """The kept hashes of a text with their places, as longs in text order.

    The upper 33 bits hold the hash and the lower 31 count down from the
    largest number, so the smaller of two equal hashes is the one further
    right (see ``places``). A text of fewer than ``gram`` words has one hash
    over all its words; one without words, or a null one, has none.
    """
    words = F.transform(F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(WORD), F.lit(0)), lambda w: F.xxhash64(w))
    grams = lambda w: F.transform(_positions(F.size(w) - gram + 1), lambda i: F.xxhash64(
        *(F.get(w, i + k) for k in range(gram))).bitwiseAND(~LAST).bitwiseOR(LAST - i.cast("long")))
    kept = lambda g: F.array_distinct(F.transform(_positions(F.size(g) - window + 1), lambda i: F.least(
        *(F.get(g, i + k) for k in range(window)))))
    return _let(words, lambda w: F.when(F.size(w) > 0, _let(grams(w), kept)).otherwise(F.array().cast("array<bigint>")))


def places(prints: Column) -> Column:
    """Index of the first word of each kept hash."""
    return F.transform(prints, lambda p: LAST - p.bitwiseAND(LAST))


def hashes(prints: Column) -> Column:
    """The kept hashes without places, each once."""
    return F.array_distinct(F.transform(prints, lambda p: F.shiftright(p, 31)))


def likeness(a: Column, b: Column) -> Column:
    """Twice the shared hashes over all hashes of both; 1 if neither text has any."""
    total = F.size(a) + F.size(b)
    return F.when(total == 0, 1.0).otherwise(2.0 * F.size(F.array_intersect(a, b)) / total)


def to_text(prints: Column) -> Column:
    """A fingerprint as a string: each kept hash and place as 16 hexadecimal digits."""
    return F.array_join(F.transform(prints, lambda p: F.lpad(F.lower(F.hex(p)), 16, "0")), "")


def with_next(docs: DataFrame, id: str = "doc_id", text: str = "text", ranges: int | None = None) -> DataFrame:
    """Number the documents' places in descending id order, in ranges.

    Returns ``id``, ``text``, ``range`` and ``guest``. Each range of ids also
    gets, as a guest at its end, the document that begins the next one (the
    last range: the very first document), so that every document finds its
    successor within its range. Null ids come last.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(id).alias("id"), F.col(text).alias("text"),
                       F.coalesce(F.col(id).cast("double"), F.lit(float("-inf"))).alias("at"))
    ranges = ranges or 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    cuts = rows.where("id IS NOT NULL").agg(F.percentile_approx(
        "at", [i / ranges for i in range(1, ranges)] or [0.5], 10 * ranges)).first()[0] or []
    splits = [float("-inf"), *sorted(set(cuts) or {0.0}), float("inf")]
    dealt = Bucketizer(splits=splits, inputCol="at", outputCol="range").transform(rows).drop("at")
    firsts = dealt.groupBy("range").agg(F.max("id")).orderBy(F.desc("range")).collect()
    if not firsts:
        return dealt.withColumn("guest", F.lit(False))
    visits = [F.struct(F.lit(host[0]).alias("range"), F.lit(guest[1]).cast("long").alias("visitor"))
              for host, guest in zip(firsts, firsts[1:] + firsts[:1])]
    visits = F.broadcast(spark.range(1).select(F.inline(F.array(*visits))))  # one row per range
    guests = dealt.drop("range").join(visits, F.col("id").eqNullSafe(F.col("visitor"))).drop("visitor")
    return dealt.withColumn("guest", F.lit(False)).unionByName(guests.withColumn("guest", F.lit(True)))


def compare_with_edited(docs: DataFrame, id: str = "doc_id", text: str = "text", ranges: int | None = None,
                        gram: int = GRAM, window: int = WINDOW) -> DataFrame:
    """Fingerprint each text and an edited version of it, and compare them.

    The edited text has its last half (rounded down) replaced by as many code
    points from the start of the next document's text, or all it has; the next
    document is the one with the next smaller id, and after the last comes the
    first. Null texts count as empty; repeated ids are ordered by their text.
    Returns the id, ``n_chars``, ``edited_sha256``, both fingerprints as
    strings, ``near_edited`` (likeness to the edited text) and ``near_next``
    (likeness to the next document).
    """
    order = Window.partitionBy("range").orderBy("guest", F.col("id").desc_nulls_last(), "tie")
    rows = (with_next(docs, id, text, ranges).withColumn("text", F.coalesce("text", F.lit("")))
            .withColumn("tie", F.xxhash64("text")))
    half = F.floor(F.char_length("text") / 2).cast("int")
    read = (rows.withColumn("next", F.lead("text").over(order))
            .withColumn("n_chars", F.char_length("text"))
            .withColumn("edited", F.concat(F.substring("text", F.lit(1), F.col("n_chars") - half),
                                           F.substring("next", F.lit(1), half)))
            .withColumn("prints", winnow(F.col("text"), gram, window)).drop("text", "next"))
    own, edited, following = hashes(F.col("prints")), hashes(F.col("edited_prints")), hashes(F.col("next_prints"))
    return (read.withColumn("next_prints", F.lead("prints").over(order)).where("NOT guest")
            .withColumn("edited_prints", winnow(F.col("edited"), gram, window))
            .select(F.col("id").alias(id), F.col("n_chars").cast("long").alias("n_chars"),
                    F.sha2("edited", 256).alias("edited_sha256"), to_text(F.col("prints")).alias("fingerprint"),
                    to_text(F.col("edited_prints")).alias("edited_fingerprint"),
                    likeness(own, edited).alias("near_edited"), likeness(own, following).alias("near_next")))
