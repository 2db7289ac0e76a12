"""Mixing sources to target weights by repeating or leaving out documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gatewatch.llm.rows import KEY, row_key, take_rows
from gatewatch.session import stored

WORD = r"[^\x20\x09-\x0D]+"
GROUP = 64


def word_count(text: Column) -> Column:
    """Number of runs without ASCII white space; 0 for a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sized: DataFrame, weights: tuple[int, ...] = (5, 2, 1), share: float = 1.5,
                   most: float = 2.0) -> DataFrame:
    """Words to take from each source.

    ``sized`` has ``source`` and ``size``. Sources take the ``weights`` in
    turn, in code point order with null last. Together they get ``share``
    times all words, in proportion to their weights, but none gets more than
    ``most`` times its own words; what one can't take goes to the others.

    So every source that isn't full gets its weight times one common level.
    Sources are ordered by the level at which they are full, and running sums
    show where the level comes to rest.
    """
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("documents"))
    everything = Window.partitionBy()
    nth = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    fill = Window.orderBy("full_at", "nth")
    level = ((F.sum("source_size").over(everything) * share
              - F.coalesce(F.sum("cap").over(fill.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0)))
             / F.sum("weight").over(fill.rowsBetween(0, Window.unboundedFollowing)))
    return (sources.withColumn("nth", nth)
            .withColumn("weight", F.get(F.array(*map(F.lit, weights)), (F.col("nth") - 1) % len(weights)))
            .withColumn("cap", F.col("source_size") * F.lit(float(most)))
            .withColumn("full_at", F.col("cap") / F.col("weight"))
            .withColumn("level", level)
            .withColumn("rest", F.min(F.when(F.col("full_at") > F.col("level"), F.struct("full_at", "nth", "level")))
                        .over(everything)["level"])
            .select("source", "source_size", "documents",
                    F.least("cap", F.col("weight") * F.col("rest")).alias("target")))


def _pivot(carry: Column, other: Column) -> Column:
    """Move words between two documents until one is wholly in or out.

    The draw is weighted so that each document's chance of staying is, on
    average, what it was before; the words expected from both don't change.
    """
    up = F.least(carry["size"] * (1 - carry["chance"]), other["size"] * other["chance"])
    down = F.least(carry["size"] * carry["chance"], other["size"] * (1 - other["chance"]))
    gains = other["draw"] * (up + down) < down
    carry_settles = F.when(gains, carry["size"] * (1 - carry["chance"]) <= other["size"] * other["chance"]).otherwise(
        carry["size"] * carry["chance"] <= other["size"] * (1 - other["chance"]))
    moved = F.when(gains, up).otherwise(-down)

    def left(x: Column, words: Column) -> list[Column]:
        chance = F.least(F.greatest(x["chance"] + words / x["size"], F.lit(0.0)), F.lit(1.0))
        return [x["row"].alias("row"), x["size"].alias("size"), chance.alias("chance"), x["draw"].alias("draw")]

    def settled(x: Column, taken: Column) -> Column:
        return F.concat(carry["settled"], F.array(F.struct(x["row"].alias("row"), taken.alias("up"))))

    return F.when(carry_settles, F.struct(*left(other, -moved), settled(carry, gains).alias("settled"))).otherwise(
        F.struct(*left(carry, moved), settled(other, ~gains).alias("settled")))


def _round(units: DataFrame, peers: int) -> DataFrame:
    """Round each unit's ``chance`` to 0 or 1 (``up``), keeping each source's words.

    Units are dealt into groups of about ``GROUP`` of one source. Each group
    settles all its units but one, and those go on to the next level, until
    each source has one left, which is rounded to the nearer side.
    """
    settled, level = [], 0
    while True:
        block = F.pmod(F.xxhash64("draw", F.lit(level)), F.ceil(F.col("peers") / GROUP))
        item = F.struct("draw", "row", "size", "chance")
        rest = F.slice("items", 2, F.greatest(F.size("items") - 1, F.lit(0)))
        first = F.get("items", F.lit(0))
        start = F.struct(*(first[c].alias(c) for c in ("row", "size", "chance", "draw")),
                         F.lit([]).cast("array<struct<row:bigint,up:boolean>>").alias("settled"))
        folded = stored(units.groupBy("source", block.alias("block"))
                        .agg(F.sort_array(F.collect_list(item)).alias("items"), F.first("peers").alias("peers"))
                        .select("source", F.ceil(F.col("peers") / GROUP).alias("peers"),
                                F.aggregate(rest, start, _pivot).alias("carry")), "rounded")
        settled.append(folded.select(F.explode("carry.settled").alias("s")).select("s.row", "s.up"))
        units = folded.select("source", "peers", "carry.row", "carry.size", "carry.chance", "carry.draw")
        peers, level = -(-peers // GROUP), level + 1
        if peers <= 1:
            settled.append(units.select("row", (F.col("chance") >= 0.5).alias("up")))
            break
    out = settled[0]
    for more in settled[1:]:
        out = out.union(more)
    return out


def copies_to_take(sized: DataFrame, weights: tuple[int, ...] = (5, 2, 1), share: float = 1.5,
                   most: float = 2.0) -> DataFrame:
    """How often the mix takes each document.

    ``sized`` is a stored table of ``row`` (unique), ``seed`` (a long made
    from the document, for reproducible draws), ``source`` and ``size``.
    Returns these with ``source_size``, ``target``, ``copies`` and ``taken``
    (copies times size).

    Every document of a source starts with the same fractional number of
    copies: its target over its size. Pivotal rounding makes them whole. At
    the end one document per source may change by one copy, the one that
    brings the source's words nearest to the target. Documents without words
    are taken once.
    """
    targets = stored(source_targets(sized, weights, share, most), "targets")
    peers = targets.agg(F.max("documents")).first()[0] or 0
    each = stored(sized.join(targets.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of")))
                  .drop("of").withColumn("ratio", F.when(F.col("size") > 0, F.col("target") / F.col("source_size"))
                                         .otherwise(1.0))
                  .withColumn("whole", F.floor("ratio")), "copies")
    units = each.where("ratio > whole").select(
        "row", "source", F.col("size").cast("double").alias("size"), (F.col("ratio") - F.col("whole")).alias("chance"),
        (F.pmod("seed", F.lit(1 << 40)) / float(1 << 40)).alias("draw"), F.col("documents").alias("peers"))
    rounded = stored(each.join(_round(units, peers), "row", "left")
                     .withColumn("copies", F.col("whole") + F.coalesce(F.col("up").cast("long"), F.lit(0)))
                     .drop("up", "ratio", "whole", "documents"), "copies")
    off = stored(rounded.groupBy(F.col("source").alias("of"))
                 .agg((F.sum(F.col("copies") * F.col("size")) - F.max("target")).alias("off")), "off")
    step = -F.signum("off").cast("long")
    gap = F.abs(F.col("off") + step * F.col("size"))
    able = (F.col("copies") + step).between(0, int(most)) & (gap < F.abs("off"))
    last = (rounded.join(off, F.col("source").eqNullSafe(F.col("of"))).where(able)
            .groupBy("source").agg(F.min(F.struct(gap.alias("gap"), "seed", "row", step.alias("step"))).alias("last"))
            .select("last.row", "last.step"))
    return (rounded.join(stored(last, "last"), "row", "left")
            .withColumn("copies", F.col("copies") + F.coalesce("step", F.lit(0))).drop("step")
            .withColumn("taken", F.col("copies") * F.col("size")))


def _numbered(docs: DataFrame, id: str, text: str, source: str, *more: Column) -> DataFrame:
    return stored(docs.select(F.monotonically_increasing_id().alias("row"),
                              F.xxhash64(F.col(id), F.col(text)).alias("seed"), F.col(id).alias("id"),
                              F.col(source).alias("source"), word_count(F.col(text)).alias("size"), *more), "sized")


def mix_sizes(docs: DataFrame, weights: tuple[int, ...] = (5, 2, 1), share: float = 1.5, most: float = 2.0,
              id: str = "doc_id", text: str = "text", source: str = "source") -> DataFrame:
    """One row per document: id, ``size``, ``source_size``, ``target``, ``copies``, ``taken``.

    Null sources form one source of their own, and repeated rows are
    documents of their own. An empty table gives an empty one.
    """
    sized = _numbered(docs, id, text, source)
    return copies_to_take(sized, weights, share, most).select(
        F.col("id").alias(id), "size", "source_size", "target", "taken", "copies")


def mix(docs: DataFrame, weights: tuple[int, ...] = (5, 2, 1), share: float = 1.5, most: float = 2.0,
        id: str = "doc_id", text: str = "text", source: str = "source") -> DataFrame:
    """The mixed corpus: each document as often as the mix takes it, columns unchanged."""
    sized = _numbered(docs, id, text, source, *row_key(docs))
    taken = (copies_to_take(sized, weights, share, most).where("copies > 0")
             .groupBy(*KEY).agg(F.sum("copies").alias("copies")))  # equal rows are taken together
    return take_rows(docs, stored(taken, "taken"))
