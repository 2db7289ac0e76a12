"""Rearranging texts so that a model learns to fill in their middle.

A text is cut at two places between its lines. Its middle then goes to the end,
behind marks that say which part is which: prefix, suffix, middle ("psm") or
suffix, prefix, middle ("spm").
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gatewatch.llm.batches import keep_batches_small

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
FAN_OUT = 16


class LineSkipList:
    """Finds how many code points come before a line, without adding up all lines.

    The lowest lane has a link for each line. Each link of a higher lane skips
    ``FAN_OUT`` links of the lane below, and carries how many lines and code
    points it skips.
    """

    def __init__(self, text: str):
        *whole, rest = text.split("\n")
        links = [(1, len(line) + 1) for line in whole] + ([(1, len(rest))] if rest else [])
        self.lines, self.lanes = len(links), [links]
        while len(links) > FAN_OUT:
            groups = (links[i:i + FAN_OUT] for i in range(0, len(links), FAN_OUT))
            links = [(sum(n for n, _ in group), sum(w for _, w in group)) for group in groups]
            self.lanes.append(links)

    def code_points_before(self, line: int) -> int:
        """Code points in the first ``line`` lines."""
        at, passed, width = 0, 0, 0
        for lane in reversed(self.lanes):
            at *= FAN_OUT
            while at < len(lane) and passed + lane[at][0] <= line:
                passed, width, at = passed + lane[at][0], width + lane[at][1], at + 1
        return width


def _cuts(text: Column, first: Column, second: Column) -> Column:
    """``n`` lines, and the code points before each of two cuts, ``low`` and ``high``.

    Each draw chooses one of the ``n + 1`` places between lines, both ends included.
    """
    keep_batches_small()

    @F.pandas_udf("n long, low int, high int")
    def cuts(batches: Iterator[tuple[pd.Series, pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for columns in batches:
            rows = []
            for body, *draws in zip(*columns):
                lines = LineSkipList(body)
                low, high = sorted(draw % (lines.lines + 1) for draw in draws)
                rows.append((lines.lines, lines.code_points_before(low), lines.code_points_before(high)))
            yield pd.DataFrame(rows, columns=["n", "low", "high"])

    return cuts(text, first, second)


def fill_in_middle(docs: DataFrame, seed: int = 7, share: int = 100, suffix_first: int = 50,
                   id: str = "doc_id", text: str = "text") -> DataFrame:
    """Rearrange each text; ``share`` percent of them, ``suffix_first`` percent of those as "spm".

    Returns the input's columns with ``text`` rearranged, and a struct
    ``infill``: ``n`` lines, ``form`` ("psm", "spm" or "plain"),
    ``prefix_chars`` and ``middle_chars`` (null if plain). It replaces a column
    of that name.

    Draws come from the ``seed`` and the id alone, so reruns agree; rows
    without an id share their draws. Texts that are null, empty or contain one
    of the marks stay as they are (null as an empty text), since the marks
    would be ambiguous. ``restore`` undoes the change.
    """
    draws = F.sha2(F.concat_ws(":", F.lit(str(seed)), F.col(id).cast("string")), 256)
    body = F.coalesce(F.col(text), F.lit(""))
    first, second, third, fourth = (F.conv(F.substring(draws, 1 + 8 * i, 8), 16, 10).cast("long") for i in range(4))
    plain = (body == "") | body.rlike("<[PSM]>") | (third % 100 >= share)
    cut = docs.withColumn("infill", F.struct(
        _cuts(body, first, second).alias("cuts"),
        F.when(plain, "plain").when(fourth % 100 < suffix_first, "spm").otherwise("psm").alias("form")))
    low, high, form = F.col("infill.cuts.low"), F.col("infill.cuts.high"), F.col("infill.form")
    before = F.concat(F.lit(PREFIX), F.substring(body, F.lit(1), low))
    after = F.concat(F.lit(SUFFIX), F.substring(body, high + 1, F.char_length(body) - high))
    between = F.concat(F.lit(MIDDLE), F.substring(body, low + 1, high - low))
    moved = F.when(form == "plain", body).when(form == "spm", F.concat(after, before, between)).otherwise(
        F.concat(before, after, between))
    told = F.struct(F.col("infill.cuts.n").alias("n"), form.alias("form"),
                    F.when(form != "plain", low).cast("long").alias("prefix_chars"),
                    F.when(form != "plain", high - low).cast("long").alias("middle_chars"))
    return cut.withColumns({text: moved, "infill": told})


def restore(moved: Column, form: Column) -> Column:
    """The text before ``fill_in_middle``, from its result and form."""
    parts = F.split(moved, "<[PSM]>", -1)
    part = lambda i: F.get(parts, F.lit(i))
    return (F.when(form == "plain", moved).when(form == "spm", F.concat(part(2), part(3), part(1)))
            .otherwise(F.concat(part(1), part(3), part(2))))
