"""Texts rearranged to fill in their middle, against a plain version."""

from __future__ import annotations

import hashlib
import re
from collections import Counter

from pyspark.sql import functions as F

from gatewatch.llm import infill

# Invented texts: nulls, marks, other line breaks, a long one and one without line ends.
TEXTS = [None, "", "one line", "\n", "\n\n\n", "a\nbb\nccc", "a\r\nb c\x0b\n", "日本\n😀😀\né\n", "has <S> in it\nx", "<P", "<\n<\n",
         "\n".join(f"line {i}" * (i % 7) for i in range(5000)), "z" * 100_000]
SCHEMA = "doc_id long, text string, infill string, n int"


def plain_version(doc_id: int, text: str | None, spm: int = 50) -> tuple:
    text = text or ""
    lines = re.findall(r"[^\n]*\n|[^\n]+", text)
    digest = hashlib.sha256(f"7:{doc_id}".encode()).hexdigest()
    a, b, _, d = (int(digest[i:i + 8], 16) for i in range(0, 32, 8))
    low, high = sorted((a % (len(lines) + 1), b % (len(lines) + 1)))
    if not text or re.search("<[PSM]>", text):
        return text, len(lines), "plain", None, None
    start, middle, end = ("".join(x) for x in (lines[:low], lines[low:high], lines[high:]))
    form = "spm" if d % 100 < spm else "psm"
    moved = f"<S>{end}<P>{start}<M>{middle}" if form == "spm" else f"<P>{start}<S>{end}<M>{middle}"
    return moved, len(lines), form, len(start), len(middle)


def test_texts_are_cut_between_lines_and_restored(spark):
    rows = [(i, TEXTS[i % len(TEXTS)], "kept?", i) for i in range(10 * len(TEXTS))] + [(5, TEXTS[5], None, None)] * 2
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    moved = infill.fill_in_middle(docs)
    assert moved.columns == docs.columns
    got = moved.withColumn("back", infill.restore(F.col("text"), F.col("infill.form"))).collect()
    assert Counter((r.doc_id, r.text, *r.infill) for r in got) == Counter((r[0], *plain_version(*r[:2])) for r in rows)
    assert {r.infill.form for r in got} == {"plain", "psm", "spm"}
    assert Counter((r.doc_id, r.back) for r in got) == Counter((r[0], r[1] or "") for r in rows)
    assert infill.fill_in_middle(docs.limit(0)).count() == 0


def test_shares_and_missing_ids(spark):
    docs = spark.createDataFrame([(None, "a\nb\nc"), (None, None)], "doc_id long, text string")
    assert {r.infill.form for r in infill.fill_in_middle(docs, share=0).collect()} == {"plain"}
    assert {r.infill.form for r in infill.fill_in_middle(docs, suffix_first=100).collect()} == {"plain", "spm"}


def test_skip_list_finds_every_line():
    for text in filter(None, TEXTS):
        lines = re.findall(r"[^\n]*\n|[^\n]+", text)
        index, passed = infill.LineSkipList(text), 0
        assert index.lines == len(lines)
        for n in range(0, len(lines) + 1, max(1, len(lines) // 500)):
            assert index.code_points_before(n) == sum(map(len, lines[:n]))
