"""De-duplication, mixing and fingerprints against brute-force versions on small made-up texts."""

from __future__ import annotations

import hashlib
from collections import Counter
from itertools import combinations

import pytest
import xxhash
from pyspark.sql import functions as F

from gatewatch.llm import lines, mixing, simhash, substrings, winnowing

SCHEMA = "doc_id long, text string, source string, row string, fingerprint int"
WORDS = [f"w{i * 7919 % 1009}" for i in range(400)]
LONG = " ".join(WORDS)

# Invented documents: nulls, an empty text, repeated rows and ids, copies, near copies, a long
# text without blanks, and columns named like those that the operators make.
ROWS = [
    (1, LONG, "a", "x", 1), (2, LONG, "a", "x", 1), (2, LONG, "a", "x", 1),
    (3, LONG.replace("w7", "other", 1), "b", None, None), (4, None, None, "x", 1), (5, "", "b", "x", 1),
    (None, "no id here\nSame line", "a", "x", 1), (6, "z" * 3000, "c", "x", 1), (7, "Same LINE \nown", "c", "x", 1),
    (7, "another text\n\n same line", None, "x", 1), (8, "ééé 日本語 😀\nSame line", "b", "x", 1), (9, "\n \n", "b", "x", 1),
]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(ROWS, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_shared_lines_leave_every_document(docs, empty):
    def key(line):
        return line.strip(" \t\n\x0b\f\r").translate({i: i + 32 for i in range(65, 91)})

    counts = Counter(k for r in ROWS for k in {key(x) for x in (r[1] or "").split("\n")} - {""})
    want = []
    for r in ROWS:
        kept = [x for x in (r[1] or "").split("\n") if counts[key(x)] < 3]
        want.append((r[0], None if r[1] is None else "\n".join(kept), *r[2:], (r[1] or "").count("\n") + 1 - len(kept)))
    got = lines.drop_shared_lines(docs, documents=3)
    assert got.columns == [*docs.columns, "line_counts"]
    assert Counter((*r[:5], r.line_counts.n_dropped) for r in got.collect()) == Counter(want)
    assert lines.drop_shared_lines(empty).count() == 0


def test_fingerprint_is_the_majority_of_shingle_hashes():
    words = LONG.split()
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + 3]), 42) for i in range(len(words) - 2)]
    want = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    assert simhash.fingerprint(LONG.upper(), 3) == want
    assert simhash.fingerprint("One two", 3) == xxhash.xxh64_intdigest("one two", 42)
    assert simhash.fingerprint(None, 3) == simhash.fingerprint(" \n", 3) == 0


def test_near_duplicates_equal_all_pairs(docs, empty):
    rows = simhash.near_duplicates(docs).collect()
    assert len(rows) == len(ROWS)
    values = {int(r.fingerprint, 16) for r in rows}
    group = {v: v for v in values}
    for _ in values:
        for a, b in combinations(values, 2):
            if (a ^ b).bit_count() <= 2:
                group[a] = group[b] = min(group[a], group[b])
    for r in rows:
        ids = [x.doc_id for x in rows if group[int(x.fingerprint, 16)] == group[int(r.fingerprint, 16)]]
        assert r.component_id == min((i for i in ids if i is not None), default=None)
    assert simhash.near_duplicates(empty).count() == 0


def test_links_reach_through_chains_of_fingerprints(spark):
    chain = [0, 0b11, 0b1111, 0b111111, -1, (1 << 63) - 1, 1 << 40]
    prints = spark.createDataFrame([(x,) for x in chain * 3], "fingerprint long")
    got = {r.fingerprint: r.root for r in simhash.linked_fingerprints(prints).collect()}
    assert len({got[x] for x in chain[:4]}) == 1
    assert got[-1] == got[(1 << 63) - 1] != got[0]
    assert 1 << 40 in got and got[1 << 40] == got[0]  # one bit from 0


def test_one_document_of_each_group_stays(docs):
    groups = {r.component_id for r in simhash.near_duplicates(docs).collect()}
    kept = simhash.one_of_each_group(docs)
    assert kept.columns == docs.columns
    ids = [r.doc_id for r in kept.collect()]
    assert len(ids) == len(groups) + 1  # two different texts have id 7
    assert {i for i in ids if i is not None} <= groups


def test_repeated_passages_equal_brute_force(spark, docs, empty):
    extra = [(20 + i, "".join(WORDS[i * 3:i * 3 + 40]) + "-" * i, "a", "x", 1) for i in range(12)]
    rows = ROWS + extra
    table = docs.union(spark.createDataFrame(extra, SCHEMA))
    for size in (6, 40):
        texts = [(r[1] or "").encode() for r in rows]
        seen = Counter(t[i:i + size] for t in texts for i in range(len(t) - size + 1))
        want = []
        for r, t in zip(rows, texts):
            gone = {j for i in range(len(t) - size + 1) if seen[t[i:i + size]] > 1 for j in range(i, i + size)}
            want.append((r[0], bytes(b for i, b in enumerate(t) if i not in gone), len(t), len(gone),
                         sum(i - 1 not in gone for i in gone)))
        got = [(r[0], bytes(r[1]), *r[2:]) for r in substrings.remove_repeated_passages(table, size).collect()]
        assert Counter(got) == Counter(want)
    assert substrings.remove_repeated_passages(empty).count() == 0


def test_mix_meets_targets(spark, docs, empty):
    rows = [(i, " ".join(["w"] * (i % 37)), f"s{i % 4}" if i % 5 else None, "x", 1) for i in range(3000)]
    table = spark.createDataFrame(rows, SCHEMA)
    got = mixing.mix_sizes(table).collect()
    assert len(got) == len(rows)
    source = {r[0]: r[2] for r in rows}
    for name in set(source.values()):
        own = [r for r in got if source[r.doc_id] == name]
        assert sum(r.size for r in own) == own[0].source_size
        assert own[0].target <= 2 * own[0].source_size + 1e-6
        assert abs(sum(r.taken for r in own) - own[0].target) <= 37
    assert all(r.taken == r.copies * r.size and r.copies in (0, 1, 2) for r in got)
    total = sum({source[r.doc_id]: r.target for r in got}.values())
    assert total == pytest.approx(1.5 * sum(r.size for r in got))
    again = mixing.mix_sizes(table.repartition(7)).collect()
    assert {r.doc_id: r.taken for r in again} == {r.doc_id: r.taken for r in got}
    mixed = mixing.mix(docs)
    assert mixed.columns == docs.columns and mixed.count() >= len(ROWS) - 3
    assert mixing.mix_sizes(empty).count() == mixing.mix(empty).count() == 0


def test_targets_share_what_full_sources_leave(spark):
    sized = spark.createDataFrame([("a", 10), ("b", 100), ("c", 100), (None, 100)], "source string, size long")
    got = {r.source: r.target for r in mixing.source_targets(sized).collect()}
    # a is full at 20; the other 445 words go 2 : 1 : 5, so null is full at 200, and 245 go 2 : 1.
    assert got == pytest.approx({"a": 20, None: 200, "b": 245 * 2 / 3, "c": 245 / 3})


def test_winnowing_matches_its_definition(spark, docs, empty):
    text = " ".join(WORDS[:60] + WORDS[:60])
    row = spark.createDataFrame([(text,)], "t string").select(
        winnowing.winnow(F.col("t")).alias("p"), winnowing.places(winnowing.winnow(F.col("t"))).alias("at")).first()
    grams = [" ".join(text.split()[i:i + 3]) for i in range(118)]
    value = {grams[i]: p >> 31 for i, p in zip(row["at"], row["p"])}
    assert list(row["at"]) == sorted(row["at"]) and len(value) < len(row["p"])
    assert all(set(range(i, i + 4)) & set(row["at"]) for i in range(115)), "every window keeps a hash"
    got = winnowing.compare_with_edited(docs, ranges=3).collect()
    assert len(got) == len(ROWS)
    order = sorted((r for r in ROWS if r[0] not in (2, 7)), key=lambda r: (r[0] is None, -(r[0] or 0)))
    following = {a[0]: b[1] or "" for a, b in zip(order, order[1:] + order[:1])}
    for r in got:
        if r.doc_id in (5, 4, 9, 6, None, 1):  # their next document has an id of its own
            text = next(x[1] or "" for x in ROWS if x[0] == r.doc_id)
            half = len(text) // 2
            if r.doc_id != 3 and r.doc_id != 8:
                edited = text[:len(text) - half] + following[r.doc_id][:half]
                assert r.edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
    assert len({r.fingerprint for r in got if r.doc_id in (1, 2)}) == 1
    assert all(0 <= r.near_edited <= 1 and 0 <= r.near_next <= 1 for r in got)
    assert winnowing.compare_with_edited(empty).count() == 0
