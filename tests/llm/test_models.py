"""Pieces, languages, toxicity, pages and vector search on small made-up input."""

from __future__ import annotations

import os

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F

from gatewatch.llm import html, language, lattice, pieces, search, toxicity
from tests.llm.made_up_pages import PageMaker

# Invented texts with characters that are easy to lose.
TEXTS = ["", " ", "  two  blanks ", "Plain words, twice. Plain words!", "日本語 😀\t\r\n\n", "a▁b ▁", "x" * 3000, "\x00 nul",
         "éèê ñ", None]


def test_texts_survive_encoding_and_decoding(spark):
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(TEXTS)], "doc_id int, text string, piece_ids string")
    got = pieces.decode_texts(pieces.encode_texts(docs)).orderBy("doc_id").collect()
    assert [r.decoded for r in got] == TEXTS
    assert got[0].piece_ids == [] and got[-1].piece_ids is None
    assert pieces.encode_texts(docs.limit(0)).count() == 0


def test_pieces_equal_the_library():
    library = sentencepiece.SentencePieceProcessor(
        model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    texts = [t for t in TEXTS if t and "▁" not in t] + [
        "internationalisation of the retitioning", "Straßenbahnhaltestelle être 12345 foo(bar); naïveté",
        "aaaaaaaaaaa aaaa     aaa", "if (x == 1) {\n        return y[0];\n    }"]
    got = pieces.Encoder(lattice.load_pieces()).encode(texts)
    assert [list(ids) for ids in got] == library.encode(texts)


def test_all_paths_sum_over_every_segmentation():
    table = lattice.load_pieces()
    word = "▁there"
    known = {t for t, i in zip(table.texts, range(len(table.texts))) if i not in table.bytes}

    def count(rest):
        return 1 if not rest else sum(count(rest[n:]) for n in range(1, len(rest) + 1) if rest[:n] in known)

    found = lattice.edges(["▁x", word], table)
    assert lattice.all_paths(found, np.ones((len(found.piece), 1)))[found.last[1], 0] == count(word)
    share = language.expected_pieces([word[1:]], np.array([[2.0]]), table)
    assert sum(len(table.texts[i]) * share[i, 0] for i in np.flatnonzero(share[:, 0])) == pytest.approx(2 * len(word))


def test_languages_are_told_apart(spark):
    # Invented sentences of frequent words.
    words = {"en": "the and with that this from have not which were", "de": "der und nicht mit das ist auch werden eine wird",
             "es": "los las que para una con por como pero sus"}
    rng = np.random.default_rng(1)
    rows = [(i, " ".join(rng.choice(words[lang].split(), 12)), lang) for i, lang in enumerate(list(words) * 40)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language.learn_languages(docs.where("doc_id >= 60"))
    asked = docs.union(spark.createDataFrame([(900, None, "en"), (901, "123 ...", None), (902, "und" * 2000, None)], docs.schema))
    got = {r.doc_id: r for r in asked.select("doc_id", "lang", language.language_of(F.col("text"), model).alias("p")).collect()}
    assert all(r.p.lang_pred == r.lang and 0.5 < r.p.score <= 1 for r in got.values() if r.doc_id < 900)
    assert got[900].p.lang_pred == got[901].p.lang_pred == "und" and got[902].p.lang_pred == "de"
    nothing = language.learn_languages(docs.limit(0))
    assert {r.p.lang_pred for r in docs.select(language.language_of(F.col("text"), nothing).alias("p")).collect()} == {"und"}


def test_toxic_texts_are_found_in_held_out_rows(spark):
    # Made-up words stand for insults; one is only known by its beginning.
    rng = np.random.default_rng(2)
    plain = [f"{a}{b}" for a in "ba ko ru mi".split() for b in "len tor sik pam dug".split()]

    def text(i):
        body = list(rng.choice(plain, 30))
        return " ".join(body + [["grobzat"], [f"snurf{rng.integers(1e6)}"], []][0 if i % 10 == 0 else 1 if i % 10 == 5 else 2])

    rows = [(i, text(i), int(i % 5 == 0)) for i in range(600)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.learn_toxicity(docs, docs.where("doc_id < 400"))
    scored = docs.union(spark.createDataFrame([(900, None, 0), (901, "", 0)], docs.schema)).withColumn(
        "score", toxicity.toxicity(F.col("text"), model)).where("doc_id >= 400").collect()
    assert all((r.score >= 0.5) == (r.toxic == 1) and 0 <= r.score <= 1 for r in scored)
    assert toxicity.learn_toxicity(docs, docs.limit(0)).weights == {}


def test_long_texts_train_too(spark):
    # Made-up texts of 50,000 code points; "grobzat" stands for an insult.
    docs = spark.createDataFrame([(i, "ba ko ru mi " * 4200 + "grobzat" * (i % 2), i % 2) for i in range(60)],
                                 "doc_id long, text string, toxic int")
    assert "grobzat" in toxicity.learn_toxicity(docs, docs).weights


def test_article_text_is_separated_from_its_surroundings(spark):
    # A made-up page with missing end tags and markup inside a script.
    page = """<html><head><title>T</title><script>var a = "</p><p>no";</script></head><body class="page">
      <header><p>Site name and a long slogan that nobody reads</header><nav><ul><li><a href=/>Home</a></ul></nav>
      <div class="cookie-notice">We use cookies to make this page much better for you.</div>
      <article><h1>A  head&shy;line &amp; more</h1><p>First <b>bold<br>words</b> with <a href=x>a link</a>.<p>Second.
      <form><p>Your name<input></form><section id="comments"><p>I liked this article a lot, thank you.</section></article>
      <aside><p>Read this other story about something else</aside><footer>&copy; Somebody</footer>"""
    rows = spark.createDataFrame([(1, page), (2, None), (3, ""), (4, "<p"), (5, "<nav>x</nav>")], "id int, html string")
    got = {r.id: r.t for r in rows.select("id", html.main_text(F.col("html")).alias("t")).collect()}
    assert got[1] == "A head­line & more\n\nFirst bold words with a link.\n\nSecond."
    assert got[2] == got[3] == got[5] == ""


def test_long_runs_of_rare_pieces_rule_no_language_out():
    # A made-up model, as if learned from 1e12 pieces: one language knows "the", neither knows Cyrillic letters.
    table = lattice.load_pieces()
    chances = np.full((len(table.texts) + 1, 2), 1e-13)
    chances[table.texts.index("▁the"), 1] = 0.5
    scorer = language.Scorer(language.LanguageModel(["de", "en"], np.zeros(2), chances, table))
    langs, scores = scorer.score(["the " + "жщ" * 40, "the"])
    assert langs == ["en", "en"] and np.isfinite(scorer.logs).all() and scores == pytest.approx([1, 1])


def texts_of(page):
    """The article text of a page, block by block."""
    texts, rows = html.read_blocks(page)
    return [t for t, keep in zip(texts, html.is_article(html.grow_tree(*html.labelled_blocks()), rows)) if keep]


def test_omitted_end_tags_are_implied():
    # Made-up pages without the end tags that HTML lets authors omit.
    story = "This is a long enough sentence of the story " * 5
    want = [story.strip()]
    assert texts_of(f"<html><head><title>T</title><body><article><p>{story}</article>") == want
    assert texts_of(f"<head><meta charset=utf-8><title>T</title><article><p>{story}</article>") == want
    assert texts_of(f"<head><title>T</title>{story}") == want
    assert texts_of(f"<head><noscript><img src=x>no</noscript><title>T</title></head><article><p>{story}</article>") == want
    assert texts_of(f"<article><p class=ad>Buy <b>this<div>{story}</div></article>") == want
    assert texts_of(f"<article><ul><li class=ad>Buy this<li>{story}</ul></article>") == want
    assert texts_of(f"<article><table><tr class=ad><td>Buy<td>this<tr><td><p>{story}</table></article>") == want
    assert texts_of(f"<article><dl><dt class=ad>Buy this<dd>{story}</dl></article>") == want


def test_misleading_names_around_an_article_are_not_believed():
    # Made-up pages. The text is long, but its wrapper bears a name of things that surround articles.
    story, other = "This is a long enough sentence of the story " * 5, "Something else that is not part of it " * 3
    for start in ("<form id=aspnetForm><div>", "<div class='main has-sidebar'>", "<div class='content with-header'>",
                  "<div class='page header-fixed'>", "<section id=search>", "<form><div class=comments-open>"):
        page = (f"<body>{start}<div class=header>My site</div><p>{story}</p><p>{story}</p><div class=sidebar><p>{other}</p></div>"
                f"<div id=comments><p>{other * 9}</p></div></div></form></section><footer><p>{other}</footer>")
        assert texts_of(page) == [story.strip()] * 2, start
    widgets = "".join(f"<div class=text-widget><p>{story}</p></div>" for _ in range(3))
    assert texts_of(f"{widgets}<div class=sidebar><div class=widget><p>{other}</p></div></div>") == [story.strip()] * 3
    assert texts_of(f"<article><p>{story}</p><form><p>{other}</p></form></article>") == [story.strip()]


def test_short_paragraphs_are_kept_without_an_article_element():
    # Made-up pages.
    page = "<body><div class=menu><a href=/>Home</a></div><div><h1>Title</h1>{}</div><div class=footer>Somebody</div>"
    long = "This is a long enough sentence of the story " * 5
    for blocks in (["A short one before a heading.", "Part two", long.strip(), "A short last one."],
                   ["The only paragraph has few words."], ["One.", "Two words.", "And three words."]):
        assert texts_of(page.format("".join(f"<p>{b}</p>" for b in blocks))) == ["Title", *blocks]
    assert texts_of("<p>The only paragraph has few words.") == ["The only paragraph has few words."]


def test_links_and_neighbours_decide_within_an_article():
    # A made-up page.
    story = "This is a long enough sentence of the story " * 5
    links = "".join(f"<li><a href=/{i}>Another story {i}</a></li>" for i in range(5))
    page = f"<article><h1><a href=/x>Linked title</a></h1><p>{story}</p><ul>{links}</ul><h2><a href=/y>Part two</a></h2><p>{story}</p></article>"
    assert texts_of(page) == ["Linked title", story.strip(), "Part two", story.strip()]


def test_made_up_pages_are_read_right():
    maker, kept, missed, wrong = PageMaker(99), 0, 0, 0
    for _ in range(200):
        found = set(texts_of(maker.page()))
        kept, missed, wrong = kept + len(found & maker.kept), missed + len(maker.kept - found), wrong + len(found - maker.kept)
    assert missed + wrong < 0.01 * kept


def test_top_k_equals_all_scores(spark, monkeypatch):
    monkeypatch.setattr(search, "CANDIDATES", 40)
    monkeypatch.setattr(search, "QUERIES", 5)
    rng = np.random.default_rng(3)
    rows = [(i, [float(x) for x in rng.normal(size=6).round(1)]) for i in range(150)]
    odd = [(200, None), (220, [1.0, None]), (240, [float("nan")] * 6), (260, [float("inf")] * 6), (280, [1.0]), (300, [])]
    vectors = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")
    valid = {i: np.floor(64 * np.float32(v + [0.0] * (6 - len(v))).astype(float)) for i, v in rows + odd[4:]}
    want = [(q, k + 1, i, -s) for q in valid if q % 20 == 0 for k, (s, i) in enumerate(
        sorted((-int(valid[q] @ v), i) for i, v in valid.items() if i != q)[:7])]
    got = search.top_k(vectors, F.col("vec_id") % 20 == 0, k=7).collect()
    assert sorted(map(tuple, got)) == sorted(want)
    assert search.top_k(vectors.limit(0), F.col("vec_id") % 20 == 0).count() == 0
    assert search.top_k(vectors.where("vec_id = 20"), F.lit(True)).count() == 0


def test_long_words_are_scored_whole():
    table = lattice.load_pieces()
    rng = np.random.default_rng(3)
    chances = rng.random((len(table.texts) + 1, 2))
    model = language.LanguageModel(["a", "b"], np.zeros(2), chances / chances.sum(axis=0), table)
    word = "internationalisation"  # found in one go and in logarithms alike
    found = lattice.edges(["▁" + word], table)
    weights = model.chances[found.piece.clip(-1)]
    assert np.allclose(np.exp(lattice.log_all_paths(found, np.log(weights))), lattice.all_paths(found, weights))
    assert language.letter_runs("x" * 5000 + "½ ² ①") == ["x" * 5000] and language.letter_runs("a²b") == ["a", "b"]
    langs, scores = language.Scorer(model).score(["x" * 5000, "² ½ ①", word * 40 + " " + word])
    assert langs[1] == "und" and scores[1] == 0 and np.isfinite(scores).all() and min(scores[0], scores[2]) >= 0.5
    share = language.expected_pieces([word * 40], np.array([[1.0]]), table)
    assert sum(len(table.texts[i]) * share[i, 0] for i in np.flatnonzero(share[:, 0])) == pytest.approx(40 * len(word) + 1)
