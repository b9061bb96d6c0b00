"""Classifiers by held-out accuracy, searches and url rules by brute force, on
made-up rows."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from yieldlens.llm import language_id, top_k, toxicity, url_filter

SYLLABLES = {"aa": "ka lo mi tu re".split(), "bb": "sch pfe ung ich tz".split()}


def text(rnd, lang, n=30):
    return " ".join("".join(rnd.choices(SYLLABLES[lang], k=rnd.randint(1, 3))) for _ in range(n))


def test_language_of_unseen_texts(spark):
    rnd = random.Random(1)
    rows = [(i, text(rnd, lang), lang) for i, lang in enumerate(["aa", "bb"] * 60)]
    model = language_id.fit(spark.createDataFrame(rows, "id long, text string, label string"))
    new = [(i, text(rnd, lang, 5), lang) for i, lang in enumerate(["aa", "bb"] * 20)] + [(98, None, "und"), (99, "12 34", "und")]
    docs = spark.createDataFrame(new, "doc_id long, text string, lang string")
    out = {r.doc_id: r for r in language_id.predict(docs, model).collect()}
    assert all(out[i].lang_pred == lang and 0 <= out[i].score <= 1 for i, _, lang in new)
    none = language_id.fit(spark.createDataFrame([], "id long, text string, label string"))
    assert {r.lang_pred for r in language_id.predict(docs, none).collect()} == {"und"}


def test_toxicity_of_unseen_spellings(spark):
    rnd = random.Random(2)
    # "grobian" stands for an insult; its endings in training are others.
    insult = lambda endings: f" grobian{rnd.choice(endings)} "
    made = [(i, text(rnd, "aa") + (insult(["o", "um"]) if i % 2 else " ") + text(rnd, "aa"), i % 2) for i in range(200)]
    docs = spark.createDataFrame(made, "id long, text string, label int")
    model = toxicity.fit(docs.select("id", "text"), docs.select("id", "label"))
    new = [(i, text(rnd, "aa") + (insult(["ex", "is"]) if i % 2 else " ") + text(rnd, "aa"), i % 2) for i in range(60)]
    out = spark.createDataFrame(new, "id long, text string, label int").select("label", toxicity.scores(F.col("text"), model).alias("s")).collect()
    assert sum((r.s >= 0.5) == r.label for r in out) >= 57
    odd = spark.createDataFrame([(None,), ("",)], "text string").select(toxicity.scores(F.col("text"), model).alias("s"))
    assert len({r.s for r in odd.collect()}) == 1


def test_toxicity_of_insults_that_few_texts_hold():
    rnd = random.Random(4)
    # Random letters stand for insults; each is in about eight texts.
    insults = ["".join(rnd.choices("bdfgjnpqvwxyz", k=9)) for _ in range(50)]
    made = [text(rnd, "aa") + (f" {rnd.choice(insults)} " if i % 2 else " ") + text(rnd, "aa") for i in range(1000)]
    model = toxicity.train([toxicity.bag(t) for t in made[:800]], np.arange(800) % 2)
    assert sum((model.score(made[i]) >= 0.5) == i % 2 for i in range(800, 1000)) >= 180


@pytest.mark.parametrize("block", [top_k.DATA_BLOCK, 60])
def test_top_k_matches_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(top_k, "DATA_BLOCK", block)
    draw = np.random.default_rng(3)
    centres = draw.normal(size=(5, 8))
    vectors = [(centres[i % 5] + 0.1 * draw.normal(size=8)).tolist() for i in range(900)]
    vectors[7] = vectors[8]  # a tie
    rows = [(i, v) for i, v in enumerate(vectors)] + [(2000, None), (2001, [1.0, None]), (2002, [float("nan")] * 8)]
    data = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    whole = np.floor(1024 * np.array(vectors)).astype(int)
    want = set()
    for q in range(0, 900, 50):
        scores = whole @ whole[q]
        best = [i for i in np.lexsort((np.arange(900), -scores)) if i != q][:10]
        want |= {(q, r + 1, int(i), int(scores[i])) for r, i in enumerate(best)}
    assert {tuple(r) for r in top_k.top_k(data, F.col("vec_id") % 50 == 0).collect()} == want
    assert top_k.top_k(data.where("false"), F.lit(True)).count() == 0


def test_top_k_visits_few_cells_of_clustered_vectors(spark):
    draw = np.random.default_rng(5)
    centres = 1000.0 * np.eye(8)
    rows = [(i, (centres[i % 8] + draw.normal(size=8)).astype(int).tolist(), i % 8) for i in range(400)]
    queries = spark.createDataFrame([(*r, 990_000) for r in rows], "id long, vector array<long>, cell int, least long")
    assert top_k._promising_cells(queries, centres, np.full(8, 5.0)).count() == 0
    assert top_k._promising_cells(queries, centres, np.full(8, 1000.0)).count() == 400 * 7


def test_urls(spark):
    link = '<a href="http://good.org/">x</a><a href=\'//bad.net/x\'>y</a>'
    rows = [
        ("http://WWW.a.com/x?q", "", "www.a.com", "/x", "com/", "allow"),
        ("http://a.com", "", "a.com", "", None, "allow"),
        ("https://b.a.com/en/1#t", "", "b.a.com", "/en/1", "a.com/en/", "block"),
        ("http://bad.net/es/", "", "bad.net", "/es/", "net/es/", "block"),
        ("http://bad.net/de/", None, "bad.net", "/de/", None, "block"),
        ("http://fan.org/", link, "fan.org", "/", None, "block"),
        ("http://good.org/", "", "good.org", "/", None, "allow"),
        ("no url", "", "", "", None, "allow"),
        (None, None, "", "", None, "allow"),
    ]
    pages = spark.createDataFrame([(i, r[0], r[1], "old") for i, r in enumerate(rows)], "page_id int, url string, html string, Host string")
    out = url_filter.judge_urls(pages, ["com/"], ["a.com/en/", "net/es/"]).orderBy("page_id").collect()
    assert [(r.host, r.path, r.rule, r.verdict) for r in out] == [r[2:] for r in rows]
    assert url_filter.judge_urls(pages.where("false"), ["com/"], []).count() == 0
