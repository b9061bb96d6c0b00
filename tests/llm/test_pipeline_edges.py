"""Rows that the corpus operators must not lose or misjudge.  All texts are
made up for the tests; `gnarf` stands for an insult."""

import random

from pyspark.sql import functions as F

from yieldlens.llm import ppm, simhash, toxicity, url_filter

DOCS = "doc_id long, text string"


def test_texts_that_share_an_id_are_different_documents(spark):
    a, b = "one two three four five six", "seven eight nine ten eleven twelve"
    df = spark.createDataFrame([(3, a), (5, a), (5, b), (7, None)], DOCS)
    left = simhash.drop_near_duplicates(df, shingle_words=3, max_bits=3)
    assert left.columns == df.columns
    assert {tuple(r) for r in left.collect()} == {(3, a), (5, b), (7, None)}


def test_toxicity_is_learned_from_long_texts(spark):
    draw = random.Random(1)
    words = ["".join(draw.choices("abcdefghij", k=5)) for _ in range(200)]
    rows = []
    for i in range(40):
        text = draw.choices(words, k=4_500)
        if i % 2:
            text[::15] = ["gnarf"] * len(text[::15])
        rows.append((i, " ".join(text), i % 2))
    df = spark.createDataFrame(rows, "id long, text string, label int")
    model = toxicity.fit(df.select("id", "text"), df.select("id", "label"))
    found = df.select("label", toxicity.scores(F.col("text"), model).alias("score")).collect()
    assert all((r.score >= 0.5) == bool(r.label) for r in found)
    clean = df.where("label = 0")
    model = toxicity.fit(clean.select("id", "text"), clean.select("id", "label"))
    assert df.where(toxicity.scores(F.col("text"), model) >= 0.5).count() == 0


def test_scores_ignore_letter_case(spark):
    lower = ["the cat sat on the mat", "a cat sat", "the end"]
    df = spark.createDataFrame([*enumerate(lower), (10, lower[0].upper())], DOCS)
    found = {r.doc_id: r.score for r in ppm.score_texts(df, F.col("doc_id") < 10).collect()}
    assert abs(found[0] - found[10]) < 1e-9


def ranks_by_hand(links, seeds, rounds, damping):
    """Personalised PageRank; whatever gets stuck starts again at the seeds."""
    total = sum(seeds.values())
    start = {h: n / total for h, n in seeds.items() if n}
    now = dict(start)
    for _ in range(rounds):
        moved = {}
        for src, mass in now.items():
            own = {d: n for (s, d), n in links.items() if s == src}
            for dst, n in own.items():
                moved[dst] = moved.get(dst, 0) + damping * mass * n / sum(own.values())
        rest = 1 - sum(moved.values())
        now = {h: moved.get(h, 0) + rest * start.get(h, 0) for h in moved.keys() | start.keys()}
    return now


def test_walks_equal_a_plain_page_rank(spark):
    links = {("a", "b"): 2, ("a", "c"): 1, ("b", "c"): 1, ("c", "a"): 3, ("c", "end"): 1, ("d", "a"): 1}
    good, bad = {"a": 2, "d": 1, "end": 0}, {"a": 0, "d": 0, "end": 4}
    edges = spark.createDataFrame([(*k, n) for k, n in links.items()], "src string, dst string, links long")
    seeds = spark.createDataFrame([(h, good[h], bad[h]) for h in good], "host string, good long, bad long")
    found = {r.host: r for r in url_filter.spread(edges, seeds, rounds=6).collect()}
    trust = ranks_by_hand(links, good, 6, 0.85)
    distrust = ranks_by_hand({(d, s): n for (s, d), n in links.items()}, bad, 6, 0.85)
    for walk, name in ((trust, "trust"), (distrust, "distrust")):
        assert abs(sum(r[name] for r in found.values()) - 1) < 1e-9
        assert all(abs(found[h][name] - mass) < 1e-9 for h, mass in walk.items())


def test_pages_may_have_a_trust_column(spark):
    df = spark.createDataFrame([("http://x.example/a", "", "own")], "url string, html string, trust string")
    assert url_filter.judge_urls(df, ["example/"], []).first().verdict == "allow"
