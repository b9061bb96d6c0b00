"""Secret scans and phrase mining.  All credentials here are made up for the
tests, as are the texts."""

import random
import re
from collections import Counter
from itertools import product

from yieldlens.llm import collocations, secrets

DOCS = "doc_id long, text string, lang string, secrets string"


def spans(found, doc):
    return [tuple(s) for s in found[doc]]


def test_known_patterns(spark):
    access, digits = "AKIA" + "ABCDEFGH12345678", "0123456789abcdef" * 2
    texts = [
        f"ä Password: '{digits}' and {access}!",
        "token=abc, api-key=abcdefg, APIKEY : secret1; a token: token: abcdefg",
        f"AKIAABC {digits[:23]} {digits.upper()}",
        None,
        "",
        "x" * 200_000 + f" passwd=hunter2 {digits[:24]}",
    ]
    rows = [(i, t, "en", "kept apart") for i, t in enumerate(texts)]
    out = secrets.find_secrets(spark.createDataFrame(rows + rows[:1], DOCS))
    assert out.columns == ["doc_id", "lang", "secrets"] and out.count() == len(texts) + 1
    found = {r.doc_id: r.secrets for r in out.collect()}
    assert spans(found, 0) == [(2, 45, "assign"), (13, 45, "hex"), (51, 71, "access")]
    assert [texts[1][s:e] for s, e, _ in spans(found, 1)] == ["APIKEY : secret1"]
    assert found[2] == found[3] == found[4] == []
    assert spans(found, 5) == [(200_001, 200_015, "assign"), (200_016, 200_040, "hex")]


def test_random_strings_stand_out_from_names(spark):
    draw = random.Random(5)
    stems = "user account get table stream batch reader writer index cache local remote yield report chip".split()
    rows, planted = [], set()
    for doc in range(600):
        name = "".join(w.title() for w in draw.choices(stems, k=7)) if doc % 2 else "/".join(draw.choices(stems, k=6))
        key = "".join(draw.choices(draw.choice(secrets.ENCODINGS[3:]), k=draw.randint(28, 60)))
        if doc % 6 == 0:
            planted.add(doc)
        rows.append((doc, f"see {name} {key if doc in planted else ''} there", "en", None))
    found = {r.doc_id: spans({0: r.secrets}, 0) for r in secrets.find_secrets(spark.createDataFrame(rows, DOCS)).collect()}
    texts = {r[0]: r[1] for r in rows}
    right = sum(any(texts[d][s:e] in texts[d].split()[2:3] for s, e, _ in found[d]) for d in planted)
    wrong = sum(bool(found[d]) for d in texts.keys() - planted)
    assert right >= 0.9 * len(planted) and wrong <= 10, (right, wrong)


def test_no_texts_to_scan(spark):
    assert secrets.find_secrets(spark.createDataFrame([], DOCS)).count() == 0


def phrases_by_hand(rows, min_count, top, share):
    counts, sizes = {}, Counter()
    for _, text, lang, _ in rows:
        lower = re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n-\r]", lower):
            words = [w for w in re.split("[ \t]+", piece) if w]
            sizes[lang or "und"] += len(words)
            own = counts.setdefault(lang or "und", Counter())
            own.update(tuple(words[i : i + n]) for n in range(1, 6) for i in range(len(words) - n + 1))
    out = []
    for lang, own in counts.items():
        n, some = sizes[lang], {p: a for p, a in own.items() if len(p) > 1 and a >= min_count}
        scored = []
        for p, a in some.items():
            score, k = min((1000 * a * n // (own[p[:k]] * own[p[k:]]), k) for k in range(1, len(p)))
            inside = lambda q: any(q[i : i + len(p)] == p for i in range(len(q) - len(p) + 1))
            if not any(len(q) > len(p) and 100 * b >= share * a and inside(q) for q, b in some.items()):
                scored.append((-score, -a, " ".join(p).encode(), own[p[:k]], own[p[k:]]))
        out += [(lang, i, p.decode(), -a, left, right, n, -score) for i, (score, a, p, left, right) in enumerate(sorted(scored)[:top], 1)]
    return sorted(out)


def made_up_texts(seed, docs):
    draw = random.Random(seed)
    words = ["a", "b", "A", "é", "zu", "new", "york", "\xa0", "city", "x" * 30]
    fixed = ["new york city", "a b a b a", "zu a\tzu"]
    rows = []
    for doc in range(docs):
        parts = [draw.choice(words) if draw.random() < 0.8 else draw.choice(fixed) for _ in range(draw.randint(0, 60))]
        ends = (" ", " ", " ", " ", ". ", "\n", "  ", ",")
        text = "".join(p + draw.choice(ends) for p in parts)
        rows.append((doc, text if doc % 17 else None, draw.choice(["en", "de", None]), None))
    return rows


def test_phrases_equal_a_full_count(spark, monkeypatch):
    rows = made_up_texts(1, 300)
    df = spark.createDataFrame(rows + rows[:20], DOCS)
    for top, share in product((30, 1000), (100, 60)):
        found = collocations.collocations(df, min_count=25, top=top, absorbed_share=share)
        assert found.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
        assert sorted(map(tuple, found.collect())) == phrases_by_hand(rows + rows[:20], 25, top, share)


def test_blocks_of_a_long_text_share_their_edges(monkeypatch):
    monkeypatch.setattr(collocations, "BLOCK", 50)
    text = " ".join(r[1] for r in made_up_texts(2, 40) if r[1])
    counter = collocations.ShardCounter(collocations.np.full(1024, 255, "u1"), None)
    found = Counter()
    for batch in counter._long("en", text.encode()):
        for _, phrase, _, n in zip(*(c.to_pylist() for c in batch.columns)):
            found[phrase] += n
    one = counter._batch("en", collocations.words_of(text.encode()))
    whole = dict(zip(one["phrase"].to_pylist(), one["n"].to_pylist()))
    assert +found == Counter(whole) and len(whole) > 500


def test_only_phrases_found_frequent_are_spelled():
    none = collocations.np.zeros(1024, "u1")
    words = collocations.words_of(b"new york city. new york")
    spelled = collocations.ShardCounter(none, None)._batch("en", words)
    assert spelled["phrase"].to_pylist() == [""] and spelled["n"].to_pylist() == [5]


def test_no_phrases(spark):
    assert collocations.collocations(spark.createDataFrame([], DOCS)).count() == 0
