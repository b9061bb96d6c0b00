"""Operators on small tables built here, against brute force.  All texts are
made up for the tests."""

import hashlib
import math
import random
from collections import Counter, defaultdict

import pytest
import tiktoken
import xxhash

from yieldlens.llm import byte_bpe, line_dedup, mixing, ppm, simhash, weighted_sampling

WORDS = "red green blue ochre sand stone river hill cloud wind rain snow sun moon star leaf".split()
ODD = [None, "", " ", "\n\n", "one", "ÄÖ ß　x", "a  b \t c \n", "x" * 5000, "it's 12'34  ok"]


def sentence(rnd, n):
    return " ".join(rnd.choice(WORDS) + str(rnd.randint(0, 9)) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    rnd = random.Random(1)
    long = sentence(rnd, 400)
    near = [long.replace(" ", "  ", 1), long + " end", long]
    shared = [f"{sentence(rnd, 5)}\n Same LINE \n{sentence(rnd, 5)}" for _ in range(12)]
    return ODD + near + shared + [sentence(rnd, rnd.randint(1, 60)) for _ in range(60)]


@pytest.fixture(scope="module")
def docs(spark, texts):
    """Ids from 0, two rows without an id, and columns named like results."""
    rows = [(i, t, f"s{i % 3}" if i % 7 else None, "kept") for i, t in enumerate(texts)] + [(None, "lost id", "s0", "kept")] * 2
    return spark.createDataFrame(rows, "doc_id long, text string, source string, N_Lines string").repartition(3)


def shingle_hash(text, n=3):
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    hashes = [xxhash.xxh64_intdigest(b" ".join(words[i : i + n]), 42) for i in range(max(1, len(words) - n + 1))]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_simhash_groups_match_all_pairs(docs, texts):
    prints = [shingle_hash(t) for t in texts]
    group = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if (prints[i] ^ prints[j]).bit_count() <= 3 and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    got = {r.doc_id: r for r in simhash.near_duplicate_groups(docs).collect()}
    for i, bits in enumerate(prints):
        assert (got[i].fingerprint, got[i].component_id) == (f"{bits:016x}", group[i])


def test_gray_index_finds_all_links(spark):
    rnd = random.Random(2)
    centre = rnd.getrandbits(64)
    bits = {rnd.getrandbits(64) for _ in range(300)}
    for _ in range(700):
        centre ^= (1 << rnd.randrange(64)) | (1 << rnd.randrange(64)) if rnd.random() < 0.8 else rnd.getrandbits(64)
        bits.add(centre)
    bits = sorted(bits)
    group = {b: b for b in bits}
    for a in bits:
        for b in bits:
            if a < b and (a ^ b).bit_count() <= 3 and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {k: low if g == high else g for k, g in group.items()}
    signed = lambda x: x - (1 << 64) if x >> 63 else x
    links = simhash.fingerprint_links(spark.createDataFrame([(signed(b),) for b in bits], "bits long")).collect()
    found = {b: b for b in map(signed, bits)}
    for a, b in links:
        low, high = sorted((found[a], found[b]))
        found = {k: low if g == high else g for k, g in found.items()}
    want, have = defaultdict(set), defaultdict(set)
    for b in bits:
        want[group[b]].add(signed(b))
        have[found[signed(b)]].add(signed(b))
    assert sorted(map(sorted, want.values())) == sorted(map(sorted, have.values()))


def test_line_dedup_matches_brute_force(docs, texts):
    key = lambda line: line.strip(" \t\n\x0b\f\r").lower()
    seen = Counter(k for t in [*texts, "lost id", "lost id"] for k in {key(x) for x in (t or "").split("\n")} if k)
    got = {r.doc_id: r for r in line_dedup.drop_repeated_lines(docs, min_docs=10).collect()}
    dropped = 0
    for i, t in enumerate(texts):
        lines = (t or "").split("\n")
        kept = [x for x in lines if seen[key(x)] < 10]
        assert (got[i].text, got[i].n_lines, got[i].n_dropped) == ("\n".join(kept), len(lines), len(lines) - len(kept))
        dropped += len(lines) - len(kept)
    assert dropped == 12


def test_bpe_equals_the_reference_encoder(docs, texts):
    ranks = byte_bpe.read_ranks()
    whole = tiktoken.Encoding("whole", pat_str=byte_bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})
    want = {i: whole.encode_ordinary(t or "") for i, t in enumerate(texts)}
    for chunk, overlap in ((1 << 16, 1 << 10), (40, 16), (7, 3)):
        out = byte_bpe.decode(byte_bpe.encode(docs, ranks, chunk=chunk, overlap=overlap), ranks).collect()
        assert len(out) == len(texts) + 2
        for r in out:
            if r.doc_id is not None:
                assert list(r.token_ids) == want[r.doc_id]
                assert bytes(r.decoded) == (texts[r.doc_id] or "").encode()


def test_mix_comes_near_its_targets(docs):
    plan = mixing.mix_plan(docs, (5.0, 2.0, 1.0))
    rows = plan.collect()
    assert sorted(map(repr, rows)) == sorted(map(repr, plan.collect())) and len(rows) == docs.count()
    taken, longest = defaultdict(int), defaultdict(int)
    for r in rows:
        assert 0 <= r.repeats <= 3
        taken[r.source_size, r.target] += r.size * r.repeats
        longest[r.source_size, r.target] = max(longest[r.source_size, r.target], r.size)
    assert len(taken) == 4
    for (size, target), words in taken.items():
        assert target <= 3 * size and abs(words - target) <= longest[size, target]
    assert mixing.mix(docs).columns == docs.columns


def test_water_filling_caps_and_shares(spark):
    def targets(*rows):
        sources = spark.createDataFrame(rows, "name string, size long, weight double")
        return {r.name: r.target for r in mixing.water_fill(sources, 3).collect()}

    assert targets(("a", 10, 5.0), ("b", 100, 2.0), ("c", 100, 1.0), ("d", 0, 1.0)) == {"a": 30, "b": 120, "c": 60, "d": 0}
    assert targets(("a", 10, 1.0), ("b", 90, 0.0)) == {"a": 30, "b": 0}


def test_weights_are_dealt_in_order(spark):
    names = [f"s{i:04}" for i in range(500)] + [None]
    sources = spark.createDataFrame([(n,) for n in reversed(names)], "source_key string").repartition(7)
    got = {r.source_key: r.weight for r in mixing.with_cycled_weights(sources, (5.0, 2.0, 1.0)).collect()}
    assert got == {n: (5.0, 2.0, 1.0)[i % 3] for i, n in enumerate(names)}


def test_fingerprints_estimate_weighted_jaccard(docs, texts):
    sampler = weighted_sampling.WeightedSampler()
    rnd = random.Random(3)
    errors = []
    for pair in range(60):  # words of their own, so the errors are independent
        a = [f"{rnd.choice(WORDS)}{rnd.randint(0, 9)}-{pair}" for _ in range(80)]
        b = a[: rnd.randint(0, 80)] + [f"{rnd.choice(WORDS)}-{pair}" for _ in range(30)]
        x, y = Counter(a), Counter(b)
        like = weighted_sampling.likeness(sampler.signature(" ".join(a)), sampler.signature(" ".join(b)))
        errors.append(like - sum((x & y).values()) / sum((x | y).values()))
    assert abs(sum(errors) / 60) < 0.03 and max(map(abs, errors)) < 0.2
    got = {r.doc_id: r for r in weighted_sampling.compare_with_edits(docs).where("doc_id is not null").collect()}
    for i, t in enumerate(texts):
        t, after = t or "", (texts[i + 1] or "") if i + 1 < len(texts) else "lost id"
        assert got[i].edited_text == t[: len(t) - len(t) // 2] + after[: len(t) // 2]


def test_ppm_is_a_distribution_and_learns(spark, docs):
    running = spark.createDataFrame([(" ".join(WORDS), True)] * 50 + [("only asked", False)], "text string, train boolean")
    counts = {r.key: r.n for r in ppm.context_counts(running).collect()}
    starts = [int.from_bytes(c, "big") << 8 for c in (b"\xff" * 5, b"ed gr", b"\0 sto", b"xxsto", b"qqqqq")]
    asked = {start + byte for start in starts for byte in range(256)}
    rows = [(key, counts.get(key, 0)) for key in asked | set(counts)]
    scores = {r.key: r.score for r in ppm.key_scores(spark.createDataFrame(rows, "key long, n long")).collect()}
    for start in starts:
        assert sum(10 ** scores[start + byte] for byte in range(256)) == pytest.approx(1)
    out = ppm.score_texts(docs, docs["doc_id"] % 2 == 0).collect()
    assert len(out) == docs.count() and all(r.score < 0 and r.n_known <= r.n_tokens for r in out)


def ppm_log10(trained, text, order=5):
    """Byte by byte, with the contexts in a plain dictionary."""
    follow = defaultdict(Counter)
    for t in trained:
        t = b"\xff" * order + t.encode() + b"\xff"
        for i in range(order, len(t)):
            for k in range(order + 1):
                follow[t[i - k : i]][t[i]] += 1
    text, out = b"\xff" * order + text.encode() + b"\xff", 0.0
    for i in range(order, len(text)):
        barred = set()
        for k in range(order, -1, -1):
            open_ = {b: n for b, n in follow[text[i - k : i]].items() if b not in barred}
            mass = sum(open_.values()) + len(open_)
            if text[i] in open_:
                out += math.log10(open_[text[i]] / mass)
                break
            out += math.log10(len(open_) / mass) if open_ else 0
            barred |= set(open_)
        else:
            out -= math.log10(256 - len(barred))
    return out


@pytest.mark.parametrize("frequent", [1 << 23, 20])
def test_ppm_prices_every_byte_in_its_context(spark, monkeypatch, frequent):
    monkeypatch.setattr(ppm, "FREQUENT_CONTEXTS", frequent)
    monkeypatch.setattr(ppm, "FREQUENT_WORDS", frequent)
    trained = ["The cat sat on the mat.\nThe dog sat on the log.", "a cat and a dog", "a cat and a dog", "ß"]
    asked = ["the dog sat on the mat", "mat the on sat dog the", "THE zebra", "", None]
    rows = spark.createDataFrame([*enumerate(trained + asked), (0, trained[0])], "doc_id long, text string")
    out = ppm.score_texts(rows, rows["doc_id"] < len(trained)).collect()
    assert len(out) == len(trained + asked) + 1
    score = {r.doc_id: r.score for r in out}
    for i, text in enumerate(trained + asked):
        assert score[i] == pytest.approx(ppm_log10([t.lower() for t in [*trained, trained[0]]], (text or "").lower()))
    assert score[4] > score[5] + 3  # the same words, shuffled
    words = Counter(w for t in [*trained, trained[0]] for w in [*t.lower().split(), "\n"])
    for r in out:
        own = [*((trained + asked)[r.doc_id] or "").lower().split(), "\n"]
        assert (r.n_tokens, r.n_known) == (len(own), sum(w in words for w in own))
        assert r.base_score == pytest.approx(sum(math.log10((words[w] + 0.1) / (words.total() + 0.1 * (len(words) + 1))) for w in own))


def test_empty_tables(spark, docs):
    none = docs.where("false")
    ranks = byte_bpe.read_ranks()
    assert simhash.near_duplicate_groups(none).count() == 0
    assert line_dedup.drop_repeated_lines(none).count() == 0
    assert byte_bpe.encode(none, ranks).count() == 0
    assert mixing.mix_plan(none).count() == 0
    assert weighted_sampling.compare_with_edits(none).count() == 0
    assert ppm.score_texts(none, none["doc_id"] > 0).count() == 0
