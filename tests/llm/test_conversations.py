"""Conversation repair against a search over all edit sequences.  All messages
are made up for the tests."""

import hashlib
import random
import re
from heapq import heappop, heappush

from yieldlens.llm import conversations as C

SCHEMA = "conv_id long, turn long, role string, text string, audit string"


def cheapest(messages):
    """Cost and audit by trying edits in order of cost, then letters."""
    queue, seen = [(0, "", 0, "")], set()
    while queue:
        cost, audit, at, roles = heappop(queue)
        state = roles[-1:]
        if at == len(messages) and state in ("", "a"):
            return cost, audit
        if (at, state) in seen:
            continue
        seen.add((at, state))
        due = "a" if state == "u" else "u"
        heappush(queue, (cost + 2, audit + "I", at, roles + due))
        if at < len(messages):
            role, fault = messages[at]
            heappush(queue, (cost + 3, audit + "D", at + 1, roles))
            if fault in ("", "truncated"):
                extra = fault == "truncated"
                heappush(queue, (cost + 2 + extra, audit + "R", at + 1, roles + due))
                if role == due or (role == "s" and not roles):
                    heappush(queue, (cost + extra, audit + "K", at + 1, roles + role))


def faults(rows):
    seen, out = set(), []
    for _, role, text in rows:
        bare = text.strip(" \t\n\v\f\r")
        fault = "blank" if not bare else "duplicate" if (role, text) in seen else "truncated" if bare[-1] not in ".!?" else ""
        seen.add((role, text))
        out.append((role[:1], fault))
    return out


def repaired(rows, audit):
    left, out = iter(rows), []
    for edit in audit:
        due = "assistant" if out and out[-1][0][0] == "u" else "user"
        _, role, text = (0, due, "") if edit == "I" else next(left)
        if edit != "D":
            out.append((role if edit == "K" else due, text))
    assert re.fullmatch("(s?(ua)+)?", "".join(r[0] for r, _ in out))
    return hashlib.sha256("\n".join(f"{r}:{t}" for r, t in out).encode()).hexdigest()


def test_repairs_equal_a_full_search(spark):
    draw = random.Random(7)
    convs = {}
    for conv in range(400):
        turns = sorted(draw.sample(range(12), draw.randint(1, 9)))
        roles = ["system", "user", "assistant", "tool", " "]
        texts = ["", " \n", "Yes.", "No", "What now?", "Fine!\n", "çé"]
        convs[conv] = [(t, draw.choices(roles, (2, 8, 8, 1, 1))[0], draw.choice(texts) * draw.randint(1, 2)) for t in turns]
    rows = [(c, *m, "x") for c, own in convs.items() for m in own]
    draw.shuffle(rows)
    df = spark.createDataFrame(rows, SCHEMA)
    plans = C.repair_plans(df)
    digests = {r.conv_id: r.repaired_sha256 for r in C.repaired_digests(df, plans).collect()}
    found = {r.conv_id: r for r in plans.collect()}
    assert found.keys() == convs.keys() == digests.keys()
    for conv, own in convs.items():
        kinds, plan = faults(own), found[conv]
        assert (plan.cost, plan.audit) == cheapest(kinds), own
        counts = [sum(f == name for _, f in kinds) for name in ("blank", "duplicate", "truncated")]
        assert [plan.blank, plan.duplicate, plan.truncated] == counts
        assert plan.illegal == sum(a + b not in ("su", "ua", "au") for (a, _), (b, _) in zip(kinds, kinds[1:]))
        assert plan.gaps == own[-1][0] - own[0][0] + 1 - len(own)
        assert digests[conv] == repaired(own, plan.audit)


def test_long_conversations_are_ranked_in_windows(monkeypatch):
    monkeypatch.setattr(C, "WINDOW", 64)
    draw = random.Random(3)
    many = [[(draw.choice("suuaa"), draw.choice(["", "", "truncated", "blank"])) for _ in range(n)] for n in (300, 0, 5, 700, 64, 63)]
    codes = [bytes("sua".index(r) + 4 * ["", "truncated", "blank"].index(f) for r, f in own) for own in many]
    costs, audits = C.cheapest_edits(codes)
    assert [*zip(costs, audits)] == [cheapest(own) for own in many]


def test_missing_values_repeated_turns_and_messages(spark):
    rows = [(1, None, None, None, "x"), (1, 2, "user", "Hi.", "x"), (1, 2, "user", "Hi.", "x"), (1, 3, "assistant", "Yes.", "x"), (2, None, "user", "Only.", "x")]
    df = spark.createDataFrame(rows, SCHEMA)
    plans = C.repair_plans(df)
    found = {r.conv_id: (r.gaps, r.blank, r.duplicate, r.cost, r.audit) for r in plans.collect()}
    assert found == {1: (0, 1, 1, 6, "DKDK"), 2: (0, 0, 0, 2, "KI")}
    left = C.repaired_messages(df, plans).orderBy("conv_id", "place").collect()
    assert [tuple(r) for r in left] == [(1, 1, "K", "user", "Hi."), (1, 2, "K", "assistant", "Yes."), (2, 1, "K", "user", "Only."), (2, 2, "I", "assistant", "")]


def test_no_conversations(spark):
    df = spark.createDataFrame([], SCHEMA)
    plans = C.repair_plans(df)
    assert plans.count() == 0 and C.repaired_digests(df, plans).count() == 0
