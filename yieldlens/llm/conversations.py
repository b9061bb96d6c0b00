"""Repair of conversations that lost, repeated or mixed up messages.

A sound conversation starts with at most one system message, then user and
assistant take turns, the user first and the assistant last.  Messages are
kept (cost 0), given the role that is due (2), deleted (3) or inserted without
text (2); a truncated message that stays costs 1 more.  Blank and repeated
messages must go.

The cheapest edits come from a cost table over (message, role state) nodes,
filled from the end.  Among equally cheap edits the alphabetically least audit
(their initials D, I, K, R in order) wins.  Audits are ranked by prefix
doubling: nodes get ranks by the least audit of length 1, 2, 4 and so on, each
from two ranks of half that length, until the ranks settle and every doubled
pointer has reached an end.  The pointers then spell out the least path.

A conversation reaches a task as one byte per message, built from ranges of
its sorted messages, so one that holds a large part of all rows still fits.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from functools import cache
from itertools import groupby, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

START, SYSTEM, USER, ASSISTANT = range(4)
ROLES = ("system", "user", "assistant", "")
# The state after a kept message of each role (None: not allowed there), and
# after a message that takes the role that is due.
AFTER = {
    START: (SYSTEM, USER, None, None),
    SYSTEM: (None, USER, None, None),
    USER: (None, None, ASSISTANT, None),
    ASSISTANT: (None, USER, None, None),
}
DUE = (USER, USER, ASSISTANT, USER)
# Edit letters in alphabetical order; 0 ends an audit.
LETTERS = b"\0DIKR"
D, I, K, R = 1, 2, 3, 4
SOUND, TRUNCATED, BLANK, DUPLICATE = range(4)
SPACE = " \t\n\v\f\r"
# A message's code is its role plus 4 times its fault; END follows the last.
END = 16
# Messages whose nodes are ranked at once.
WINDOW = 1 << 16
# Repaired messages that a task hands on at once.
ROWS_AT_ONCE = 4096


@cache
def choices(later: tuple[int, ...], code: int) -> tuple[tuple[int, ...], int, np.ndarray, np.ndarray]:
    """Costs to go from each state before a message, given those after it:
    relative to the least, and the least.  Then each state's least letter among
    its optimal edits, and how many nodes that edit moves on."""
    role, fault = code % 4, code // 4
    edits = {q: [] for q in range(4)}  # (letter, cost to go, nodes moved)
    for q in range(4):
        if code == END:
            if q in (START, ASSISTANT):
                edits[q].append((0, 0, 0))
            continue
        edits[q].append((D, 3 + later[q], 4))
        if fault < BLANK:
            if (kept := AFTER[q][role]) is not None:
                edits[q].append((K, fault + later[kept], 4 + kept - q))
            edits[q].append((R, 2 + fault + later[DUE[q]], 4 + DUE[q] - q))
    costs = [min((cost for _, cost, _ in edits[q]), default=99) for q in range(4)]
    for _ in range(3):  # an insertion may need another one after it
        costs = [min(cost, 2 + costs[DUE[q]]) for q, cost in enumerate(costs)]
    for q in range(4):
        edits[q].append((I, 2 + costs[DUE[q]], DUE[q] - q))
    best = [min((letter, moved) for letter, cost, moved in edits[q] if cost == costs[q]) for q in range(4)]
    least = min(costs)
    letters, moves = np.array(best, np.int32).T
    return tuple(c - least for c in costs), least, letters, moves


def least_paths(letters: np.ndarray, moves: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, int]:
    """The nodes of the least audits from `starts`, one after the other, and
    the node where the last of them ends."""
    hop = np.arange(len(letters), dtype=np.int32) + moves
    ranks, hops, settled = np.unique(letters, return_inverse=True)[1], [hop], False
    while not settled or letters[hop].any():
        if not settled:
            pairs = ranks.astype(np.int64) * len(letters) + ranks[hop]
            finer = np.unique(pairs, return_inverse=True)[1]
            ranks, settled = finer, finer.max() == ranks.max()
        hop = hop[hop]
        hops.append(hop)
    last = int(starts[-1])
    while letters[last]:
        last = int(hop[last])
    path = starts[letters[starts] > 0]
    for hop in reversed(hops):
        path = np.stack([path, hop[path]], axis=1).ravel()
        path = path[letters[path] > 0]
    return path, last


def cheapest_edits(conversations: list[bytes]) -> tuple[list[int], list[str]]:
    """The cost and the audit of each conversation, given by its codes."""
    kinds: dict[int, int] = {}
    letters, moves, costs, slots = [], [], [], []
    for codes in conversations:
        later, total, own = (0, 0, 0, 0), 0, []
        for code in (END, *reversed(codes)):
            found = choices(later, code)
            later, total = found[0], total + found[1]
            kind = kinds.setdefault(id(found), len(kinds))
            if kind == len(letters):
                letters.append(found[2])
                moves.append(found[3])
            own.append(kind)
        costs.append(total + later[START])
        slots.append(np.array(own[::-1], np.int32))
    ends = np.cumsum([len(s) for s in slots])
    first, slots = np.concatenate([[0], ends[:-1]]), np.concatenate(slots)
    letters, moves = np.array(letters), np.array(moves)
    audits: list[list[bytes]] = [[] for _ in conversations]
    carried = []
    for low in range(0, len(slots), WINDOW):
        high = min(low + WINDOW, len(slots))
        within = np.append(letters[slots[low:high]].ravel(), np.zeros(4, np.int32))
        onward = np.append(moves[slots[low:high]].ravel(), np.zeros(4, np.int32))
        own = first[(first >= low) & (first < high)]
        path, last = least_paths(within, onward, np.array([*carried, *(4 * (own - low))], np.int64))
        carried = [last - 4 * (high - low)] if last >= 4 * (high - low) else []
        owner = np.searchsorted(ends, path // 4 + low, side="right")
        spelled = np.frombuffer(LETTERS, np.uint8)[within[path]].tobytes()
        cuts = np.flatnonzero(np.diff(owner)) + 1
        for a, b in zip([0, *cuts], [*cuts, len(path)]):
            if b > a:
                audits[owner[a]].append(spelled[a:b])
    return costs, [b"".join(parts).decode() for parts in audits]


def _messages(rows: DataFrame) -> DataFrame:
    """Messages with the columns they are sorted by: by turn, missing ones
    first; messages of one turn by role and by the digest of their text."""
    return rows.select(
        F.col("conv_id").alias("conv"),
        F.col("turn").cast("long").alias("turn"),
        F.coalesce(F.col("role").cast("string"), F.lit("")).alias("role"),
        F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"),
    ).withColumn("digest", F.unhex(F.sha2(F.encode("text", "UTF-8"), 256)))


def _codes() -> Column:
    """A message's code, from its role, its end and its number among equals."""
    initial = F.substring("role", 1, 1)
    role = F.when(initial == "s", 0).when(initial == "u", 1).when(initial == "a", 2).otherwise(3)
    fault = (
        F.when(F.col("final") == "", BLANK)
        .when(F.col("nth") > 1, DUPLICATE)
        .when(~F.col("final").isin(".", "!", "?"), TRUNCATED)
        .otherwise(SOUND)
    )
    return (role + 4 * fault).cast("int")


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Packed codes of sorted messages: a row per conversation and task."""
    names = ["conv", "low", "high", "turns", "codes", "place"]
    done, open_ = [], None
    for batch in batches:
        columns = [c.to_pylist() for c in batch.columns]
        for conv, some in groupby(zip(*columns), key=lambda row: row[0]):
            if open_ is None or open_[0] != conv:
                done += [open_] if open_ else []
                open_ = None
            for _, turn, role, digest, code in some:
                if open_ is None:
                    open_ = [conv, None, None, 0, bytearray(), {"turn": turn, "role": role, "digest": digest}]
                if turn is not None and turn != open_[2]:
                    open_[1] = turn if open_[1] is None else open_[1]
                    open_[2], open_[3] = turn, open_[3] + 1
                open_[4].append(code)
        yield _piece_batch(done, names, batch)
        done = []
    if open_:
        yield _piece_batch([open_], names, batch)


def _piece_batch(rows: list[list], names: list[str], like: pa.RecordBatch) -> pa.RecordBatch:
    place = pa.struct([("turn", pa.int64()), ("role", pa.string()), ("digest", pa.binary())])
    kinds = [like.schema.field(0).type, pa.int64(), pa.int64(), pa.int64(), pa.binary(), place]
    columns = list(zip(*rows)) or [[]] * len(names)
    columns[4] = [bytes(c) for c in columns[4]]
    return pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds)], names=names)


def _solved(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts, cost and audit of each conversation from its pieces."""
    names = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit"]
    legal = np.zeros((4, 4), bool)
    legal[0, 1] = legal[1, 2] = legal[2, 1] = True
    for batch in batches:
        if not len(batch):
            continue
        codes, counts = [], []
        for parts in batch.column(1).to_pylist():
            own = b"".join(p["codes"] for p in parts)
            timed = [p for p in parts if p["turns"]]
            turns = sum(p["turns"] for p in timed) - sum(a["high"] == b["low"] for a, b in zip(timed, timed[1:]))
            gaps = timed[-1]["high"] - timed[0]["low"] + 1 - turns if timed else 0
            found = np.frombuffer(own, np.uint8)
            faults = np.bincount(found // 4, minlength=4)
            roles = found % 4
            illegal = int((~legal[roles[:-1], roles[1:]]).sum())
            counts.append((gaps, *(int(faults[f]) for f in (BLANK, DUPLICATE, TRUNCATED)), illegal))
            codes.append(own)
        costs, audits = cheapest_edits(codes)
        columns = [*(pa.array(c, pa.int64()) for c in zip(*counts)), pa.array(costs, pa.int64()), pa.array(audits, pa.string())]
        yield pa.record_batch([batch.column(0), *columns], names=["conv", *names])


def repair_plans(rows: DataFrame) -> DataFrame:
    """The faults and the cheapest repair of every conversation.

    `rows` has `conv_id`, `turn`, `role` and `text`; missing roles and texts
    count as empty.  Messages are taken by turn, missing turns first; those of
    one turn by role, then in an order that only depends on their texts.

    Returns `conv_id`; `gaps`, the whole turns that are missing between the
    first and the last; the numbers of `blank`, `duplicate` (role and text
    seen earlier) and `truncated` messages (no `.`, `!` or `?` at the end),
    each message counted by its first fault; `illegal`, the neighbours whose
    roles may not follow each other; `cost` and `audit` of the repair.
    """
    short = _messages(rows).withColumn("final", F.substring(F.rtrim("text", F.lit(SPACE)), -1, 1)).drop("text")
    kind = short.schema["conv"].dataType.simpleString()
    nth = F.expr("row_number() over (partition by conv, role, digest order by turn asc nulls first)")
    coded = short.withColumn("nth", nth).select("conv", "turn", "role", "digest", _codes().alias("code"))
    keys = ["conv", F.asc_nulls_first("turn"), "role", "digest"]
    place = "struct<turn:bigint,role:string,digest:binary>"
    pieces = coded.repartitionByRange(*keys).sortWithinPartitions(*keys).mapInArrow(
        _pieces, f"conv {kind}, low bigint, high bigint, turns bigint, codes binary, place {place}"
    )
    parts = F.array_sort(F.collect_list(F.struct("place", "low", "high", "turns", "codes"))).alias("parts")
    counts = "gaps bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint, cost bigint, audit string"
    plans = pieces.groupBy("conv").agg(parts).mapInArrow(_solved, f"conv {kind}, {counts}")
    return plans.withColumnRenamed("conv", "conv_id")


def _edited(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """Conversation, edit, role and text of each message that a repair leaves,
    in order.  Each conversation starts with a row whose edit is missing."""
    conv, audit, at, state = None, "", 0, START

    def insertions() -> Iterator[tuple]:
        nonlocal at, state
        while audit[at : at + 1] == "I":
            at, state = at + 1, DUE[state]
            yield conv, "I", ROLES[state - 1], ""

    for batch in batches:
        for key, plan, role, text in zip(*(c.to_pylist() for c in batch.columns)):
            if plan is not None:
                yield from insertions()
                conv, audit, at, state = key, plan, 0, START
                yield conv, None, None, None
                continue
            yield from insertions()
            edit, at = audit[at], at + 1
            if edit == "D":
                continue
            if edit == "R":
                state = DUE[state]
                role = ROLES[state - 1]
            else:
                state = AFTER[state][{"s": 0, "u": 1, "a": 2}[role[0]]]
            yield conv, edit, role, text
    yield from insertions()


def _apply(rows: DataFrame, plans: DataFrame, out: Callable, schema: str) -> DataFrame:
    """Run `out` over each conversation's audit and then its messages, in
    order, without holding a conversation in memory."""
    messages = _messages(rows).select("conv", F.lit(None).cast("string").alias("audit"), "turn", "role", "text", "digest")
    audits = plans.select(F.col("conv_id").alias("conv"), "audit")
    both = messages.unionByName(audits, allowMissingColumns=True)
    keys = ["conv", F.col("audit").isNull(), F.asc_nulls_first("turn"), "role", "digest"]
    both = both.repartition("conv").sortWithinPartitions(*keys).select("conv", "audit", "role", "text")
    kind = both.schema["conv"].dataType.simpleString()
    fields = to_arrow_schema(both.sparkSession.createDataFrame([], f"conv_id {kind}, {schema}").schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = out(_edited(batches))
        while some := [*islice(found, ROWS_AT_ONCE)]:
            yield pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*some), fields)], schema=fields)

    return both.mapInArrow(run, f"conv_id {kind}, {schema}")


def repaired_messages(rows: DataFrame, plans: DataFrame) -> DataFrame:
    """The messages of every repaired conversation: `conv_id`, `place` (from
    1), `edit` (K, R or I), `role` and `text`."""

    def numbered(messages: Iterator[tuple]) -> Iterator[tuple]:
        place = 0
        for conv, edit, role, text in messages:
            place = place + 1 if edit else 0
            if edit:
                yield conv, place, edit, role, text

    return _apply(rows, plans, numbered, "place bigint, edit string, role string, text string")


def repaired_digests(rows: DataFrame, plans: DataFrame) -> DataFrame:
    """`conv_id` and `repaired_sha256`: the digest of every repaired
    conversation, written as a `role:text` line per message.  The digest runs
    on from message to message, so a conversation passes through one task."""

    def digests(messages: Iterator[tuple]) -> Iterator[tuple]:
        key, running, first = None, None, True
        for conv, edit, role, text in messages:
            if not edit:
                if running:
                    yield key, running.hexdigest()
                key, running, first = conv, hashlib.sha256(), True
                continue
            running.update(f"{'' if first else chr(10)}{role}:{text}".encode())
            first = False
        if running:
            yield key, running.hexdigest()

    return _apply(rows, plans, digests, "repaired_sha256 string")
