"""Byte-level BPE encoding and decoding of whole texts.

A text is split by the vocabulary's pattern, and each split piece is encoded
on its own.  Long texts are cut into overlapping chunks that are split and
encoded in parallel, each from its own first character.  A chunk's first
pieces may be wrong, as it can start inside a piece; but a match depends only
on what follows it, so as soon as two neighbours have one boundary in common,
all later ones agree.  There they are stitched.  Where an overlap holds no
common boundary (say, a word longer than the overlap), the text is split on
from the last sure boundary until it meets one of a later chunk.

Decoding joins the bytes of the tokens.
"""

from __future__ import annotations

import base64
import os
from array import array
from collections.abc import Callable, Iterable, Iterator
from itertools import accumulate

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The split pattern that belongs to the rank files.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
CHUNK = 1 << 16
OVERLAP = 1 << 10
# Texts whose tokens a task holds before it hands them on.
ROWS_AT_ONCE = 256
# The pattern looks at most this many characters past a piece.
LOOKAHEAD = 2
RANK_FILE = "byte_bpe_50k.tiktoken"


def read_ranks(folder: str | None = None, name: str = RANK_FILE) -> dict[bytes, int]:
    """Token bytes and their ids; `folder` defaults to TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}


class PieceIds(dict):
    """Token ids of split pieces as packed 32-bit integers, merged on first
    use.  Holds a bounded number of pieces and starts over when it is full."""

    def __init__(self, merges: tiktoken.Encoding, limit: int = 50_000):
        self.merges, self.limit = merges, limit

    def __missing__(self, piece: str) -> bytes:
        ids = array("i", self.merges.encode_ordinary(self.text_of(piece))).tobytes()
        if len(self) >= self.limit:
            self.clear()
        if len(piece) <= 64:
            self[piece] = ids
        return ids

    def text_of(self, piece: str) -> str:
        return piece


class UnevenSpace(Exception):
    """White space that a blank follows, or a blank at the end."""


class WordIds(PieceIds):
    """Token ids of a blank and the word after it.

    A blank after another character always starts a new piece, so a text whose
    blanks stand alone can be split at them first, which is much faster.
    """

    def text_of(self, word: str) -> str:
        if not word or word[-1].isspace():
            raise UnevenSpace
        return f" {word}"

    def encode(self, text: str, pieces: PieceIds) -> bytes:
        first, *words = text.split(" ")
        try:
            if first and words and first[-1].isspace():
                raise UnevenSpace
            return pieces[first] + b"".join(map(self.__getitem__, words))
        except UnevenSpace:
            return b"".join(map(pieces.__getitem__, sure_pieces(text, True)))


def _merges(ranks: dict[bytes, int]) -> tiktoken.Encoding:
    return tiktoken.Encoding("byte_bpe", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


_split = regex.compile(PATTERN).findall


def sure_pieces(text: str, last: bool) -> list[str]:
    """The text's pieces, without those that text after it could change."""
    pieces = _split(text)
    if not last:
        end = len(text)
        while pieces and end > len(text) - LOOKAHEAD:
            end -= len(pieces.pop())
    return pieces


def stitch(chunks: list[tuple[int, str, np.ndarray, np.ndarray, bytes]], ids: PieceIds) -> bytes:
    """Packed token ids of a text from its chunks: start, text, and for its
    sure pieces the lengths, the numbers of tokens, and the packed tokens."""
    text = "".join(c[1][: b[0] - c[0]] for c, b in zip(chunks, chunks[1:])) + chunks[-1][1]
    bounds = [np.cumsum([start, *lengths]) for start, _, lengths, _, _ in chunks]
    out, at, number, window = [], 0, 0, CHUNK
    while at < len(text):
        while number + 1 < len(chunks) and chunks[number + 1][0] <= at:
            number += 1
        place = int(np.searchsorted(bounds[number], at))
        if place < len(bounds[number]) - 1 and bounds[number][place] == at:
            _, _, _, counts, tokens = chunks[number]
            out.append(tokens[4 * int(sum(counts[:place])) :])
            at = int(bounds[number][-1])
            continue
        pieces = sure_pieces(text[at : at + window], at + window >= len(text))
        window = CHUNK if pieces else window * 2
        for piece in pieces:
            out.append(ids[piece])
            at += len(piece)
            near = max(i for i, c in enumerate(chunks) if c[0] <= at)
            if (bounds[near][:-1] == at).any():
                break
    return b"".join(out)


def _int_lists(rows: list[bytes]) -> pa.ListArray:
    ends = [0, *accumulate(len(r) // 4 for r in rows)]
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(rows), np.int32), pa.int32()))


def _packed(numbers: Iterable[int]) -> bytes:
    return array("i", numbers).tobytes()


def encode(
    docs: DataFrame, ranks: dict[bytes, int], id_col: str = "doc_id", text_col: str = "text", chunk: int = CHUNK, overlap: int = OVERLAP, decoded_col: str | None = None
) -> DataFrame:
    """`id_col` and `token_ids` of every row; a missing or empty text has no
    tokens.  No special tokens are made: their names are ordinary text.

    With `decoded_col`, the ids are decoded again by the same workers, as
    `decode` would.  Texts of up to `chunk` characters are one chunk and need no
    stitching."""
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    rows = docs.select(F.col(id_col).alias("id"), text.alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    names = ["id", "token_ids"] + (["decoded"] if decoded_col else [])
    schema = f"id {kind}, token_ids array<int>" + (", decoded binary" if decoded_col else "")

    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        merges = _merges(ranks)
        words, pieces, bytes_of = WordIds(merges), PieceIds(merges), _decoder(ranks)
        for batch in batches:
            for start in range(0, len(batch), ROWS_AT_ONCE):
                some = batch.slice(start, ROWS_AT_ONCE)
                found = _int_lists([words.encode(t, pieces) for t in some.column(1).to_pylist()])
                extra = [bytes_of(found)] if decoded_col else []
                yield pa.record_batch([some.column(0), found, *extra], names=names)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, t in enumerate(batch.column(1).to_pylist()):
                starts = range(0, len(t), chunk)
                for start in starts:
                    columns = [[start], [start + chunk >= len(t)], [t[start : start + chunk + overlap]]]
                    yield pa.record_batch(
                        [batch.column(0).slice(row, 1), batch.column(2).slice(row, 1), *map(pa.array, columns)],
                        names=["id", "digest", "start", "last", "text"],
                    )

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids = PieceIds(_merges(ranks))
        for batch in batches:
            pieces = [sure_pieces(t, last) for t, last in zip(batch["text"].to_pylist(), batch["last"].to_pylist())]
            found = [[ids[p] for p in own] for own in pieces]
            columns = [
                _int_lists([_packed(map(len, own)) for own in pieces]),
                _int_lists([_packed(len(i) // 4 for i in own) for own in found]),
                pa.array([b"".join(own) for own in found], pa.binary()),
            ]
            yield pa.record_batch([*(batch[c] for c in ("id", "digest", "start", "text")), *columns], names=["id", "digest", "start", "text", "lengths", "counts", "tokens"])

    def join(chunks: pd.DataFrame) -> pd.DataFrame:
        copies = int((chunks["start"] == 0).sum())  # rows equal in id and text
        first = chunks["id"].iloc[0]
        chunks = chunks.drop_duplicates("start").sort_values("start")
        columns = ["start", "text", "lengths", "counts", "tokens"]
        tokens = stitch([tuple(c) for c in chunks[columns].itertuples(index=False)], PieceIds(_merges(ranks)))
        row = {"id": first, "token_ids": np.frombuffer(tokens, np.int32)}
        if decoded_col:
            row["decoded"] = _decoder(ranks)(_int_lists([tokens]))[0].as_py()
        return pd.DataFrame([row] * copies)

    short = rows.where(F.char_length("text") <= chunk).mapInArrow(whole, schema)
    parts = rows.where(F.char_length("text") > chunk).withColumn("digest", F.xxhash64("text"))
    parts = parts.mapInArrow(cut, f"id {kind}, digest bigint, start bigint, last boolean, text string")
    parts = parts.repartition("id", "start").mapInArrow(
        split, f"id {kind}, digest bigint, start bigint, text string, lengths array<int>, counts array<int>, tokens binary"
    )
    long = parts.groupBy("id", "digest").applyInPandas(join, schema)
    out = short.union(long).withColumnRenamed("id", id_col)
    return out.withColumnRenamed("decoded", decoded_col) if decoded_col else out


def _decoder(ranks: dict[bytes, int]) -> Callable[[pa.ListArray], pa.BinaryArray]:
    table = [b""] * (max(ranks.values()) + 1)
    for token, rank in ranks.items():
        table[rank] = token

    def joined(lists: pa.ListArray) -> pa.BinaryArray:
        ids = lists.flatten().to_numpy(zero_copy_only=False)
        counts = pa.compute.fill_null(pa.compute.list_value_length(lists), 0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(counts)
        return pa.array((b"".join(map(table.__getitem__, ids[end - n : end].tolist())) for end, n in zip(ends, counts)), pa.binary())

    return joined


def decode(tokens: DataFrame, ranks: dict[bytes, int], tokens_col: str = "token_ids", out_col: str = "decoded") -> DataFrame:
    """`tokens` with `out_col`, the bytes its token ids stand for.  They may
    end inside a character if the ids do.  Missing ids give no bytes."""

    @F.arrow_udf("binary")
    def joined(lists: pa.Array) -> pa.Array:
        return _decoder(ranks)(lists)

    return tokens.withColumn(out_col, joined(F.col(tokens_col)))
