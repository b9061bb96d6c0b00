"""Splitting texts into words and hashed character n-grams, in blocks, so a
very long text never needs arrays many times its own size."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

_SPACE = re.compile(rb"[\x20\x09-\x0D]")
BLOCK = 1 << 20


def byte_texts(column: pa.Array) -> list[bytes]:
    """The texts of an Arrow column as UTF-8 bytes, missing ones empty."""
    return [t or b"" for t in column.cast(pa.binary()).to_pylist()]


def word_blocks(text: bytes, size: int = BLOCK) -> Iterator[list[bytes]]:
    """The text's words (runs without ASCII white space, A-Z lower-cased),
    a block of about `size` bytes at a time."""
    start = 0
    while start < len(text):
        cut = _SPACE.search(text, start + size)
        end = cut.start() if cut else len(text)
        yield text[start:end].lower().split()
        start = end


def ngram_buckets(text: str, orders: range, bits: int, within_words: bool = False) -> Iterator[np.ndarray]:
    """Hash buckets (0 to 2**bits - 1) of the text's character n-grams,
    repeats included, one array per block and order.

    The text gets a blank at either end.  With `within_words`, an n-gram may
    hold white space only as its first or last character.
    """
    mult, mix, shift = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93), np.uint64(64 - bits)
    text = f" {text.lower()} "
    for start in range(0, len(text), BLOCK):
        block = text[start : start + BLOCK + orders.stop - 2]
        codes = np.frombuffer(block.encode("utf-32-le", "replace"), np.uint32).astype(np.uint64)
        if within_words:
            space = (codes == 32) | ((codes >= 9) & (codes <= 13))
            codes[space] = 32
            spaces = np.concatenate([[0], np.cumsum(space)])
        rolling = np.zeros(len(codes), np.uint64)
        for n in range(1, orders.stop):
            count = min(len(codes) - n + 1, BLOCK)
            if count <= 0:
                break
            rolling = rolling[:count] * mult + codes[n - 1 : n - 1 + count] + np.uint64(1)
            if n not in orders:
                continue
            mixed = rolling ^ (rolling >> np.uint64(32))
            buckets = ((mixed * mix) >> shift).astype(np.int32)
            if within_words and n > 2:
                buckets = buckets[spaces[n - 1 : n - 1 + count] == spaces[1 : 1 + count]]
            yield buckets
