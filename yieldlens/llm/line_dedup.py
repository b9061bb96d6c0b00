"""Removal of lines that many documents share.

A line is compared by its key: ASCII white space stripped at both ends and
A-Z lower-cased.  Every document hands out one row per distinct key, a
128-bit hash with the key's positions; counting the rows of a hash counts
documents, combined on the map side.  The texts are then put together again
from the positions that stay, so no line text is shuffled on its own.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from yieldlens.llm.tables import free_name, stored
from yieldlens.llm.text import byte_texts


def _keys(batches: Iterator[pa.RecordBatch], min_chars: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows, hashes, places = [], [], []
        for row, text in enumerate(byte_texts(batch.column(2))):
            own = defaultdict(list)
            for place, line in enumerate(text.split(b"\n")):
                own[line.strip().lower()].append(place)
            for key, at in own.items():
                if len(key) >= min_chars and (min_chars <= 1 or len(key.decode()) >= min_chars):
                    rows.append(row)
                    hashes.append(xxhash.xxh3_128_digest(key))
                    places.append(at)
        rows = pa.array(rows, pa.int64())
        yield pa.record_batch(
            [batch.column(0).take(rows), batch.column(1).take(rows), pa.array(hashes, pa.binary()), pa.array(places, pa.list_(pa.int32()))],
            names=["id", "digest", "line", "places"],
        )


_REBUILT = T.StructType(
    [T.StructField("text", T.StringType()), T.StructField("n_lines", T.LongType()), T.StructField("n_dropped", T.LongType())]
)


@F.pandas_udf(_REBUILT)
def _reassemble(texts: pd.Series, dropped: pd.Series) -> pd.DataFrame:
    out = []
    for text, gone in zip(texts, dropped):
        lines = text.split("\n")
        if gone is not None and len(gone):
            gone = set(gone)
            text = "\n".join(line for place, line in enumerate(lines) if place not in gone)
        out.append((text, len(lines), 0 if gone is None else len(gone)))
    return pd.DataFrame(out, columns=["text", "n_lines", "n_dropped"])


def drop_repeated_lines(
    docs: DataFrame, min_docs: int = 10, min_chars: int = 1, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """`docs` without the lines whose key has at least `min_chars` characters
    and occurs in at least `min_docs` rows, plus `n_lines` (before) and
    `n_dropped`.

    Each row counts as a document, repeated rows too.  A missing or empty
    text is one empty line.  All rows stay, with empty text if no line does.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    rows = docs.select(F.col(id_col).alias("id"), F.xxhash64(text).alias("digest"), text.alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    lines = stored(
        rows.mapInArrow(lambda b: _keys(b, min_chars), f"id {kind}, digest bigint, line binary, places array<int>"),
        "line-keys",
    )
    # Stored, so that both sides of the join come straight from files and Spark
    # can split the rows of a very common line over several tasks.
    common = stored(lines.groupBy("line").count().where(F.col("count") >= min_docs).select("line"), "common-lines")
    # Copies of a row (same id and text) ask for the same positions.
    dropped = lines.join(common, "line").groupBy("id", "digest").agg(
        F.array_distinct(F.flatten(F.collect_set("places"))).alias("places")
    )
    new = free_name(docs, "rebuilt")
    left = docs.withColumn(new, text)
    dropped = dropped.toDF("line_id", "line_digest", "line_places")
    joined = left.join(
        dropped, left[id_col].eqNullSafe(dropped["line_id"]) & (F.xxhash64(left[new]) == dropped["line_digest"]), "left"
    )
    built = _reassemble(left[new], dropped["line_places"])
    names = ["n_lines", "n_dropped"]
    kept = [built["text"].alias(text_col) if c.lower() == text_col.lower() else docs[f"`{c}`"] for c in docs.columns if c.lower() not in names]
    return joined.select(*kept, built["n_lines"].alias("n_lines"), built["n_dropped"].alias("n_dropped"))
