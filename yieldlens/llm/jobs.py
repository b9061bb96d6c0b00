"""The corpus operators applied to the tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from yieldlens.llm import (
    byte_bpe,
    collocations,
    language_id,
    line_dedup,
    mixing,
    ppm,
    secrets,
    simhash,
    top_k,
    toxicity,
    url_filter,
    weighted_sampling,
)
from yieldlens.llm.tables import id_remainder

# Url rules of the page crawl: registries and sections, by host and path.
ALLOWED_URLS = ("com/", "www.example.com/en/")
BLOCKED_URLS = ("example.com/en/", "net/es/", "net/fr/")
# Weights dealt in turn to the sources of the training mix.
SOURCE_WEIGHTS = (5.0, 2.0, 1.0)


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's SimHash fingerprint and near-duplicate group."""
    return simhash.near_duplicate_groups(table(spark, data_dir, "documents"), shingle_words=3, max_bits=3)


def judged_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each page's host, path, matching rule and verdict."""
    out = url_filter.judge_urls(table(spark, data_dir, "pages"), ALLOWED_URLS, BLOCKED_URLS)
    return out.select("page_id", "host", "path", "rule", "verdict", "trust", "distrust")


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many lines each document loses to line deduplication, and the
    digest of the text that stays."""
    out = line_dedup.drop_repeated_lines(table(spark, data_dir, "documents"), min_docs=10, min_chars=1)
    return out.select("doc_id", "n_lines", "n_dropped", F.sha2(F.encode("text", "UTF-8"), 256).alias("kept_sha256"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document the training mix takes."""
    plan = mixing.mix_plan(table(spark, data_dir, "documents"), SOURCE_WEIGHTS, max_epochs=3)
    return plan.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("repeats")).alias("taken"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The predicted language of each document.  A fifth of the documents,
    chosen by id, is held out from learning."""
    docs = table(spark, data_dir, "documents").withColumn("fold", id_remainder("doc_id", 5))
    model = language_id.fit(docs.where("fold != 0").select(F.col("doc_id").alias("id"), "text", F.col("lang").alias("label")))
    out = language_id.predict(docs, model)
    return out.select("doc_id", (id_remainder("doc_id", 5) == 0).alias("held_out"), "lang_pred", "score")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's toxicity score.  A fifth of the documents, chosen by
    id, is held out from learning."""
    docs = table(spark, data_dir, "documents")
    model = toxicity.fit(docs.select(F.col("doc_id").alias("id"), "text"), toxic_labels(spark, data_dir))
    held_out = (id_remainder("doc_id", 5) == 0).alias("held_out")
    out = docs.select("doc_id", held_out, toxicity.scores(F.col("text"), model).alias("score"))
    return out.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def toxic_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labels to learn toxicity from, without those of held-out documents."""
    labels = table(spark, data_dir, "labels").where(id_remainder("doc_id", 5) != 0)
    return labels.select(F.col("doc_id").alias("id"), F.col("toxic").alias("label"))


def document_tokens(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token counts of each document, and digests of its token ids and of the
    text decoded from them."""
    return token_digests(table(spark, data_dir, "documents"), tokenizer_dir).drop("token_ids")


def token_digests(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """`token_ids` of each document, their number and digest, and the digest
    of the text decoded from them."""
    ranks = byte_bpe.read_ranks(tokenizer_dir)
    out = byte_bpe.encode(docs, ranks, decoded_col="decoded")
    ids = F.array_join(F.col("token_ids").cast("array<string>"), " ")
    return out.select(
        "doc_id", "token_ids", F.size("token_ids").cast("long").alias("n_tokens"), F.sha2(ids, 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256")
    )


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's fingerprint, and how near it is to that of an edited
    text and of the next document."""
    out = weighted_sampling.compare_with_edits(table(spark, data_dir, "documents"))
    return out.withColumn("edited_sha256", F.sha2(F.encode("edited_text", "UTF-8"), 256)).drop("edited_text")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten best matches of every hundredth embedding among all others."""
    return top_k.top_k(table(spark, data_dir, "embeddings"), F.col("vec_id") % 100 == 0, k=10)


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language-model scores of each document.  A tenth of the documents,
    chosen by id, is held out from learning."""
    out = ppm.score_texts(table(spark, data_dir, "documents"), id_remainder("doc_id", 10) != 0)
    return out.withColumn("held_out", id_remainder("doc_id", 10) == 0)


def scanned_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """The secrets in each document: how many of each known pattern, a digest
    of where those are, and all spans as `kind:start:end`."""
    out = secrets.find_secrets(table(spark, data_dir, "documents").select("doc_id", "text"))
    written = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    known = F.filter("secrets", lambda s: s["kind"] != "random")
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return out.select(
        "doc_id", count("assign"), count("access"), count("hex"), F.sha2(written(known).cast("binary"), 256).alias("base_sha256"), written("secrets").alias("spans")
    )


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The phrases of each language whose words belong together most."""
    return collocations.collocations(table(spark, data_dir, "documents"), min_count=100, top=2000)
