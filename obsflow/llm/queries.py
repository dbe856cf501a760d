"""Jobs over the document, page and embedding tables of a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from obsflow.llm import (bpe, lexical_search, licenses, mixing, near_vectors, packing, quality, secrets, shingle_join,
                         style_tree, token_counts, vector_search, whitening)
from obsflow.llm.text import tokenizer_file
from obsflow.sources.tables import read_table

#: Longest text, in tokens, that fits a training window.
WINDOW = 512


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words taken from each document when sources are mixed 1 : 2 : 3."""
    return mixing.mix(read_table(spark, folder, "documents")).select(
        "doc_id", "size", "source_size", "target", "taken", "copies", "rate", "source")


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, by a model that never saw the held-out rows' labels."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    model = quality.fit(docs, read_table(spark, folder, "labels"))
    scored = quality.with_scores(docs, model, keep_text=False)
    return scored.select("doc_id", quality.held_out("doc_id").alias("held_out"), "score",
                         F.when(F.col("score") >= 0.7, 1).otherwise(0).alias("predicted"))


def token_totals(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a training window."""
    docs = read_table(spark, folder, "documents").select(
        "doc_id", "text", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"))
    counted = token_counts.with_token_counts(docs, tokenizer_file("byte_bpe_50k.json", tokenizers), keep_text=False)
    return counted.withColumn("over_limit", F.col("n_tokens") > WINDOW)


def secret_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials in every document: counts, a digest of the basic kinds, and all spans."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    found = secrets.with_secrets(docs, keep_text=False)

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(
            ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")

    def count(kind):
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    basic = F.filter("secrets", lambda s: s["kind"].isin("assign", "access", "hex"))
    return found.select("doc_id", count("assign"), count("access"), count("hex"),
                        F.sha2(listed(basic), 256).alias("base_sha256"), listed(F.col("secrets")).alias("spans"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one."""
    vectors = read_table(spark, folder, "embeddings").select("vec_id", "embedding")
    return vector_search.search(vectors.filter("vec_id % 20 = 0"), vectors)


def encoded_documents(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Encode every document, decode the ids again, and give digests of both."""
    path = tokenizer_file("byte_bpe_multi_50k.tiktoken", tokenizers)
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    ids = bpe.encode(docs, path, keep_text=False).select(
        "doc_id", "ids", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"))
    return bpe.decode(ids, path).select("doc_id", "n_tokens", "ids_sha256",
                                        F.sha2("decoded", 256).alias("decoded_sha256"))


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of embeddings with a cosine of 0.95 or more."""
    return near_vectors.near_duplicates(read_table(spark, folder, "embeddings"))


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """License notices of every document: how many, which, and where."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    found = licenses.with_licenses(docs, keep_text=False)
    names = F.array_sort(F.array_distinct(F.transform("licenses", lambda x: x["license"])))
    return found.select("doc_id", F.size("licenses").cast("long").alias("n_notices"),
                        F.array_join(names, ",").alias("license_ids"), "licenses")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    return style_tree.extract(read_table(spark, folder, "pages")).withColumn(
        "n_chars", F.length("text").cast("long"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share three quarters of their five-word shingles."""
    return shingle_join.near_duplicates(read_table(spark, folder, "documents"))


def packed_documents(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Where each piece of a document lies in training sequences of at most 1024 tokens."""
    pieces = packing.pack(read_table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.json", tokenizers))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id",
                         F.col("offset").cast("long").alias("offset"), "context", "step_id")


def whitened_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding on its first eight whitened components, one row per component."""
    white = whitening.whiten(read_table(spark, folder, "embeddings"), components=8)
    return (white.select("vec_id", "n", F.expr("try_cast(deviation as bigint)").alias("deviation"), "identity_error",
                         F.posexplode(F.arrays_zip("whitened", "explained")).alias("place", "on"))
            .select("vec_id", (F.col("place") + 1).alias("component"), "n", "deviation", "on.whitened", "on.explained",
                    "identity_error"))


def ranked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that share most with each benchmark passage."""
    return lexical_search.search(read_table(spark, folder, "benchmark"), read_table(spark, folder, "documents"))
