"""Prepare a document corpus for training: filter, deduplicate, clean, mix, encode.

Each stage takes the documents that the one before kept and returns documents
with the same columns; the last returns token ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from obsflow.llm import bpe, mixing, quality, secrets, shingle_join
from obsflow.llm.text import tokenizer_file
from obsflow.session import stored
from obsflow.sources.tables import read_table

#: Documents that are likelier bad than good are rejected.
LEAST_QUALITY = 0.5


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    model = quality.fit(docs, read_table(spark, folder, "labels"))
    scored = quality.with_scores(docs, model, output="__score")
    return scored.filter(F.col("__score") >= LEAST_QUALITY).select(*docs.columns)


def numbered(docs: DataFrame) -> DataFrame:
    """Add ``__row``, a number of each row's own, since ids may be missing or repeated.

    The rows are stored, so that every later read sees the same numbers.
    """
    return stored(docs.withColumn("__row", F.monotonically_increasing_id()), "rows")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates: the one with the smallest id."""
    rows = numbered(docs)
    groups = shingle_join.near_duplicates(rows, key="__row").select("__row", "component_id")
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", F.col("__row").alias("kept")))
    kept = (groups.join(rows.select("__row", "doc_id"), "__row").groupBy("component_id").agg(first.alias("first"))
            .select(F.col("first.kept").alias("__row")))
    return rows.join(kept, "__row", "leftsemi").select(*docs.columns)


def redact_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace credentials in the texts by a mark."""
    return secrets.redact(docs).withColumn("n_chars", F.length("text").cast("long"))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take each document as often as the mix of sources asks for, possibly never."""
    rows = numbered(docs)
    copies = mixing.mix(rows, row="__row").filter("copies > 0").select("__row", "copies")
    return (rows.join(copies, "__row")
            .withColumn("__copy", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))))
            .select(*(rows[c] for c in docs.columns)))


def encode_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document, checked by decoding them again."""
    path = tokenizer_file("byte_bpe_multi_50k.tiktoken")
    digest = F.sha2(F.coalesce("text", F.lit("")), 256)
    ids = bpe.encode(docs.select("doc_id", "source", "text", digest.alias("digest")), path, keep_text=False)
    decoded = bpe.decode(ids.withColumn("copy", F.col("ids")), path, "copy")
    return decoded.select("doc_id", "source", F.size("ids").cast("long").alias("n_tokens"), "ids",
                          (F.sha2("decoded", 256) == F.col("digest")).alias("intact"))


STAGES = [
    ("quality classifier", keep_good),
    ("near duplicates", drop_near_duplicates),
    ("secret scan", redact_secrets),
    ("source mix", mix_sources),
    ("byte-level BPE", encode_texts),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of a folder, storing the result of each."""
    docs = read_table(spark, folder, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, folder), "corpus")
    return docs
