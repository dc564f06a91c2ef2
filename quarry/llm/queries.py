"""Each operator applied to the whole ``documents`` table of a folder: ``query(spark, folder)``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm import language, quality, toxicity
from quarry.llm.centroids import clustered
from quarry.llm.exact import exact_copies
from quarry.llm.filters import filter_interactions
from quarry.llm.fingerprints import compared_fingerprints
from quarry.llm.licenses import licenses
from quarry.llm.lines import without_earlier_passages, without_repeated_lines
from quarry.llm.near import near_copies
from quarry.llm.packing import packed, token_pieces
from quarry.llm.pieces import encoded
from quarry.llm.samples import id_remainder
from quarry.llm.secrets import KINDS, find_secrets, span_list
from quarry.sources.tables import read_table


def exact_copy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the id that stays for its text, and its group's size."""
    return exact_copies(read_table(spark, folder, "documents"))


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials found in every document: counts by pattern, a digest and all spans."""
    found = find_secrets(read_table(spark, folder, "documents"))

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == KINDS.index(kind))).cast("long")

    return found.select(
        "doc_id",
        count("assign").alias("n_assign"),
        count("access").alias("n_access"),
        count("hex").alias("n_hex"),
        F.sha2(span_list(F.filter("spans", lambda s: s["kind"] < KINDS.index("random"))), 256).alias("base_sha256"),
        span_list(F.col("spans")).alias("spans"),
        count("random").alias("n_random"),
    )


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of every document and of an edited copy, with their likeness."""
    return compared_fingerprints(read_table(spark, folder, "documents"))


def near_copy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its group of near copies, by shingles of four words."""
    return near_copies(read_table(spark, folder, "documents"), size=4, percent=80)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as token ids, cut and packed into sequences of 4096; ids as checksums."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = token_pieces(read_table(spark, folder, "documents"), tokenizer)
    return packed(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from three quarters of them."""
    docs = read_table(spark, folder, "documents")
    held_out = id_remainder(4) == 2
    model = language.train(docs.where(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"), language.detected(F.col("text"), model).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score", "found.rejected")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity of every document, learned from two thirds of the labelled ones."""
    docs, held_out = read_table(spark, folder, "documents"), id_remainder(3) == 1
    labels = read_table(spark, folder, "labels").where(~held_out).select("doc_id", F.col("toxic").alias("label"))
    score = toxicity.toxicity(F.col("text"), toxicity.train(docs, labels))
    scored = docs.select("doc_id", held_out.alias("held_out"), score.alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.7).cast("int"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The quality of every document, learned from four fifths of the labelled ones."""
    docs, held_out = read_table(spark, folder, "documents"), id_remainder(5) == 0
    labels = read_table(spark, folder, "labels").where(~held_out).select("doc_id", F.col("quality").alias("label"))
    score = quality.quality(F.col("text"), quality.train(docs, labels))
    scored = docs.select("doc_id", held_out.alias("held_out"), score.alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """All documents without passages of several lines that stand in an earlier one."""
    return without_repeated_lines(read_table(spark, folder, "documents"))


def repeated_line_passages(spark: SparkSession, folder: str) -> DataFrame:
    """All documents without passages of three or more lines that stand in one with a lower id."""
    return without_earlier_passages(read_table(spark, folder, "documents"))


def document_word_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as ids of the folder's word pieces, from which the texts can be restored."""
    return encoded(read_table(spark, folder, "documents"), read_table(spark, folder, "word_pieces"))


def license_labels(spark: SparkSession, folder: str) -> DataFrame:
    """The licenses that every document names, by phrases and by statements."""
    return licenses(read_table(spark, folder, "documents"))


def embedding_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """The cluster of every embedding, from ten rounds of k-means with eight centroids."""
    return clustered(read_table(spark, folder, "embeddings"), k=8, rounds=10)


def document_filter_orders(spark: SparkSession, folder: str) -> DataFrame:
    """What each of five text filters removes from each source, in every order they could run in."""
    return filter_interactions(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))
