"""Exact deduplication by recipes of content-defined chunks.

Every text is normalised (white-space runs become one space) and cut into chunks at sentence
ends, so an edit moves only the cuts near it.  Chunk texts are compared byte for byte once;
after that a document is the ordered list of its chunks' identifiers, and only these short
lists are grouped and joined, however long the texts are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A run of white space that is not already a single space.
LOOSE_SPACE = r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+"
# At least 512 characters up to the next sentence end, at most 8192.
CHUNK = r"(?s).{512,8191}?[.!?;:|](?= )|.{1,8192}"


def normalised_text(text: Column) -> Column:
    """``text`` with each white-space run replaced by one space; null becomes empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), LOOSE_SPACE, " ")


def chunks(text: Column) -> Column:
    """The chunks of a normalised text in order; joined they give the text back."""
    return F.regexp_extract_all(text, F.lit(CHUNK), F.lit(0))


def ambiguous_hashes(docs: DataFrame) -> list[int]:
    """Hashes that stand for two or more different chunk texts somewhere in ``docs``.

    Grouping by the chunk text itself compares bytes.  With 64-bit hashes the expected number of
    such hashes is below one for a billion chunks, so the list stays tiny.
    """
    texts = docs.select(F.explode(chunks(normalised_text(F.col("text")))).alias("chunk")).distinct()
    shared = texts.groupBy(F.xxhash64("chunk").alias("hash")).count().where("count > 1")
    return [row["hash"] for row in shared.select("hash").collect()]


def exact_copies(docs: DataFrame) -> DataFrame:
    """Assign every document to its group of equal normalised texts.

    Returns one row per row of ``docs``: ``doc_id``, ``keep_id`` (the group's smallest id),
    ``group_size``, ``kept`` and ``text_sha256`` (of the normalised text).

    Null texts count as empty, and all empty texts form one group.  Null ids never become a
    ``keep_id`` unless the whole group has none.  A row that repeats another's id and text is a
    further member of the group.  An empty table gives an empty result.
    """
    ambiguous = ambiguous_hashes(docs)
    text = F.col("_text")
    parts = chunks(text)
    # A chunk whose hash is ambiguous enters the recipe with its own text.
    recipe = F.struct(
        F.transform(parts, lambda c: F.xxhash64(c)).alias("ids"),
        (F.filter(parts, lambda c: F.xxhash64(c).isin(ambiguous)) if ambiguous else F.lit(0)).alias("verbatim"),
    )
    recipes = docs.select("doc_id", normalised_text(F.col("text")).alias("_text")).select(
        "doc_id", recipe.alias("recipe"), F.sha2(text, 256).alias("text_sha256")
    )
    groups = recipes.groupBy("recipe").agg(F.min("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
    return recipes.join(groups, "recipe").select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"
    )


def without_copies(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that stay, with all their columns: one for each distinct text.

    Rows that repeat both id and text are reduced to one of them.
    """
    keys = exact_copies(docs).where("kept").select(F.struct("doc_id", "text_sha256").alias("key")).distinct()
    key = F.struct("doc_id", F.sha2(normalised_text(F.col("text")), 256).alias("text_sha256"))
    rows = docs.select(key.alias("key"), F.struct(*docs.columns).alias("row"))
    return rows.join(keys, "key", "left_semi").dropDuplicates(["key"]).select("row.*")
