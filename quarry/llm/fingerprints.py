"""Document fingerprints by consistent weighted sampling.

A document is a set of words weighted by ``1 + ln(count)``.  For every word, gamma and uniform
values derived from its hash alone turn the weight into a sample: a quantised weight and a rank.
Words are dealt into bins by hash, several times over, and in each bin the sample of the lowest
rank stays.  Two documents keep the same sample in a bin with a probability equal to the
generalised Jaccard similarity (sum of smaller weights over sum of larger ones) of the words
there, so the share of equal samples estimates it for the whole documents.

One sample a word and dealing, rather than one a word and signature slot, makes the work
proportional to the text and independent of the signature's length.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Signature slots: each word is sampled once in each dealing, into one of its bins.
DEALINGS = 4
BINS = 32
# A slot's sample is kept as this many bits.
SAMPLE_BITS = 24


def _uniform(bits: Column, part: int) -> Column:
    """The ``part``-th 21 bits of a hash as a number strictly between 0 and 1."""
    return (F.shiftrightunsigned(bits, 21 * part).bitwiseAND(2**21 - 1) + F.lit(0.5)) / 2**21


def slot_samples(words: DataFrame, keys: list[str]) -> DataFrame:
    """The sample that stays in each slot: ``keys``, ``slot`` and ``sample``.

    ``words`` has ``keys``, a word's ``hash`` and its ``weight``, each pair once.
    """
    dealt = words.select(*keys, "hash", "weight", F.explode(F.array(*map(F.lit, range(DEALINGS)))).alias("dealing"))
    one, two = F.xxhash64("hash", "dealing", F.lit(1)), F.xxhash64("hash", "dealing", F.lit(2))
    drawn = dealt.select(
        *keys,
        "hash",
        (F.col("dealing") * BINS + F.shiftrightunsigned(one, 48).bitwiseAND(BINS - 1)).alias("slot"),
        F.log(F.col("weight")).alias("log_weight"),
        (-F.log(_uniform(one, 0) * _uniform(one, 1))).alias("step"),  # gamma(2, 1)
        F.log(-F.log(_uniform(two, 0) * _uniform(two, 1))).alias("log_c"),  # log of a gamma(2, 1) value
        _uniform(two, 2).alias("shift"),
    )
    level = F.floor(F.col("log_weight") / F.col("step") + F.col("shift"))
    rank = F.col("log_c") - F.col("step") * (level - F.col("shift") + 1)
    # Rank in the high bits and the sample's identity in the low ones: the minimum keeps both.
    packed = F.shiftleft(((rank + 256) * 2**28).cast("long"), SAMPLE_BITS) + F.xxhash64("hash", level).bitwiseAND(
        2**SAMPLE_BITS - 1
    )
    kept = drawn.select(*keys, "slot", packed.alias("packed")).groupBy(*keys, "slot").agg(F.min("packed").alias("packed"))
    return kept.select(*keys, "slot", F.col("packed").bitwiseAND(2**SAMPLE_BITS - 1).alias("sample"))


def text_samples(texts: DataFrame, keys: list[str]) -> DataFrame:
    """The samples of all texts: ``keys``, ``note`` and ``slot`` (its number and the sample).

    ``texts`` has ``keys``, unique together, ``text`` and ``note``.  The note travels as one more
    word and comes back in rows of its own, so that what belongs to a text needs no join.  A
    partitioning by any of the keys is reused.
    """
    mark = "\0"
    all_words = F.array_append(F.split(F.lower("text"), r"[\x00-\x20]+"), F.concat(F.lit(mark), "note"))
    words = texts.select(*keys, F.explode(all_words).alias("word")).where("word != ''")
    is_note = F.col("word").startswith(mark)
    counted = words.select(
        *keys, F.when(is_note, F.substring("word", 2, 2**30)).alias("note"), F.when(~is_note, F.xxhash64("word")).alias("hash")
    )
    counted = counted.groupBy(*keys, "note", "hash").count()
    samples = slot_samples(counted.select(*keys, "note", "hash", (1 + F.log("count")).alias("weight")), [*keys, "note"])
    return samples.select(*keys, "note", (F.shiftleft(F.col("slot").cast("long"), SAMPLE_BITS) + F.col("sample")).alias("slot"))


def likeness(a: Column, b: Column) -> Column:
    """Estimated similarity of two signatures: equal samples over slots that either uses.

    Texts without words (empty signatures) are like each other and unlike all others.
    """
    slots = F.size(F.array_union(*(F.transform(s, lambda x: F.shiftright(x, SAMPLE_BITS)) for s in (a, b))))
    return (
        F.when((F.size(a) == 0) & (F.size(b) == 0), 1.0)
        .otherwise(F.size(F.array_intersect(a, b)) / slots)
    )


def as_text(signature: Column) -> Column:
    """A signature as text: eight hexadecimal digits a slot in use; empty if there is none."""
    return F.array_join(F.transform(signature, lambda x: F.lpad(F.lower(F.hex(x)), 8, "0")), "")


def _starts(docs: DataFrame, blocks: int) -> list[int]:
    """Ids at which blocks of about equally many rows start, descending, from the largest id."""
    shares = [i / blocks for i in range(1, blocks + 1)]
    found = docs.agg(F.percentile_approx("doc_id", shares, 20 * blocks).alias("p"), F.max("doc_id").alias("top")).first()
    return sorted({*(found["p"] or []), found["top"]} - {None}, reverse=True)


def with_next_text(docs: DataFrame, blocks: int | None = None) -> DataFrame:
    """Each row with the text that follows it in descending order of ``doc_id``.

    Returns ``block``, ``place`` (unique in the block), ``doc_id``, ``text``, ``next_place`` and
    ``next_text``.  The row after the last is the first.  Rows are cut into blocks of
    neighbouring ids, several for each shuffle partition, and the first row of each block also
    ends the one before it (there with a null ``next_place``), so only blocks are sorted.
    Null texts count as empty and null ids as -2**63; rows of one id follow each other by text.
    """
    docs = docs.select(F.coalesce("doc_id", F.lit(-(2**63))).alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    partitions = 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    blocks = blocks or min(4 * partitions, 5000)
    starts = _starts(docs, blocks)
    if not starts:
        starts = [0]
    bounds = F.array(*map(F.lit, starts))
    # Binary search for the last start that is at or above the id.
    halving = [2**i for i in reversed(range(len(starts).bit_length()))]
    own = F.aggregate(
        F.array(*map(F.lit, halving)),
        F.lit(0),
        lambda at, half: F.when(
            (at + half < len(starts)) & (F.get(bounds, at + half) >= F.col("doc_id")), at + half
        ).otherwise(at),
    )
    ends = F.struct(((F.col("own") + len(starts) - 1) % len(starts)).alias("block"), F.lit(True).alias("copy"))
    stays = F.struct(F.col("own").alias("block"), F.lit(False).alias("copy"))
    placed = (
        docs.withColumn("own", own)
        .select("doc_id", "text", F.explode(F.when(F.get(bounds, F.col("own")) == F.col("doc_id"), F.array(stays, ends)).otherwise(F.array(stays))).alias("at"))
        .select("at.block", "at.copy", "doc_id", "text")
        # The words of a text take many times its room, so tasks get less text than usual.
        .repartition(partitions, "block")
    )
    order = Window.partitionBy("block").orderBy("copy", F.desc("doc_id"), "text")
    return placed.select(
        "block",
        F.row_number().over(order).alias("place"),
        "doc_id",
        "text",
        F.when(~F.col("copy"), F.row_number().over(order) + 1).alias("next_place"),
        F.lead("text").over(order).alias("next_text"),
    )


def edited_text(text: Column, following: Column) -> Column:
    """``text`` with its last third replaced by as much of the start of ``following``."""
    n = F.char_length(text)
    third = F.floor(n / 3).cast("int")
    return F.concat(F.substring(text, F.lit(1), n - third), F.substring(following, F.lit(1), third))


def compared_fingerprints(docs: DataFrame) -> DataFrame:
    """Fingerprint every document and an edited copy of it, and compare them.

    The edited copy ends in the start of the next document (see :func:`with_next_text`).
    Returns one row per row of ``docs``: ``doc_id``, ``n_chars``, ``edited_sha256``,
    ``fingerprint``, ``edited_fingerprint``, ``near_edited`` and ``near_next``, the likeness to
    the edited copy and to the next document.  Texts without words have an empty fingerprint.
    """
    rows = with_next_text(docs)
    stays = F.col("next_place").isNotNull()
    edited = F.when(stays, edited_text(F.col("text"), F.coalesce("next_text", F.lit("")))).otherwise("")
    note = F.concat_ws(",", "doc_id", F.char_length("text"), stays.cast("int"), F.sha2("edited", 256))
    texts = rows.withColumn("edited", edited).select(
        "block",
        "place",
        F.explode(
            F.array(
                F.struct(F.lit(0).alias("version"), F.col("text").alias("text"), note.alias("note")),
                F.struct(F.lit(1).alias("version"), F.col("edited").alias("text"), F.lit("").alias("note")),
            )
        ).alias("one"),
    )
    samples = text_samples(texts.select("block", "place", "one.*"), ["block", "place", "version"])

    def signature(version: int) -> Column:
        mine = (F.col("version") == version) & F.col("note").isNull()
        return F.sort_array(F.collect_list(F.when(mine, F.col("slot"))))

    signed = samples.groupBy("block", "place").agg(
        signature(0).alias("own"), signature(1).alias("edited"), F.split(F.max("note"), ",").alias("note")
    )
    order = Window.partitionBy("block").orderBy("place")
    joined = signed.withColumn("next", F.lead("own").over(order))
    return joined.where(F.col("note")[2] == "1").select(
        F.col("note")[0].cast(docs.schema["doc_id"].dataType).alias("doc_id"),
        F.col("note")[1].cast("long").alias("n_chars"),
        F.col("note")[3].alias("edited_sha256"),
        as_text(F.col("own")).alias("fingerprint"),
        as_text(F.col("edited")).alias("edited_fingerprint"),
        likeness(F.col("own"), F.col("edited")).alias("near_edited"),
        likeness(F.col("own"), F.col("next")).alias("near_next"),
    )
