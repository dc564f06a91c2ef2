"""Frequent-itemset jobs over raw basket lines.

Input ``basket_lines(line_id, line)``: comma-separated item codes.  The PCY
jobs use ``a = 31``, ``b = 17``, ``N = 10007`` buckets and support threshold
``s = 0.01 * B``; SON and Apriori use ratio 0.01 and two chunks
``line_id mod 2``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import itemsets as its
from quarry.operators import sketches
from quarry.session import cut_lineage
from quarry.sources import sinks
from quarry.sources.baskets import read_baskets
from quarry.sources.tables import as_frame, read_table

TABLE = "basket_lines"
# PCY hash parameters and support ratio of the frequent-itemset jobs.
HASH_A = 31
HASH_B = 17
N_BUCKETS = 10007
RATIO = 0.01
CHUNKS = 2
MIN_CONFIDENCE = 0.3


def _baskets(spark: SparkSession, root: str, distinct: bool = False) -> DataFrame:
    return read_baskets(read_table(spark, root, TABLE), distinct=distinct).rows


def basket_parse(spark: SparkSession, root: str) -> DataFrame:
    """Integer item lists in line order, one row per line with an item."""
    return _baskets(spark, root).select(F.col("basket_id").alias("line_id"), "items")


def basket_item_counts(spark: SparkSession, root: str) -> DataFrame:
    """Occurrences per item, repeats within a line included."""
    return its.item_occurrences(_baskets(spark, root))


def basket_frequent_items(spark: SparkSession, root: str) -> DataFrame:
    """Items whose occurrence count is strictly above ``0.01 * B``."""
    baskets = _baskets(spark, root)
    return its.frequent_items(baskets, its.threshold(baskets, RATIO), strict=True)


def basket_pair_supports(spark: SparkSession, root: str) -> DataFrame:
    """Baskets holding each co-occurring pair of distinct items."""
    return its.pair_supports(_baskets(spark, root))


def _pcy_parts(spark: SparkSession, root: str):
    baskets = _baskets(spark, root)
    s = its.threshold(baskets, RATIO)
    freq = its.frequent_items(baskets, s, strict=True)
    buckets = its.pair_buckets(baskets, HASH_A, HASH_B, N_BUCKETS, s)
    return baskets, s, freq, buckets


def pcy_bucket_counts(spark: SparkSession, root: str) -> DataFrame:
    """Every PCY bucket with its pair total and whether it is frequent."""
    return _pcy_parts(spark, root)[3]


def pcy_frequent_bucket_rate(spark: SparkSession, root: str) -> DataFrame:
    """Share of frequent buckets, to 3 decimals."""
    return its.frequent_bucket_rate(_pcy_parts(spark, root)[3], N_BUCKETS)


def pcy_candidate_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of frequent items in a frequent bucket."""
    _, _, freq, buckets = _pcy_parts(spark, root)
    return its.candidate_pairs(cut_lineage(freq), cut_lineage(buckets), HASH_A, HASH_B, N_BUCKETS)


def pcy_pruned_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Universe pairs PCY does not keep as candidates."""
    baskets, _, freq, buckets = _pcy_parts(spark, root)
    return its.pruned_pairs(baskets, cut_lineage(freq), cut_lineage(buckets), HASH_A, HASH_B, N_BUCKETS)


def pcy_false_candidates(spark: SparkSession, root: str) -> DataFrame:
    """Candidates whose support is below the threshold, zero included."""
    baskets, s, freq, buckets = _pcy_parts(spark, root)
    freq, buckets = cut_lineage(freq), cut_lineage(buckets)
    candidates = its.candidate_pairs(freq, buckets, HASH_A, HASH_B, N_BUCKETS)
    supports = its.candidate_supports(baskets, freq, buckets, HASH_A, HASH_B, N_BUCKETS)
    return its.false_candidates(candidates, supports, s)


def pcy_frequent_pairs(spark: SparkSession, root: str) -> DataFrame:
    """PCY result: frequent items and frequent candidate pairs with supports."""
    return its.pcy(_baskets(spark, root), HASH_A, HASH_B, N_BUCKETS, RATIO, strict=True)


def pcy_relaxed_itemsets(spark: SparkSession, root: str) -> DataFrame:
    """Frequent items and pairs with one basket-support threshold throughout."""
    return its.pcy(_baskets(spark, root), HASH_A, HASH_B, N_BUCKETS, RATIO, strict=False)


def apriori_by_chunk(spark: SparkSession, root: str) -> DataFrame:
    """Itemsets frequent within each chunk ``line_id mod 2``."""
    baskets = _baskets(spark, root).withColumn("chunk", F.pmod("basket_id", F.lit(CHUNKS)))
    return its.apriori(baskets, RATIO, by="chunk").select("chunk", "items", "support")


def son_candidate_itemsets(spark: SparkSession, root: str) -> DataFrame:
    """Itemsets frequent in some chunk, with global support and frequency flag."""
    return its.son(_baskets(spark, root), RATIO, CHUNKS)


def son_frequent_itemsets(spark: SparkSession, root: str) -> DataFrame:
    """All itemsets with support at least ``0.01 * B``, found by SON."""
    return its.frequent_itemsets(_baskets(spark, root), RATIO, method="son", chunks=CHUNKS)


def son_fpgrowth_agreement(spark: SparkSession, root: str) -> DataFrame:
    """The frequent itemsets of SON, found again by FP-growth; fails with the rows that differ, if any."""
    baskets = cut_lineage(_baskets(spark, root))
    found = cut_lineage(its.frequent_itemsets(baskets, RATIO, method="fpgrowth"))
    differing = its.differing_itemsets(its.frequent_itemsets(baskets, RATIO, method="son", chunks=CHUNKS), found)
    if rows := differing.collect():
        raise ValueError(f"SON and FP-growth disagree on {len(rows)} itemsets: {rows}")
    return found


def basket_association_rules(spark: SparkSession, root: str) -> DataFrame:
    """What baskets with some items usually hold too: rules with a confidence of 0.3 or more."""
    baskets = cut_lineage(_baskets(spark, root))
    itemsets = cut_lineage(its.frequent_itemsets(baskets, RATIO, method="fpgrowth"))
    return its.association_rules(itemsets, its.basket_count(baskets), MIN_CONFIDENCE)


def sampled_frequent_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Frequent pairs found on a basket sample and verified over all baskets."""
    return sketches.sampled_frequent_pairs(_baskets(spark, root), RATIO)


def approx_item_heavy_hitters(spark: SparkSession, root: str) -> DataFrame:
    """Items with at least 1% of all occurrences, from bounded-memory summaries."""
    return sketches.heavy_hitters(_baskets(spark, root), share=0.01, tolerance=0.001)


def run_pcy(
    spark: SparkSession,
    table,
    output_dir: str,
    a: int = HASH_A,
    b: int = HASH_B,
    n_buckets: int = N_BUCKETS,
    ratio: float = RATIO,
) -> DataFrame:
    """Job: PCY over basket lines, writing its three outputs.

    ``<output_dir>/frequent``: singletons then pairs ``(i,j)``, numerically
    ordered; ``<output_dir>/not_candidates``: every universe pair that is not
    a candidate; ``<output_dir>/frequent_bucket_rate``: the share of
    frequent buckets to 3 decimals.  Returns the frequent itemsets.
    """
    parsed = read_baskets(as_frame(spark, table))
    baskets = cut_lineage(parsed.rows)
    s = its.threshold(baskets, ratio)
    freq = cut_lineage(its.frequent_items(baskets, s, strict=True))
    buckets = cut_lineage(its.pair_buckets(baskets, a, b, n_buckets, s))
    result = its.pcy(baskets, a, b, n_buckets, ratio, strict=True)
    sinks.write_itemsets(result, f"{output_dir}/frequent")
    sinks.write_pairs(its.pruned_pairs(baskets, freq, buckets, a, b, n_buckets), f"{output_dir}/not_candidates")
    rate = its.frequent_bucket_rate(buckets, n_buckets).first()["rate"]
    sinks.write_number(spark, rate, f"{output_dir}/frequent_bucket_rate", "%.3f")
    parsed.rejected.write.mode("overwrite").parquet(f"{output_dir}/quarantine")
    return result


def run_son(spark: SparkSession, table, output_dir: str, ratio: float = RATIO, chunks: int = CHUNKS) -> DataFrame:
    """Job: SON with Apriori, writing itemsets ordered by size then items."""
    parsed = read_baskets(as_frame(spark, table))
    baskets = cut_lineage(parsed.rows)
    result = cut_lineage(its.frequent_itemsets(baskets, ratio, method="son", chunks=chunks))
    sinks.write_itemsets(result, f"{output_dir}/itemsets")
    parsed.rejected.write.mode("overwrite").parquet(f"{output_dir}/quarantine")
    return result


# --- Reference SQL (DuckDB, over a view named basket_lines) -----------------

_BASKETS_CTE = r"""
WITH toks AS (
  SELECT line_id, list_transform(string_split(line, ','),
    lambda t: regexp_replace(t, '^[ \t\n\r\x0b\x0c]+|[ \t\n\r\x0b\x0c]+$', '', 'g')) AS toks
  FROM basket_lines
), raw_baskets AS (
  SELECT line_id, list_filter(list_transform(toks,
    lambda t: CASE WHEN regexp_full_match(t, '[0-9]+') THEN TRY_CAST(t AS BIGINT) END),
    lambda x: x IS NOT NULL) AS items
  FROM toks
), baskets AS (SELECT line_id, items FROM raw_baskets WHERE len(items) > 0),
occ AS (SELECT line_id, unnest(items) AS item FROM baskets),
dist AS (SELECT DISTINCT line_id, item FROM occ),
params AS (SELECT 0.01::DOUBLE * count(*) AS s, count(*) AS B FROM baskets),
pairs AS (
  SELECT x.item AS item_a, y.item AS item_b, count(*)::BIGINT AS support
  FROM dist x JOIN dist y ON x.line_id = y.line_id AND x.item < y.item GROUP BY 1, 2
),
item_n AS (SELECT item, count(*)::BIGINT AS n FROM occ GROUP BY item),
freq AS (SELECT item, n FROM item_n, params WHERE n > s),
buckets AS (
  SELECT r.range AS bucket, coalesce(sum(p.support), 0)::BIGINT AS n
  FROM range(0, 10007) r LEFT JOIN pairs p ON (31 * p.item_a + 17 * p.item_b) % 10007 = r.range
  GROUP BY r.range
),
fbuckets AS (SELECT bucket FROM buckets, params WHERE n >= s),
candidates AS (
  SELECT x.item AS item_a, y.item AS item_b FROM freq x JOIN freq y ON x.item < y.item
  WHERE (31 * x.item + 17 * y.item) % 10007 IN (SELECT bucket FROM fbuckets)
)"""

BASKET_PARSE_SQL = _BASKETS_CTE + "\nSELECT line_id, items FROM baskets"
BASKET_ITEM_COUNTS_SQL = _BASKETS_CTE + "\nSELECT item, n FROM item_n"
BASKET_FREQUENT_ITEMS_SQL = _BASKETS_CTE + "\nSELECT item, n FROM freq"
BASKET_PAIR_SUPPORTS_SQL = _BASKETS_CTE + "\nSELECT item_a, item_b, support FROM pairs"
PCY_BUCKET_COUNTS_SQL = _BASKETS_CTE + "\nSELECT bucket, n, n >= s AS frequent FROM buckets, params"
PCY_FREQUENT_BUCKET_RATE_SQL = (
    _BASKETS_CTE + "\nSELECT round(count(*) FILTER (WHERE n >= s)::DOUBLE / 10007, 3) AS rate FROM buckets, params"
)
PCY_CANDIDATE_PAIRS_SQL = _BASKETS_CTE + "\nSELECT item_a, item_b FROM candidates"
PCY_PRUNED_PAIRS_SQL = (
    _BASKETS_CTE
    + """, universe AS (SELECT DISTINCT item FROM occ)
SELECT x.item AS item_a, y.item AS item_b FROM universe x JOIN universe y ON x.item < y.item
EXCEPT SELECT item_a, item_b FROM candidates"""
)
PCY_FALSE_CANDIDATES_SQL = (
    _BASKETS_CTE
    + """
SELECT c.item_a, c.item_b, coalesce(p.support, 0)::BIGINT AS support
FROM candidates c LEFT JOIN pairs p USING (item_a, item_b), params
WHERE coalesce(p.support, 0) < s"""
)
PCY_FREQUENT_PAIRS_SQL = (
    _BASKETS_CTE
    + """
SELECT [item] AS items, n AS support FROM freq
UNION ALL
SELECT [c.item_a, c.item_b], p.support FROM candidates c JOIN pairs p USING (item_a, item_b), params
WHERE p.support >= s"""
)
PCY_RELAXED_ITEMSETS_SQL = (
    _BASKETS_CTE
    + """
SELECT [item] AS items, count(*)::BIGINT AS support FROM dist, params GROUP BY item, s HAVING count(*) >= s
UNION ALL
SELECT [item_a, item_b], support FROM pairs, params WHERE support >= s"""
)


def _levelwise_sql(max_size: int) -> str:
    """Level-wise itemset CTEs up to ``max_size`` items, unrolled.

    ``cf{k}``: itemsets of size k frequent within a chunk; ``gs{k}``: global
    supports of the size-k members of the union of the chunk families.
    """
    ctes = [
        "chunk_sizes AS (SELECT line_id % 2 AS chunk, 0.01::DOUBLE * count(*) AS s_c FROM baskets GROUP BY 1)",
        "co1 AS (SELECT line_id % 2 AS chunk, line_id, [item] AS items FROM dist)",
    ]
    for k in range(1, max_size + 1):
        if k > 1:
            ctes.append(
                f"co{k} AS (SELECT o.chunk, o.line_id, list_append(o.items, d.item) AS items "
                f"FROM co{k - 1}f o JOIN dist d ON d.line_id = o.line_id AND d.item > o.items[-1])"
            )
        ctes.append(
            f"cf{k} AS (SELECT o.chunk, o.items, count(*)::BIGINT AS support FROM co{k} o "
            f"JOIN chunk_sizes c USING (chunk) GROUP BY o.chunk, o.items, c.s_c HAVING count(*) >= c.s_c)"
        )
        ctes.append(f"co{k}f AS (SELECT o.* FROM co{k} o SEMI JOIN cf{k} f USING (chunk, items))")
        ctes.append(f"cand{k} AS (SELECT DISTINCT items FROM cf{k})")
        if k == 1:
            ctes.append("go1 AS (SELECT line_id, [item] AS items FROM dist SEMI JOIN cand1 ON cand1.items = [item])")
        else:
            ctes.append(
                f"go{k} AS (SELECT o.line_id, list_append(o.items, d.item) AS items FROM go{k - 1} o "
                f"JOIN dist d ON d.line_id = o.line_id AND d.item > o.items[-1] "
                f"SEMI JOIN cand{k} c ON c.items = list_append(o.items, d.item))"
            )
        ctes.append(f"gs{k} AS (SELECT items, count(*)::BIGINT AS support FROM go{k} GROUP BY items)")
    chunk_union = " UNION ALL ".join(f"SELECT * FROM cf{k}" for k in range(1, max_size + 1))
    global_union = " UNION ALL ".join(f"SELECT * FROM gs{k}" for k in range(1, max_size + 1))
    ctes.append(f"chunk_frequent AS ({chunk_union})")
    ctes.append(f"candidate_support AS ({global_union})")
    return ",\n".join(ctes)


# Level-wise mining unrolled to eight items; the baskets at ratio 0.01 stop
# well before that, and a deeper frequent itemset would show up as a
# mismatch against the miner.
_ITEMSETS_CTE = _BASKETS_CTE + ",\n" + _levelwise_sql(8)

APRIORI_BY_CHUNK_SQL = _ITEMSETS_CTE + "\nSELECT chunk, items, support FROM chunk_frequent"
SON_CANDIDATE_ITEMSETS_SQL = (
    _ITEMSETS_CTE + "\nSELECT items, support, support >= s AS frequent FROM candidate_support, params"
)
SON_FREQUENT_ITEMSETS_SQL = (
    _ITEMSETS_CTE
    + "\nSELECT items, len(items)::INTEGER AS size, support FROM candidate_support, params WHERE support >= s"
)
SON_FPGROWTH_AGREEMENT_SQL = SON_FREQUENT_ITEMSETS_SQL
BASKET_ASSOCIATION_RULES_SQL = (
    _ITEMSETS_CTE
    + f""",
fi AS (SELECT items, support FROM candidate_support, params WHERE support >= s),
rules AS (SELECT list_filter(items, lambda i: i <> y) AS antecedent, y AS consequent, support FROM (SELECT items, support, unnest(items) AS y FROM fi WHERE len(items) > 1))
SELECT r.antecedent, r.consequent, r.support, r.support::DOUBLE / x.support AS confidence,
       (r.support::DOUBLE / x.support) / (y.support::DOUBLE / B) AS lift
FROM rules r JOIN fi x ON x.items = r.antecedent JOIN fi y ON y.items = [r.consequent], params
WHERE r.support::DOUBLE / x.support >= {MIN_CONFIDENCE}"""
)
