"""Link-analysis jobs over raw vote lines (a directed voter -> candidate graph)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import links
from quarry.session import claim_output, cut_lineage, path_exists
from quarry.sources import sinks
from quarry.sources.tables import as_frame, read_table
from quarry.sources.votes import read_edges

TABLE = "vote_lines"
ROUNDS = 5
TOP_K = 20


def _edges(spark: SparkSession, root: str) -> DataFrame:
    return read_edges(read_table(spark, root, TABLE)).rows


def vote_edge_parse(spark: SparkSession, root: str) -> DataFrame:
    """One directed edge per well-formed vote line."""
    return _edges(spark, root)


def vote_out_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """Sorted distinct candidates of each voter."""
    return links.adjacency(_edges(spark, root), "out")


def vote_in_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """Sorted distinct voters of each candidate."""
    return links.adjacency(_edges(spark, root), "in")


def vote_node_degrees(spark: SparkSession, root: str) -> DataFrame:
    """Distinct out- and in-degree of every node."""
    return links.degrees(_edges(spark, root))


def hits_authority_step(spark: SparkSession, root: str) -> DataFrame:
    """Authorities after the first half-round from unit hubs."""
    flat = cut_lineage(links.distinct_edges(_edges(spark, root)))
    return links.authority_step(flat, links.initial_hubs(flat))


def hits_hub_step(spark: SparkSession, root: str) -> DataFrame:
    """Hubs after the first full round."""
    flat = cut_lineage(links.distinct_edges(_edges(spark, root)))
    return links.hub_step(flat, links.authority_step(flat, links.initial_hubs(flat)))


def hits_hubs_authorities(spark: SparkSession, root: str) -> DataFrame:
    """Hub and authority scores after five rounds, one row per node and role."""
    hubs, auths = links.hits(_edges(spark, root), ROUNDS)
    return links.scores_long(hubs, auths)


def hits_top_authorities(spark: SparkSession, root: str) -> DataFrame:
    """The twenty highest authorities after five rounds."""
    _, auths = links.hits(_edges(spark, root), ROUNDS)
    return links.top_scores(auths, TOP_K)


def vote_pagerank(spark: SparkSession, root: str) -> DataFrame:
    """PageRank of every voter and candidate."""
    return links.pagerank(_edges(spark, root))


def _round_dir(output_dir: str, r: int) -> str:
    return f"{output_dir}/rounds/round={r:04d}"


def run_hits(spark: SparkSession, table, output_dir: str, iterations: int = ROUNDS) -> DataFrame:
    """Job: HITS over vote lines with per-round state, resumable after a stop.

    Each finished round writes its hubs and authorities under
    ``<output_dir>/rounds/round=NNNN``; a rerun starts after the last round
    whose state is complete.  Final outputs: ``<output_dir>/hubs`` and
    ``<output_dir>/authorities`` as ``node,score`` with 5 decimals by node,
    the distinct edge table in ``<output_dir>/edges`` and malformed lines in
    ``<output_dir>/quarantine``.
    """
    parsed = read_edges(as_frame(spark, table))
    edges_dir = f"{output_dir}/edges"
    claim_output(spark, output_dir, {"job": "hits"}, parsed.rows)
    if not path_exists(spark, f"{edges_dir}/_SUCCESS"):
        links.distinct_edges(parsed.rows).write.mode("overwrite").parquet(edges_dir)
        parsed.rejected.write.mode("overwrite").parquet(f"{output_dir}/quarantine")
    flat = spark.read.parquet(edges_dir)

    start = None
    for r in range(iterations, 0, -1):
        d = _round_dir(output_dir, r)
        if path_exists(spark, f"{d}/done/_SUCCESS"):
            start = (r, spark.read.parquet(f"{d}/hubs"), spark.read.parquet(f"{d}/authorities"))
            break

    def persist(r, hubs, auths):
        d = _round_dir(output_dir, r)
        hubs.write.mode("overwrite").parquet(f"{d}/hubs")
        auths.write.mode("overwrite").parquet(f"{d}/authorities")
        spark.createDataFrame([(r,)], "round int").write.mode("overwrite").parquet(f"{d}/done")
        return spark.read.parquet(f"{d}/hubs"), spark.read.parquet(f"{d}/authorities")

    hubs, auths = links.hits(flat, iterations, start=start, on_round=persist)
    sinks.write_scores(hubs, f"{output_dir}/hubs")
    sinks.write_scores(auths, f"{output_dir}/authorities")
    return links.scores_long(hubs, auths)


# --- Reference SQL (DuckDB, over a view named vote_lines) -------------------

_EDGES_CTE = r"""
WITH t AS (
  SELECT line_id, regexp_replace(line, '^\s+|\s+$', '', 'g') AS s FROM vote_lines
), tok AS (
  SELECT line_id, s, regexp_split_to_array(s, '\s+') AS f FROM t
), parsed AS (
  SELECT line_id,
    CASE WHEN regexp_full_match(f[1], '-?[0-9]+') THEN TRY_CAST(f[1] AS BIGINT) END AS src,
    CASE WHEN regexp_full_match(f[2], '-?[0-9]+') THEN TRY_CAST(f[2] AS BIGINT) END AS dst
  FROM tok WHERE length(s) > 0 AND NOT starts_with(s, '#')
), edges AS (SELECT line_id, src, dst FROM parsed WHERE src IS NOT NULL AND dst IS NOT NULL),
de AS (SELECT DISTINCT src, dst FROM edges)"""


def _hits_rounds_sql(rounds: int) -> str:
    ctes = ["h0 AS (SELECT DISTINCT src AS node, 1.0::DOUBLE AS score FROM de)"]
    for r in range(1, rounds + 1):
        ctes.append(
            f"as{r} AS (SELECT de.dst AS node, sum(h.score) AS score FROM de JOIN h{r - 1} h ON h.node = de.src GROUP BY de.dst)"
        )
        ctes.append(f"a{r} AS (SELECT node, score / (SELECT max(score) FROM as{r}) AS score FROM as{r})")
        ctes.append(
            f"hs{r} AS (SELECT de.src AS node, sum(a.score) AS score FROM de JOIN a{r} a ON a.node = de.dst GROUP BY de.src)"
        )
        ctes.append(f"h{r} AS (SELECT node, score / (SELECT max(score) FROM hs{r}) AS score FROM hs{r})")
    return _EDGES_CTE + ",\n" + ",\n".join(ctes)


VOTE_EDGE_PARSE_SQL = _EDGES_CTE + "\nSELECT line_id, src, dst FROM edges"
VOTE_OUT_NEIGHBOURS_SQL = (
    _EDGES_CTE + "\nSELECT src AS node, list_sort(list(dst)) AS neighbours, count(*)::BIGINT AS n FROM de GROUP BY src"
)
VOTE_IN_NEIGHBOURS_SQL = (
    _EDGES_CTE + "\nSELECT dst AS node, list_sort(list(src)) AS neighbours, count(*)::BIGINT AS n FROM de GROUP BY dst"
)
VOTE_NODE_DEGREES_SQL = (
    _EDGES_CTE
    + """,
o AS (SELECT src AS node, count(*) AS c FROM de GROUP BY src),
i AS (SELECT dst AS node, count(*) AS c FROM de GROUP BY dst)
SELECT coalesce(o.node, i.node) AS node, coalesce(o.c, 0)::BIGINT AS out_degree, coalesce(i.c, 0)::BIGINT AS in_degree
FROM o FULL OUTER JOIN i ON o.node = i.node"""
)
HITS_AUTHORITY_STEP_SQL = _hits_rounds_sql(1) + "\nSELECT node, score FROM a1"
HITS_HUB_STEP_SQL = _hits_rounds_sql(1) + "\nSELECT node, score FROM h1"
HITS_HUBS_AUTHORITIES_SQL = (
    _hits_rounds_sql(ROUNDS)
    + f"\nSELECT node, 'hub' AS role, score FROM h{ROUNDS} UNION ALL SELECT node, 'authority', score FROM a{ROUNDS}"
)
HITS_TOP_AUTHORITIES_SQL = (
    _hits_rounds_sql(ROUNDS)
    + f"""
SELECT rank, node, score FROM (
  SELECT row_number() OVER (ORDER BY score DESC, node)::INTEGER AS rank, node, score FROM a{ROUNDS}
) WHERE rank <= {TOP_K}"""
)
