"""Link-graph jobs over a folder of tables: each reads ``wiki_pages``.

PageRank jobs write every iteration as a table under the session's shared
checkpoint folder (see :mod:`plenum.workdir`); a fresh folder is used per run
unless the job is meant to resume.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plenum import workdir
from plenum.operators import graph as G
from plenum.operators.components import strongly_connected
from plenum.operators.distances import link_distances
from plenum.operators.ingest import tweet_mentions
from plenum.operators.pagerank import run_pagerank, trace_frame
from plenum.operators.rank_refresh import refresh_ranks
from plenum.operators.triangles import page_triangles as count_triangles
from plenum.sources.tables import load_table, table_path

# PageRank settings of the jobs: teleport probability, L1 stop threshold and
# the iteration cap after which a run fails.
TELEPORT = 0.15
DELTA = 0.01
MAX_ITER = 100


def pages(spark: SparkSession, folder: str) -> DataFrame:
    """The wiki_pages table of ``folder`` under the page schema."""
    return load_table(spark, folder, "wiki_pages")


def _graph(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    p = pages(spark, folder)
    edges = G.link_edges(p)
    return G.graph_vertices(p, edges), edges


def extract_links(spark: SparkSession, folder: str) -> DataFrame:
    return G.extract_links(pages(spark, folder))


def page_degrees(spark: SparkSession, folder: str) -> DataFrame:
    return G.page_degrees(pages(spark, folder))


def dangling_pages(spark: SparkSession, folder: str) -> DataFrame:
    return G.dangling_pages(pages(spark, folder))


def missing_link_targets(spark: SparkSession, folder: str) -> DataFrame:
    return G.missing_link_targets(pages(spark, folder))


def page_urls(spark: SparkSession, folder: str) -> DataFrame:
    return G.page_urls(pages(spark, folder))


def repeated_page_titles(spark: SparkSession, folder: str) -> DataFrame:
    return G.repeated_page_titles(pages(spark, folder))


def initial_ranks(spark: SparkSession, folder: str) -> DataFrame:
    vertices, _ = _graph(spark, folder)
    return G.initial_ranks(vertices)


def rank_contributions(spark: SparkSession, folder: str) -> DataFrame:
    """Pairwise contributions of the first step from 1/N (dangling x N rows)."""
    vertices, edges = _graph(spark, folder)
    return G.rank_contributions(G.initial_ranks(vertices), edges, vertices)


def update_ranks(spark: SparkSession, folder: str, t: float = TELEPORT) -> DataFrame:
    """Ranks after one step from 1/N."""
    vertices, edges = _graph(spark, folder)
    return G.update_ranks(G.initial_ranks(vertices), edges, vertices, t)


def rank_distance(spark: SparkSession, folder: str, t: float = TELEPORT) -> DataFrame:
    """L1 distance between the initial ranks and the ranks after one step."""
    vertices, edges = _graph(spark, folder)
    start = G.initial_ranks(vertices)
    return G.rank_distance(start, G.update_ranks(start, edges, vertices, t))


def _pagerank(spark: SparkSession, folder: str, state_dir: str | None = None):
    vertices, edges = _graph(spark, folder)
    state = state_dir or workdir.new_run_dir(spark, "pagerank")
    return run_pagerank(spark, vertices, edges, state, TELEPORT, DELTA, MAX_ITER)


def pagerank(spark: SparkSession, folder: str) -> DataFrame:
    ranks, _ = _pagerank(spark, folder)
    return ranks


def pagerank_iteration_trace(spark: SparkSession, folder: str) -> DataFrame:
    _, trace = _pagerank(spark, folder)
    return trace_frame(spark, trace)


def top_pages(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    return G.top_pages(pagerank(spark, folder), k)


def rank_mass_check(spark: SparkSession, folder: str) -> DataFrame:
    return G.rank_mass_check(pagerank(spark, folder))


class RankMassError(AssertionError):
    """Raised when the ranks do not sum to 1 within the tolerance."""


def pagerank_report(spark: SparkSession, folder: str, out_dir: str | None = None, k: int = 5) -> DataFrame:
    """Rank the wiki, write all ranks as a table, check the mass, return the top k.

    The ranks table is written to ``<out_dir>/ranks`` (default: a fresh folder
    under the shared checkpoint folder; an existing table is never replaced)
    and read back, so the report and the check use the written table. Raises
    :class:`RankMassError` when the check fails.
    """
    ranks, _ = _pagerank(spark, folder)
    out = out_dir or workdir.new_run_dir(spark, "pagerank_report")
    ranks.write.mode("errorifexists").parquet(f"{out}/ranks")
    written = spark.read.parquet(f"{out}/ranks")
    check = G.rank_mass_check(written).first()
    if not check["ok"]:
        raise RankMassError(f"ranks sum to {check['total']}, not 1 within 0.01")
    return G.top_pages(written, k).select("pos", "id", "url", "rank_text")


def resume_pagerank(spark: SparkSession, folder: str, state_dir: str | None = None) -> DataFrame:
    """PageRank that resumes from its last committed iteration after a stop.

    Without ``state_dir`` the state lives under the shared checkpoint folder,
    keyed by the identity of the input files, so a rerun over the same input
    continues (or returns the finished result) and new input starts afresh.
    """
    state = state_dir or workdir.job_dir(spark, "resume_pagerank", workdir.input_fingerprint(spark, table_path(folder, "wiki_pages")))
    ranks, _ = _pagerank(spark, folder, state)
    return ranks


def converged_pagerank(spark: SparkSession, folder: str, error: float = 1e-4) -> DataFrame:
    """The ranks that PageRank converges to, each within the relative ``error``, to check other ranks against."""
    p = pages(spark, folder)
    ranks, _ = refresh_ranks(G.linked_titles(p), G.page_links(p), None, workdir.new_run_dir(spark, "converged_pagerank"), TELEPORT, error)
    return ranks.select("id", "rank")


def page_distances(spark: SparkSession, folder: str, start: str | None = None) -> DataFrame:
    """Clicks from a start page (by default the page with the smallest id) to every page, and the page before it."""
    vertices, edges = _graph(spark, folder)
    if start is None:
        first = pages(spark, folder).agg(F.min(F.struct("pageid", "title")).alias("p")).select("p.title").first()
        start = first["title"]
    return link_distances(vertices, edges, start, workdir.new_run_dir(spark, "page_distances"))


def rank_mentioned_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """PageRank over who mentions whom in tweets, with the number of accounts that mention each."""
    state = workdir.new_run_dir(spark, "rank_mentioned_accounts")
    tweet_mentions(load_table(spark, folder, "tweet_lines")).distinct().write.parquet(f"{state}/mentions")
    mentions = spark.read.schema("user_name string, handle string").parquet(f"{state}/mentions")
    edges = mentions.where("handle IS NOT NULL").select(F.col("user_name").alias("src"), F.col("handle").alias("dst"))
    vertices = G.graph_vertices(mentions.select(F.col("user_name").alias("title")).distinct(), edges)
    ranks, _ = run_pagerank(spark, vertices, edges, state, TELEPORT, DELTA, MAX_ITER)
    by = edges.groupBy(F.col("dst").alias("id")).agg(F.count(F.lit(1)).alias("n"))
    return ranks.join(by, "id", "left").select(F.col("id").alias("user_name"), "rank",
                                               F.coalesce("n", F.lit(0)).alias("mentioned_by"))


def page_triangles(spark: SparkSession, folder: str) -> DataFrame:
    """How closely the pages around each page are linked among themselves."""
    vertices, edges = _graph(spark, folder)
    return count_triangles(vertices, edges, workdir.new_run_dir(spark, "page_triangles"))


def refresh_pagerank(pages: DataFrame, state_dir: str, error: float = 1e-4) -> DataFrame:
    """Bring the ranks stored in ``state_dir`` up to date with ``pages`` and store them for the next time.

    Returns id, rank and previous_rank, the stored rank before (NULL for a new
    vertex, and for all in the first run, which ranks from nothing). Each rank
    is within the relative ``error`` of the limit of PageRank.
    """
    spark, versions = pages.sparkSession, workdir.Versions(pages.sparkSession, state_dir)
    before = versions.current()
    stored = spark.read.parquet(before) if before else None
    path = versions.new_path()
    ranks, _ = refresh_ranks(G.linked_titles(pages), G.page_links(pages), stored, f"{state_dir}/work/{workdir.attempt_name()}",
                             TELEPORT, error)
    ranks.write.mode("errorifexists").parquet(path)
    versions.commit(path)
    ranks = spark.read.parquet(path).select("id", "rank")
    if stored is None:
        return ranks.withColumn("previous_rank", F.lit(None).cast("double"))
    return ranks.join(stored.select("id", F.col("rank").alias("previous_rank")), "id", "left")


def strongly_connected_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of pages that can all be reached from each other, and those that no link leaves."""
    vertices, edges = _graph(spark, folder)
    return strongly_connected(vertices, edges, workdir.new_run_dir(spark, "strongly_connected_pages"))
