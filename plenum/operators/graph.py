"""The wiki link graph: adjacency, degrees, dangling pages and rank arithmetic.

The graph is kept as two tables, ``edges(src, dst)`` with distinct pairs and
``vertices(id, out_degree)``, rather than as one array per page: a hub page
with thousands of links is then just many rows, and every operator is a join
or a grouped aggregate that Spark partitions by vertex.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Address prefix of a wiki page; the title follows with white-space runs as '_'.
WIKI_URL_PREFIX = "https://en.wikipedia.org/wiki/"


def page_url(title: Column) -> Column:
    """Web address of a title: the prefix, then the title with each run of white space as '_'."""
    return F.concat(F.lit(WIKI_URL_PREFIX), F.regexp_replace(title, r"\s+", "_"))


def page_links(pages: DataFrame) -> DataFrame:
    """(src, dst) titles of every link as it stands, repeated ones too; null titles are skipped."""
    return (pages.select(F.col("title").alias("src"), F.explode("links.title").alias("dst"))
            .where(F.col("dst").isNotNull() & F.col("src").isNotNull()))


def link_edges(pages: DataFrame) -> DataFrame:
    """Distinct (src, dst) title pairs over all pages; null link titles are skipped.

    Rows repeating a title merge, repeated links collapse and self-links stay.
    pageid and ns play no part.
    """
    return page_links(pages).distinct()


def linked_titles(pages: DataFrame) -> DataFrame:
    """The id of every vertex, once for each page and link that has it."""
    return pages.select(F.col("title").alias("id")).unionByName(page_links(pages).select(F.col("dst").alias("id")))


def graph_vertices(pages: DataFrame, edges: DataFrame) -> DataFrame:
    """Every page title and every link target, once, with its out-degree.

    One aggregation over titles, edge sources (counting 1) and edge targets
    (counting 0) gives both the vertex set and the out-degrees in a single
    shuffle, combined map-side.
    """
    titles = pages.select(F.col("title").alias("id"), F.lit(0).alias("o")).where(F.col("id").isNotNull())
    sources = edges.select(F.col("src").alias("id"), F.lit(1).alias("o"))
    targets = edges.select(F.col("dst").alias("id"), F.lit(0).alias("o"))
    return (titles.unionByName(sources).unionByName(targets)
            .groupBy("id").agg(F.sum("o").cast("bigint").alias("out_degree")))


def extract_links(pages: DataFrame) -> DataFrame:
    """Adjacency lists: one row per vertex, targets sorted and distinct.

    Vertices known only as targets, or whose pages have no links, get an
    empty list.
    """
    links = (pages.select(F.col("title").alias("id"), F.explode("links.title").alias("dst"))
             .where(F.col("id").isNotNull() & F.col("dst").isNotNull()))
    titles = pages.select(F.col("title").alias("id"), F.lit(None).cast("string").alias("dst")) \
        .where(F.col("id").isNotNull())
    targets = links.select(F.col("dst").alias("id"), F.lit(None).cast("string").alias("dst"))
    # One aggregation: each vertex collects its distinct targets (nulls are
    # skipped), and titles or targets without links still form a group.
    return (titles.unionByName(links).unionByName(targets)
            .groupBy("id").agg(F.array_sort(F.collect_set("dst")).alias("targets")))


def adjacency_edges(adjacency: DataFrame) -> DataFrame:
    """(src, dst) rows of an adjacency table (id, targets)."""
    return (adjacency.select(F.col("id").alias("src"), F.explode(F.array_distinct("targets")).alias("dst"))
            .where(F.col("dst").isNotNull()))


def adjacency_vertices(adjacency: DataFrame) -> DataFrame:
    """vertices(id, out_degree) of an adjacency table, targets missing as keys added."""
    edges = adjacency_edges(adjacency)
    ids = adjacency.select("id").unionByName(edges.select(F.col("dst").alias("id"))).distinct()
    out = edges.groupBy(F.col("src").alias("id")).agg(F.count(F.lit(1)).alias("out_degree"))
    return (ids.join(out, "id", "left")
            .select("id", F.coalesce("out_degree", F.lit(0)).cast("bigint").alias("out_degree")))


def page_degrees(pages: DataFrame) -> DataFrame:
    """Out-degree and in-degree (distinct linking vertices) of every vertex."""
    edges = link_edges(pages)
    titles = pages.select(F.col("title").alias("id"), F.lit(0).alias("o"), F.lit(0).alias("i")) \
        .where(F.col("id").isNotNull())
    sources = edges.select(F.col("src").alias("id"), F.lit(1).alias("o"), F.lit(0).alias("i"))
    targets = edges.select(F.col("dst").alias("id"), F.lit(0).alias("o"), F.lit(1).alias("i"))
    return (titles.unionByName(sources).unionByName(targets)
            .groupBy("id").agg(F.sum("o").cast("bigint").alias("out_degree"),
                               F.sum("i").cast("bigint").alias("in_degree")))


def dangling_pages(pages: DataFrame) -> DataFrame:
    """Vertices without outgoing links, and whether a page row has that title."""
    edges = link_edges(pages)
    vertices = graph_vertices(pages, edges).where(F.col("out_degree") == 0).select("id")
    titles = pages.select(F.col("title").alias("id")).where(F.col("id").isNotNull()).distinct() \
        .withColumn("has_page", F.lit(True))
    return (vertices.join(titles, "id", "left")
            .select("id", F.coalesce("has_page", F.lit(False)).alias("has_page")))


def missing_link_targets(pages: DataFrame) -> DataFrame:
    """Link titles that no page row has, with the number of distinct pages linking them.

    Sources are counted per target before the anti-join, so a hub target
    drawing a large share of all links reaches the join as one row.
    """
    titles = pages.select(F.col("title").alias("title")).where(F.col("title").isNotNull())
    sources = link_edges(pages).groupBy(F.col("dst").alias("title")).agg(F.count(F.lit(1)).alias("n_sources"))
    return sources.join(titles, "title", "left_anti")


def page_urls(pages: DataFrame) -> DataFrame:
    """Every distinct page title with its web address."""
    return (pages.select("title").where(F.col("title").isNotNull()).distinct()
            .select("title", page_url(F.col("title")).alias("url")))


def repeated_page_titles(pages: DataFrame) -> DataFrame:
    """Titles held by two or more page rows: n_rows and distinct pageids."""
    return (pages.groupBy("title")
            .agg(F.count(F.lit(1)).alias("n_rows"), F.count_distinct("pageid").alias("n_pageids"))
            .where(F.col("n_rows") >= 2))


# Rank arithmetic on string ids, for single steps and inspection.

def initial_ranks(vertices: DataFrame) -> DataFrame:
    """Rank 1/N for each of the N vertices (no rows for an empty graph).

    N is a scalar subquery, so the vertices keep their partitioning.
    """
    n = vertices.agg(F.count(F.lit(1)).cast("double")).scalar()
    return vertices.select("id", (F.lit(1.0) / n).alias("rank"))


def rank_contributions(ranks: DataFrame, edges: DataFrame, vertices: DataFrame) -> DataFrame:
    """Pairwise contributions of one PageRank step: src, dst, contribution.

    A vertex with out-links pays rank / out_degree to each target; a dangling
    vertex pays rank / N to every vertex, itself included; and every vertex has
    a (v, v) row, 0.0 unless it pays itself. The dangling part is by definition
    dangling-count x N rows, so this form is for inspecting small graphs;
    :mod:`plenum.operators.pagerank` spreads the dangling mass as one total.
    Those rows are final as they are made and pass no shuffle: only the
    others, about one per link and vertex, are summed.
    """
    sized = ranks.join(vertices, "id")
    n = vertices.agg(F.count(F.lit(1)).cast("double")).scalar()
    linked = (edges.join(sized.where(F.col("out_degree") > 0).select(F.col("id").alias("src"), "rank", "out_degree"), "src")
              .select("src", "dst", (F.col("rank") / F.col("out_degree")).alias("contribution")))
    dangling = sized.where(F.col("out_degree") == 0).select(F.col("id").alias("src"), "rank")
    spread = (dangling.crossJoin(vertices.select(F.col("id").alias("dst")))
              .select("src", "dst", (F.col("rank") / n).alias("contribution")))
    selfs = (vertices.join(dangling.select(F.col("src").alias("id")), "id", "left_anti")
             .select(F.col("id").alias("src"), F.col("id").alias("dst"), F.lit(0.0).alias("contribution")))
    return (linked.unionByName(selfs).groupBy("src", "dst").agg(F.sum("contribution").alias("contribution"))
            .unionByName(spread))


def update_ranks_from_contributions(contributions: DataFrame, n_vertices: int | Column, t: float = 0.15) -> DataFrame:
    """New rank per destination: (sum of contributions) * (1 - t) + t / N."""
    n = F.lit(n_vertices) if isinstance(n_vertices, int) else n_vertices
    return (contributions.groupBy(F.col("dst").alias("id"))
            .agg((F.sum("contribution") * F.lit(1.0 - t) + F.lit(t) / n.cast("double")).alias("rank")))


def update_ranks(ranks: DataFrame, edges: DataFrame, vertices: DataFrame, t: float = 0.15) -> DataFrame:
    """One PageRank step on string ids without pairwise dangling rows.

    new(v) = (1 - t) * (inflow(v) + D / N) + t / N, where inflow sums
    rank(u) / out_degree(u) over links u -> v and D is the rank of dangling
    vertices. Equal to :func:`update_ranks_from_contributions` over
    :func:`rank_contributions`, in O(vertices + edges) rows.
    """
    sized = ranks.join(vertices, "id")
    totals = sized.agg(F.count(F.lit(1)).cast("double").alias("n"),
                       F.coalesce(F.sum(F.when(F.col("out_degree") == 0, F.col("rank"))), F.lit(0.0)).alias("d"))
    inflow = (edges.join(sized.where(F.col("out_degree") > 0).select(F.col("id").alias("src"), (F.col("rank") / F.col("out_degree")).alias("share")), "src")
              .groupBy(F.col("dst").alias("id")).agg(F.sum("share").alias("inflow")))
    n = totals.select("n").scalar()
    d = totals.select("d").scalar()
    new = (F.lit(1.0 - t) * (F.coalesce(F.col("inflow"), F.lit(0.0)) + d / n) + F.lit(t) / n)
    return sized.select("id").join(inflow, "id", "left").select("id", new.alias("rank"))


def rank_distance(a: DataFrame, b: DataFrame) -> DataFrame:
    """One row: the L1 distance between two rank vectors (0.0 when both are empty).

    An id present on one side only adds its own value.
    """
    joined = a.select("id", F.col("rank").alias("ra")).join(b.select("id", F.col("rank").alias("rb")), "id", "full")
    diff = F.coalesce(F.abs(F.col("ra") - F.col("rb")), F.col("ra"), F.col("rb"))
    return joined.agg(F.coalesce(F.sum(diff), F.lit(0.0)).cast("double").alias("distance"))


def top_pages(ranks: DataFrame, k: int = 5) -> DataFrame:
    """The k highest ranks, ties by id: pos, id, url, rank, rank_text (7 decimals, half up)."""
    order = [F.desc("rank"), F.asc("id")]
    top = ranks.orderBy(*order).limit(k)
    return (top.withColumn("pos", F.row_number().over(Window.orderBy(*order)).cast("int"))
            .select("pos", "id", page_url(F.col("id")).alias("url"), "rank",
                    F.format_string("%.7f", F.round("rank", 7)).alias("rank_text")))


def rank_mass_check(ranks: DataFrame, tolerance: float = 0.01) -> DataFrame:
    """One row: total of all ranks and whether it is 1 within ``tolerance``."""
    total = F.coalesce(F.sum("rank"), F.lit(0.0)).cast("double")
    return (ranks.agg(total.alias("total"))
            .select("total", (F.abs(F.col("total") - F.lit(1.0)) < F.lit(tolerance)).alias("ok")))
