"""Jobs over crawled page links (``page_links``) and raw pages (``pages``).

A fetch of a page yields all its links at that moment; the latest fetch
(greatest ``crawled``) is the page's current link set.  Rows repeating a
``link_id`` are re-deliveries and count once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linkrank import session
from linkrank.functions.unicode import nfc_normalized
from linkrank.functions.urls import page_address, resolved, trimmed
from linkrank.plans import pagerank as pr

SCHEME = r"^[A-Za-z][A-Za-z0-9+.\-]*:"
PADDED = r"(?U)^[\s\x1c-\x1f]|[\s\x1c-\x1f]$"


def links_table(spark: SparkSession, root: str) -> DataFrame:
    return session.load_table(spark, root, "page_links")


def unique_links(links: DataFrame) -> DataFrame:
    """Each ``link_id`` once (re-delivered rows are identical)."""
    return links.dropDuplicates(["link_id"])


def latest_fetch_links(links: DataFrame) -> DataFrame:
    """Rows of each page's latest fetch; pages with a null ``src`` are dropped."""
    rows = links.filter(F.col("src").isNotNull())
    latest = rows.groupBy("src").agg(F.max("crawled").alias("crawled"))
    return rows.join(latest, on=["src", "crawled"], how="left_semi")


def current_links(links: DataFrame) -> DataFrame:
    """Current links: ``link_id, src, dst, site, crawled``."""
    return latest_fetch_links(unique_links(links)).select("link_id", "src", "dst", "site", "crawled")


def merge_current_links(current: DataFrame | None, updates: DataFrame) -> DataFrame:
    """Upsert ``updates`` into a current-links table keyed by page.

    A newer fetch of a page replaces all its links; rows of an older fetch
    change nothing, whenever they arrive.
    """
    cols = ["link_id", "src", "dst", "site", "crawled"]
    rows = updates.select(*cols)
    if current is not None:
        rows = current.select(*cols).unionByName(rows)
    return current_links(rows)


def link_edges(links: DataFrame) -> DataFrame:
    """Current links usable as edges (non-empty ids): ``src, dst, site``."""
    cur = current_links(links)
    return cur.filter(
        F.col("dst").isNotNull() & (F.col("src") != "") & (F.col("dst") != "")
    ).select("src", "dst", "site")


def current_page_links(spark: SparkSession, root: str) -> DataFrame:
    """Merge every delivered row into the current-links table and return it."""
    table = session.work_root(spark) + "/current_links"
    merged = merge_current_links(None, links_table(spark, root))
    merged.write.parquet(table)
    return spark.read.parquet(table).select("link_id", "src", "dst", "crawled")


def invalid_edge_rows(spark: SparkSession, root: str) -> DataFrame:
    """Rows the ranking refuses as edges: null or empty ids, first reason only."""
    rows = unique_links(links_table(spark, root))
    reason = (
        F.when(F.col("src").isNull(), F.lit("null_src"))
        .when(F.col("src") == "", F.lit("empty_src"))
        .when(F.col("dst").isNull(), F.lit("null_dst"))
        .when(F.col("dst") == "", F.lit("empty_dst"))
    )
    return rows.select("link_id", reason.alias("reason")).filter(F.col("reason").isNotNull())


def _count(cond: Column) -> Column:
    return F.count(F.when(cond, 1))


def page_link_quality(spark: SparkSession, root: str) -> DataFrame:
    """Per site: crawled links that cannot be used as edges as extracted."""
    rows = unique_links(links_table(spark, root))
    dst = F.col("dst")
    return rows.groupBy("site").agg(
        F.count(F.lit(1)).alias("links"),
        _count(dst.isNull()).alias("null_dst"),
        _count(dst == "").alias("empty_dst"),
        _count((dst != "") & ~dst.rlike(SCHEME)).alias("relative"),
        _count(dst.rlike(PADDED)).alias("padded"),
        _count(~nfc_normalized(dst)).alias("non_nfc"),
        _count(F.col("src").isNull()).alias("null_src"),
    )


def in_links_per_page(spark: SparkSession, root: str) -> DataFrame:
    """For each target, the pages linking to it (sorted, repeats kept)."""
    edges = link_edges(links_table(spark, root))
    pairs = edges.groupBy("dst", "src").agg(F.count(F.lit(1)).alias("copies"))
    grouped = pairs.groupBy(F.col("dst").alias("node")).agg(
        F.sort_array(F.collect_list(F.struct("src", "copies"))).alias("s"),
        F.sum("copies").alias("in_degree"),
    )
    return grouped.select(
        "node",
        F.flatten(F.transform("s", lambda t: F.array_repeat(t["src"], t["copies"].cast("int")))).alias(
            "sources"
        ),
        F.col("in_degree").cast("bigint").alias("in_degree"),
    )


def url_host(url: Column) -> Column:
    """Lower-cased host of an ``http://`` or ``https://`` URL, else null."""
    host = F.regexp_extract(url, r"^https?://([^/?#]*)", 1)
    return F.when(url.rlike(r"^https?://"), F.lower(host))


def site_link_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Current links counted per (linking site, linked host)."""
    edges = link_edges(links_table(spark, root)).filter(F.col("site").isNotNull())
    return edges.groupBy(
        F.col("site").alias("from_site"), url_host(F.col("dst")).alias("to_site")
    ).agg(F.count(F.lit(1)).alias("links"))


def link_changes_between_fetches(spark: SparkSession, root: str) -> DataFrame:
    """Links added and removed by every re-fetch of a page, with copy counts."""
    rows = unique_links(links_table(spark, root)).filter(F.col("src").isNotNull())
    counts = rows.groupBy("src", "crawled", "dst").agg(F.count(F.lit(1)).alias("n"))
    fetches = rows.select("src", "crawled").distinct()
    nxt = fetches.select(
        "src",
        F.col("crawled").alias("old_crawled"),
        F.lead("crawled").over(Window.partitionBy("src").orderBy("crawled")).alias("crawled"),
    ).filter(F.col("crawled").isNotNull())
    later = fetches.select(
        "src",
        "crawled",
        F.lag("crawled").over(Window.partitionBy("src").orderBy("crawled")).alias("prev"),
    ).filter(F.col("prev").isNotNull())
    old = (
        counts.withColumnRenamed("crawled", "old_crawled")
        .join(nxt, on=["src", "old_crawled"])
        .select("src", "crawled", "dst", F.col("n").alias("old_n"))
    )
    new = counts.join(later.select("src", "crawled"), on=["src", "crawled"], how="left_semi").select(
        "src", "crawled", "dst", F.col("n").alias("new_n")
    )
    o, n = old.alias("o"), new.alias("n")
    both = o.join(
        n,
        (F.col("o.src") == F.col("n.src"))
        & (F.col("o.crawled") == F.col("n.crawled"))
        & F.col("o.dst").eqNullSafe(F.col("n.dst")),
        "full",
    ).select(
        F.coalesce("n.src", "o.src").alias("src"),
        F.coalesce("n.crawled", "o.crawled").alias("crawled"),
        F.when(F.col("n.src").isNotNull(), F.col("n.dst")).otherwise(F.col("o.dst")).alias("dst"),
        (F.coalesce("new_n", F.lit(0)) - F.coalesce("old_n", F.lit(0))).alias("delta"),
    )
    changed = both.filter(F.col("delta") != 0)
    return changed.select(
        "src",
        "crawled",
        "dst",
        F.when(F.col("delta") > 0, F.lit("added")).otherwise(F.lit("removed")).alias("change"),
        F.abs("delta").cast("bigint").alias("count"),
    )


def page_graph_ranking(links: DataFrame, keys=()) -> DataFrame:
    """Narrowed ranks of the current page graph after the default 2 updates."""
    edges = link_edges(links)
    ranks = pr.pagerank(edges.select(*keys, "src", "dst"), 0.85, 2, True, keys=keys)
    return pr.narrowed_ranking(ranks, keys)


def rank_page_graph(spark: SparkSession, root: str) -> DataFrame:
    return page_graph_ranking(links_table(spark, root))


def site_edges(links: DataFrame) -> DataFrame:
    """Current links that stay inside their site: ``site, src, dst``."""
    edges = link_edges(links).filter(F.col("site").isNotNull())
    prefix = F.concat(F.lit("https://"), F.col("site"), F.lit("/"))
    return edges.filter(F.col("dst").startswith(prefix)).select("site", "src", "dst")


def rank_each_site(spark: SparkSession, root: str) -> DataFrame:
    """Pages ranked per site on the site's internal links."""
    edges = site_edges(links_table(spark, root))
    ranks = pr.pagerank(edges, 0.85, 2, True, keys=["site"])
    return pr.narrowed_ranking(ranks, ["site"]).select("site", "node", "rank")


def top_k_per_group(
    df: DataFrame, group: str, order: list[Column], k: int, buckets: int = 64
) -> DataFrame:
    """First ``k`` rows per ``group`` in ``order`` with a 1-based ``pos``.

    A first pass keeps the top ``k`` of each (group, hash bucket), so a hot
    group is spread over ``buckets`` tasks; the second pass ranks at most
    ``k * buckets`` candidates per group.
    """
    salted = df.withColumn("_b", F.pmod(F.xxhash64(*df.columns), F.lit(buckets)))
    first = salted.withColumn(
        "_r", F.row_number().over(Window.partitionBy(group, "_b").orderBy(*order))
    ).filter(F.col("_r") <= k)
    final = first.withColumn("pos", F.row_number().over(Window.partitionBy(group).orderBy(*order)))
    return final.filter(F.col("pos") <= k).drop("_b", "_r")


def top_pages_per_site(spark: SparkSession, root: str) -> DataFrame:
    """The three highest-ranked pages of each site on the whole page graph."""
    links = links_table(spark, root)
    ranks = page_graph_ranking(links)
    cur = current_links(links)
    page_site = cur.filter(F.col("site").isNotNull()).groupBy(F.col("src").alias("node")).agg(
        F.max("site").alias("site")
    )
    pages = ranks.join(page_site, on="node")
    top = top_k_per_group(pages, "site", [F.col("rank").desc(), F.col("node").asc()], 3)
    return top.select("site", F.col("pos").cast("int").alias("pos"), F.col("node").alias("page"), "rank")


def approx_distinct_targets_per_site(spark: SparkSession, root: str) -> DataFrame:
    """HyperLogLog estimate of distinct link targets of each site's current pages."""
    cur = current_links(links_table(spark, root)).filter(
        F.col("site").isNotNull() & F.col("dst").isNotNull() & (F.col("dst") != "")
    )
    return cur.groupBy("site").agg(F.approx_count_distinct("dst", 0.01).alias("targets_estimate"))


def page_href_edges(spark: SparkSession, root: str) -> DataFrame:
    """One edge per ``href="..."`` in a page's HTML, from the page URL to the raw value."""
    pages = session.load_table(spark, root, "pages").filter(
        F.col("url").isNotNull() & F.col("html").isNotNull()
    )
    hrefs = pages.select(
        F.col("url").alias("src"),
        F.explode(F.regexp_extract_all(F.col("html"), F.lit(r'href="([^"]*)"'), 1)).alias("dst"),
    )
    return hrefs.filter((F.col("src") != "") & (F.col("dst") != ""))


def page_href_ranking(spark: SparkSession, root: str) -> DataFrame:
    """Pages and link targets ranked by the links in the HTML."""
    ranks = pr.pagerank(page_href_edges(spark, root), 0.85, 2, True)
    return pr.narrowed_ranking(ranks)


def addressed_links(links: DataFrame) -> DataFrame:
    """Links with both ends as full page addresses: ``link_id, src, dst, crawled``.

    Link targets are resolved as a browser does on the page that holds them; a
    missing or blank one is null.
    """
    page, target = F.nullif(trimmed(F.col("src")), F.lit("")), F.nullif(trimmed(F.col("dst")), F.lit(""))
    full = links.select("link_id", resolved(page, page).alias("src"), target.alias("dst"), "crawled")
    return full.select("link_id", page_address(F.col("src")).alias("src"), page_address(resolved(F.col("dst"), F.col("src"))).alias("dst"), "crawled")


def crawl_frontier_ranking(spark: SparkSession, root: str) -> DataFrame:
    """Web pages by rank with their latest fetch, null for pages that were linked to but never fetched."""
    links = addressed_links(unique_links(links_table(spark, root))).persist()
    on_web = lambda url: F.col(url).rlike("^https?:")
    edges = latest_fetch_links(links).where(on_web("src") & on_web("dst")).select("src", "dst")
    ranks = pr.narrowed_ranking(pr.pagerank(edges, 0.85, 2, keep_sink=False))
    fetches = links.where("src is not null").groupBy(F.col("src").alias("node")).agg(F.max("crawled").alias("last_crawled"))
    return ranks.join(fetches, "node", "left").select(F.col("node").alias("page"), "rank", "last_crawled")


def dropped_id_counts(spark: SparkSession, root: str) -> DataFrame:
    """How many current rows the page ranking drops for null or empty ids."""
    cur = current_links(links_table(spark, root))
    return cur.agg(
        _count(F.col("dst").isNull()).alias("null_dst"),
        _count(F.col("src") == "").alias("empty_src"),
        _count(F.col("dst") == "").alias("empty_dst"),
    )
