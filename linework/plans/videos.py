"""Queries over crawled video records ``videos``.

A video may be crawled several times (rows equal in ``video_id`` and ``crawled_at`` are copies);
``related`` lists the ids of related videos, which may repeat, name the video itself or name
videos that were never crawled.
"""

from __future__ import annotations

from calendar import monthrange
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators import aggregates, as_of, graph, ranking, similar_sets, windows
from ..operators.models import cluster_videos, train_rate_model, video_features
from ..operators.upserts import VersionedTable, upsert_latest
from ..session import scratch_path, settled
from .tables import load

TOP_K_BY_MEAN_SQL = """
SELECT (row_number() OVER (ORDER BY mean_rating DESC, category))::INTEGER AS rank, category, mean_rating
FROM (SELECT category, avg(rate) AS mean_rating FROM videos
      WHERE category IS NOT NULL AND rate IS NOT NULL AND NOT isnan(rate) GROUP BY category)
ORDER BY mean_rating DESC, category LIMIT 10
"""


def top_k_by_mean(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The K categories (as written) with the highest mean rating, ties to the smaller category."""
    return ranking.top_k_by_mean(load(spark, folder, "videos"), "category", "rate", k, "mean_rating")


CATEGORY_MEANS_SQL = """
SELECT category, count(*)::BIGINT AS n_rated, avg(rate) AS mean_rating FROM videos
WHERE category IS NOT NULL AND rate IS NOT NULL AND NOT isnan(rate) GROUP BY category
"""


def category_means(spark: SparkSession, folder: str) -> DataFrame:
    """Rated row count and mean rating per category as written."""
    return aggregates.mean_by(load(spark, folder, "videos"), "category", "rate", "mean_rating",
                              count_name="n_rated")


TOP_K_VIDEOS_BY_VIEWS_SQL = """
SELECT (row_number() OVER (ORDER BY views DESC, video_id, crawled_at))::INTEGER AS rank,
       video_id, crawled_at, views
FROM videos ORDER BY views DESC, video_id, crawled_at LIMIT 100
"""


def top_k_videos_by_views(spark: SparkSession, folder: str, k: int = 100) -> DataFrame:
    """The K crawl rows with the most views (then video_id, then crawl time)."""
    df = load(spark, folder, "videos").select("video_id", "crawled_at", "views")
    ranked = ranking.top_k(df, [F.col("views").desc(), F.col("video_id").asc(), F.col("crawled_at").asc()], k)
    return ranked.select("rank", "video_id", "crawled_at", "views")


MOST_RELATED_VIDEOS_SQL = """
WITH nodes AS (SELECT DISTINCT video_id FROM videos),
links AS (SELECT DISTINCT video_id AS src, unnest(related) AS dst FROM videos),
cnt AS (SELECT dst AS video_id, count(DISTINCT src) AS c FROM links
        WHERE dst IS NOT NULL AND dst <> src GROUP BY dst)
SELECT (row_number() OVER (ORDER BY coalesce(c, 0) DESC, video_id))::INTEGER AS rank, video_id,
       coalesce(c, 0)::BIGINT AS in_links
FROM nodes LEFT JOIN cnt USING (video_id) ORDER BY in_links DESC, video_id LIMIT 20
"""


def most_related_videos(spark: SparkSession, folder: str, k: int = 20) -> DataFrame:
    """The K videos listed as related by the most distinct other videos."""
    df = load(spark, folder, "videos")
    nodes = df.select(F.col("video_id").alias("id")).distinct()
    counts = graph.in_link_counts(nodes, graph.distinct_links(df, "video_id", "related"))
    counts = counts.withColumnRenamed("id", "video_id")
    return ranking.top_k_by_value(counts, "video_id", "in_links", k)


def related_video_rank(spark: SparkSession, folder: str) -> DataFrame:
    """PageRank (d = 0.85) over related-video links; ranks sum to 1."""
    nodes, edges = graph.link_edges(load(spark, folder, "videos"), "video_id", "related")
    return graph.pagerank(nodes, edges).select(F.col("id").alias("video_id"), "rank")


def related_video_components(spark: SparkSession, folder: str) -> DataFrame:
    """Connected groups of videos over undirected related links, labelled by the smallest id."""
    nodes, edges = graph.link_edges(load(spark, folder, "videos"), "video_id", "related")
    return graph.connected_components(nodes, edges).select(F.col("id").alias("video_id"), "component")


RELATED_CATEGORY_PAIRS_SQL = """
WITH latest AS (
  SELECT video_id, arg_max(category, crawled_at) AS cat FROM videos GROUP BY video_id
), pairs AS (
  SELECT category, unnest(related) AS rid FROM videos WHERE category IS NOT NULL
)
SELECT p.category, l.cat AS related_category, count(*)::BIGINT AS n
FROM pairs p JOIN latest l ON p.rid = l.video_id WHERE l.cat IS NOT NULL GROUP BY 1, 2
"""


def related_category_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of (category of a row, category of each related id) over all crawled rows.

    A related id takes the category of its latest crawl.  Pairs are pre-counted per
    (category, related id) before the join, so a popular related id costs one row per category.
    """
    df = load(spark, folder, "videos")
    latest = (df.groupBy("video_id").agg(F.max_by("category", "crawled_at").alias("related_category"))
              .where(F.col("related_category").isNotNull()))
    refs = (df.where(F.col("category").isNotNull())
            .select("category", F.explode("related").alias("video_id"))
            .where(F.col("video_id").isNotNull())
            .groupBy("category", "video_id").agg(F.count(F.lit(1)).alias("_n")))
    return (refs.join(latest, "video_id", "inner")
            .groupBy("category", "related_category").agg(F.sum("_n").alias("n")))


REPEATED_VIDEO_CRAWLS_SQL = """
SELECT video_id, count(DISTINCT crawled_at)::BIGINT AS n_crawls, min(crawled_at) AS first_crawl,
       max(crawled_at) AS last_crawl, arg_min(views, crawled_at) AS views_first,
       arg_max(views, crawled_at) AS views_last
FROM videos GROUP BY video_id HAVING count(DISTINCT crawled_at) >= 2
"""


def repeated_video_crawls(spark: SparkSession, folder: str) -> DataFrame:
    """Videos with two or more distinct crawl times, with views at the first and last crawl."""
    df = load(spark, folder, "videos").select("video_id", "crawled_at", "views").distinct()
    return (df.groupBy("video_id").agg(
        F.count(F.lit(1)).alias("n_crawls"), F.min("crawled_at").alias("first_crawl"),
        F.max("crawled_at").alias("last_crawl"), F.min_by("views", "crawled_at").alias("views_first"),
        F.max_by("views", "crawled_at").alias("views_last"))
        .where(F.col("n_crawls") >= 2))


VIDEO_COLUMNS = ["video_id", "uploader", "age_days", "category", "length_sec", "views", "rate",
                 "ratings", "comments", "crawled_at", "related"]

LATEST_VIDEO_STATE_SQL = """
SELECT video_id, uploader, age_days, category, length_sec, views, rate, ratings, comments, crawled_at, related
FROM videos QUALIFY row_number() OVER (PARTITION BY video_id ORDER BY crawled_at DESC) = 1
"""

#: Crawls before this instant form the first upsert batch, the rest the second.
UPSERT_CUTOFF = "2026-01-01 00:00:00"


def latest_video_state(spark: SparkSession, folder: str) -> DataFrame:
    """One current row per video, kept as a stored table that later crawls are upserted into."""
    df = load(spark, folder, "videos").select(*VIDEO_COLUMNS)
    cutoff = F.lit(UPSERT_CUTOFF).cast("timestamp_ntz")
    table = VersionedTable(spark, scratch_path(spark, "video-state"))
    upsert_latest(table, df.where(F.col("crawled_at") >= cutoff), "video_id", "crawled_at", "later-crawls")
    upsert_latest(table, df.where(F.col("crawled_at") < cutoff), "video_id", "crawled_at", "earlier-crawls")
    return table.read().select(*VIDEO_COLUMNS)


def approx_median_rate_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Per category: exact rated count and an approximate median rating (rank error ≤ 1e-4·n)."""
    df = load(spark, folder, "videos")
    rows = df.where(F.col("category").isNotNull() & aggregates.usable("rate"))
    return rows.groupBy("category").agg(F.count(F.lit(1)).alias("n_rated"),
                                        F.percentile_approx("rate", 0.5, 10000).alias("median_rate"))


#: Crawls from this instant on are scored by the rating model; earlier usable ones train it.
RATE_MODEL_CUTOFF = "2026-07-01 00:00:00"


def video_rate_model(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each later crawl's rating from its other fields (gradient-boosted trees)."""
    df = load(spark, folder, "videos")
    cutoff = F.lit(RATE_MODEL_CUTOFF).cast("timestamp_ntz")
    train = df.where((F.col("crawled_at") < cutoff) & aggregates.usable("rate"))
    test = df.where(F.col("crawled_at") >= cutoff)
    model = train_rate_model(train)
    return model.transform(video_features(test)).select(
        "video_id", "crawled_at", F.col("_pred").alias("predicted_rate"))


def video_feature_clusters(spark: SparkSession, folder: str, k: int = 8) -> DataFrame:
    """K-means groups of videos (latest crawl each) by log views, ratings, comments, length and age."""
    df = load(spark, folder, "videos")
    latest = (df.groupBy("video_id").agg(F.max_by(F.struct(*VIDEO_COLUMNS[1:]), "crawled_at").alias("_r"))
              .select("video_id", "_r.*"))
    model, assigned = cluster_videos(latest, k)
    return assigned.select("video_id", "category", "views", "length_sec", "age_days",
                           F.col("cluster").cast("int").alias("cluster"))


TOP_K_CATEGORIES_PER_UPLOADER_SQL = """
SELECT uploader, rank::INTEGER AS rank, category, mean_rating FROM (
  SELECT uploader, category, mean_rating,
         row_number() OVER (PARTITION BY uploader ORDER BY mean_rating DESC, category) AS rank
  FROM (SELECT uploader, category, avg(rate) AS mean_rating FROM videos
        WHERE category IS NOT NULL AND rate IS NOT NULL AND NOT isnan(rate) GROUP BY 1, 2))
WHERE rank <= 3
"""


def top_k_categories_per_uploader(spark: SparkSession, folder: str, k: int = 3) -> DataFrame:
    """Per uploader, the K categories (as written) with the highest mean rating over usable rows.

    Ties go to the smaller category.  Means are aggregated first, so the per-uploader ranking
    window sees one row per (uploader, category), never an uploader's raw crawl rows.
    """
    ranking.check_k(k)
    df = load(spark, folder, "videos")
    rows = df.where(F.col("category").isNotNull() & aggregates.usable("rate"))
    means = rows.groupBy("uploader", "category").agg(F.avg("rate").alias("mean_rating"))
    order = Window.partitionBy("uploader").orderBy(F.col("mean_rating").desc(), F.col("category").asc())
    ranked = means.withColumn("rank", F.row_number().over(order).cast("int"))
    return ranked.where(F.col("rank") <= k).select("uploader", "rank", "category", "mean_rating")


RELATED_VIDEO_TRIANGLES_SQL = """
WITH n AS (SELECT DISTINCT video_id AS id FROM videos),
l AS (SELECT DISTINCT least(video_id, r) AS a, greatest(video_id, r) AS b
      FROM (SELECT video_id, unnest(related) AS r FROM videos) WHERE r IN (SELECT id FROM n) AND r <> video_id),
t AS (SELECT x.a, x.b, y.b AS c FROM l x JOIN l y ON x.b = y.a JOIN l z ON z.a = x.a AND z.b = y.b),
k AS (SELECT id, count(*) AS n_links FROM (SELECT a AS id FROM l UNION ALL SELECT b FROM l) GROUP BY id),
m AS (SELECT id, count(*) AS triangles FROM (SELECT a AS id FROM t UNION ALL SELECT b FROM t UNION ALL SELECT c FROM t) GROUP BY id)
SELECT id, coalesce(n_links, 0)::BIGINT, coalesce(triangles, 0)::BIGINT,
       CASE WHEN n_links >= 2 THEN coalesce(triangles, 0) / (n_links * (n_links - 1) / 2) END, (SELECT count(*) FROM t)::BIGINT
FROM n LEFT JOIN k USING (id) LEFT JOIN m USING (id)
"""


def related_video_triangles(spark: SparkSession, folder: str) -> DataFrame:
    """Per video its links, the triangles it belongs to and how clustered its links are; and all triangles."""
    nodes, edges = graph.link_edges(load(spark, folder, "videos"), "video_id", "related")
    found = settled(graph.triangles(nodes, edges), "triangles")
    total = (found.agg(F.sum("triangles")).first()[0] or 0) // 3
    pairs = F.col("n_links") * (F.col("n_links") - 1) / 2
    return found.select(F.col("id").alias("video_id"), "n_links", "triangles",
                        F.when(F.col("n_links") >= 2, F.col("triangles") / pairs).alias("clustering"),
                        F.lit(total).cast("long").alias("total_triangles"))


def _latest_links(spark: SparkSession, folder: str) -> DataFrame:
    """Links ``(src, dst)`` from each video's latest related list to other crawled videos."""
    videos = load(spark, folder, "videos").select("video_id", "crawled_at", "related")
    lists = videos.groupBy("video_id").agg(F.max_by(F.struct("related"), "crawled_at").alias("latest"))
    return graph.link_edges(lists.select("video_id", "latest.related"), "video_id", "related")[1]


ALSO_LISTED_VIDEOS_SQL = """
WITH n AS (SELECT video_id, arg_max(related, crawled_at) AS related FROM (SELECT video_id, crawled_at, coalesce(related, []) AS related FROM videos) GROUP BY 1),
m AS (SELECT DISTINCT video_id AS s, id FROM (SELECT video_id, unnest(related) AS id FROM n) WHERE id <> video_id AND id IN (SELECT video_id FROM n)),
c AS (SELECT id, count(*) AS k FROM m GROUP BY id),
p AS (SELECT x.id AS a, y.id AS b, count(*) AS t FROM m x JOIN m y ON x.s = y.s AND x.id <> y.id GROUP BY 1, 2),
r AS (SELECT a, b, t, t / (u.k + v.k - t) AS score, row_number() OVER (PARTITION BY a ORDER BY t / (u.k + v.k - t) DESC, b) AS rank
      FROM p JOIN c u ON u.id = a JOIN c v ON v.id = b)
SELECT a, rank::INTEGER, b, t::BIGINT, score FROM r WHERE rank <= 10
"""


def also_listed_videos(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """For each video the K others that most typically stand in the same related lists (latest crawls)."""
    return similar_sets.often_together(_latest_links(spark, folder), "src", "dst", k).select(
        F.col("dst").alias("video_id"), "rank", F.col("other").alias("other_id"), "n_together", "score")


MONTH_END_VIDEO_STATE_SQL = """
WITH e AS (SELECT last_day(m)::DATE AS month_end FROM (SELECT unnest(generate_series(DATE '2025-01-01', DATE '2026-12-01', INTERVAL 1 MONTH)) AS m)),
v AS (SELECT *, row_number() OVER (PARTITION BY month_end, video_id ORDER BY crawled_at DESC) AS n
      FROM e JOIN videos ON crawled_at < month_end + INTERVAL 1 DAY)
SELECT month_end, video_id, crawled_at, category, views, rate FROM v WHERE n = 1
"""


def month_end_video_state(spark: SparkSession, folder: str, years: tuple[int, ...] = (2025, 2026)) -> DataFrame:
    """Every video's latest crawl known at each month end of ``years``."""
    ends = [date(year, month, monthrange(year, month)[1]) for year in years for month in range(1, 13)]
    crawls = load(spark, folder, "videos").select("video_id", "crawled_at", "category", "views", "rate")
    return as_of.state_as_of(crawls, "video_id", "crawled_at", ends, "month_end")


UPLOADER_VIEW_SHARES_SQL = """
WITH v AS (SELECT video_id, arg_max(uploader, crawled_at) AS uploader, arg_max(views, crawled_at) AS views FROM videos GROUP BY 1),
u AS (SELECT uploader, count(*) AS n, sum(views) AS views FROM v GROUP BY 1),
r AS (SELECT *, row_number() OVER w AS position, sum(views) OVER w AS running FROM u
      WINDOW w AS (ORDER BY views DESC, uploader ROWS UNBOUNDED PRECEDING))
SELECT position::BIGINT, uploader, n::BIGINT, views::BIGINT, running::BIGINT, running / nullif((SELECT sum(views) FROM u), 0) FROM r
"""


def uploader_view_shares(spark: SparkSession, folder: str) -> DataFrame:
    """All uploaders from the most viewed on, with the share of all views that they and those before them draw."""
    videos = load(spark, folder, "videos").groupBy("video_id").agg(F.max_by(F.struct("uploader", "views"), "crawled_at").alias("latest"))
    uploaders = videos.groupBy("latest.uploader").agg(F.count(F.lit(1)).alias("n_videos"), F.sum("latest.views").alias("views"))
    ranked = settled(windows.running_totals(uploaders, [F.desc("views"), F.asc("uploader")], "views"), "uploaders")
    total = ranked.agg(F.sum("views")).first()[0]
    return ranked.select("position", "uploader", "n_videos", "views", F.col("running").alias("running_views"),
                         (F.col("running") / F.lit(total or None)).cast("double").alias("running_share"))


TWO_CLICK_VIDEOS_SQL = """
WITH n AS (SELECT video_id, arg_max(related, crawled_at) AS related FROM (SELECT video_id, crawled_at, coalesce(related, []) AS related FROM videos) GROUP BY 1),
l AS (SELECT DISTINCT video_id AS u, w FROM (SELECT video_id, unnest(related) AS w FROM n) WHERE w <> video_id AND w IN (SELECT video_id FROM n))
SELECT a.u, b.w, count(*)::BIGINT FROM l a JOIN l b ON a.w = b.u
WHERE a.u <> b.w AND NOT EXISTS (SELECT 1 FROM l WHERE l.u = a.u AND l.w = b.w) GROUP BY 1, 2
"""


def two_click_videos(spark: SparkSession, folder: str) -> DataFrame:
    """Videos reached from a video over exactly one other (latest crawls), and over how many different ones."""
    edges = settled(_latest_links(spark, folder), "links")
    return graph.two_step_links(edges).select(F.col("src").alias("video_id"), F.col("dst").alias("other_id"), "n_ways")
