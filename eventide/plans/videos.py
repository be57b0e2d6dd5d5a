"""Video catalogue rankings: most viewed videos, categories, uploaders and related videos.

The catalogue may hold identical copies of a row; every report first keeps one
row per ``video_id``.  Global top-k steps keep a per-partition top k before a
single small final sort, so only k rows per partition travel.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.operators.ordering import global_ordinal
from eventide.operators.windows import global_top_n, top_n
from eventide.sources.tables import read_table



def _by_views():
    return [F.col("views").desc(), F.col("video_id").asc()]


def distinct_videos(videos: DataFrame) -> DataFrame:
    return videos.dropDuplicates(["video_id"])


def _categories(videos: DataFrame) -> DataFrame:
    """One row per (video, distinct non-null category name)."""
    names = F.array_distinct(F.filter(F.coalesce("category", F.array().cast("array<string>")), lambda c: c.isNotNull()))
    return videos.select("*", F.explode(names).alias("category_name"))


def top_videos(videos: DataFrame, n: int = 10) -> DataFrame:
    top = global_top_n(distinct_videos(videos).select("video_id", "uploader", "views"), _by_views(), n)
    return top.select("rank", "video_id", "uploader", "views")


TOP_VIDEOS_SQL = """
WITH d AS (SELECT DISTINCT video_id, uploader, views FROM videos)
SELECT CAST(row_number() OVER (ORDER BY views DESC, video_id) AS INTEGER) AS rank, video_id, uploader, views
FROM d ORDER BY rank LIMIT 10
"""


def top_video_categories(videos: DataFrame, n: int = 10) -> DataFrame:
    counts = _categories(distinct_videos(videos)).groupBy(F.col("category_name").alias("category")).agg(
        F.count(F.lit(1)).alias("videos")
    )
    top = global_top_n(counts, [F.col("videos").desc(), F.col("category").asc()], n)
    return top.select("rank", "category", "videos")


_DISTINCT_CATS = """
d AS (SELECT DISTINCT ON (video_id) * FROM videos),
dc AS (SELECT DISTINCT video_id, uploader, views, c AS category FROM (SELECT video_id, uploader, views, unnest(category) AS c FROM d) WHERE c IS NOT NULL)
"""

TOP_VIDEO_CATEGORIES_SQL = f"""
WITH {_DISTINCT_CATS},
c AS (SELECT category, count(*) AS videos FROM dc GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY videos DESC, category) AS INTEGER) AS rank, category, videos FROM c ORDER BY rank LIMIT 10
"""


def categories_of_top_videos(videos: DataFrame, n: int = 20) -> DataFrame:
    top = global_top_n(distinct_videos(videos), _by_views(), n)
    return _categories(top).groupBy(F.col("category_name").alias("category")).agg(F.count(F.lit(1)).alias("videos"))


CATEGORIES_OF_TOP_VIDEOS_SQL = f"""
WITH {_DISTINCT_CATS},
t AS (SELECT video_id FROM d ORDER BY views DESC, video_id LIMIT 20)
SELECT category, count(*) AS videos FROM dc WHERE video_id IN (SELECT video_id FROM t) GROUP BY 1
"""


def related_category_rank(videos: DataFrame, n: int = 50) -> DataFrame:
    """Categories ranked by occurrences among the videos related to the top ``n`` (repeats count)."""
    catalogue = distinct_videos(videos)
    top = global_top_n(catalogue, _by_views(), n)
    related = top.select(F.explode("related_ids").alias("video_id"))
    cats = _categories(catalogue).select("video_id", "category_name")
    hits = related.join(cats, "video_id").groupBy(F.col("category_name").alias("category")).agg(
        F.count(F.lit(1)).alias("hits")
    )
    ranked = global_ordinal(hits, [F.col("hits").desc(), F.col("category").asc()], out="rank")
    return ranked.select(F.col("rank").cast("int").alias("rank"), "category", "hits")


RELATED_CATEGORY_RANK_SQL = f"""
WITH {_DISTINCT_CATS},
t AS (SELECT related_ids FROM d ORDER BY views DESC, video_id LIMIT 50),
r AS (SELECT unnest(related_ids) AS video_id FROM t),
h AS (SELECT dc.category, count(*) AS hits FROM r JOIN dc USING (video_id) GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY hits DESC, category) AS INTEGER) AS rank, category, hits FROM h
"""


def top_videos_per_category(videos: DataFrame, n: int = 10) -> DataFrame:
    d = _categories(distinct_videos(videos)).select(F.col("category_name").alias("category"), "video_id", "views")
    ranked = top_n(d, ["category"], [F.col("views").desc()], n, ties=True)
    return ranked.select("category", "rank", "video_id", "views")


TOP_VIDEOS_PER_CATEGORY_SQL = f"""
WITH {_DISTINCT_CATS},
r AS (SELECT category, video_id, views, rank() OVER (PARTITION BY category ORDER BY views DESC) AS rank FROM dc)
SELECT category, CAST(rank AS INTEGER) AS rank, video_id, views FROM r WHERE rank <= 10
"""


def top_uploader_videos(videos: DataFrame, uploaders: int = 10, n: int = 20) -> DataFrame:
    """The top ``n`` videos (ties kept) of each of the ``uploaders`` most prolific uploaders."""
    d = distinct_videos(videos)
    prolific = d.groupBy("uploader").agg(F.count(F.lit(1)).alias("videos"))
    top = global_top_n(prolific, [F.col("videos").desc(), F.col("uploader").asc()], uploaders).select("uploader")
    # At most ``uploaders`` names, so the filter side is broadcast.
    chosen = d.join(F.broadcast(top), "uploader", "left_semi")
    ranked = top_n(chosen, ["uploader"], [F.col("views").desc()], n, ties=True)
    return ranked.select("uploader", "rank", "video_id", "views")


TOP_UPLOADER_VIDEOS_SQL = """
WITH d AS (SELECT DISTINCT ON (video_id) * FROM videos),
u AS (SELECT uploader FROM d GROUP BY uploader ORDER BY count(*) DESC, uploader LIMIT 10),
r AS (SELECT uploader, video_id, views, rank() OVER (PARTITION BY uploader ORDER BY views DESC) AS rank FROM d WHERE uploader IN (SELECT uploader FROM u))
SELECT uploader, CAST(rank AS INTEGER) AS rank, video_id, views FROM r WHERE rank <= 20
"""


def video_related_pairs(videos: DataFrame) -> DataFrame:
    """One row per related-list position, flagged when the related id is not in the catalogue."""
    d = distinct_videos(videos)
    pairs = d.select("video_id", F.posexplode("related_ids").alias("p", "related_id"))
    ids = d.select(F.col("video_id").alias("related_id"), F.lit(True).alias("in_catalogue"))
    out = pairs.join(ids, "related_id", "left")
    return out.select(
        "video_id", (F.col("p") + 1).cast("int").alias("position"), "related_id",
        F.coalesce("in_catalogue", F.lit(False)).alias("in_catalogue"),
    )


VIDEO_RELATED_PAIRS_SQL = """
WITH d AS (SELECT DISTINCT ON (video_id) * FROM videos),
p AS (SELECT video_id, unnest(generate_series(1, len(related_ids))) AS position, unnest(related_ids) AS related_id FROM d)
SELECT p.video_id, CAST(p.position AS INTEGER) AS position, p.related_id, p.related_id IN (SELECT video_id FROM d) AS in_catalogue FROM p
"""


def rank_packed_scores(videos: DataFrame) -> DataFrame:
    """Pack each uploader's videos into aligned id and view lists, unpack by position, rank by views."""
    d = distinct_videos(videos)
    packed = d.groupBy("uploader").agg(F.sort_array(F.collect_list(F.struct("video_id", "views"))).alias("_v"))
    packed = packed.select(
        "uploader",
        F.array_join(F.transform("_v", lambda x: x["video_id"]), ",").alias("packed_ids"),
        F.array_join(F.transform("_v", lambda x: x["views"].cast("string")), ",").alias("packed_views"),
    )
    unpacked = packed.select(
        "uploader",
        F.inline(F.arrays_zip(F.split("packed_ids", ",").alias("video_id"), F.split("packed_views", ",").alias("views"))),
    ).withColumn("views", F.col("views").cast("long"))
    by_views = Window.partitionBy("uploader").orderBy(F.col("views").desc())
    ranked = unpacked.withColumn("rank", F.rank().over(by_views).cast("int"))
    # The long id lists join last, so that sorting by views does not carry one for every video.
    lists = packed.select(F.col("uploader").alias("_owner"), "packed_ids")
    ranked = ranked.join(lists, F.col("uploader").eqNullSafe(F.col("_owner")))
    return ranked.select("uploader", "video_id", "views", "rank", "packed_ids")


RANK_PACKED_SCORES_SQL = """
WITH d AS (SELECT DISTINCT ON (video_id) * FROM videos),
p AS (SELECT uploader, string_agg(video_id, ',' ORDER BY video_id) AS packed_ids FROM d GROUP BY uploader)
SELECT d.uploader, d.video_id, d.views, CAST(rank() OVER (PARTITION BY d.uploader ORDER BY d.views DESC) AS INTEGER) AS rank, p.packed_ids
FROM d JOIN p USING (uploader)
"""


def _videos(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "videos")


def top_videos_report(spark: SparkSession, base: str) -> DataFrame:
    return top_videos(_videos(spark, base))


def top_video_categories_report(spark: SparkSession, base: str) -> DataFrame:
    return top_video_categories(_videos(spark, base))


def categories_of_top_videos_report(spark: SparkSession, base: str) -> DataFrame:
    return categories_of_top_videos(_videos(spark, base))


def related_category_rank_report(spark: SparkSession, base: str) -> DataFrame:
    return related_category_rank(_videos(spark, base))


def top_videos_per_category_report(spark: SparkSession, base: str) -> DataFrame:
    return top_videos_per_category(_videos(spark, base))


def top_uploader_videos_report(spark: SparkSession, base: str) -> DataFrame:
    return top_uploader_videos(_videos(spark, base))


def video_related_pairs_report(spark: SparkSession, base: str) -> DataFrame:
    return video_related_pairs(_videos(spark, base))


def rank_packed_scores_report(spark: SparkSession, base: str) -> DataFrame:
    return rank_packed_scores(_videos(spark, base))
