import pytest

from eventide.plans import videos as V
from eventide.plans import visits as S
from eventide.sources.tables import read_table
from tests.oracle import assert_same_rows


def _va(s, b):
    return read_table(s, b, "visit_action")


def _vd(s, b):
    return read_table(s, b, "videos")


CASES = [
    ("visit_action_clean", lambda s, b: S.visit_action_clean(_va(s, b)), S.VISIT_ACTION_CLEAN_SQL),
    ("hot_categories", lambda s, b: S.hot_categories(_va(s, b)), S.HOT_CATEGORIES_SQL),
    ("hot_category_sessions", lambda s, b: S.hot_category_sessions(_va(s, b)), S.HOT_CATEGORY_SESSIONS_SQL),
    ("page_conversion", lambda s, b: S.page_conversion(_va(s, b)), S.PAGE_CONVERSION_SQL),
    ("area_top_products", lambda s, b: S.area_top_products(_va(s, b), read_table(s, b, "city_info")), S.AREA_TOP_PRODUCTS_SQL),
    ("trailing_activity", lambda s, b: S.trailing_activity(_va(s, b)), S.TRAILING_ACTIVITY_SQL),
    ("session_paths", lambda s, b: S.session_paths(_va(s, b)), S.SESSION_PATHS_SQL),
    ("top_videos", lambda s, b: V.top_videos(_vd(s, b)), V.TOP_VIDEOS_SQL),
    ("top_video_categories", lambda s, b: V.top_video_categories(_vd(s, b)), V.TOP_VIDEO_CATEGORIES_SQL),
    ("categories_of_top_videos", lambda s, b: V.categories_of_top_videos(_vd(s, b)), V.CATEGORIES_OF_TOP_VIDEOS_SQL),
    ("related_category_rank", lambda s, b: V.related_category_rank(_vd(s, b)), V.RELATED_CATEGORY_RANK_SQL),
    ("top_videos_per_category", lambda s, b: V.top_videos_per_category(_vd(s, b)), V.TOP_VIDEOS_PER_CATEGORY_SQL),
    ("top_uploader_videos", lambda s, b: V.top_uploader_videos(_vd(s, b)), V.TOP_UPLOADER_VIDEOS_SQL),
    ("video_related_pairs", lambda s, b: V.video_related_pairs(_vd(s, b)), V.VIDEO_RELATED_PAIRS_SQL),
    ("rank_packed_scores", lambda s, b: V.rank_packed_scores(_vd(s, b)), V.RANK_PACKED_SCORES_SQL),
]


@pytest.mark.parametrize("name,fn,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("table_set", ["sf001", "odd"])
def test_matches_sql(spark, request, table_set, name, fn, sql):
    base = request.getfixturevalue(table_set)
    assert assert_same_rows(fn(spark, base), sql, base) > 0


def test_share_remark_made_up(spark):
    from pyspark.sql import functions as F

    # Made-up city click counts for one product.
    df = spark.createDataFrame([([(5, "B"), (3, "A"), (2, "C")],), ([(1, "X")],)], "e array<struct<n:bigint,label:string>>")
    got = [r.t for r in df.select(S.share_remark(F.col("e")).alias("t")).collect()]
    assert got == ["B 50%, A 30%, other 20%", "X 100%"]
