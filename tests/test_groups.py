"""Replay of ordered groups, against groups built in Python."""
from eventide.plans.videos import rank_packed_scores


def test_packed_scores_rank_within_the_uploader(spark):
    # Made-up videos; one has no uploader.
    rows = [("a", "u", 5), ("b", "u", 9), ("c", "u", 5), ("d", None, 1)]
    fields = "video_id string, uploader string, views long, age int, category array<string>, length int, rate float, ratings long, comments long, related_ids array<string>"
    videos = spark.createDataFrame([(*r, 1, ["x"], 1, 1.0, 1, 1, ["a"]) for r in rows], fields)
    got = {tuple(r) for r in rank_packed_scores(videos).collect()}
    assert got == {("u", "a", 5, 2, "a,b,c"), ("u", "b", 9, 1, "a,b,c"), ("u", "c", 5, 2, "a,b,c"), (None, "d", 1, 1, "d")}
