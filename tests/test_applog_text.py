import pytest

from eventide.plans import applog as P
from eventide.plans import text as X
from eventide.sources.tables import read_table
from tests.oracle import assert_same_rows


def _al(s, b):
    return read_table(s, b, "app_log", position=True)


CASES = [
    ("log_quarantine", lambda s, b: P.log_quarantine(_al(s, b)), P.LOG_QUARANTINE_SQL),
    ("fix_new_visitor", lambda s, b: P.fix_new_visitor(_al(s, b)), P.FIX_NEW_VISITOR_SQL),
    ("log_split", lambda s, b: P.log_split(_al(s, b)), P.LOG_SPLIT_SQL),
    ("log_displays", lambda s, b: P.log_displays(_al(s, b)), P.LOG_DISPLAYS_SQL),
    ("daily_first_visit", lambda s, b: P.daily_first_visit(_al(s, b)), P.DAILY_FIRST_VISIT_SQL),
    ("bounce_visits", lambda s, b: P.bounce_visits(_al(s, b)), P.BOUNCE_VISITS_SQL),
    ("word_count", lambda s, b: X.word_count(read_table(s, b, "documents")), X.WORD_COUNT_SQL),
]


@pytest.mark.parametrize("name,fn,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("table_set", ["sf001", "odd"])
def test_matches_sql(spark, request, table_set, name, fn, sql):
    base = request.getfixturevalue(table_set)
    assert assert_same_rows(fn(spark, base), sql, base) > 0


def test_flatten_app_log_has_dotted_leaves(spark, sf001):
    df = P.flatten_app_log(_al(spark, sf001))
    assert {"common.mid", "page.page_id", "start.loading_time", "displays", "ts"} <= set(df.columns)
    assert df.count() == P.log_quarantine(_al(spark, sf001)).first().good


def test_quarantine_made_up_lines(spark):
    # Made-up collector lines: only the first is a strict JSON object.
    lines = ['{"a": 1}', "", "[1, 2]", "{'a': 1}", '{"a": 1} trailing', "42", '{"a": ', '{"a":1}{"b":2}', '{"a":1} x}',
             ' {"s": "} {", "n": {"m": [1, {"k": "}x"}]}} ']
    df = spark.createDataFrame([(l,) for l in lines], "line string")
    r = P.log_quarantine(df).first()
    assert (r.total, r.good, r.dirty) == (10, 2, 8)
