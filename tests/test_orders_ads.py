import pytest

from eventide.plans import ads as A
from eventide.plans import orders as O
from eventide.sources.tables import read_table
from tests.oracle import assert_same_rows


def _ol(s, b):
    return read_table(s, b, "order_log")


def _ad(s, b):
    return read_table(s, b, "ad_click_log", position=True)


CASES = [
    ("order_timeout", lambda s, b: O.order_timeout(_ol(s, b)), O.ORDER_TIMEOUT_SQL),
    ("order_status", lambda s, b: O.order_status(_ol(s, b)), O.ORDER_STATUS_SQL),
    ("reconcile_payments", lambda s, b: O.reconcile_payments(_ol(s, b), read_table(s, b, "receipt_log")), O.RECONCILE_PAYMENTS_SQL),
    ("ad_click_cap", lambda s, b: A.ad_click_cap(_ad(s, b)), A.AD_CLICK_CAP_SQL),
    ("ad_clicks_by_province", lambda s, b: A.ad_clicks_by_province(_ad(s, b)), A.AD_CLICKS_BY_PROVINCE_SQL),
    ("ad_blacklist", lambda s, b: A.ad_blacklist(_ad(s, b)), A.AD_BLACKLIST_SQL),
    ("ad_daily_counts", lambda s, b: A.ad_daily_counts(_ad(s, b)), A.AD_DAILY_COUNTS_SQL),
    ("ad_click_trend", lambda s, b: A.ad_click_trend(_ad(s, b)), A.AD_CLICK_TREND_SQL),
    ("top_ads_per_province", lambda s, b: A.top_ads_per_province(_ad(s, b)), A.TOP_ADS_PER_PROVINCE_SQL),
    ("ad_click_grouping_sets", lambda s, b: A.ad_click_grouping_sets(_ad(s, b)), A.AD_CLICK_GROUPING_SETS_SQL),
]


@pytest.mark.parametrize("name,fn,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("table_set", ["sf001", "odd"])
def test_matches_sql(spark, request, table_set, name, fn, sql):
    base = request.getfixturevalue(table_set)
    assert assert_same_rows(fn(spark, base), sql, base) > 0
