"""Topic tables, audits and customer scores: against SQL on the tables, and on rows made up for the tests."""

import datetime as dt
import json
from decimal import Decimal

import pytest

from eventide.operators.graph import connected
from eventide.plans import audits, behavior, customers, topics
from eventide.session import run_folder
from tests.oracle import assert_same_rows

CASES = [
    (topics.visitor_stats_report, topics.VISITOR_STATS_SQL),
    (topics.product_stats_report, topics.PRODUCT_STATS_SQL),
    (topics.sales_cube_report, topics.SALES_CUBE_SQL),
    (audits.order_audit_report, audits.ORDER_AUDIT_SQL),
    (audits.erase_deleted_users_report, audits.ERASE_DELETED_USERS_SQL),
    (audits.table_profile_report, audits.TABLE_PROFILE_SQL),
    (customers.rfm_scores_report, customers.RFM_SCORES_SQL),
    (customers.customer_profile_report, customers.CUSTOMER_PROFILE_SQL),
    (customers.linked_accounts_report, customers.LINKED_ACCOUNTS_SQL),
    (behavior.activity_alerts_report, behavior.ACTIVITY_ALERTS_SQL),
]
CHANGES = "seq long, database string, table_name string, op string, before map<string,string>, after map<string,string>, ts_ms long"
MIDNIGHT = 1_756_684_800  # 2025-09-01 00:00:00 UTC


@pytest.mark.parametrize("report,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("table_set", ["sf001", "odd"])
def test_matches_sql(spark, request, table_set, report, sql):
    base = request.getfixturevalue(table_set)
    assert assert_same_rows(report(spark, base), sql, base) > 0


def feed(spark, *changes):
    """A change feed from (table, op, before, after), in this order."""
    return spark.createDataFrame([(i, "shop", table, op, before, after, i) for i, (table, op, before, after) in enumerate(changes)], CHANGES)


def created(table, **after):
    return table, "create", None, after


def test_visits_are_decided_over_all_pages_of_a_device(spark):
    def page(mid, second, last=None, stay=5, vc="1"):
        record = {"common": {"mid": mid, "vc": vc, "ch": "web", "ar": None}, "ts": (MIDNIGHT + second) * 1000, "page": {"page_id": "p", "last_page_id": last, "during_time": stay}}
        return json.dumps(record)

    texts = [
        page("a", 3595), page("a", 3595), page("a", 3601, last="p"),  # goes on in the next hour
        page("a", 7000), page("b", 10, vc="2"), page(None, 20, last=""), page(None, 21), "broken",
    ]
    lines = spark.createDataFrame([(text, "f", i) for i, text in enumerate(texts)], "line string, pos_file string, pos_row long")
    got = {(r.hour_start.hour, r.vc): tuple(r)[4:] for r in topics.visitor_stats(lines).collect()}
    assert got == {(0, "1"): (3, 3, 1, 0, 15), (1, "1"): (2, 1, 0, 1, 10), (0, "2"): (1, 1, 1, 1, 5)}


def test_books_are_compared_to_the_cent(spark):
    changes = feed(
        spark,
        created("order_info", id="1", total_amount="10.00", feight_fee="1.00"), created("order_detail", id="1", order_id="1", split_total_amount="9.00"),
        created("order_detail", id="1", order_id="1", split_total_amount="5.00"),  # the line again, later: ignored
        created("order_info", id="2", total_amount="10.00"), created("order_detail", id="2", order_id="2", split_total_amount="9.99"),
        created("order_info", id="3", total_amount=None), created("payment_info", id="1", order_id="4", total_amount="2.00"),
        created("order_info", id="5", total_amount="3.00"), created("order_detail", id="3", order_id="5", split_total_amount="3.00"),
        created("payment_info", id="2", order_id="5", total_amount="1.00"), created("payment_info", id="3", order_id="5", total_amount="1.00"),
        created("order_detail", id="9", order_id="x", split_total_amount="3.00"),
    )
    got = {r.order_id: (r.lines_total, r.paid_total, r.result) for r in audits.order_audit(changes).collect()}
    assert got == {
        1: (Decimal("10.00"), None, "ok"), 2: (Decimal("9.99"), None, "lines_differ"), 3: (None, None, "no_lines"),
        4: (None, Decimal("2.00"), "no_order"), 5: (Decimal("3.00"), Decimal("2.00"), "paid_differ"),
    }


def test_deleted_users_leave_no_personal_data_in_any_file(spark):
    # The people and numbers are made up for this test.
    ann, bob = {"id": "1", "name": "Ann Example", "user_level": "1"}, {"id": "2", "name": "Bob Example"}
    order = {"id": "7", "user_id": "1", "consignee": "Ann Example", "total_amount": "5.00"}
    first = feed(spark, created("user_info", **ann), created("user_info", **bob), created("order_info", **order), ("user_info", "delete", bob, None), created("user_info", **bob), created("sku_info", id="1", name="cup"))
    folder = run_folder(spark, "feed")

    def rows(df):
        return {(r.seq, r.table_name): r for r in df.collect()}

    def files_with_ann():
        stored = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(folder)
        return stored.where("contains(content, cast('Ann Example' as binary))").count()

    assert rows(audits.store_feed(first, folder)) == rows(first) and files_with_ann() > 0
    later = first.union(spark.createDataFrame([(9, "shop", "user_info", "delete", ann, None, 9)], CHANGES))
    kept = rows(audits.store_feed(later, folder))
    assert kept[0, "user_info"].after == {"id": "1", "name": None, "user_level": "1"} and kept[9, "user_info"].before == {"id": "1", "name": None, "user_level": "1"}
    assert kept[2, "order_info"].after == {**order, "consignee": None} and kept[1, "user_info"].after == bob and len(kept) == 7
    assert files_with_ann() == 0
    assert rows(audits.erase_deleted_users(spark.createDataFrame(list(kept.values()), CHANGES))) == kept


def test_profile_of_odd_and_empty_tables(spark):
    schema = "t string, m map<string,string>, a array<int>, x double"
    long = "y" * 500
    rows = [("", {"a": None, "b": "1"}, [], 0.0), ("A", {"b": "1", "a": None}, [1, 2], -0.0), ("a", {}, [2, 1], None), (long, None, [1, 2], 1.5), (long, None, None, 1.5), (None, None, None, 2.0)]
    got = {r.column_name: tuple(r)[2:] for r in audits.table_profile(spark.createDataFrame(rows, schema), "odd").collect()}
    assert got == {"t": (6, 1, 4, 2), "m": (6, 3, 2, 2), "a": (6, 2, 3, 2), "x": (6, 1, 3, 2)}
    empty = audits.table_profile(spark.createDataFrame([], schema), "none").collect()
    assert {r.column_name: tuple(r)[2:] for r in empty} == dict.fromkeys("tmax", (0, 0, 0, 0))


@pytest.mark.parametrize("buyers", [1, 3, 5, 12])
def test_scores_equal_brute_force(spark, buyers):
    changes, orders = [], {}
    for user in range(buyers):
        for k in range(1 + user % 3):
            orders.setdefault(user, []).append((f"2025-09-0{1 + user % 4} 00:00:0{k}", user * user % 7))
            at, total = orders[user][-1]
            changes.append(created("order_info", id=str(len(changes)), user_id=str(user), create_time=at, total_amount=str(total)))
    values = {user: (max(at for at, _ in o), len(o), sum(total for _, total in o)) for user, o in orders.items()}
    want = {user: tuple(1 + 5 * sum(w[i] < v[i] for w in values.values()) // buyers for i in range(3)) for user, v in values.items()}
    assert {r.user_id: (r.recency, r.frequency, r.money) for r in customers.rfm_scores(feed(spark, *changes)).collect()} == want


def test_accounts_are_linked_along_chains(spark):
    rows = [(i, f"10.0.0.{i + k}", "success") for i in range(1, 30) for k in (0, 1)] + [(50, "a", "success"), (51, "a", "fail"), (52, None, "success"), (53, "A", "success")]
    got = {tuple(r) for r in customers.linked_accounts(spark.createDataFrame(rows, "user_id long, ip string, state string")).collect()}
    assert got == {(i, 1, 29, 30) for i in range(1, 30)} | {(50, 50, 1, 1), (53, 53, 1, 1)}
    assert connected(spark.createDataFrame([(4, 4)], "a long, b long")).count() == 0


def test_alerts_count_silent_hours_and_spare_exact_limits(spark):
    per_day = {"pv": [4, 2, 8, 0], "cart": [1, 2, 4, 1]}
    rows = [(MIDNIGHT + day * 86400, kind) for kind, days in per_day.items() for day, n in enumerate(days) for _ in range(n)]
    d = behavior.activity_alerts(spark.createDataFrame(rows, "ts long, behavior string"))
    got = {(r.hour_start.replace(tzinfo=None), r.behavior, r.kind, r.actions) for r in d.collect()}
    day = dt.datetime(2025, 9, 1)
    assert got == {(day + dt.timedelta(2), "pv", "surge", 8), (day + dt.timedelta(3), "pv", "drop", 0), (day + dt.timedelta(2), "cart", "surge", 4), (day + dt.timedelta(3), "cart", "drop", 1)}
