"""Shop session action reports over ``visit_action`` (search, click, order and pay rows).

Absent ids are stored as -1 and absent texts as the string ``null``; id lists
are comma-separated text.  The clean job turns these into real nulls and
arrays; the reports read the raw columns with the same rules.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators.sequences import hour_block, keyed_lags
from eventide.operators.windows import global_top_n, rank_in_group, top_n
from eventide.session import run_folder
from eventide.sources.tables import read_table

NULL_TEXT = "null"
ABSENT_ID = -1


def _text(c: str) -> Column:
    return F.when(F.col(c) != NULL_TEXT, F.col(c))


def _id(c: str) -> Column:
    return F.when(F.col(c) != ABSENT_ID, F.col(c))


def _id_list(c: str) -> tuple[Column, Column]:
    """(array of ids or null, all tokens parsed) for a comma list column."""
    tokens = F.split(_text(c), ",")
    ids = F.transform(tokens, lambda t: t.try_cast("long"))
    ok = F.coalesce(F.forall(ids, lambda x: x.isNotNull()), F.lit(True))
    return F.when(ok, ids), ok


def visit_action_clean(actions: DataFrame) -> DataFrame:
    """Typed actions with one kind per row and a validity flag (see module docs for the sentinels)."""
    oc, oc_ok = _id_list("order_category_ids")
    op, op_ok = _id_list("order_product_ids")
    pc, pc_ok = _id_list("pay_category_ids")
    pp, pp_ok = _id_list("pay_product_ids")
    present = [
        ("search", _text("search_keyword").isNotNull()),
        ("click", _id("click_category_id").isNotNull()),
        ("order", _text("order_category_ids").isNotNull()),
        ("pay", _text("pay_category_ids").isNotNull()),
    ]
    kind = None
    for name, cond in present:
        kind = F.when(cond, name) if kind is None else kind.when(cond, name)
    kinds = sum((F.when(cond, 1).otherwise(0) for _, cond in present), F.lit(0))
    ts = F.try_to_timestamp(F.col("action_time"), F.lit("yyyy-MM-dd HH:mm:ss"))

    def same_len(a: Column, b: Column) -> Column:
        return F.coalesce(F.size(a) == F.size(b), a.isNull() & b.isNull())

    valid = (
        (kinds == 1)
        & ts.isNotNull()
        & F.coalesce(F.to_date(ts) == F.try_to_date(F.col("date"), "yyyy-MM-dd"), F.lit(False))
        & oc_ok & op_ok & pc_ok & pp_ok
        & same_len(F.split(_text("order_category_ids"), ","), F.split(_text("order_product_ids"), ","))
        & same_len(F.split(_text("pay_category_ids"), ","), F.split(_text("pay_product_ids"), ","))
    )
    return actions.select(
        "session_id",
        "user_id",
        "page_id",
        ts.alias("action_ts"),
        "city_id",
        kind.alias("kind"),
        _text("search_keyword").alias("keyword"),
        _id("click_category_id").alias("click_category_id"),
        _id("click_product_id").alias("click_product_id"),
        oc.alias("order_category_ids"),
        op.alias("order_product_ids"),
        pc.alias("pay_category_ids"),
        pp.alias("pay_product_ids"),
        F.coalesce(valid, F.lit(False)).alias("valid"),
    )


def write_clean_actions(actions: DataFrame, out: str) -> DataFrame:
    """Write valid rows as the typed table and invalid rows to a quarantine; return both read back."""
    clean = visit_action_clean(actions)
    clean.where("valid").write.mode("overwrite").parquet(f"{out}/actions")
    clean.where("NOT valid").write.mode("overwrite").parquet(f"{out}/quarantine")
    spark = actions.sparkSession
    return spark.read.parquet(f"{out}/actions").unionByName(spark.read.parquet(f"{out}/quarantine"))


def _category_hits(actions: DataFrame) -> DataFrame:
    """One row per (row, category, kind): the click category and each distinct listed order or pay category."""
    def listed(c: str) -> Column:
        ids = F.filter(F.transform(F.split(_text(c), ","), lambda t: t.try_cast("long")), lambda x: x.isNotNull())
        return F.array_distinct(F.coalesce(ids, F.array().cast("array<long>")))

    hits = F.concat(
        F.when(_id("click_category_id").isNotNull(), F.array(F.struct(F.col("click_category_id").alias("c"), F.lit(0).alias("k")))).otherwise(
            F.array().cast("array<struct<c:bigint,k:int>>")
        ),
        F.transform(listed("order_category_ids"), lambda x: F.struct(x.alias("c"), F.lit(1).alias("k"))),
        F.transform(listed("pay_category_ids"), lambda x: F.struct(x.alias("c"), F.lit(2).alias("k"))),
    )
    return actions.select(F.inline(hits))


def category_counts(actions: DataFrame) -> DataFrame:
    """Clicks, orders and payments per category from a single scan of the log."""
    hits = _category_hits(actions)
    return hits.groupBy(F.col("c").alias("category_id")).agg(
        F.count_if(F.col("k") == 0).alias("clicks"),
        F.count_if(F.col("k") == 1).alias("orders"),
        F.count_if(F.col("k") == 2).alias("pays"),
    )


def hot_categories(actions: DataFrame, n: int = 10) -> DataFrame:
    """Top ``n`` categories by clicks, then orders, then payments."""
    order = [F.col("clicks").desc(), F.col("orders").desc(), F.col("pays").desc(), F.col("category_id").asc()]
    top = global_top_n(category_counts(actions), order, n)
    return top.select("rank", "category_id", "clicks", "orders", "pays")


HOT_CATEGORIES_SQL = """
WITH o AS (
  SELECT rid, TRY_CAST(t AS BIGINT) AS c FROM (
    SELECT row_number() OVER () AS rid, unnest(string_split(order_category_ids, ',')) AS t FROM visit_action WHERE order_category_ids <> 'null')
), p AS (
  SELECT rid, TRY_CAST(t AS BIGINT) AS c FROM (
    SELECT row_number() OVER () AS rid, unnest(string_split(pay_category_ids, ',')) AS t FROM visit_action WHERE pay_category_ids <> 'null')
), hits AS (
  SELECT click_category_id AS c, 0 AS k FROM visit_action WHERE click_category_id <> -1
  UNION ALL SELECT c, 1 FROM (SELECT DISTINCT rid, c FROM o WHERE c IS NOT NULL)
  UNION ALL SELECT c, 2 FROM (SELECT DISTINCT rid, c FROM p WHERE c IS NOT NULL)
), cnt AS (
  SELECT c AS category_id, count(*) FILTER (WHERE k = 0) AS clicks, count(*) FILTER (WHERE k = 1) AS orders,
         count(*) FILTER (WHERE k = 2) AS pays FROM hits GROUP BY c
)
SELECT CAST(row_number() OVER (ORDER BY clicks DESC, orders DESC, pays DESC, category_id) AS INTEGER) AS rank,
       category_id, clicks, orders, pays
FROM cnt ORDER BY rank LIMIT 10
"""


def hot_category_sessions(actions: DataFrame, n: int = 10, m: int = 10) -> DataFrame:
    """For each of the top ``n`` categories, the ``m`` sessions with the most clicks on it."""
    top = hot_categories(actions, n).select(F.col("category_id").alias("click_category_id"))
    clicks = actions.join(F.broadcast(top), "click_category_id", "left_semi")
    counts = clicks.groupBy(F.col("click_category_id").alias("category_id"), "session_id").agg(
        F.count(F.lit(1)).alias("clicks")
    )
    ranked = top_n(counts, ["category_id"], [F.col("clicks").desc(), F.col("session_id").asc()], m)
    return ranked.select("category_id", "rank", "session_id", "clicks")


HOT_CATEGORY_SESSIONS_SQL = (
    "WITH top AS ("
    + HOT_CATEGORIES_SQL.strip()
    + """),
c AS (SELECT click_category_id AS category_id, session_id, count(*) AS clicks FROM visit_action
      WHERE click_category_id IN (SELECT category_id FROM top) GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY category_id ORDER BY clicks DESC, session_id) AS rank FROM c)
SELECT category_id, CAST(rank AS INTEGER) AS rank, session_id, clicks FROM r WHERE rank <= 10
"""
)

# The page path whose single-jump conversion rates are reported.
CONVERSION_PATH = (1, 2, 3, 4, 5, 6, 7)


def page_conversion(actions: DataFrame, path: tuple[int, ...] = CONVERSION_PATH) -> DataFrame:
    """Single-jump conversion along ``path``: direct A-to-B moves within a session over visits to A."""
    d = actions.distinct()
    d = d.withColumn("_t", F.try_to_timestamp(F.col("action_time"), F.lit("yyyy-MM-dd HH:mm:ss")))
    d = keyed_lags(
        d, ["session_id"], ["action_time", "page_id"], ["page_id"], 1,
        F.coalesce(hour_block(F.col("_t")), F.lit(0)),
    )
    pairs = list(zip(path[:-1], path[1:]))
    pages = list(path[:-1])
    visits = d.where(F.col("page_id").isin(pages)).groupBy(F.col("page_id").alias("from_page")).agg(
        F.count(F.lit(1)).alias("visits")
    )
    pair_ok = F.lit(False)
    for a, b in pairs:
        pair_ok = pair_ok | ((F.col("prev1_page_id") == a) & (F.col("page_id") == b))
    moves = d.where(pair_ok).groupBy(F.col("prev1_page_id").alias("from_page"), F.col("page_id").alias("to_page")).agg(
        F.count(F.lit(1)).alias("moves")
    )
    spark = actions.sparkSession
    grid = F.broadcast(spark.createDataFrame(pairs, "from_page long, to_page long"))
    out = grid.join(moves, ["from_page", "to_page"], "left").join(visits, "from_page", "left")
    moves_c = F.coalesce("moves", F.lit(0)).cast("long")
    visits_c = F.coalesce("visits", F.lit(0)).cast("long")
    return out.select(
        "from_page", "to_page", moves_c.alias("moves"), visits_c.alias("visits"),
        F.when(visits_c > 0, moves_c / visits_c).cast("double").alias("rate"),
    )


PAGE_CONVERSION_SQL = """
WITH d AS (SELECT DISTINCT * FROM visit_action),
l AS (SELECT page_id, lag(page_id) OVER (PARTITION BY session_id ORDER BY action_time, page_id) AS prev FROM d),
pairs AS (SELECT * FROM (VALUES (1, 2), (2, 3), (3, 4), (4, 5), (5, 6), (6, 7)) AS t(from_page, to_page)),
mv AS (SELECT prev AS from_page, page_id AS to_page, count(*) AS moves FROM l GROUP BY ALL),
vi AS (SELECT page_id AS from_page, count(*) AS visits FROM d GROUP BY 1)
SELECT p.from_page::BIGINT AS from_page, p.to_page::BIGINT AS to_page, coalesce(mv.moves, 0) AS moves, coalesce(vi.visits, 0) AS visits,
       CASE WHEN coalesce(vi.visits, 0) > 0 THEN coalesce(mv.moves, 0)::DOUBLE / vi.visits END AS rate
FROM pairs p LEFT JOIN mv ON mv.from_page = p.from_page AND mv.to_page = p.to_page LEFT JOIN vi ON vi.from_page = p.from_page
"""


def share_remark(entries: Column, shown: int = 2) -> Column:
    """Text of the top labels' shares: ``'A 52%, B 30%, other 18%'``.

    ``entries`` is an array of ``struct(n, label)`` sorted by n descending, label
    ascending, plus the total; shares are truncated percentages and ``other``
    is what the shown shares leave of 100.
    """
    total = F.aggregate(entries, F.lit(0).cast("long"), lambda a, e: a + e["n"])
    top = F.slice(entries, 1, shown)
    pct = F.transform(top, lambda e: F.floor(e["n"] * 100 / total))
    text = F.array_join(
        F.transform(F.arrays_zip(top.alias("e"), pct.alias("p")), lambda z: F.concat(z["e"]["label"], F.lit(" "), z["p"].cast("string"), F.lit("%"))),
        ", ",
    )
    rest = F.lit(100) - F.aggregate(pct, F.lit(0).cast("long"), lambda a, p: a + p)
    return F.when(F.size(entries) > shown, F.concat(text, F.lit(", other "), rest.cast("string"), F.lit("%"))).otherwise(text)


def area_top_products(actions: DataFrame, cities: DataFrame, n: int = 3) -> DataFrame:
    """The ``n`` most clicked products per area (ties kept), each with its top-two city share remark."""
    clicks = actions.where(F.col("click_product_id") != ABSENT_ID).select(
        F.col("click_product_id").alias("product_id"), "city_id"
    )
    # City info is a small fixed dimension.
    d = clicks.join(F.broadcast(cities), "city_id")
    per_city = d.groupBy("area", "product_id", "city_name").agg(F.count(F.lit(1)).alias("n"))
    per_product = per_city.groupBy("area", "product_id").agg(
        F.sum("n").cast("long").alias("clicks"),
        F.array_sort(
            F.collect_list(F.struct(F.col("n"), F.col("city_name").alias("label"))),
            lambda a, b: F.when(a["n"] > b["n"], -1).when(a["n"] < b["n"], 1)
            .when(a["label"] < b["label"], -1).when(a["label"] > b["label"], 1).otherwise(0),
        ).alias("cities"),
    )
    ranked = top_n(per_product, ["area"], [F.col("clicks").desc()], n, ties=True)
    return ranked.select("area", "product_id", "clicks", "rank", share_remark(F.col("cities")).alias("city_remark"))


AREA_TOP_PRODUCTS_SQL = """
WITH d AS (SELECT c.area, v.click_product_id AS product_id, c.city_name FROM visit_action v JOIN city_info c USING (city_id)
           WHERE v.click_product_id <> -1),
pc AS (SELECT area, product_id, city_name, count(*) AS n FROM d GROUP BY ALL),
pp AS (SELECT area, product_id, sum(n)::BIGINT AS clicks, count(*) AS ncity FROM pc GROUP BY ALL),
r AS (SELECT *, rank() OVER (PARTITION BY area ORDER BY clicks DESC) AS rk FROM pp),
top2 AS (SELECT pc.area, pc.product_id, pc.city_name, pc.n,
                row_number() OVER (PARTITION BY pc.area, pc.product_id ORDER BY pc.n DESC, pc.city_name) AS i FROM pc),
txt AS (SELECT t.area, t.product_id,
               string_agg(t.city_name || ' ' || CAST(floor(t.n * 100 / p.clicks) AS BIGINT) || '%', ', ' ORDER BY t.i) AS shown,
               sum(CAST(floor(t.n * 100 / p.clicks) AS BIGINT)) AS sp, max(p.ncity) AS ncity
        FROM top2 t JOIN pp p USING (area, product_id) WHERE t.i <= 2 GROUP BY ALL)
SELECT r.area, r.product_id, r.clicks, CAST(r.rk AS INTEGER) AS rank,
       CASE WHEN txt.ncity > 2 THEN txt.shown || ', other ' || CAST(100 - txt.sp AS BIGINT) || '%' ELSE txt.shown END AS city_remark
FROM r JOIN txt USING (area, product_id) WHERE r.rk <= 3
"""

TRAILING_AS_OF = "2025-09-08"
TRAILING_DAYS = (3, 7, 30)


def trailing_activity(actions: DataFrame, as_of: str = TRAILING_AS_OF, days: tuple[int, ...] = TRAILING_DAYS) -> DataFrame:
    """Clicks and distinct users per product in trailing periods before ``as_of`` (bounds included).

    A user counts in a period when their most recent click is inside it, so
    clicks are first reduced per (product, user) to per-period click counts and
    the most recent day; the second aggregation counts users by comparing that
    day with each bound.  Both steps combine map-side and no row is expanded
    per distinct count.
    """
    d = actions.where(F.col("click_product_id") != ABSENT_ID).select(
        F.col("click_product_id").alias("product_id"),
        "user_id",
        F.datediff(F.lit(as_of).cast("date"), F.try_to_date(F.col("date"), "yyyy-MM-dd")).alias("d"),
    )
    d = d.where(F.col("d").between(0, max(days)))
    per_user = d.groupBy("product_id", "user_id").agg(
        F.min("d").alias("recent"), *[F.count_if(F.col("d") <= n).alias(f"v{n}") for n in days]
    )
    aggs = []
    for n in days:
        recent_inside = F.col("recent") <= n
        users = F.count_if(recent_inside & F.col("user_id").isNotNull())
        aggs += [F.sum(f"v{n}").cast("long").alias(f"visits_{n}"), users.alias(f"users_{n}")]
    return per_user.groupBy("product_id").agg(*aggs)


TRAILING_ACTIVITY_SQL = """
WITH d AS (SELECT click_product_id AS product_id, user_id, DATE '2025-09-08' - TRY_CAST(date AS DATE) AS d FROM visit_action
           WHERE click_product_id <> -1)
SELECT product_id,
       count(*) FILTER (WHERE d <= 3) AS visits_3, count(DISTINCT user_id) FILTER (WHERE d <= 3) AS users_3,
       count(*) FILTER (WHERE d <= 7) AS visits_7, count(DISTINCT user_id) FILTER (WHERE d <= 7) AS users_7,
       count(*) AS visits_30, count(DISTINCT user_id) AS users_30
FROM d WHERE d BETWEEN 0 AND 30 GROUP BY product_id
"""


VISIT_ACTION_CLEAN_SQL = """
WITH v AS (
  SELECT *, try_strptime(action_time, '%Y-%m-%d %H:%M:%S') AS ts,
         CASE WHEN order_category_ids <> 'null' THEN list_transform(string_split(order_category_ids, ','), lambda t: TRY_CAST(t AS BIGINT)) END AS oc,
         CASE WHEN order_product_ids <> 'null' THEN list_transform(string_split(order_product_ids, ','), lambda t: TRY_CAST(t AS BIGINT)) END AS op,
         CASE WHEN pay_category_ids <> 'null' THEN list_transform(string_split(pay_category_ids, ','), lambda t: TRY_CAST(t AS BIGINT)) END AS pc,
         CASE WHEN pay_product_ids <> 'null' THEN list_transform(string_split(pay_product_ids, ','), lambda t: TRY_CAST(t AS BIGINT)) END AS pp,
         (CASE WHEN search_keyword <> 'null' THEN 1 ELSE 0 END + CASE WHEN click_category_id <> -1 THEN 1 ELSE 0 END
          + CASE WHEN order_category_ids <> 'null' THEN 1 ELSE 0 END + CASE WHEN pay_category_ids <> 'null' THEN 1 ELSE 0 END) AS kinds
  FROM visit_action
), f AS (
  SELECT *, coalesce(NOT list_contains(list_transform(oc, lambda x: x IS NULL), true), true) AS oc_ok,
            coalesce(NOT list_contains(list_transform(op, lambda x: x IS NULL), true), true) AS op_ok,
            coalesce(NOT list_contains(list_transform(pc, lambda x: x IS NULL), true), true) AS pc_ok,
            coalesce(NOT list_contains(list_transform(pp, lambda x: x IS NULL), true), true) AS pp_ok
  FROM v
)
SELECT session_id, user_id, page_id, ts AS action_ts, city_id,
       CASE WHEN search_keyword <> 'null' THEN 'search' WHEN click_category_id <> -1 THEN 'click'
            WHEN order_category_ids <> 'null' THEN 'order' WHEN pay_category_ids <> 'null' THEN 'pay' END AS kind,
       CASE WHEN search_keyword <> 'null' THEN search_keyword END AS keyword,
       CASE WHEN click_category_id <> -1 THEN click_category_id END AS click_category_id,
       CASE WHEN click_product_id <> -1 THEN click_product_id END AS click_product_id,
       CASE WHEN oc_ok THEN oc END AS order_category_ids, CASE WHEN op_ok THEN op END AS order_product_ids,
       CASE WHEN pc_ok THEN pc END AS pay_category_ids, CASE WHEN pp_ok THEN pp END AS pay_product_ids,
       coalesce(kinds = 1 AND ts IS NOT NULL AND CAST(ts AS DATE) = TRY_CAST(date AS DATE) AND oc_ok AND op_ok AND pc_ok AND pp_ok
                AND coalesce(len(oc) = len(op), oc IS NULL AND op IS NULL) AND coalesce(len(pc) = len(pp), pc IS NULL AND pp IS NULL), false) AS valid
FROM f
"""


def session_paths(actions: DataFrame) -> DataFrame:
    """Each session's page path as ``'3>4>4>9'`` with its length and time span."""
    d = actions.distinct()
    steps = F.sort_array(F.collect_list(F.struct("action_time", "page_id")))
    out = d.groupBy("session_id").agg(
        F.min("user_id").alias("user_id"),
        F.count(F.lit(1)).alias("actions"),
        F.min("action_time").alias("_first"),
        F.max("action_time").alias("_last"),
        steps.alias("_steps"),
    )
    return out.select(
        "session_id",
        "user_id",
        "actions",
        F.try_to_timestamp(F.col("_first"), F.lit("yyyy-MM-dd HH:mm:ss")).alias("first_ts"),
        F.try_to_timestamp(F.col("_last"), F.lit("yyyy-MM-dd HH:mm:ss")).alias("last_ts"),
        F.array_join(F.transform("_steps", lambda s: s["page_id"].cast("string")), ">").alias("path"),
    )


SESSION_PATHS_SQL = """
WITH d AS (SELECT DISTINCT * FROM visit_action)
SELECT session_id, min(user_id) AS user_id, count(*) AS actions,
       try_strptime(min(action_time), '%Y-%m-%d %H:%M:%S') AS first_ts, try_strptime(max(action_time), '%Y-%m-%d %H:%M:%S') AS last_ts,
       string_agg(CAST(page_id AS VARCHAR), '>' ORDER BY action_time, page_id) AS path
FROM d GROUP BY session_id
"""


def _actions(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "visit_action")


def register_word_splitter(spark: SparkSession, name: str = "split_words") -> None:
    """Make the word splitter callable from SQL as a table function.

    It gives the distinct lower-case words of a text that is split at spaces.
    ``FROM t, LATERAL split_words(text)`` drops rows without words;
    ``FROM t LEFT JOIN LATERAL split_words(text) ON true`` keeps them with a null
    word.  Without ``ON true``, Spark drops them there, too.
    """
    words = "array_distinct(filter(split(lower(text), ' '), w -> w <> ''))"
    spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {name}(text STRING) RETURNS TABLE(word STRING) RETURN SELECT explode({words})")


def hot_search_words(actions: DataFrame) -> DataFrame:
    """Searches and searching users of every word on each day, ranked by searches; ties share a rank."""
    spark = actions.sparkSession
    register_word_splitter(spark)
    searches = actions.where(_text("search_keyword").isNotNull()).select("date", "user_id", "search_keyword")
    found = spark.sql("SELECT date, user_id, word FROM {searches}, LATERAL split_words(search_keyword)", searches=searches)
    per_user = found.groupBy("date", "word", "user_id").agg(F.count(F.lit(1)).alias("searches"))
    words = per_user.groupBy("date", "word").agg(F.sum("searches").alias("searches"), F.count(F.lit(1)).alias("users"))
    return rank_in_group(words, ["date"], "searches").select("date", "word", "searches", "users", "rank")


HOT_SEARCH_WORDS_SQL = """
WITH k AS (SELECT date, user_id, list_distinct(list_filter(string_split(lower(search_keyword), ' '), lambda w: w <> '')) AS words
           FROM visit_action WHERE search_keyword <> 'null'),
w AS (SELECT date, user_id, unnest(words) AS word FROM k),
c AS (SELECT date, word, count(*) AS searches, count(DISTINCT user_id) AS users FROM w GROUP BY ALL)
SELECT date, word, searches, users, CAST(rank() OVER (PARTITION BY date ORDER BY searches DESC) AS INTEGER) AS rank FROM c
"""


def landing_exit_pages(actions: DataFrame) -> DataFrame:
    """Per page: actions, sessions that begin or end there, sessions of one action, and the exit rate.

    A session's first and last page are the least and greatest (time, page), which one aggregation finds without a sort.
    """
    pages = actions.distinct().groupBy("session_id", "page_id").agg(F.count(F.lit(1)).alias("actions"), F.min("action_time").alias("first"), F.max("action_time").alias("last"))
    ends = pages.groupBy("session_id").agg(
        F.min(F.struct("first", "page_id"))["page_id"].alias("entry"), F.max(F.struct("last", "page_id"))["page_id"].alias("exit"), F.sum("actions").alias("n")
    )

    def role(page: str, entries: int) -> Column:
        single = F.when(F.col("n") == 1, entries).otherwise(0)
        return F.struct(F.col(page).alias("page_id"), F.lit(0).alias("actions"), F.lit(entries).alias("entries"), F.lit(1 - entries).alias("exits"), single.alias("single"))

    rows = pages.select("page_id", "actions", *[F.lit(0).alias(c) for c in ("entries", "exits", "single")]).unionByName(ends.select(F.inline(F.array(role("entry", 1), role("exit", 0)))))
    d = rows.groupBy("page_id").agg(*[F.sum(c).alias(c) for c in ("actions", "entries", "exits", "single")])
    return d.withColumn("exit_rate", F.col("exits") / F.col("actions"))


LANDING_EXIT_PAGES_SQL = """
WITH a AS (SELECT DISTINCT * FROM visit_action),
o AS (SELECT page_id, row_number() OVER w AS r, count(*) OVER (PARTITION BY session_id) AS n FROM a WINDOW w AS (PARTITION BY session_id ORDER BY action_time, page_id))
SELECT page_id, count(*) AS actions, count_if(r = 1)::BIGINT AS entries, count_if(r = n)::BIGINT AS exits, count_if(n = 1)::BIGINT AS single, count_if(r = n) / count(*) AS exit_rate
FROM o GROUP BY page_id
"""


def visit_action_clean_report(spark: SparkSession, base: str) -> DataFrame:
    return write_clean_actions(_actions(spark, base), run_folder(spark, "visit_action_clean"))


def hot_categories_report(spark: SparkSession, base: str) -> DataFrame:
    return hot_categories(_actions(spark, base))


def hot_category_sessions_report(spark: SparkSession, base: str) -> DataFrame:
    return hot_category_sessions(_actions(spark, base))


def page_conversion_report(spark: SparkSession, base: str) -> DataFrame:
    return page_conversion(_actions(spark, base))


def area_top_products_report(spark: SparkSession, base: str) -> DataFrame:
    return area_top_products(_actions(spark, base), read_table(spark, base, "city_info"))


def trailing_activity_report(spark: SparkSession, base: str) -> DataFrame:
    return trailing_activity(_actions(spark, base))


def session_paths_report(spark: SparkSession, base: str) -> DataFrame:
    return session_paths(_actions(spark, base))


def hot_search_words_report(spark: SparkSession, base: str) -> DataFrame:
    return hot_search_words(read_table(spark, base, "visit_action"))


def landing_exit_pages_report(spark: SparkSession, base: str) -> DataFrame:
    return landing_exit_pages(read_table(spark, base, "visit_action"))
