"""Marketplace reports: category and brand rankings, price bins, hourly trends.

Functions take either raw events (reports over every row, whatever its time)
or parsed events with ``event_time`` and ``event_date`` (time-based reports).
Time ranges are half-open and always carry the matching ``event_date``
predicate, so a day-partitioned events table is pruned to the range.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from quarry.functions import (
    category_level,
    hour_of_day,
    hour_start,
    money_sum,
    price_bin,
    raw_time_prefilter,
)
from quarry.operators.windows import top_n_per_group
from quarry.plans.events import PARSED_MARKET_EVENTS_SQL, load_events, parse_market_events
from quarry.sources.tables import read_table

# Report parameters used by the stored-table jobs.
REPORT_DAY = dt.date(2023, 10, 10)
REPORT_WEEK = (dt.date(2023, 10, 9), dt.date(2023, 10, 16))
REPORT_MONTH = (dt.date(2023, 10, 1), dt.date(2023, 11, 1))
REPORT_BRAND = "zentro"


def _type_filter(df: DataFrame, event_type: str | None) -> DataFrame:
    return df if event_type is None else df.where(F.col("event_type") == event_type)


def time_range(events: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Events with ``start <= event_time < end``, both UTC midnights.

    For ranges of whole UTC days that is exactly ``start <= event_date <
    end``, so the predicate is put on ``event_date``: on a day-partitioned
    table it prunes every partition outside the range before any file is
    read, which a predicate on ``event_time`` cannot do.
    """
    return events.where((F.col("event_date") >= F.lit(start)) & (F.col("event_date") < F.lit(end)))


def top_categories(raw: DataFrame, event_type: str | None = None) -> DataFrame:
    """Rows per category code, most first; a null code is one row."""
    return (_type_filter(raw, event_type).groupBy("category_code")
            .agg(F.count(F.lit(1)).alias("view_count"))
            .orderBy(F.col("view_count").desc(), F.col("category_code").asc_nulls_first()))


def price_histogram(events: DataFrame, day: dt.date, event_type: str | None = None) -> DataFrame:
    """Distinct products per ten-unit price bin on one day.

    Bins are centred on multiples of ten (bin 10 holds [5, 15)); a product
    seen at several prices counts in each of their bins.
    """
    one_day = _type_filter(events.where(F.col("event_date") == F.lit(day)), event_type)
    return (one_day.groupBy(price_bin("price").alias("bin"))
            .agg(F.countDistinct("product_id").alias("cnt"))
            .orderBy(F.col("bin").asc_nulls_first()))


def brand_split(events: DataFrame, brand: str, start: dt.date, end: dt.date,
                event_type: str | None = None) -> DataFrame:
    """Events of one brand against all others in a time range, true first.

    A null brand counts with the others.
    """
    rows = _type_filter(time_range(events, start, end), event_type)
    is_brand = F.coalesce(F.col("brand") == F.lit(brand), F.lit(False))
    return (rows.groupBy(is_brand.alias("is_brand"))
            .agg(F.count(F.lit(1)).alias("count"))
            .orderBy(F.col("is_brand").desc()))


def hourly_sales(events: DataFrame, start: dt.date, end: dt.date,
                 event_type: str | None = None) -> DataFrame:
    """Event count and price total per UTC clock hour in a time range."""
    rows = _type_filter(time_range(events, start, end), event_type)
    return (rows.groupBy(hour_start("event_time").alias("hour_id"))
            .agg(F.count(F.lit(1)).alias("hourly_count"), money_sum("price").alias("hourly_sum"))
            .withColumn("hourly_count_graph", F.col("hourly_count") * 100)
            .orderBy("hour_id"))


def hour_of_day_profile(events: DataFrame, start: dt.date, end: dt.date,
                        event_type: str | None = None) -> DataFrame:
    """Mean hourly count and price total for each UTC hour of the day.

    Only clock hours with events enter the means. The clock-hour totals are
    one small aggregate per hour; the second aggregate runs over those.
    """
    hourly = hourly_sales(events, start, end, event_type).drop("hourly_count_graph")
    return (hourly.groupBy(hour_of_day("hour_id").alias("hour_daily"))
            .agg(F.avg("hourly_count").alias("avg_count_daily"),
                 F.avg("hourly_sum").alias("avg_sum_t_daily"))
            .withColumn("avg_count_daily_graph", F.col("avg_count_daily") * 100)
            .orderBy("hour_daily"))


def category_levels(raw: DataFrame) -> DataFrame:
    """Add ``cat_1``..``cat_3``, the first three parts of ``category_code``."""
    return raw.select("*", *[category_level("category_code", i).alias(f"cat_{i}") for i in (1, 2, 3)])


def category_hierarchy_conflicts(raw: DataFrame) -> DataFrame:
    """Second-level categories under more than one parent, with their parents' event counts.

    Codes without a second level are left out; an empty first level is a parent like others.
    """
    pairs = (raw.select(category_level("category_code", 2).alias("cat_2"), category_level("category_code", 1).alias("cat_1"))
             .where(F.col("cat_2") != "").groupBy("cat_2", "cat_1").agg(F.count(F.lit(1)).alias("events")))
    parents = Window.partitionBy("cat_2")
    return pairs.withColumn("_n", F.count(F.lit(1)).over(parents)).where("_n > 1").drop("_n")


def user_retention_cohorts(events: DataFrame) -> DataFrame:
    """Of the users first seen in a week, how many are active in each later week.

    ``events`` are parsed events; weeks start on Monday, UTC. Each user is reduced to the
    set of weeks with an event before anything is shuffled, which the calendar bounds.
    """
    week = F.date_sub("event_date", F.weekday("event_date"))
    weeks = (events.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(F.collect_set(week).alias("weeks"))
             .select(F.array_min("weeks").alias("cohort_week"), F.explode("weeks").alias("week")))
    active = (weeks.groupBy("cohort_week", F.floor(F.datediff("week", "cohort_week") / 7).cast("int").alias("weeks_since"))
              .agg(F.count(F.lit(1)).alias("users")))
    # every user of a cohort is active in its first week
    of_cohort = F.max(F.when(F.col("weeks_since") == 0, F.col("users"))).over(Window.partitionBy("cohort_week"))
    return active.withColumn("cohort_users", of_cohort).withColumn("retention", F.col("users") / F.col("cohort_users"))


def top_brands_per_category(raw: DataFrame, n: int = 3, event_type: str | None = None) -> DataFrame:
    """The ``n`` brands with most events within each second-level category.

    Counts are per (cat_1, cat_2, brand), but ranking is within ``cat_2``
    across all its parents, with brand then cat_1 as tie-breaks. Null and
    ``'null'`` brands are left out; a null ``cat_2`` is ranked as a value.
    The count is aggregated before the window, so the window sees one row
    per group, not per event.
    """
    rows = _type_filter(raw, event_type).where(
        F.col("brand").isNotNull() & (F.col("brand") != F.lit("null")))
    counted = (category_levels(rows).groupBy("cat_1", "cat_2", "brand")
               .agg(F.count(F.lit(1)).alias("views")))
    ranked = top_n_per_group(counted, ["cat_2"],
                             [F.col("views").desc(), F.col("brand").asc(), F.col("cat_1").asc()], n)
    return ranked.select("cat_1", "cat_2", "brand", "views", "rank")


def category_funnel(raw: DataFrame) -> DataFrame:
    """Per category: views, carts, removals, purchases and purchase revenue.

    One pass with conditional counts; the category code shown is the
    smallest non-null one seen with the id.
    """
    t = F.col("event_type")
    return (raw.groupBy("category_id")
            .agg(F.min("category_code").alias("category_code"),
                 F.count_if(t == "view").alias("views"),
                 F.count_if(t == "cart").alias("carts"),
                 F.count_if(t == "remove_from_cart").alias("removals"),
                 F.count_if(t == "purchase").alias("purchases"),
                 F.coalesce(money_sum(F.when(t == "purchase", F.col("price"))), F.lit(0.0))
                 .alias("revenue")))


def top_products_per_day(events: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` most viewed products of each event date, ranks without gaps."""
    views = (events.where(F.col("event_type") == "view")
             .groupBy("event_date", "product_id").agg(F.count(F.lit(1)).alias("views")))
    ranked = top_n_per_group(views, ["event_date"],
                             [F.col("views").desc(), F.col("product_id").asc()], n)
    return ranked.select("event_date", "rank", "product_id", "views")


def daily_brand_revenue(events: DataFrame) -> DataFrame:
    """Purchases and revenue per event date and brand (null is a brand)."""
    return (events.where(F.col("event_type") == "purchase")
            .groupBy("event_date", "brand")
            .agg(F.count(F.lit(1)).alias("purchases"), money_sum("price").alias("revenue")))


def session_summary(events: DataFrame) -> DataFrame:
    """One row per shopping session with counts and first and last times."""
    return (events.where(F.col("user_session").isNotNull())
            .groupBy("user_session")
            .agg(F.min("user_id").alias("user_id"),
                 F.count(F.lit(1)).alias("events"),
                 F.countDistinct("product_id").alias("products"),
                 F.count_if(F.col("event_type") == "purchase").alias("purchases"),
                 F.min("event_time").alias("first_event"),
                 F.max("event_time").alias("last_event")))


def key_value_sums(pairs: DataFrame, key: str, value: str) -> DataFrame:
    """Sum of values per key over key/value pairs; null if all are null."""
    return pairs.groupBy(key).agg(F.sum(value).alias("total"))


def purchase_totals(raw: DataFrame) -> DataFrame:
    """Purchase price totals per product, as a key/value reduction."""
    pairs = raw.where(F.col("event_type") == "purchase").select(
        "product_id", F.col("price").cast("decimal(20,2)").alias("price"))
    return key_value_sums(pairs, "product_id", "price").select(
        "product_id", F.col("total").cast("double").alias("total"))


# --- jobs over stored tables ------------------------------------------------

def _raw(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "market_events")


def _events_between(spark: SparkSession, base_dir: str, start: dt.date, end: dt.date) -> DataFrame:
    raw = _raw(spark, base_dir).where(raw_time_prefilter("event_time", start, end))
    return parse_market_events(raw)


def run_top_categories(spark: SparkSession, base_dir: str) -> DataFrame:
    """Category codes ranked by number of events."""
    return top_categories(_raw(spark, base_dir))


def run_top_viewed_categories(spark: SparkSession, base_dir: str) -> DataFrame:
    """Category codes ranked by number of views."""
    return top_categories(_raw(spark, base_dir), "view")


def run_price_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct products per price bin on the report day."""
    events = _events_between(spark, base_dir, REPORT_DAY, REPORT_DAY + dt.timedelta(days=1))
    return price_histogram(events, REPORT_DAY)


def run_price_histogram_views(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct viewed products per price bin on the report day."""
    events = _events_between(spark, base_dir, REPORT_DAY, REPORT_DAY + dt.timedelta(days=1))
    return price_histogram(events, REPORT_DAY, "view")


def run_brand_split(spark: SparkSession, base_dir: str) -> DataFrame:
    """The report brand against all others over the report month."""
    return brand_split(_events_between(spark, base_dir, *REPORT_MONTH), REPORT_BRAND, *REPORT_MONTH)


def run_hourly_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hourly events and price totals over the report week."""
    return hourly_sales(_events_between(spark, base_dir, *REPORT_WEEK), *REPORT_WEEK)


def run_hourly_purchases(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hourly purchases and revenue over the report week."""
    return hourly_sales(_events_between(spark, base_dir, *REPORT_WEEK), *REPORT_WEEK, "purchase")


def run_hour_of_day_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hour-of-day means over the report month."""
    return hour_of_day_profile(_events_between(spark, base_dir, *REPORT_MONTH), *REPORT_MONTH)


def run_purchase_brand_split(spark: SparkSession, base_dir: str) -> DataFrame:
    """The report brand against all others among the purchases of the report month."""
    return brand_split(_events_between(spark, base_dir, *REPORT_MONTH), REPORT_BRAND, *REPORT_MONTH, "purchase")


def run_purchase_hour_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hour-of-day means of purchases over the report month."""
    return hour_of_day_profile(_events_between(spark, base_dir, *REPORT_MONTH), *REPORT_MONTH, "purchase")


def run_top_viewed_brands_per_category(spark: SparkSession, base_dir: str) -> DataFrame:
    """Top three brands by views per second-level category."""
    return top_brands_per_category(_raw(spark, base_dir), event_type="view")


def run_category_hierarchy_conflicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ambiguous second-level categories of ``market_events``."""
    return category_hierarchy_conflicts(read_table(spark, base_dir, "market_events"))


def run_user_retention_cohorts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Weekly retention of the users in ``market_events``."""
    return user_retention_cohorts(load_events(spark, base_dir))


def run_category_levels(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw events with their three category levels."""
    return category_levels(_raw(spark, base_dir))


def run_top_brands_per_category(spark: SparkSession, base_dir: str) -> DataFrame:
    """Top three brands per second-level category."""
    return top_brands_per_category(_raw(spark, base_dir))


def run_category_funnel(spark: SparkSession, base_dir: str) -> DataFrame:
    """Event-type funnel and revenue per category."""
    return category_funnel(_raw(spark, base_dir))


def run_top_products_per_day(spark: SparkSession, base_dir: str) -> DataFrame:
    """Five most viewed products per event date."""
    return top_products_per_day(parse_market_events(_raw(spark, base_dir)))


def run_daily_brand_revenue(spark: SparkSession, base_dir: str) -> DataFrame:
    """Purchases and revenue per date and brand."""
    return daily_brand_revenue(parse_market_events(_raw(spark, base_dir)))


def run_session_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """One summary row per shopping session."""
    return session_summary(parse_market_events(_raw(spark, base_dir)))


def run_key_value_sums(spark: SparkSession, base_dir: str) -> DataFrame:
    """Purchase totals per product."""
    return purchase_totals(_raw(spark, base_dir))



# --- DuckDB statements of the same results, over a view ``market_events`` ----

TOP_CATEGORIES_SQL = """
SELECT category_code, count(*) AS view_count FROM market_events GROUP BY ALL
"""

TOP_VIEWED_CATEGORIES_SQL = """
SELECT category_code, count(*) AS view_count FROM market_events
WHERE event_type = 'view' GROUP BY ALL
"""

PRICE_HISTOGRAM_SQL = f"""
SELECT round(price, -1)::DOUBLE AS bin, count(DISTINCT product_id) AS cnt
FROM ({PARSED_MARKET_EVENTS_SQL}) WHERE event_date = DATE '2023-10-10' GROUP BY ALL
"""

PRICE_HISTOGRAM_VIEWS_SQL = f"""
SELECT round(price, -1)::DOUBLE AS bin, count(DISTINCT product_id) AS cnt
FROM ({PARSED_MARKET_EVENTS_SQL})
WHERE event_date = DATE '2023-10-10' AND event_type = 'view' GROUP BY ALL
"""

BRAND_SPLIT_SQL = f"""
SELECT coalesce(brand = 'zentro', false) AS is_brand, count(*) AS count
FROM ({PARSED_MARKET_EVENTS_SQL})
WHERE event_time >= TIMESTAMP '2023-10-01 00:00:00' AND event_time < TIMESTAMP '2023-11-01 00:00:00'
GROUP BY ALL
"""

HOURLY_SALES_SQL = f"""
SELECT date_trunc('hour', event_time) AS hour_id, count(*) AS hourly_count,
       sum(price::DECIMAL(20, 2))::DOUBLE AS hourly_sum, count(*) * 100 AS hourly_count_graph
FROM ({PARSED_MARKET_EVENTS_SQL})
WHERE event_time >= TIMESTAMP '2023-10-09 00:00:00' AND event_time < TIMESTAMP '2023-10-16 00:00:00'
GROUP BY ALL
"""

HOURLY_PURCHASES_SQL = f"""
SELECT date_trunc('hour', event_time) AS hour_id, count(*) AS hourly_count,
       sum(price::DECIMAL(20, 2))::DOUBLE AS hourly_sum, count(*) * 100 AS hourly_count_graph
FROM ({PARSED_MARKET_EVENTS_SQL})
WHERE event_time >= TIMESTAMP '2023-10-09 00:00:00' AND event_time < TIMESTAMP '2023-10-16 00:00:00'
  AND event_type = 'purchase'
GROUP BY ALL
"""

HOUR_OF_DAY_PROFILE_SQL = f"""
WITH hourly AS (
  SELECT date_trunc('hour', event_time) AS h, count(*) AS c, sum(price::DECIMAL(20, 2))::DOUBLE AS s
  FROM ({PARSED_MARKET_EVENTS_SQL})
  WHERE event_time >= TIMESTAMP '2023-10-01 00:00:00' AND event_time < TIMESTAMP '2023-11-01 00:00:00'
  GROUP BY ALL)
SELECT hour(h)::INT AS hour_daily, avg(c) AS avg_count_daily, avg(s) AS avg_sum_t_daily,
       avg(c) * 100 AS avg_count_daily_graph
FROM hourly GROUP BY ALL
"""

PURCHASE_BRAND_SPLIT_SQL = BRAND_SPLIT_SQL.replace("GROUP BY", "AND event_type = 'purchase' GROUP BY")

PURCHASE_HOUR_PROFILE_SQL = HOUR_OF_DAY_PROFILE_SQL.replace(
    "  GROUP BY ALL)", "  AND event_type = 'purchase' GROUP BY ALL)")

CATEGORY_LEVELS_SQL = """
SELECT *, split_part(category_code, '.', 1) AS cat_1, split_part(category_code, '.', 2) AS cat_2,
       split_part(category_code, '.', 3) AS cat_3
FROM market_events
"""

TOP_BRANDS_PER_CATEGORY_SQL = """
WITH counted AS (
  SELECT split_part(category_code, '.', 1) AS cat_1, split_part(category_code, '.', 2) AS cat_2,
         brand, count(*) AS views
  FROM market_events WHERE brand IS NOT NULL AND brand <> 'null' GROUP BY ALL),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY cat_2 ORDER BY views DESC, brand, cat_1)::INT AS rank
  FROM counted)
SELECT cat_1, cat_2, brand, views, rank FROM ranked WHERE rank <= 3
"""

TOP_VIEWED_BRANDS_PER_CATEGORY_SQL = TOP_BRANDS_PER_CATEGORY_SQL.replace(
    "WHERE brand", "WHERE event_type = 'view' AND brand")

CATEGORY_FUNNEL_SQL = """
SELECT category_id, min(category_code) AS category_code,
       count(*) FILTER (WHERE event_type = 'view') AS views,
       count(*) FILTER (WHERE event_type = 'cart') AS carts,
       count(*) FILTER (WHERE event_type = 'remove_from_cart') AS removals,
       count(*) FILTER (WHERE event_type = 'purchase') AS purchases,
       coalesce(sum(price::DECIMAL(20, 2)) FILTER (WHERE event_type = 'purchase'), 0)::DOUBLE AS revenue
FROM market_events GROUP BY ALL
"""

TOP_PRODUCTS_PER_DAY_SQL = f"""
WITH v AS (
  SELECT event_date, product_id, count(*) AS views FROM ({PARSED_MARKET_EVENTS_SQL})
  WHERE event_type = 'view' GROUP BY ALL),
r AS (
  SELECT *, row_number() OVER (PARTITION BY event_date ORDER BY views DESC, product_id)::INT AS rank
  FROM v)
SELECT event_date, rank, product_id, views FROM r WHERE rank <= 5
"""

DAILY_BRAND_REVENUE_SQL = f"""
SELECT event_date, brand, count(*) AS purchases, sum(price::DECIMAL(20, 2))::DOUBLE AS revenue
FROM ({PARSED_MARKET_EVENTS_SQL}) WHERE event_type = 'purchase' GROUP BY ALL
"""

SESSION_SUMMARY_SQL = f"""
SELECT user_session, min(user_id) AS user_id, count(*) AS events,
       count(DISTINCT product_id) AS products,
       count(*) FILTER (WHERE event_type = 'purchase') AS purchases,
       min(event_time) AS first_event, max(event_time) AS last_event
FROM ({PARSED_MARKET_EVENTS_SQL}) WHERE user_session IS NOT NULL GROUP BY ALL
"""

KEY_VALUE_SUMS_SQL = """
SELECT product_id, sum(price::DECIMAL(20, 2))::DOUBLE AS total
FROM market_events WHERE event_type = 'purchase' GROUP BY ALL
"""

CATEGORY_HIERARCHY_CONFLICTS_SQL = """
WITH p AS (SELECT split_part(category_code, '.', 2) AS cat_2, split_part(category_code, '.', 1) AS cat_1,
                  count(*) AS events
           FROM market_events WHERE split_part(category_code, '.', 2) <> '' GROUP BY ALL)
SELECT * FROM p WHERE cat_2 IN (SELECT cat_2 FROM p GROUP BY cat_2 HAVING count(*) > 1)
"""

USER_RETENTION_COHORTS_SQL = f"""
WITH a AS (SELECT DISTINCT user_id, CAST(date_trunc('week', event_time) AS DATE) AS week
           FROM ({PARSED_MARKET_EVENTS_SQL}) WHERE user_id IS NOT NULL),
c AS (SELECT *, min(week) OVER (PARTITION BY user_id) AS cohort_week FROM a),
g AS (SELECT cohort_week, (week - cohort_week) // 7 AS weeks_since, count(*) AS users FROM c GROUP BY ALL)
SELECT cohort_week, weeks_since, users, max(users) OVER w AS cohort_users, users / max(users) OVER w AS retention
FROM g WINDOW w AS (PARTITION BY cohort_week)
"""
