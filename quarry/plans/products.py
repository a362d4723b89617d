"""Reports about single products: what is viewed with them, and how their price changed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from quarry.operators.joins import pairs_within_groups
from quarry.operators.windows import neighbour_value, top_n_per_group
from quarry.plans.events import PARSED_MARKET_EVENTS_SQL, load_events
from quarry.session import run_folder
from quarry.sources.tables import read_table


#: Pairs that one task finds or ranks, about.
TASK_PAIRS = 1_000_000


def also_viewed_products(events: DataFrame, top: int = 5) -> DataFrame:
    """For each product, the ``top`` products most often viewed in the same session.

    Views without a session are left out; further views of a product in a session add
    nothing. Ties go to the smaller product id. Pairs are counted once and then read in
    both directions; long sessions are spread over tasks. The lengths of all sessions tell
    how many pairs there can be, and so how many tasks find and rank them.
    """
    views = (events.where((F.col("event_type") == "view") & F.col("user_session").isNotNull())
             .select("user_session", "product_id").distinct())
    folder = run_folder(events.sparkSession, "also_viewed_products")
    views.write.parquet(folder)
    views = events.sparkSession.read.schema(views.schema).parquet(folder)
    pairs = views.groupBy("user_session").count().agg(F.sum(F.col("count") * (F.col("count") - 1))).first()[0] or 0
    tasks = -(-pairs // TASK_PAIRS) or 1
    together = (pairs_within_groups(views, "user_session", "product_id", tasks=tasks)
                .groupBy("a", "b").agg(F.count(F.lit(1)).alias("sessions")))
    sides = F.array(F.struct(F.col("a").alias("product_id"), F.col("b").alias("other_product_id")),
                    F.struct(F.col("b").alias("product_id"), F.col("a").alias("other_product_id")))
    both = (together.select(F.explode(sides).alias("p"), "sessions").select("p.*", "sessions")
            .repartition(tasks, "product_id"))
    ranked = top_n_per_group(both, "product_id", [F.desc("sessions"), F.asc("other_product_id")], top)
    return ranked.select("product_id", "rank", "other_product_id", "sessions")


def product_price_history(events: DataFrame) -> DataFrame:
    """Each price of a product with the time from which and until which it held.

    ``events`` are parsed events. Of several prices in one second the lowest counts. A
    price that comes back starts a new row; the last one has no end. Products are
    handled day by day, and prices and times are carried over from one day to the next.
    """
    seen = (events.where(F.col("price").isNotNull()).groupBy("product_id", "event_time", "event_date")
            .agg(F.min("price").alias("price")))
    changes = neighbour_value(seen, "product_id", "event_time", "price", "event_date", "before").where(
        F.col("before").isNull() | (F.col("before") != F.col("price")))
    until = neighbour_value(changes, "product_id", "event_time", "event_time", "event_date", "valid_to", ahead=True)
    return until.select("product_id", "price", F.col("event_time").alias("valid_from"), "valid_to")


def run_also_viewed_products(spark: SparkSession, base_dir: str) -> DataFrame:
    """Five companions of every product viewed in ``market_events``."""
    return also_viewed_products(read_table(spark, base_dir, "market_events"))


def run_product_price_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Price history of every product in ``market_events``."""
    return product_price_history(load_events(spark, base_dir))


# --- DuckDB statements of the same results, over a view ``market_events`` ----

ALSO_VIEWED_PRODUCTS_SQL = """
WITH v AS (SELECT DISTINCT user_session, product_id FROM market_events
           WHERE event_type = 'view' AND user_session IS NOT NULL),
p AS (SELECT v.product_id, o.product_id AS other_product_id, count(*) AS sessions
      FROM v JOIN v o USING (user_session) WHERE v.product_id <> o.product_id GROUP BY ALL)
SELECT product_id, row_number() OVER (PARTITION BY product_id ORDER BY sessions DESC, other_product_id) AS rank,
       other_product_id, sessions
FROM p QUALIFY rank <= 5
"""

PRODUCT_PRICE_HISTORY_SQL = f"""
WITH s AS (SELECT product_id, event_time, min(price) AS price FROM ({PARSED_MARKET_EVENTS_SQL})
           WHERE price IS NOT NULL GROUP BY ALL),
c AS (SELECT *, lag(price) OVER (PARTITION BY product_id ORDER BY event_time) AS before FROM s)
SELECT product_id, price, event_time AS valid_from,
       lead(event_time) OVER (PARTITION BY product_id ORDER BY event_time) AS valid_to
FROM c WHERE before IS DISTINCT FROM price
"""
