"""What users do with products: carts left behind, paths of sessions, and what the events say about a product."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storefront.functions.events import price_decimal
from storefront.functions.time import parse_event_time

# Event types in the order in which events of the same second are read.
PATH_ORDER = ("view", "cart", "remove_from_cart", "purchase")


def _timed(log: DataFrame) -> DataFrame:
    return log.withColumn("t", parse_event_time("event_time")).withColumn("price", price_decimal())


def abandoned_carts(log: DataFrame) -> DataFrame:
    """Products whose latest cart event has no removal or purchase at or after its time.

    ``log`` holds raw rows; those without user, product or readable time are
    skipped.  Columns: ``user_id, product_id, carted_at, price``, the price being
    the highest one known at that time.
    """
    known = _timed(log).where("user_id IS NOT NULL AND product_id IS NOT NULL AND t IS NOT NULL")
    closes = F.col("event_type").isin("remove_from_cart", "purchase")
    pairs = known.where(closes | (F.col("event_type") == "cart")).groupBy("user_id", "product_id").agg(
        F.max(F.when(F.col("event_type") == "cart", F.struct("t", "price"))).alias("cart"),
        F.max(F.when(closes, F.col("t"))).alias("closed_at"),
    )
    left = pairs.where(F.col("cart").isNotNull() & (F.col("closed_at").isNull() | (F.col("closed_at") < F.col("cart.t"))))
    return left.select("user_id", "product_id", F.col("cart.t").alias("carted_at"), F.col("cart.price").alias("price"))


def session_paths(log: DataFrame) -> DataFrame:
    """Per day, how many sessions consist of each sequence of event types, with its rank among that day's paths.

    A session belongs to the day of its first event.  Ranks come from the few
    distinct session counts of a day, so no task sorts all of a day's paths.
    """
    place = F.array_position(F.array(*[F.lit(t) for t in PATH_ORDER]), F.col("event_type")).cast("int")
    events = _timed(log).where(F.col("user_session").isNotNull() & F.col("t").isNotNull() & F.col("event_type").isin(*PATH_ORDER))
    steps = F.sort_array(F.collect_list(F.struct("t", place.alias("place"), "event_type")))
    sessions = events.groupBy("user_session").agg(steps.alias("steps")).select(
        F.to_date(F.get("steps", F.lit(0))["t"]).alias("date"),
        F.array_join(F.transform("steps", lambda s: s["event_type"]), ">").alias("path"),
    )
    paths = sessions.groupBy("date", "path").agg(F.count("*").alias("sessions"))
    before = Window.partitionBy("date").orderBy(F.desc("sessions")).rowsBetween(Window.unboundedPreceding, -1)
    ranks = paths.groupBy("date", "sessions").agg(F.count("*").alias("__paths"))
    ranks = ranks.select("date", "sessions", (F.coalesce(F.sum("__paths").over(before), F.lit(0)) + 1).cast("int").alias("rank"))
    return paths.join(ranks, ["date", "sessions"]).select("date", "path", "sessions", "rank")


def product_catalogue(log: DataFrame) -> DataFrame:
    """Each product's latest known category, brand and price, and when it was first and last seen.

    A column's value comes from the latest row where it is known, unreadable
    times counting as oldest; of several at the same time, the greatest.
    """

    def latest(column: str) -> Column:
        return F.max(F.when(F.col(column).isNotNull(), F.struct("t", column)))[column].alias(column)

    columns = [latest(c) for c in ("category_id", "category_code", "brand", "price")]
    seen = [F.min("t").alias("first_seen"), F.max("t").alias("last_seen")]
    return _timed(log).where("product_id IS NOT NULL").groupBy("product_id").agg(*columns, *seen)


def cart_to_purchase_time(log: DataFrame) -> DataFrame:
    """Per category, the carts, how many of them end in a purchase, and after how many seconds.

    A cart is a distinct category, user, product and second; it leads to the first
    purchase of the product by the user at or after that second.  Times are given as
    percentiles ``p10`` to ``p90``, from sketches that every task fills and Spark merges;
    their ranks are off by a ten-thousandth at most.  Rows without user, product or
    readable time are skipped, and carts without category code, too.
    """
    known = _timed(log).where("user_id IS NOT NULL AND product_id IS NOT NULL AND t IS NOT NULL")
    carts = known.where("event_type = 'cart' AND category_code IS NOT NULL").select("category_code", "user_id", "product_id", "t")
    bought = known.where("event_type = 'purchase'").select(F.lit(None).cast("string").alias("category_code"), "user_id", "product_id", "t")
    events = carts.distinct().withColumn("bought_at", F.lit(None).cast("timestamp")).unionAll(bought.distinct().withColumn("bought_at", F.col("t")))
    # Events of the same second are peers, so a purchase in the cart's own second counts.
    later = Window.partitionBy("user_id", "product_id").orderBy("t").rangeBetween(Window.currentRow, Window.unboundedFollowing)
    waits = events.withColumn("next", F.min("bought_at").over(later)).where("category_code IS NOT NULL")
    waits = waits.withColumn("wait", F.unix_timestamp("next") - F.unix_timestamp("t"))
    shares = (10, 25, 50, 75, 90)
    found = waits.groupBy("category_code").agg(
        F.count("*").alias("carts"),
        F.count("wait").alias("purchased"),
        F.percentile_approx("wait", [s / 100 for s in shares], 10_000).alias("waits"),
    )
    return found.select("category_code", "carts", "purchased", *[F.get("waits", F.lit(i)).cast("double").alias(f"p{s}") for i, s in enumerate(shares)])


def busiest_span(log: DataFrame, seconds: int = 60) -> DataFrame:
    """Per user, the most events within any ``seconds`` consecutive seconds, and when the first such span starts.

    Columns: ``user_id, max_events, burst_start``.  Rows with an event type and a
    readable time count; NULL is a user.  Events are first counted per second.  Days
    are looked at apart, each with the first seconds of the next day, so that one very
    active user is spread over many tasks.
    """
    day = 86_400
    known = _timed(log).where("event_type IS NOT NULL AND t IS NOT NULL")
    counts = known.groupBy("user_id", F.unix_timestamp("t").alias("second")).agg(F.count("*").alias("n"))
    own = F.floor(F.col("second") / day)
    days = F.when(F.col("second") % day < seconds - 1, F.array(own, own - 1)).otherwise(F.array(own))
    spans = Window.partitionBy("user_id", "day").orderBy("second").rangeBetween(0, seconds - 1)
    sums = counts.select("user_id", "second", "n", F.explode(days).alias("day")).withColumn("events", F.sum("n").over(spans))
    # A second that also belongs to the day before sees its whole span in its own day only; there its sum is never lower.
    best = sums.groupBy("user_id").agg(F.max(F.struct("events", (-F.col("second")).alias("minus"))).alias("best"))
    return best.select("user_id", F.col("best.events").alias("max_events"), F.timestamp_seconds(-F.col("best.minus")).alias("burst_start"))
