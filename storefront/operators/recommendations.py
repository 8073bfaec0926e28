"""Which products belong together: products with common buyers, and products that a user may buy next."""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.recommendation import ALS
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storefront.session import checkpoint_root, work_path

# Products of one user that are paired in one step; users with more are split.
BASKET = 256

# How much an event says about a user's liking for a product.
WEIGHTS = {"view": 1.0, "cart": 4.0, "purchase": 8.0}

# Factors per user and product, rounds of fitting, and products searched at a time (their factors go to every task).
RANK, ROUNDS, PRODUCTS = 24, 8, 100_000

# Scores are rounded, so bounds on them leave some room.
ROUNDING = 1.0001


def _purchases(log: DataFrame) -> DataFrame:
    bought = log.where("event_type = 'purchase' AND user_id IS NOT NULL AND product_id IS NOT NULL")
    return bought.select("user_id", "product_id").distinct()


def also_bought(log: DataFrame, k: int = 10, basket: int = BASKET) -> DataFrame:
    """For each product, the ``k`` other products that most of its buyers also bought.

    Columns: ``product_id, position, other_product_id, shared_buyers, buyers``;
    equal numbers of shared buyers are ordered by product.

    A user's products are paired in squares of ``basket`` times ``basket``, each
    with a join key of its own.  Someone who bought every product thus costs
    many small steps on many machines instead of one huge step on one.
    """
    bought = _purchases(log)
    sizes = bought.groupBy("user_id").agg(F.ceil(F.count("*") / basket).cast("int").alias("parts"))
    dealt = bought.join(sizes, "user_id").withColumn("part", F.pmod(F.xxhash64("product_id"), F.col("parts")).cast("int"))
    others = F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    rows = dealt.select("user_id", "product_id", F.col("part").alias("row"), others.alias("column"))
    columns = dealt.select("user_id", F.col("product_id").alias("other_product_id"), others.alias("row"), F.col("part").alias("column"))
    # Each pair of products once; the other direction has the same number.
    pairs = rows.join(columns, ["user_id", "row", "column"]).where("product_id < other_product_id")
    shared = pairs.groupBy("product_id", "other_product_id").agg(F.count("*").alias("shared_buyers"))
    both = F.explode(F.array(F.struct("product_id", "other_product_id"), F.struct(F.col("other_product_id").alias("product_id"), F.col("product_id").alias("other_product_id"))))
    directed = shared.select(both.alias("pair"), "shared_buyers").select("pair.*", "shared_buyers")
    best = Window.partitionBy("product_id").orderBy(F.desc("shared_buyers"), "other_product_id")
    top = directed.withColumn("position", F.row_number().over(best)).where(F.col("position") <= k)
    buyers = bought.groupBy("product_id").agg(F.count("*").alias("buyers"))
    return top.join(buyers, "product_id").select("product_id", "position", "other_product_id", "shared_buyers", "buyers")


def _weight() -> Column:
    return reduce(lambda rest, kind: F.when(F.col("event_type") == kind, WEIGHTS[kind]).otherwise(rest), WEIGHTS, F.lit(0.0))


def _shared(products: DataFrame) -> tuple[np.ndarray, ...]:
    """Products with their factors, the longest factors first, in the form that tasks search."""
    rows = products.select("id", "features").toArrow()
    ids = rows.column("id").to_numpy().astype(np.int64)
    factors = rows.column("features").combine_chunks().flatten().to_numpy().astype(np.float32).reshape(len(ids), RANK)
    lengths = np.linalg.norm(factors.astype(np.float64), axis=1)
    order = np.lexsort((ids, -lengths))
    return ids[order], factors[order], lengths[order], np.argsort(ids[order])


def _best_products(batch: pa.RecordBatch, shared: tuple[np.ndarray, ...], k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` best products of each user in a batch of ``user_id, features, bought, least``, and their scores.

    A score is at most the product of both factors' lengths.  Products come with the
    longest factors first, so a user is done once no later one can beat the ``k`` found
    or the score ``least``.  Missing ones have the score minus infinity.
    """
    ids, factors, lengths, by_id = shared
    users = batch.column(1).flatten().to_numpy().astype(np.float32).reshape(len(batch), RANK)
    reach = np.linalg.norm(users.astype(np.float64), axis=1) * ROUNDING
    least = batch.column(3).to_numpy()
    # Where the products already bought stand among all products.
    owner, own = pc.list_parent_indices(batch.column(2)).to_numpy(), batch.column(2).flatten().to_numpy()
    at = by_id[np.minimum(np.searchsorted(ids, own, sorter=by_id), len(ids) - 1)]
    owner, at = owner[ids[at] == own], at[ids[at] == own]
    best, scores = np.zeros((len(batch), k), np.int64), np.full((len(batch), k), -np.inf, np.float32)
    start, step = 0, 256
    while start < len(ids):
        going = np.flatnonzero(reach * lengths[start] > np.maximum(scores[:, -1], least))
        if not len(going):
            break
        end = min(start + step, len(ids))
        liking = users[going] @ factors[start:end].T
        row = np.full(len(batch), -1)
        row[going] = np.arange(len(going))
        taken = (at >= start) & (at < end) & (row[owner] >= 0)
        liking[row[owner[taken]], at[taken] - start] = -np.inf
        liking = np.hstack([scores[going], liking])
        found = np.hstack([best[going], np.broadcast_to(ids[start:end], (len(going), end - start))])
        top = np.argsort(-liking, axis=1, kind="stable")[:, :k]
        scores[going], best[going] = np.take_along_axis(liking, top, 1), np.take_along_axis(found, top, 1)
        start, step = end, min(2 * step, 8192)
    return best, scores


def _search(users: DataFrame, products: DataFrame, k: int) -> DataFrame:
    """Per user, the best of ``products`` as ``found``, best first, and the ``k``-th score as ``least``."""
    shared = users.sparkSession.sparkContext.broadcast(_shared(products))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, len(whole), 512):
                batch = whole.slice(start, 512)
                best, scores = _best_products(batch, shared.value, k)
                real = scores > -np.inf
                ends = pa.array(np.concatenate([[0], np.cumsum(real.sum(axis=1))]), pa.int32())
                pairs = pa.StructArray.from_arrays([pa.array(best[real]), pa.array(scores[real].astype(float))], ["product_id", "score"])
                least = np.maximum(scores[:, -1], batch.column(3).to_numpy())
                columns = [batch.column(0), batch.column(1), batch.column(2), pa.array(least), pa.ListArray.from_arrays(ends, pairs)]
                yield pa.RecordBatch.from_arrays(columns, ["user_id", "features", "bought", "least", "found"])

    schema = "user_id long, features array<float>, bought array<long>, least double, found array<struct<product_id: long, score: double>>"
    return users.select("user_id", "features", "bought", "least").mapInArrow(search, schema)


def recommend(log: DataFrame, k: int = 10, block: int = PRODUCTS) -> DataFrame:
    """For each user, the ``k`` products never bought that a factor model of all users' behaviour ranks highest.

    Columns: ``user_id, position, product_id, score``.  Views, carts and purchases
    count with `WEIGHTS`, repeated ones less and less.  User and product ids must fit
    32 bits.  Users and products are fitted by alternating least squares.

    The lists are those that scoring every product for every user would give, but most
    products are ruled out unscored: the ``block`` products with the longest factors are
    searched first, and the others only for users whom one of them may still suit better.
    """
    spark = log.sparkSession
    checkpoint_root(spark)
    known = log.where(F.col("event_type").isin(*WEIGHTS) & F.col("user_id").isNotNull() & F.col("product_id").isNotNull())
    path = work_path(spark, "preferences")
    known.groupBy("user_id", "product_id").agg(
        F.log1p(F.sum(_weight())).cast("float").alias("weight"), F.max(F.col("event_type") == "purchase").alias("bought")
    ).write.parquet(path)
    liked = spark.read.parquet(path)
    if liked.isEmpty():
        return spark.createDataFrame([], "user_id long, position int, product_id long, score double")
    model = ALS(rank=RANK, maxIter=ROUNDS, implicitPrefs=True, alpha=4.0, regParam=0.05, seed=11, userCol="user_id", itemCol="product_id", ratingCol="weight").fit(liked)
    bought = liked.groupBy("user_id").agg(F.collect_list(F.when(F.col("bought"), F.col("product_id").cast("long"))).alias("bought"))
    users = bought.join(model.userFactors.withColumnRenamed("id", "user_id"), "user_id")
    users = users.select(F.col("user_id").cast("long"), "features", "bought", F.lit(float("-inf")).alias("least"))
    products = model.itemFactors.withColumn("length", _length())
    first = products.orderBy(F.desc("length"), "id").limit(block)
    found = _search(users, first, k)
    rest = math.ceil((products.count() - block) / block)
    if rest <= 0:
        return _positions(found)
    last = first.orderBy("length", F.desc("id")).first()
    others = products.where((F.col("length") < last.length) | ((F.col("length") == last.length) & (F.col("id") > last.id)))
    path = work_path(spark, "recommended")
    unsure = _length() * last.length * ROUNDING > F.col("least")
    found.withColumn("unsure", unsure).write.partitionBy("unsure").parquet(path)
    found = spark.read.schema(found.schema.add("unsure", "boolean")).parquet(path)
    open_users = found.where("unsure")
    blocks = [others.where(F.pmod(F.xxhash64("id"), F.lit(rest)) == n) for n in range(rest)]
    more = reduce(DataFrame.unionAll, [_search(open_users, products, k) for products in blocks], open_users.drop("unsure"))
    order = Window.partitionBy("user_id").orderBy(F.desc("score"), "product_id")
    merged = more.select("user_id", F.inline("found")).withColumn("position", F.row_number().over(order)).where(F.col("position") <= k)
    return _positions(found.where("NOT unsure")).unionByName(merged)


def _length() -> Column:
    """Euclidean length of the factors in ``features``."""
    return F.sqrt(F.aggregate("features", F.lit(0.0), lambda total, x: total + x.cast("double") * x.cast("double")))


def _positions(found: DataFrame) -> DataFrame:
    rows = found.select("user_id", F.posexplode("found").alias("position", "product"))
    return rows.select("user_id", (F.col("position") + 1).alias("position"), "product.product_id", "product.score")
