"""Groups of customers who spend alike, by how often and how much."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spendscope import schema as S
from spendscope.operators.cleaning import approved
from spendscope.session import cut_lineage

MEASURES = ("txns", "avg_usd", "max_usd")


def customer_measures(history: DataFrame) -> DataFrame:
    """Per customer with approved charges: their number, mean and largest amount."""
    charges = approved(history).where(F.col("amount_usd") > 0)
    return charges.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("txns"),
        (F.sum("amount_usd").cast("double") / F.count(F.lit(1))).alias("avg_usd"),
        F.max("amount_usd").cast(S.AMOUNT_TYPE).alias("max_usd"))


def _as_points(customers: DataFrame) -> DataFrame:
    """``customers`` with ``point``: logarithms of the measures, each with mean 0 and deviation 1."""
    logs = {m: F.log(F.col(m).cast("double")) for m in MEASURES}
    found = customers.agg(*[f(x).alias(f"{name}_{m}") for m, x in logs.items()
                            for name, f in (("mean", F.avg), ("sd", F.stddev_pop))]).first()
    # A measure that is the same for all customers tells nothing.
    scaled = [(x - (found[f"mean_{m}"] or 0.0)) / (found[f"sd_{m}"] or 1.0) for m, x in logs.items()]
    return customers.withColumn("point", F.array(*scaled))


def customer_segments(history: DataFrame, segments: int = 8, seed: int = 1) -> DataFrame:
    """Customers with their segment, numbered from 1 by ascending mean of ``avg_usd``.

    k-means runs until its centres stand still. There are fewer segments only if there
    are fewer different points; none is empty.
    """
    # The history is merged once, though the scaling reads the measures before the points do.
    customers = cut_lineage(_as_points(cut_lineage(customer_measures(history))))
    wanted = min(segments, customers.select("point").distinct().limit(segments).count())
    grouped = customers.withColumn("cluster", F.lit(0))
    while wanted > 1:
        means = KMeans(k=wanted, seed=seed, maxIter=300, tol=1e-6, featuresCol="features", predictionCol="cluster")
        vectors = customers.withColumn("features", array_to_vector("point"))
        grouped = cut_lineage(means.fit(vectors).transform(vectors).drop("features"))
        if grouped.select("cluster").distinct().count() == wanted:
            break
        seed += 1  # two centres began in one spot
    # One row per segment reaches this window.
    numbers = (grouped.groupBy("cluster").agg(F.avg("avg_usd").alias("mean"))
               .select("cluster", F.row_number().over(Window.orderBy("mean", "cluster")).alias("segment")))
    return grouped.join(F.broadcast(numbers), "cluster").select("customer_id", *MEASURES, "segment")
