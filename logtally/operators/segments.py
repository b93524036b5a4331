"""Groups of client addresses that behave alike."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, Window, functions as F

from logtally.session import job_dir

FEATURES = ("log_hits", "error_share", "path_share")


def client_behaviour(events: DataFrame) -> DataFrame:
    """Per address of ``events`` (ip, path, status_code): hits, the share of them with an error
    status (400 to 599) and the number of distinct paths per hit."""
    per_path = events.groupBy("ip", "path").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("status_code").between(400, 599)).alias("errors"))
    hits = F.sum("n").cast("bigint")
    return per_path.groupBy("ip").agg(hits.alias("hits"), (F.sum("errors") / hits).alias("error_share"),
                                      (F.count(F.lit(1)) / hits).alias("path_share"))


def client_segments(behaviour: DataFrame, segments: int = 5, tries: int = 8) -> DataFrame:
    """Sort addresses into ``segments`` groups by k-means over the logarithm of hits, error_share and
    path_share, each scaled to mean 0 and standard deviation 1 (a constant one is 0).

    ``behaviour`` is what ``client_behaviour`` gives; the column ``segment`` is added. Addresses
    that behave the same are one weighted point, so they share a segment. The best of ``tries``
    starts counts, fullest number of groups first. With fewer different addresses than
    segments, each has its own; an empty table stays empty."""
    work = job_dir(behaviour.sparkSession, "client_segments")
    behaviour.withColumn("log_hits", F.log("hits")).write.parquet(work + "/clients")
    clients = behaviour.sparkSession.read.parquet(work + "/clients")
    size = clients.agg(*[f(c).alias(f"{n}_{c}") for c in FEATURES for n, f in (("mean", F.mean), ("sd", F.stddev_pop))]).first()
    if size[0] is None:
        return clients.drop("log_hits").withColumn("segment", F.lit(0))
    scaled = [((F.col(c) - size[f"mean_{c}"]) / size[f"sd_{c}"] if size[f"sd_{c}"] > 1e-12 else F.lit(0.0)).alias(f"scaled_{c}")
              for c in FEATURES]
    points = clients.groupBy(*FEATURES).agg(F.count(F.lit(1)).cast("double").alias("weight"))
    points = VectorAssembler(inputCols=[f"scaled_{c}" for c in FEATURES], outputCol="features").transform(
        points.select(*FEATURES, "weight", *scaled))
    points.select(*FEATURES, "weight", "features").write.parquet(work + "/points")
    points = clients.sparkSession.read.parquet(work + "/points")
    if points.count() <= segments:
        own = F.row_number().over(Window.orderBy(*FEATURES)) - 1
        return _with_segments(clients, points.select(*FEATURES, own.alias("segment")))
    best = None
    for seed in range(tries):
        # Random starts are different points, so there is one for every segment.
        model = KMeans(k=segments, seed=seed, initMode="random", maxIter=200, tol=1e-6, weightCol="weight").fit(points)
        score = (-sum(n > 0 for n in model.summary.clusterSizes), model.summary.trainingCost)
        if best is None or score < best[0]:
            best = score, model
    return _with_segments(clients, best[1].transform(points).select(*FEATURES, F.col("prediction").alias("segment")))


def _with_segments(clients: DataFrame, found: DataFrame) -> DataFrame:
    return clients.join(found, list(FEATURES)).select("ip", "hits", "error_share", "path_share", "segment")
