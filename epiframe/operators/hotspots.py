"""Hotspot clustering of entity profiles with MLlib k-means.

Profiles are one row per entity, standardized with the population standard
deviation. Each clustering is the best (lowest within-cluster squared
error) of several MLlib k-means fits that differ only in seed; the fits
are independent Spark jobs and are submitted concurrently from a small
thread pool. Fits run to exact convergence (tolerance 0), so every entity
ends nearest its own cluster's mean.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from epiframe.functions.columns import ENTITY, clip
from epiframe.operators.reports import CLUSTER_MEASURES, apply_standardize, standardize, standardize_stats

# Names of clusters ranked by mean cases per million, highest first.
BURDEN_LABELS = ["Very High Burden", "High Burden", "Moderate Burden", "Low Burden"]

ABSOLUTE_MEASURES = ["peak_growth_rate", "avg_rt", "total_confirmed", "max_cases_7d_avg",
                     "avg_stringency", "avg_vaccination", "population_density", "median_age"]


def _vectors(z: DataFrame, columns: list[str]) -> DataFrame:
    return VectorAssembler(inputCols=columns, outputCol="__zvec").transform(z)


def best_kmeans(z: DataFrame, columns: list[str], k: int, starts: int = 10,
                max_iter: int = 300, seed: int = 42, parallelism: int = 4
                ) -> tuple[KMeansModel, float] | None:
    """The lowest-cost of ``starts`` k-means fits, with its cost; None if k > rows.

    A fit that leaves a cluster empty is taken only if all do, as when there
    are fewer than k distinct rows.
    """
    data = _vectors(z, columns).select("__zvec").cache()
    try:
        n = data.count()
        if k > n:
            return None

        def fit(i: int) -> tuple[KMeansModel, float, bool]:
            km = KMeans(featuresCol="__zvec", predictionCol="cluster", k=k, maxIter=max_iter,
                        tol=0.0, seed=seed + i, initMode="k-means||")
            model = km.fit(data)
            sizes = model.summary.clusterSizes
            return model, float(model.summary.trainingCost), len(sizes) < k or min(sizes) == 0

        with ThreadPoolExecutor(max_workers=max(1, min(parallelism, starts))) as pool:
            fits = list(pool.map(fit, range(starts)))
        return min(fits, key=lambda found: (found[2], found[1]))[:2]
    finally:
        data.unpersist()


def assign_clusters(z: DataFrame, columns: list[str], model: KMeansModel) -> DataFrame:
    """entity and cluster number for each standardized row."""
    return (model.transform(_vectors(z, columns))
            .select(ENTITY, F.col("cluster").cast("int").alias("cluster")))


def standardized_profiles(profiles: DataFrame, columns: list[str]) -> tuple[DataFrame, list[str]]:
    z = standardize(profiles, columns)
    return z, [f"z_{c}" for c in columns]


def hotspot_clusters(profiles: DataFrame, n_clusters: int = 4, starts: int = 10,
                     max_iter: int = 300, seed: int = 42,
                     columns: list[str] | None = None) -> tuple[DataFrame, float | None]:
    """k-means clusters of standardized profiles and the chosen fit's cost."""
    z, zcols = standardized_profiles(profiles, columns or CLUSTER_MEASURES)
    best = best_kmeans(z, zcols, n_clusters, starts, max_iter, seed)
    if best is None:
        return z.select(ENTITY, F.lit(None).cast("int").alias("cluster")).limit(0), None
    model, cost = best
    return assign_clusters(z, zcols, model), cost


def save_clustering(profiles: DataFrame, path: str, n_clusters: int = 4, starts: int = 10,
                    columns: list[str] | None = None, seed: int = 42) -> None:
    """Cluster profiles and keep what is needed to place others later, in a new folder.

    ``path``/scale has the means and deviations of the measures. ``path``/clusters
    has a row per cluster: number, mean of the standardized measures, burden
    rank and label. With fewer distinct profiles than clusters, each is one.
    """
    columns = columns or CLUSTER_MEASURES
    standardize_stats(profiles, columns).write.parquet(f"{path}/scale")
    z, zcols = standardized_profiles(profiles, columns)
    k = min(n_clusters, z.select(*zcols).distinct().limit(n_clusters).count())
    if k > 1:
        means = [m.tolist() for m in best_kmeans(z, zcols, k, starts, seed=seed)[0].clusterCenters()]
    else:  # a single cluster needs no search; standardized measures have mean 0
        means = [[0.0] * len(columns)] * k
    centres = profiles.sparkSession.createDataFrame(list(enumerate(means)), "cluster int, mean array<double>")
    placed = profiles.join(_nearest(z, zcols, dict(enumerate(means))), ENTITY)
    labels = burden_labels(placed).select("cluster", "burden_rank", "burden_label")
    centres.join(labels, "cluster").write.parquet(f"{path}/clusters")


def _nearest(z: DataFrame, columns: list[str], means: dict[int, list[float]]) -> DataFrame:
    """entity and the number of the nearest mean, the smaller one of two at the same distance."""
    distance = lambda mean: sum(((F.col(c) - m) * (F.col(c) - m) for c, m in zip(columns, mean)), F.lit(0.0))
    each = [F.struct(distance(mean).alias("distance"), F.lit(i).alias("cluster")) for i, mean in means.items()]
    nearest = F.array_min(F.array(*each))["cluster"] if each else F.lit(None)
    return z.select(ENTITY, nearest.cast("int").alias("cluster"))


def place_profiles(profiles: DataFrame, path: str, columns: list[str] | None = None) -> DataFrame:
    """entity, cluster and burden_label of profiles in a saved clustering, without a new fit."""
    columns = columns or CLUSTER_MEASURES
    spark = profiles.sparkSession
    clusters = spark.read.parquet(f"{path}/clusters")
    means = {r.cluster: r.mean for r in clusters.orderBy("cluster").collect()}  # one row a cluster
    z = apply_standardize(profiles, spark.read.parquet(f"{path}/scale"), columns)
    return (_nearest(z, [f"z_{c}" for c in columns], means)
            .join(F.broadcast(clusters), "cluster", "left").select(ENTITY, "cluster", "burden_label"))


def absolute_clusters(profiles: DataFrame, n_clusters: int = 4, starts: int = 10,
                      max_iter: int = 300, seed: int = 42) -> tuple[DataFrame, float | None]:
    """As ``hotspot_clusters`` with raw total and peak counts instead of per-capita burden."""
    return hotspot_clusters(profiles, n_clusters, starts, max_iter, seed, ABSOLUTE_MEASURES)


def elbow_curve(profiles: DataFrame, k_values: range = range(2, 9), starts: int = 10,
                max_iter: int = 300, seed: int = 42,
                columns: list[str] | None = None) -> DataFrame:
    """Best-of-``starts`` within-cluster squared error for each k (k <= rows only).

    The k values are independent, so their fits are submitted together;
    each k's starts share its own small pool.
    """
    z, zcols = standardized_profiles(profiles, columns or CLUSTER_MEASURES)
    z = z.cache()
    try:
        with ThreadPoolExecutor(max_workers=max(1, len(k_values))) as pool:
            fits = list(pool.map(lambda k: (k, best_kmeans(z, zcols, k, starts, max_iter, seed)),
                                 k_values))
    finally:
        z.unpersist()
    rows = [(k, best[1]) for k, best in fits if best is not None]
    return profiles.sparkSession.createDataFrame(rows, "k int, cost double")


def burden_labels(profiles_with_cluster: DataFrame) -> DataFrame:
    """Rank clusters by mean cases per million (descending, ties by cluster) and name them.

    Ranks beyond the four names get a null label.
    """
    means = profiles_with_cluster.groupBy("cluster").agg(
        F.avg("cases_per_million").alias("mean_cases_per_million"))
    w = Window.orderBy(F.col("mean_cases_per_million").desc(), F.col("cluster").asc())
    names = F.array(*[F.lit(n) for n in BURDEN_LABELS])
    ranked = means.withColumn("burden_rank", F.row_number().over(w).cast("int"))
    return ranked.withColumn("burden_label", F.when(F.col("burden_rank") <= len(BURDEN_LABELS),
                                                    F.element_at(names, F.col("burden_rank"))))


def cluster_summary(profiles_with_cluster: DataFrame) -> DataFrame:
    """Per cluster: entities, mean cases per million, mean vaccination."""
    return profiles_with_cluster.groupBy("cluster").agg(
        F.count(F.lit(1)).cast("long").alias("n"),
        F.avg("cases_per_million").alias("mean_cases_per_million"),
        F.avg("avg_vaccination").alias("mean_vaccination"))


def cluster_exemplars(profiles_with_cluster: DataFrame, n: int = 3) -> DataFrame:
    """The n entities with the highest cases per million in each cluster."""
    w = Window.partitionBy("cluster").orderBy(F.col("cases_per_million").desc(), F.col(ENTITY))
    return (profiles_with_cluster.withColumn("rank", F.row_number().over(w).cast("int"))
            .where(F.col("rank") <= n).select("cluster", "rank", ENTITY, "cases_per_million"))


def fastest_cluster(profiles_with_cluster: DataFrame) -> DataFrame:
    """The cluster with the highest mean peak growth, labelled 'Rapid Outbreak'."""
    return (profiles_with_cluster.groupBy("cluster")
            .agg(F.avg("peak_growth_rate").alias("mean_peak_growth"))
            .orderBy(F.col("mean_peak_growth").desc(), F.col("cluster").asc()).limit(1)
            .withColumn("label", F.lit("Rapid Outbreak")))


def cluster_lookup(profiles_with_cluster: DataFrame, labels: DataFrame,
                   names: list[str] | DataFrame) -> DataFrame:
    """Cluster, burden label and key measures of the named entities (exact names).

    ``names`` is a list or a one-column DataFrame; unknown names give no
    row and a repeated name one row (a semi join).
    """
    if isinstance(names, DataFrame):
        wanted = names.select(F.col(names.columns[0]).alias(ENTITY))
    else:
        spark = profiles_with_cluster.sparkSession
        wanted = F.broadcast(spark.createDataFrame([(n,) for n in dict.fromkeys(names)],
                                                   f"{ENTITY} string"))
    return (profiles_with_cluster.join(wanted, ENTITY, "left_semi")
            .join(labels.select("cluster", "burden_label"), "cluster", "left")
            .select(ENTITY, "cluster", "burden_label", "cases_per_million", "avg_vaccination",
                    "peak_growth_rate", "median_age"))


def cluster_comparison(profiles_with_cluster: DataFrame) -> DataFrame:
    """Per-entity scatter table: cluster, vaccination, burden, age, clipped growth."""
    return profiles_with_cluster.select(
        ENTITY, "cluster", "avg_vaccination",
        (F.col("cases_per_million") / 1000).alias("cases_per_thousand"), "median_age",
        clip("peak_growth_rate", 0.0, 5.0).alias("peak_growth_clipped"),
        F.log1p("max_cases_7d_avg").alias("log_peak_cases"))
