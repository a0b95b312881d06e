"""Customer segmentation by k-means clustering of RFM profiles."""

from datetime import date

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_position, col, greatest, lit, log1p

from tillhouse.reports.customers import build_rfm_profiles
from tillhouse.storage.scratch import materialize

_MEASURES = ("recency_days", "n_orders", "spend")


def segment_customers(
    orders: DataFrame, as_of: date, n_segments: int = 5, seed: int = 1
) -> DataFrame:
    """Return RFM profiles with a k-means ``segment``; higher segment numbers mean higher-value customers.

    The features are long-tailed, so they are log-transformed and standardized before clustering.
    """
    profiles = materialize(build_rfm_profiles(orders, as_of))
    log_features = array(*[log1p(greatest(name, lit(0))) for name in _MEASURES])
    # There cannot be more segments than distinct points, and k-means needs at least two.
    n_segments = profiles.select(log_features).distinct().limit(n_segments).count()
    if n_segments < 2:
        return profiles.withColumn("segment", lit(0))
    vectorized = profiles.withColumn("logarithms", array_to_vector(log_features))
    scaler = StandardScaler(inputCol="logarithms", outputCol="features", withMean=True)
    scaled = scaler.fit(vectorized).transform(vectorized)
    model = KMeans(k=n_segments, seed=seed, maxIter=30, tol=1e-2).fit(scaled)

    cluster_scores = [
        frequency + spend - recency
        for recency, frequency, spend in model.clusterCenters()
    ]
    sorted_clusters = sorted(range(len(cluster_scores)), key=cluster_scores.__getitem__)
    segment = (array_position(lit(sorted_clusters), col("prediction")) - 1).cast("int")
    return model.transform(scaled).select(*profiles.columns, segment.alias("segment"))
