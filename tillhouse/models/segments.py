"""Customer segmentation by recency, frequency and monetary value (RFM)."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.models.classifier import log_scale

_RFM_COLUMNS = ("recency_days", "frequency", "monetary")


def segment_customers(
    rfm: DataFrame, num_segments: int = 5, seed: int = 1
) -> DataFrame:
    """Add a k-means ``segment`` to the result of ``compute_rfm``, numbered from 0 in ascending order of spend.

    The three RFM features are log-scaled and standardised so that none of them dominates the distance.
    """
    rfm = rfm.withColumn("monetary", F.col("monetary").cast("double"))
    log_features = [log_scale(name) for name in _RFM_COLUMNS]
    stats = rfm.agg(
        F.count("*"),
        F.array(*map(F.avg, log_features)),
        F.array(*map(F.stddev_pop, log_features)),
    )
    row_count, means, stddevs = stats.first()
    if not row_count:
        return rfm.withColumn("segment", F.lit(0))
    scaled = (
        (feature - mean) / (stddev or 1.0)
        for feature, mean, stddev in zip(log_features, means, stddevs)
    )
    assembled = rfm.withColumn("features", array_to_vector(F.array(*scaled)))
    model = KMeans(k=num_segments, seed=seed, maxIter=100, tol=0.01).fit(assembled)
    cluster_spends = [
        (centroid[-1], cluster_id)
        for cluster_id, centroid in enumerate(model.clusterCenters())
    ]
    segment_by_cluster = F.lit(
        [sorted(cluster_spends).index(spend) for spend in cluster_spends]
    )
    return model.transform(assembled).select(
        *rfm.columns, segment_by_cluster[F.col("prediction")].alias("segment")
    )
