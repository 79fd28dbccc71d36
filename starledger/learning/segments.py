"""K-means segmentation of repositories by popularity and activity."""

import logging
from datetime import date

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_position, col, greatest, lit, log1p

from starledger.functions.times import age_days
from starledger.sources.scratch import checkpoint_df

log = logging.getLogger(__name__)


def segment_repositories(
    repos_df: DataFrame,
    as_of: date,
    num_segments: int = 6,
    seed: int = 7,
    max_iterations: int = 100,
) -> DataFrame:
    """Assign a `segment` to every repository with a push. Segments are numbered from 1 in descending order of stars.

    The features are stars, forks, open issues and idle days, log-transformed and standardized.
    """
    idle_days = greatest(age_days("pushed_at", as_of), lit(0))
    log_features = array(
        *map(log1p, ("stargazers_count", "forks_count", "open_issues_count", idle_days))
    )
    features_df = checkpoint_df(
        repos_df.dropna(subset="pushed_at").select(
            col("meta_full_name").alias("repo_full_name"),
            array_to_vector(log_features).alias("logarithms"),
        )
    )
    if features_df.isEmpty():
        return features_df.select("repo_full_name", lit(1).alias("segment"))
    scaled_df = (
        StandardScaler(inputCol="logarithms", outputCol="features", withMean=True)
        .fit(features_df)
        .transform(features_df)
    )
    # The default block solver fails when there are fewer distinct points than segments.
    model = KMeans(
        k=num_segments, seed=seed, maxIter=max_iterations, tol=0.005, solver="row"
    ).fit(scaled_df)
    if model.summary.numIter >= max_iterations:
        log.warning(
            "the segments were still moving after %d iterations", max_iterations
        )
    centroids = model.clusterCenters()
    clusters_by_stars = sorted(
        range(len(centroids)), key=lambda cluster: -centroids[cluster][0]
    )
    segment = array_position(lit(clusters_by_stars), col("prediction")).cast("int")
    return model.transform(scaled_df).select("repo_full_name", segment.alias("segment"))
