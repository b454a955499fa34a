"""Jobs that profile the stores and group them into segments."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storeloss.columns import (
    CADENCE_FEATURES,
    CLUSTER,
    FORECAST_CONTEXT_FEATURES,
    SITE_TYPE,
    STORE,
    STORE_NUMERIC_FEATURES,
    VALUE_RATE,
)
from storeloss.defaults import NUM_CLUSTERS, SEED
from storeloss.models.linear import Lasso
from storeloss.operators.moments import vector_moments, with_principal_components
from storeloss.operators.scaling import Standardizer
from storeloss.operators.segments import StoreFeatureSpace
from storeloss.operators.silhouette import (
    ERROR_TOLERANCE,
    Silhouette,
    required_sample_size,
)
from storeloss.operators.stores import cadence_stats, profile_segments
from storeloss.plans.stages import Stages
from storeloss.sources.folders import resolve_output_dir
from storeloss.sources.local import create_local_df
from storeloss.sources.storage import write_table

_LASSO_ALPHAS = (0.001, 0.01, 0.1, 1.0)
_MIN_ABS_COEFFICIENT = 1e-6
_MAX_CLUSTERS = 12


def store_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per store with mean loss, area metrics, visit cadence and directory fields."""
    return Stages(spark, data_dir).listed_stores


def visit_cadence_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the store visit interval (one forecast period), per state and overall."""
    return cadence_stats(store_profiles(spark, data_dir), "state")


def segment_stores(
    spark: SparkSession,
    data_dir: str,
    *,
    clusters: int = NUM_CLUSTERS,
    reuse: bool = False,
    output_dir: str | None = None,
) -> DataFrame:
    """Cluster the stores by loss and area metrics; cluster 0 has the lowest dollar loss.

    Writes the profiles to the ``stores`` table. With ``reuse``, an existing table is returned as is.
    """
    output_path = resolve_output_dir(spark, output_dir, "segment_stores")
    return Stages(spark, data_dir).saved_stores(output_path, clusters, reuse)


def segment_profile(
    spark: SparkSession, data_dir: str, *, clusters: int = NUM_CLUSTERS
) -> DataFrame:
    """Return each cluster's share of stores and mean feature values."""
    stores = Stages(spark, data_dir).clusters(clusters).stores
    return profile_segments(
        stores, CLUSTER, [*STORE_NUMERIC_FEATURES, *CADENCE_FEATURES]
    )


def segment_count_sweep(
    spark: SparkSession,
    data_dir: str,
    *,
    most_clusters: int = _MAX_CLUSTERS,
    silhouette_error: float = ERROR_TOLERANCE,
    output_dir: str | None = None,
) -> DataFrame:
    """Report squared error and mean silhouette score for each candidate cluster count ``k``.

    Writes the cluster assignments for each ``k`` to the ``labels`` table. Scores are averaged over
    a sample sized by ``silhouette_error``; each sampled store is compared with all other stores.
    """
    feature_space = StoreFeatureSpace(Stages(spark, data_dir).stores)
    sweep = feature_space.sweep(range(1, most_clusters + 1), silhouette_error)
    write_table(
        sweep.labels,
        f"{resolve_output_dir(spark, output_dir, 'segment_count_sweep')}/labels",
    )
    return sweep.report()


def site_type_silhouette(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each store's exact silhouette score, using site type as the cluster label."""
    scores = _silhouette_by_site_type(Stages(spark, data_dir)).exact()
    site_type = F.col("label").alias(SITE_TYPE)
    return scores.select(
        STORE, site_type, "own_distance", "other_distance", "silhouette"
    )


def approx_silhouette(
    spark: SparkSession,
    data_dir: str,
    *,
    silhouette_error: float = ERROR_TOLERANCE,
    seed: int = SEED,
) -> DataFrame:
    """Estimate each site type's mean silhouette, at a cost linear in the number of stores."""
    silhouette = _silhouette_by_site_type(Stages(spark, data_dir))
    return silhouette.estimate_by_group(seed, required_sample_size(silhouette_error))


def store_principal_components(
    spark: SparkSession, data_dir: str, *, clusters: int = NUM_CLUSTERS
) -> DataFrame:
    """Return each store's cluster and first two principal components for visualization."""
    clustering = Stages(spark, data_dir).clusters(clusters)
    points = clustering.stores.select(
        STORE, CLUSTER, clustering.scaler.vector().alias("point")
    )
    return with_principal_components(points, "point", len(STORE_NUMERIC_FEATURES)).drop(
        "point"
    )


def lasso_store_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the store features that explain mean loss, at four lasso regularization strengths."""
    rows = [
        (alpha, feature, coefficient, coefficient != 0)
        for alpha, coefficients in _lasso_path(
            Stages(spark, data_dir).stores, _LASSO_ALPHAS
        ).items()
        for feature, coefficient in coefficients.items()
    ]
    return create_local_df(
        spark,
        rows,
        "alpha double, feature string, coefficient double, selected boolean",
    )


def segment_on_selected_features(
    spark: SparkSession,
    data_dir: str,
    *,
    alpha: float = 0.1,
    most_clusters: int = _MAX_CLUSTERS,
    silhouette_error: float = ERROR_TOLERANCE,
) -> DataFrame:
    """Cluster the stores on loss and lasso-selected features, using the best-scoring ``k``."""
    stores = Stages(spark, data_dir).stores
    selected = [
        name for name, weight in _lasso_path(stores, [alpha])[alpha].items() if weight
    ]
    features = sorted([VALUE_RATE, *selected])

    feature_space = StoreFeatureSpace(stores, features)
    k_values = range(2, min(most_clusters + 1, feature_space.kmeans.distinct_points))
    sweep = feature_space.sweep(k_values, silhouette_error)
    if sweep.best is None:
        labels = stores.selectExpr(STORE, "1 AS k", f"0 AS {CLUSTER}")
    else:
        labels = sweep.labels.filter(F.col("k") == sweep.best)
    silhouette = (
        F.lit(sweep.silhouettes.get(sweep.best)).cast("double").alias("silhouette")
    )
    return labels.select(
        STORE, F.lit(",".join(features)).alias("features"), "k", CLUSTER, silhouette
    )


def _silhouette_by_site_type(stages: Stages) -> Silhouette:
    return Silhouette(
        StoreFeatureSpace(stages.listed_stores).points, STORE, [SITE_TYPE]
    )


def _lasso_path(
    stores: DataFrame, alphas: Sequence[float]
) -> dict[float, dict[str, float]]:
    """Return the coefficients of the z-scored store features per alpha, zeroing negligible ones."""
    features = Standardizer.fit(stores, FORECAST_CONTEXT_FEATURES).vector()
    features_and_target = F.array_append(features, F.col(VALUE_RATE))
    moments = vector_moments(
        stores, features_and_target, len(FORECAST_CONTEXT_FEATURES) + 1
    )
    if moments is None:
        return {
            alpha: dict.fromkeys(FORECAST_CONTEXT_FEATURES, 0.0) for alpha in alphas
        }
    return {
        alpha: {
            name: weight if abs(weight) >= _MIN_ABS_COEFFICIENT else 0.0
            for name, weight in zip(
                FORECAST_CONTEXT_FEATURES,
                Lasso(alpha).solve(moments).coefficients.tolist(),
            )
        }
        for alpha in alphas
    }
