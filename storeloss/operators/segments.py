"""Store segmentation: k-means clustering on loss and area features."""

import json
from collections.abc import Iterable, Sequence
from dataclasses import asdict, dataclass, replace
from typing import Self

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storeloss.columns import CLUSTER, STORE, STORE_NUMERIC_FEATURES, VALUE_RATE
from storeloss.defaults import NUM_CLUSTERS, SEED
from storeloss.operators.clustering import KMeans, nearest_centre
from storeloss.operators.scaling import Standardizer
from storeloss.operators.silhouette import (
    ERROR_TOLERANCE,
    Silhouette,
    required_sample_size,
)
from storeloss.sources import folders
from storeloss.sources.local import create_local_df
from storeloss.sources.storage import materialize, write_table


@dataclass(frozen=True)
class StoreClusters:
    """Stores with their ``cluster``, plus the scaler and centroids used to assign new stores."""

    stores: DataFrame
    scaler: Standardizer
    means: np.ndarray

    def place(self, stores: DataFrame) -> DataFrame:
        """Add ``cluster`` and ``new_store``. Only new stores are assigned by nearest centroid."""
        known_stores = self.stores.select(
            STORE, CLUSTER, F.lit(False).alias("new_store")
        )
        nearest_cluster = nearest_centre(self.scaler.vector(), self.means)["label"]
        return stores.join(known_stores, STORE, "left").withColumns(
            {
                CLUSTER: F.coalesce(CLUSTER, nearest_cluster),
                "new_store": F.isnull("new_store"),
            }
        )

    def save(self, path: str) -> Self:
        """Write the stores table, scaler and centroids, and return a copy backed by that table."""
        saved_df = write_table(self.stores, path)
        metadata = json.dumps(
            {"scaler": asdict(self.scaler), "means": self.means.tolist()}
        )
        folders.write_bytes(
            saved_df.sparkSession, f"{path}/_means.json", metadata.encode()
        )
        return replace(self, stores=saved_df)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load clusters written by :meth:`save`."""
        metadata = json.loads(folders.read_bytes(spark, f"{path}/_means.json"))
        scaler = Standardizer(**metadata["scaler"])
        centroids = np.array(metadata["means"])
        return cls(spark.read.parquet(path), scaler, centroids)


@dataclass(frozen=True)
class ClusterSweep:
    """Results of clustering the same stores with several values of k."""

    labels: DataFrame
    stores: int
    squared_errors: dict[int, float]
    silhouettes: dict[int, float]

    @property
    def best(self) -> int | None:
        """The k with the highest mean silhouette score, preferring the smaller k on a tie."""
        return max(sorted(self.silhouettes), key=self.silhouettes.get, default=None)

    def report(self) -> DataFrame:
        """Return one row of clustering metrics per k."""
        rows = [
            (k, self.stores, sse, self.silhouettes.get(k), k == self.best)
            for k, sse in self.squared_errors.items()
        ]
        schema = "k int, stores bigint, sse double, silhouette double, best boolean"
        return create_local_df(self.labels.sparkSession, rows, schema)


class StoreFeatureSpace:
    """Stores represented as feature vectors of standardized measures.

    Clusters are numbered from 0 in ascending order of dollar loss, or of the first measure if
    dollar loss is not included, so labels stay broadly comparable across runs.
    """

    def __init__(
        self,
        stores: DataFrame,
        measures: Sequence[str] = STORE_NUMERIC_FEATURES,
        seed: int = SEED,
    ):
        self.seed = seed
        self.scaler = Standardizer.fit(stores, measures)
        self.points = stores.withColumn("point", self.scaler.vector())
        self.kmeans = KMeans(self.points, STORE, seed)
        self._sort_axis = (
            list(measures).index(VALUE_RATE) if VALUE_RATE in measures else 0
        )

    def segment(self, num_clusters: int = NUM_CLUSTERS) -> StoreClusters:
        """Cluster the stores. Stores with identical features share a cluster."""
        k = min(num_clusters, self.kmeans.distinct_points)
        centroids = self.kmeans.fit([k], self._sort_axis).get(k, np.empty((0, 0)))
        stores = self.points.withColumn(
            CLUSTER, nearest_centre(F.col("point"), centroids)["label"]
        )
        return StoreClusters(stores.drop("point"), self.scaler, centroids)

    def sweep(
        self, k_values: Iterable[int], silhouette_error: float = ERROR_TOLERANCE
    ) -> ClusterSweep:
        """Cluster the stores for each feasible k; ``labels`` has one row per store and ``k``."""
        fitted = self.kmeans.fit(k_values, self._sort_axis)
        if not fitted:
            empty_df = self.points.selectExpr(STORE, "0 AS k", f"0 AS {CLUSTER}").limit(
                0
            )
            return ClusterSweep(empty_df, 0, {}, {})

        assignments = [
            nearest_centre(F.col("point"), c).alias(str(k)) for k, c in fitted.items()
        ]
        wide_df = materialize(self.points.select(STORE, "point", *assignments))
        long_df = (
            wide_df.drop("point")
            .unpivot(STORE, None, "k", "nearest")
            .selectExpr(
                STORE,
                "int(k) AS k",
                f"nearest.label AS {CLUSTER}",
                "nearest.squared_distance",
            )
        )
        sse_rows = sorted(
            long_df.groupBy("k").agg(F.sum("squared_distance"), F.count("*")).collect()
        )

        label_cols = [str(k) for k in fitted if k > 1]
        silhouettes = {}
        if label_cols:
            labelled = wide_df.select(
                STORE, "point", *(F.col(k)["label"].alias(k) for k in label_cols)
            )
            sample_size = required_sample_size(silhouette_error)
            silhouettes = Silhouette(labelled, STORE, label_cols).estimate_means(
                self.seed, sample_size
            )
        return ClusterSweep(
            labels=long_df.drop("squared_distance"),
            stores=sse_rows[0][2],
            squared_errors={k: sse for k, sse, _ in sse_rows},
            silhouettes={int(k): mean for k, mean in silhouettes.items()},
        )
