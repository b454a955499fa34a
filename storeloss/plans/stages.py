"""Intermediate tables shared across jobs."""

from datetime import datetime
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storeloss.columns import (
    ACCOUNT,
    ACCOUNT_SHARES,
    CADENCE_FEATURES,
    CATEGORY,
    CLUSTER,
    FORECAST_NUMERIC_FEATURES,
    RACK_FEATURES,
    RATE_COLUMNS,
    ROW_ID,
    SITE_TYPE,
    STORE,
    VALUE_RATE,
    VISIT,
    ZIP,
)
from storeloss.defaults import NUM_CLUSTERS, SEED, SPLIT_DATE
from storeloss.functions.dates import timestamp_literal
from storeloss.operators.cleaning import clean_lines
from storeloss.operators.enrichment import build_area_metrics
from storeloss.operators.inputs import forecast_rows, item_rows
from storeloss.operators.segments import StoreClusters, StoreFeatureSpace
from storeloss.operators.splits import split_by_time, split_stratified
from storeloss.operators.stores import (
    build_store_profiles,
    roll_up_visits,
    with_directory,
)
from storeloss.sources.storage import load_or_compute, materialize
from storeloss.sources.tables import read_table


class Stages:
    """The tables for a single job run, each built lazily and at most once.

    Set ``keep_lines`` or ``keep_visits`` when a job reads the line items or visits as well as
    tables derived from them. That table is then materialized and downstream aggregates read from
    it, so the raw line items are cleaned only once. With ``account_shares``, the visits also
    include a breakdown of their line items by account.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        *,
        keep_lines: bool = False,
        keep_visits: bool = False,
        account_shares: bool = False,
    ):
        self.spark = spark
        self.data_dir = data_dir
        self.keep_lines = keep_lines
        self.keep_visits = keep_visits
        self.account_shares = account_shares

    def table(self, name: str) -> DataFrame:
        """Read an input table and validate it against its declared schema."""
        return read_table(self.spark, self.data_dir, name)

    @cached_property
    def raw(self) -> DataFrame:
        return self.table("visit_items")

    @cached_property
    def directory(self) -> DataFrame:
        return self.table("store_directory")

    @cached_property
    def site_types(self) -> DataFrame:
        """Each store's site type from the store directory, used as its segment."""
        return self.directory.select(STORE, SITE_TYPE)

    @cached_property
    def zip_sources(self) -> list[DataFrame]:
        return [
            self.table(name) for name in ("food_access", "unemployment", "pop_density")
        ]

    @cached_property
    def figures(self) -> DataFrame:
        return build_area_metrics(*self.zip_sources)

    @cached_property
    def clean(self) -> DataFrame:
        """The clean line items with all columns; not materialized."""
        return clean_lines(self.raw)

    def stored_lines(self, *columns: str) -> DataFrame:
        """Materialize ``columns`` of the clean line items, plus the row ID, store and visit."""
        return materialize(
            self.clean.select(*dict.fromkeys((ROW_ID, STORE, *columns, VISIT)))
        )

    @cached_property
    def lines(self) -> DataFrame:
        """The clean line items with only the columns the models need; materialized."""
        return self.stored_lines(
            ACCOUNT, CATEGORY, VISIT, ZIP, *RACK_FEATURES, *RATE_COLUMNS
        )

    @cached_property
    def visits(self) -> DataFrame:
        """One row per store and visit."""
        lines_df = self.lines if self.keep_lines else self.clean
        visits_df = roll_up_visits(lines_df, self.figures, self.account_shares)
        return materialize(visits_df) if self.keep_visits else visits_df

    @cached_property
    def stores(self) -> DataFrame:
        """One profile per store; materialized."""
        return materialize(build_store_profiles(self.visits))

    @cached_property
    def listed_stores(self) -> DataFrame:
        """The store profiles joined with the store directory; materialized."""
        return materialize(
            with_directory(build_store_profiles(self.visits), self.directory)
        )

    def clusters(
        self, num_clusters: int = NUM_CLUSTERS, before: datetime | None = None
    ) -> StoreClusters:
        """Cluster the store profiles, using only visits earlier than ``before`` if it is set."""
        if before is None:
            return StoreFeatureSpace(self.stores).segment(num_clusters)
        return self.until(before).clusters(num_clusters)

    def until(self, cutoff: datetime) -> "Stages":
        """Return a snapshot whose store-level tables use only the visits before ``cutoff``."""
        snapshot = Stages(self.spark, self.data_dir)
        snapshot.visits = self.visits.filter(F.col(VISIT) < timestamp_literal(cutoff))
        return snapshot

    def item_rows(self, segments_df: DataFrame | None = None) -> DataFrame:
        """Build the item model input, joined with ``segments_df`` on store; not materialized."""
        return item_rows(self.lines, self.figures, segments_df)

    def item_rows_by_cluster(self, stores_df: DataFrame, seed: int = SEED) -> DataFrame:
        """Materialize the item model input and split it 80/20, stratified by store cluster."""
        items_df = materialize(self.item_rows(stores_df.select(STORE, CLUSTER)))
        return split_stratified(items_df, CLUSTER, seed=seed)

    def forecast_rows(
        self,
        stores_df: DataFrame,
        *segment_cols: str,
        split_date: datetime = SPLIT_DATE,
    ) -> DataFrame:
        """Build the forecast input with each store's cadence and segment; not materialized."""
        forecast_df = forecast_rows(
            self.visits, stores_df.select(STORE, *CADENCE_FEATURES, *segment_cols)
        )
        return split_by_time(forecast_df, split_date)

    def saved_stores(
        self, output_dir: str, num_clusters: int = NUM_CLUSTERS, reuse: bool = True
    ) -> DataFrame:
        """Load the clustered profiles from ``output_dir``, building and publishing them if needed."""
        table_path = f"{output_dir}/stores"
        return load_or_compute(
            self.spark, table_path, lambda: self.clusters(num_clusters).stores, reuse
        )

    def saved_forecast_input(
        self, output_dir: str, split_date: datetime = SPLIT_DATE, reuse: bool = True
    ) -> DataFrame:
        """Load or build the forecast input in ``output_dir``. Building needs ``account_shares``."""

        def build_forecast_input() -> DataFrame:
            forecast_df = self.forecast_rows(self.stores, split_date=split_date)
            feature_cols = (*FORECAST_NUMERIC_FEATURES, ACCOUNT_SHARES)
            return forecast_df.select(STORE, VISIT, "split", VALUE_RATE, *feature_cols)

        return load_or_compute(
            self.spark, f"{output_dir}/forecast_input", build_forecast_input, reuse
        )
