"""Model registry backed by the ``forest_models`` and ``forest_nodes`` tables, which hold every forest ever deployed."""

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardsieve.models.forest import (
    Forest,
    collect_forests,
    get_latest_forest,
    to_node_table,
)
from cardsieve.schema import FEATURES
from cardsieve.sources.files import HadoopFileSystem
from cardsieve.sources.tables import load_table, table_path


@dataclass(frozen=True)
class ModelRegistry:
    """The model registry in a data directory. Every call rereads the tables, so a running job sees new models."""

    spark: SparkSession
    data_dir: str

    def next_model_id(self) -> int:
        latest_id = (
            self._models().agg(F.max("model_id")).first()[0]
            if self._has("forest_models")
            else None
        )
        return (latest_id or 0) + 1

    def takeovers(self, start_micros: int, end_micros: int) -> list[tuple[int, int]]:
        """Return (saved_at in microseconds, model_id) for each model active in the inclusive range, oldest first."""
        activations = (
            self._models()
            .groupBy(F.unix_micros("saved_at").alias("since"))
            .agg(F.max("model_id"))
        )
        active_at_start = (
            activations.where(F.col("since") <= start_micros)
            .orderBy(F.desc("since"))
            .limit(1)
        )
        activated_in_range = activations.where(
            F.col("since").between(start_micros + 1, end_micros)
        )
        return sorted(map(tuple, active_at_start.union(activated_in_range).collect()))

    def forests(self, model_ids: Collection[int] | None = None) -> list[Forest]:
        nodes = self._nodes()
        return collect_forests(
            nodes
            if model_ids is None
            else nodes.where(F.col("model_id").isin(list(model_ids)))
        )

    def current(self, loaded: Forest | None = None) -> Forest:
        return get_latest_forest(self._nodes(), loaded)

    def copy_to(self, data_dir: str) -> "ModelRegistry":
        """Copy all models to a new registry, where promotions can be tested."""
        target = ModelRegistry(self.spark, data_dir)
        target._append("forest_nodes", self._nodes())
        target._append("forest_models", self._models())
        return target

    def register(self, forest: Forest) -> None:
        """Register a forest as the active model.

        Nodes are written first, so a listed model is always complete. Safe to retry after a failure between the writes.
        """
        if list(forest.features) != FEATURES:
            raise ValueError("Only forests on v1..v28 can be registered")
        is_same_or_newer = F.col("model_id") >= forest.model_id
        stored_forests = (
            collect_forests(self._nodes().where(is_same_or_newer))
            if self._has("forest_nodes")
            else []
        )
        if forest.model_id < self.next_model_id() or stored_forests not in (
            [],
            [forest],
        ):
            raise ValueError(
                f"Model {forest.model_id} is not newer than the registered ones"
            )
        if not stored_forests:
            self._append("forest_nodes", to_node_table(self.spark, forest))
        entry = self.spark.range(1, numPartitions=1).select(
            F.lit(forest.model_id).cast("bigint").alias("model_id"),
            F.current_timestamp().alias("saved_at"),
            F.lit(len(forest.trees)).alias("tree_count"),
            F.lit(forest.depth).alias("max_depth"),
        )
        self._append("forest_models", entry)

    def _append(self, table_name: str, df: DataFrame) -> None:
        df.write.parquet(table_path(self.data_dir, table_name), mode="append")

    def _models(self) -> DataFrame:
        return load_table(self.spark, self.data_dir, "forest_models")

    def _nodes(self) -> DataFrame:
        return load_table(self.spark, self.data_dir, "forest_nodes")

    def _has(self, table_name: str) -> bool:
        """Check whether a table exists. The first registration creates the tables; scoring without them is an error."""
        return HadoopFileSystem(self.spark, self.data_dir).exists(
            table_path(self.data_dir, table_name)
        )
