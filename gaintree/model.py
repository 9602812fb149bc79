"""Train, save, load and apply decision tree models on DataFrames."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array

from gaintree.functions.values import category, column
from gaintree.operators.descent import classify, checkpoint_tree
from gaintree.operators.discretize import (
    Thresholds,
    assign_bin,
    binarize,
    discretize,
    fit_thresholds,
)
from gaintree.operators.grouping import any_group_names
from gaintree.operators.growth import grow_tree
from gaintree.operators.levels import UNLIMITED, Limits
from gaintree.operators.reshape import to_patterns
from gaintree.operators.staging import StagedFrame, literal_table
from gaintree.operators.tree import tree_rules, with_paths
from gaintree.sources.tables import get_latest_version, next_version, write_table

_ATTRIBUTE_SCHEMA = "attr int, name string, is_numeric boolean, threshold double"
_COMMIT_PART = "attributes"


@any_group_names
def fit_tree(
    df: DataFrame,
    features: Sequence[str],
    label: str,
    numeric: Sequence[str] = (),
    by: Sequence[str] = (),
    limits: Limits = UNLIMITED,
) -> DataFrame:
    """Fit one multiway gain-ratio tree per ``by`` group and return the node table.

    The ``numeric`` features are binarized once up front, with thresholds fitted on all of ``df``.
    """
    return grow_tree(
        to_patterns(discretize(df, numeric, label), features, label, by), by, limits
    )


@dataclass(frozen=True)
class TreeModel:
    """A fitted tree with the feature names and numeric thresholds needed for inference."""

    features: Sequence[str]
    thresholds: Thresholds
    nodes: DataFrame

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        features: Sequence[str],
        label: str,
        numeric: Sequence[str] = (),
        limits: Limits = UNLIMITED,
    ) -> TreeModel:
        """Fit a model with :func:`fit_tree`, retaining the numeric thresholds."""
        thresholds = fit_thresholds(df, numeric, label)
        nodes = fit_tree(binarize(df, thresholds), features, label, limits=limits)
        return cls(list(features), thresholds, nodes)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> TreeModel:
        """Load the latest committed model version from ``path``."""
        version_dir = get_latest_version(spark, path, _COMMIT_PART)
        if version_dir is None:
            raise FileNotFoundError(f"no model was saved to {path!r}")
        features, thresholds = read_attributes(spark, f"{version_dir}/{_COMMIT_PART}")
        return cls(
            features,
            thresholds,
            spark.read.parquet(f"{version_dir}/nodes").drop("path"),
        )

    @staticmethod
    def is_stored(spark: SparkSession, path: str) -> bool:
        """Return whether ``path`` contains a committed model version."""
        return get_latest_version(spark, path, _COMMIT_PART) is not None

    def save(self, path: str) -> TreeModel:
        """Save the model as the next version under ``path`` and return the reloaded copy.

        A version is committed only once both nodes and attributes are written. Earlier versions are
        never modified, so a crash leaves the previous one active and saving to the source path is safe.
        """
        spark = self.nodes.sparkSession
        version_dir = next_version(spark, path, "model")
        write_table(with_paths(self.nodes), f"{version_dir}/nodes")
        write_attributes(
            spark, self.features, self.thresholds, f"{version_dir}/{_COMMIT_PART}"
        )
        return self.load(spark, path)

    def rules(self, named: bool = False, strict: bool = False) -> DataFrame:
        """Return the leaves with their ``rule``; see :func:`gaintree.operators.tree.tree_rules`."""
        return tree_rules(
            self.nodes, self.features if named else None, strict, len(self.features)
        )

    def classify(self, df: DataFrame) -> DataFrame:
        """Add ``predicted``, ``confidence``, ``path`` and ``at_leaf`` to batch or streaming data."""
        values = (
            (
                assign_bin(column(name), self.thresholds[name])
                if name in self.thresholds
                else column(name)
            )
            for name in self.features
        )
        return classify(
            df, array(*map(category, values)).cast("array<string>"), self._tree
        )

    @cached_property
    def _tree(self) -> StagedFrame:
        return checkpoint_tree(self.nodes)


def write_attributes(
    spark: SparkSession, features: Sequence[str], thresholds: Thresholds, path: str
) -> None:
    """Write one row per attribute: its position, its name and, if numeric, its threshold."""
    rows = [
        (i, name, name in thresholds, thresholds.get(name))
        for i, name in enumerate(features)
    ]
    write_table(literal_table(spark, rows, _ATTRIBUTE_SCHEMA), path)


def read_attributes(spark: SparkSession, path: str) -> tuple[list[str], Thresholds]:
    """Read the features and thresholds written by :func:`write_attributes`."""
    rows = sorted(spark.read.schema(_ATTRIBUTE_SCHEMA).parquet(path).collect())
    return [row.name for row in rows], {
        row.name: row.threshold for row in rows if row.is_numeric
    }
