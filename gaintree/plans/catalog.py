"""Input tables for the plans and the roles of their columns.

``claims``
    Insurance claims: ``claim_id``, ``office_id``, ``filed_at``, ``received_at``, the
    :data:`FEATURES` and the label ``outcome``. Duplicate rows may occur and are all counted.
``new_claims``
    Open claims to classify: the same columns without the label; ``claim_id`` is unique.
``claim_reviews``
    Subsequent decisions on claims in either table; see :mod:`gaintree.operators.reviews`.
``offices``
    ``office_id`` with its ``area`` and ``office_kind``.
``rule_lines``
    Manually maintained rule books over the claim attributes: ``(rule_book, line_no, rule_text)``.
``grading_lines``, ``pump_lines``
    Archived text files, ``(file_name, line_no, line_text)``, of timber lots and pump checks.
``dataset_lines``, ``datasets``
    Additional text datasets and their formats; see :mod:`gaintree.operators.datasets`.
``survey_cells``
    A sparse questionnaire, one row per answer: ``(row_id, attr, attr_value, class_label)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gaintree.cluster import new_staging_path
from gaintree.operators.levels import Limits
from gaintree.operators.parsing import TextFormat
from gaintree.operators.reshape import to_patterns
from gaintree.sources.tables import read_table

CATEGORICAL = (
    "product",
    "channel",
    "cause",
    "cover",
    "evidence",
    "billing",
    "repairer",
)
NUMERIC = ("amount", "policy_days", "risk_score")
FEATURES = CATEGORICAL + NUMERIC
NUMERIC_BY_POSITION = {FEATURES.index(name): name for name in NUMERIC}
LABEL = "outcome"

FILING_ORDER = ("filed_at", "claim_id")
"""Sort key for the time-based holdout split: train on earlier claims and test on later ones."""

READABLE_TREE_LIMITS = Limits(max_depth=4, min_rows=50)
"""Growth limits that keep a tree trained on the claims small enough to read."""

GRADING_FORMAT = TextFormat(
    ",", header=True, has_id=True, n_attributes=6, on_malformed="drop"
)
PUMP_FORMAT = TextFormat(";", numeric=(1, 3, 5, 6), n_attributes=7, on_malformed="drop")

N_QUESTIONS = 48


def labelled_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the claims with a non-null outcome."""
    return read_table(spark, data_dir, "claims").where(f"{LABEL} IS NOT NULL")


def claim_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the labelled claims as patterns over their categorical attributes."""
    return to_patterns(labelled_claims(spark, data_dir), CATEGORICAL, LABEL)


def resolve_output_folder(spark: SparkSession, out: str | None) -> str:
    """Return ``out`` if set, otherwise a new staging path in the shared directory."""
    return out or new_staging_path(spark, "output")
