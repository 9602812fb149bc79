"""Persist trained models for reuse across batch and streaming jobs.

Each save creates a new version, which becomes visible only after its last part is committed. A
crash therefore leaves the previous version current, and a model can be saved to the path it was
loaded from. Models are serialized as plain data, so loading one never executes stored code.
"""

from __future__ import annotations

import io
import json
from itertools import count
from typing import Any

import numpy as np
from pyspark.sql import SparkSession

from gaintree.llm.boosting import Split
from gaintree.llm.language import LanguageModel
from gaintree.llm.quality import QualityModel
from gaintree.llm.secret_scan import SecretModel
from gaintree.llm.tables import Lookup
from gaintree.llm.url_filter import UrlModel
from gaintree.operators.staging import literal_table
from gaintree.sources.tables import get_latest_version, next_version, write_table

Model = LanguageModel | QualityModel | SecretModel | UrlModel

_MODEL_CLASSES = {
    x.__name__: x for x in (LanguageModel, QualityModel, SecretModel, UrlModel, Split)
}
_COMMIT_PART = "parameters"
_SCHEMA = "description string, arrays array<binary>"


def save_model(spark: SparkSession, model: Model, path: str) -> None:
    """Save ``model`` as the latest version in the directory ``path``.

    Tables that grow with the training data, such as a URL model's suffix counts, are written by the
    executors. The caller is responsible for cleaning up older versions.
    """
    version_path = next_version(spark, path, "model")
    arrays = []
    table_ids = count()

    def serialize(obj: Any) -> dict:
        if isinstance(obj, np.ndarray):
            np.save(buffer := io.BytesIO(), obj, allow_pickle=False)
            arrays.append(buffer.getvalue())
            return {"array": len(arrays) - 1}
        if isinstance(obj, Lookup):
            table_name = f"table-{next(table_ids)}"
            write_table(obj.df, f"{version_path}/{table_name}")
            return {"table": table_name}
        if type(obj) not in _MODEL_CLASSES.values():
            raise TypeError(
                f"a {type(obj).__name__} cannot be stored as part of a model"
            )
        return {"kind": type(obj).__name__, **vars(obj)}

    model_json = json.dumps(model, default=serialize)
    write_table(
        literal_table(spark, [(model_json, arrays)], _SCHEMA),
        f"{version_path}/{_COMMIT_PART}",
    )


def load_model(spark: SparkSession, path: str) -> Model:
    """Load the latest committed model from ``path``; raise FileNotFoundError if there is none."""
    version_path = get_latest_version(spark, path, _COMMIT_PART)
    if version_path is None:
        raise FileNotFoundError(f"no model is stored in {path!r}")
    model_json, arrays = (
        spark.read.schema(_SCHEMA).parquet(f"{version_path}/{_COMMIT_PART}").first()
    )

    def deserialize(obj: dict) -> Any:
        if "kind" in obj:
            return _MODEL_CLASSES[obj.pop("kind")](**obj)
        if "table" in obj:
            return Lookup(spark.read.parquet(f"{version_path}/{obj['table']}"))
        return np.load(io.BytesIO(arrays[obj["array"]]), allow_pickle=False)

    return json.loads(model_json, object_hook=deserialize)
