"""Save and load a model together with the ordered feature list and metadata needed for inference."""

import uuid
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from squallcast.functions.metrics import DECISION_THRESHOLD
from squallcast.ml.learners import score
from squallcast.operators.evaluation import SELECTION_RULE
from squallcast.schema import require_columns
from squallcast.sources.filesystem import exists
from squallcast.sources.tables import read_json, write_json

_METADATA_FIELDS = ("split_name", "model_name", "selection_rule", "threshold")


@dataclass(frozen=True)
class ModelBundle:
    """A fitted model with its input features and model selection metadata."""

    model: PipelineModel
    features: tuple[str, ...]
    split_name: str
    model_name: str
    selection_rule: str = SELECTION_RULE
    threshold: float = DECISION_THRESHOLD

    def score(self, df: DataFrame) -> DataFrame:
        """Add the model's predicted ``probability`` to processed rows."""
        require_columns(df, self.features)
        return score(self.model, df)


def save_bundle(spark: SparkSession, bundle: ModelBundle, folder: str) -> None:
    """Save the bundle under ``folder``. The metadata is written last and points to the model and features subfolder."""
    model_folder = f"pipeline-{uuid.uuid4().hex[:12]}"
    bundle.model.save(f"{folder}/{model_folder}")
    write_json(spark, f"{folder}/{model_folder}/features.json", list(bundle.features))
    metadata = {name: getattr(bundle, name) for name in _METADATA_FIELDS}
    write_json(
        spark, f"{folder}/metadata.json", {**metadata, "model_folder": model_folder}
    )


def load_bundle(spark: SparkSession, folder: str) -> ModelBundle:
    """Load a bundle written by ``save_bundle``. Raises ``FileNotFoundError`` naming the artifact if one is missing."""
    metadata = read_json(
        spark,
        require_training_artifact(spark, f"{folder}/metadata.json", "model metadata"),
    )
    model_folder = require_training_artifact(
        spark, f"{folder}/{metadata['model_folder']}", "model"
    )
    features = read_json(
        spark,
        require_training_artifact(
            spark, f"{model_folder}/features.json", "feature list"
        ),
    )
    model = PipelineModel.load(model_folder)
    return ModelBundle(
        model, tuple(features), **{name: metadata[name] for name in _METADATA_FIELDS}
    )


def require_training_artifact(
    spark: SparkSession, path: str, artifact_name: str
) -> str:
    """Return ``path`` if the artifact exists, or raise ``FileNotFoundError`` with a hint to run training first."""
    if not exists(spark, path):
        raise FileNotFoundError(
            f"The {artifact_name} is missing at {path}. Run the training job first."
        )
    return path
