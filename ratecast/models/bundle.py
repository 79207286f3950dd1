"""Model bundles: a classifier packaged with the scaler and feature order needed for scoring."""

from __future__ import annotations

import hashlib
import uuid
from dataclasses import asdict, dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.classification import ProbabilisticClassificationModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from ratecast.errors import NoModelError, RatecastError
from ratecast.functions.decisions import sigmoid
from ratecast.models.forest import ForestModel, rise_probability
from ratecast.models.scaler import Scaler
from ratecast.operators.columns import require_columns
from ratecast.session import create_small_df
from ratecast.sources import folders
from ratecast.sources.tables import SCHEMAS


@dataclass(frozen=True)
class LinearModel:
    """Logistic regression coefficients for standardised features."""

    weights: tuple[float, ...]
    intercept: float


Model = LinearModel | ForestModel | ProbabilisticClassificationModel


@dataclass(frozen=True)
class Bundle:
    model_name: str
    scaler: Scaler
    model: Model
    bundle_id: int | None = None

    def score(self, df: DataFrame, output_col: str = "rise_prob") -> DataFrame:
        """Add a rise probability column without a shuffle. Features are resolved by name."""
        require_columns(df, self.scaler.names, "the table to score")
        if isinstance(self.model, LinearModel):
            params = zip(
                self.model.weights,
                self.scaler.names,
                self.scaler.means,
                self.scaler.scales,
                strict=True,
            )
            terms = (
                f"{w!r}D * (`{name.lower()}` - {mean!r}D) / {scale!r}D"
                for w, name, mean, scale in params
            )
            return df.withColumn(
                output_col,
                sigmoid(expr(f"{self.model.intercept!r}D + ({' + '.join(terms)})")),
            )
        if isinstance(self.model, ForestModel):
            return df.withColumn(
                output_col, rise_probability({0: (self.model, self.scaler)}, lit(0))
            )
        model = (
            self.model.copy().setFeaturesCol("_vector").setProbabilityCol("_classes")
        )
        scored_df = (
            model.setRawPredictionCol("")
            .setPredictionCol("")
            .transform(df.withColumn("_vector", self.scaler.scaled_vector()))
        )
        return scored_df.withColumn(
            output_col, vector_to_array(col("_classes"))[1]
        ).drop("_vector", "_classes")


class ModelStore:
    """A file-based model registry that assigns sequential bundle IDs and tracks the serving bundle.

    Adding or promoting a bundle does not affect readers of earlier bundles.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path
        self._journal = folders.Journal(spark, path)
        self._promotions = folders.Journal(spark, f"{path}/promotions")

    def save(self, bundle: Bundle, job_id: str | None = None) -> int:
        """Store the bundle, promote it to serving and return its ``bundle_id``."""
        bundle_id = self.add(bundle, job_id)
        self.promote(bundle_id)
        return bundle_id

    def add(self, bundle: Bundle, job_id: str | None = None) -> int:
        """Store the bundle and return its ID. A retry with the same ``job_id`` and model name gets the existing ID."""
        entry = {"model_name": bundle.model_name, "job_id": job_id}
        if (
            job_id is not None
            and (existing_id := self._stored_by_job(entry)) is not None
        ):
            return existing_id
        entry["scaler"] = asdict(bundle.scaler)
        if isinstance(bundle.model, LinearModel):
            entry["linear"] = asdict(bundle.model)
        elif isinstance(bundle.model, ForestModel):
            entry["forest"] = bundle.model._asdict()
        else:
            entry["mllib"] = f"mllib-{uuid.uuid4().hex}"
            PipelineModel([bundle.model]).save(f"{self.path}/{entry['mllib']}")
        return self._journal.append(entry)

    def adopt(self, bundles: DataFrame) -> None:
        """Idempotently import a ``model_bundles`` table, including invalid rows, preserving bundle IDs."""
        for row in bundles.toLocalIterator():
            entry = {
                "model_name": row.model_name,
                "scaler": {
                    "names": row.feature_names,
                    "means": row.scaler_means,
                    "scales": row.scaler_scales,
                },
                "linear": {"weights": row.weights, "intercept": row.intercept},
            }
            if row.bundle_id not in self._journal:
                self._journal.append(entry, row.bundle_id)
            elif repr(self._journal.read(row.bundle_id)) != repr(entry):
                raise RatecastError(
                    f"{self.path} already holds another bundle {row.bundle_id}"
                )

    def as_table(self) -> DataFrame:
        """Return all bundles in the ``model_bundles`` schema for validation by ``catalog``.

        Complete forest and MLlib models get placeholder zero weights, so use ``load`` for scoring, not these rows.
        """
        rows = []
        for bundle_id in self._journal.numbers():
            entry = self._journal.read(bundle_id)
            names, means, scales = _scaler_parts(entry)
            linear = entry.get("linear") or {}
            if _load_complete_forest(entry) or self._has_mllib_files(entry):
                linear = {"weights": [0.0] * len(names or ()), "intercept": 0.0}
            coefficients = linear.get("weights"), linear.get("intercept")
            rows.append(
                (
                    bundle_id,
                    entry["model_name"],
                    None,
                    names,
                    means,
                    scales,
                    *coefficients,
                )
            )
        return create_small_df(self.spark, rows, SCHEMAS["model_bundles"])

    def promote(self, bundle_id: int) -> None:
        """Set the serving bundle, which ``load`` returns by default."""
        if bundle_id not in self._journal:
            raise NoModelError(f"no such model is stored in {self.path}")
        if bundle_id != self.serving_id():
            self._promotions.append({"bundle_id": bundle_id})

    def serving_id(self) -> int | None:
        return self._promotions.latest().get("bundle_id")

    def latest_id(self) -> int | None:
        return self._journal.last_number()

    def load(self, bundle_id: int | None = None) -> Bundle:
        """Load the given bundle, defaulting to the serving bundle.

        Raises ``NoModelError`` if the bundle or its model, scaler or feature order is missing.
        """
        bundle_id = self.serving_id() if bundle_id is None else bundle_id
        if bundle_id is None or bundle_id not in self._journal:
            raise NoModelError(f"no such model is stored in {self.path}")
        entry = self._journal.read(bundle_id)
        scaler_fields = [tuple(field or ()) for field in _scaler_parts(entry)]
        if not scaler_fields[0] or len({len(field) for field in scaler_fields}) > 1:
            raise NoModelError(
                f"bundle {bundle_id} in {self.path} lacks its scaler or its feature order"
            )
        scaler = Scaler(*scaler_fields, entry["scaler"].get("train_size"))
        return Bundle(
            entry["model_name"],
            scaler,
            self._load_model(entry, len(scaler.names)),
            bundle_id,
        )

    def _load_model(self, entry: dict, n_features: int) -> Model:
        linear = entry.get("linear") or {}
        if (
            len(linear.get("weights") or ()) == n_features
            and linear.get("intercept") is not None
        ):
            return LinearModel(tuple(linear["weights"]), linear["intercept"])
        if forest := _load_complete_forest(entry):
            return forest
        if self._has_mllib_files(entry):
            return PipelineModel.load(f"{self.path}/{entry['mllib']}").stages[0]
        raise NoModelError(
            f"the classifier of {entry['model_name']} is absent from {self.path}"
        )

    def _has_mllib_files(self, entry: dict) -> bool:
        return bool(entry.get("mllib")) and folders.exists(
            self.spark, f"{self.path}/{entry['mllib']}"
        )

    def _stored_by_job(self, idempotency_key: dict) -> int | None:
        """Return the ID of the bundle already stored for this job and model name, if any.

        A job's first call writes the journal offset to a marker file, so lookups can skip older entries.
        """
        marker_path = f"{self.path}/jobs/{hashlib.sha256(idempotency_key['job_id'].encode()).hexdigest()}.json"
        if not folders.exists(self.spark, marker_path):
            folders.write_marker(self.spark, marker_path, self._journal.next_number())
        for bundle_id in range(
            folders.read_marker(self.spark, marker_path), self._journal.next_number()
        ):
            entry = self._journal.read(bundle_id) if bundle_id in self._journal else {}
            if idempotency_key.items() <= entry.items() and (
                entry.get("linear")
                or _load_complete_forest(entry)
                or self._has_mllib_files(entry)
            ):
                return bundle_id
        return None


def _load_complete_forest(entry: dict) -> ForestModel | None:
    """Return the entry's forest, or None if it is incomplete or the entry references an MLlib model."""
    forest = ForestModel(
        *((entry.get("forest") or {}).get(field) for field in ForestModel._fields)
    )
    if entry.get("mllib") or not all(forest):
        return None
    sizes = [
        len(forest.features[0]) * 2**level for level in range(len(forest.features) + 1)
    ]
    is_complete = all(
        [*map(len, levels), len(forest.shares)] == sizes
        for levels in (forest.features, forest.thresholds)
    )
    return forest if is_complete else None


def _scaler_parts(entry: dict) -> list[list | None]:
    return [
        (entry.get("scaler") or {}).get(field) for field in ("names", "means", "scales")
    ]
