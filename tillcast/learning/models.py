"""Training, scoring and persistence for a single regression model."""

from __future__ import annotations

import logging
from collections.abc import Iterator, Sequence
from dataclasses import asdict, dataclass
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.ml import Model, regression
from pyspark.ml.feature import ElementwiseProduct
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, greatest, least, lit, when

from tillcast.learning.encoding import Encoder
from tillcast.learning.examples import Examples, room_to_fit
from tillcast.learning.growth import CODES, fit_ensemble
from tillcast.learning.moments import synthesize_rows_from_moments
from tillcast.learning.recipes import Recipe
from tillcast.learning.trees import Bins, Ensemble, Tree, finite_row_indices
from tillcast.operators.splits import with_split
from tillcast.schema import Roles
from tillcast.sources.folders import Folder
from tillcast.sources.tables import create_local_dataframe

log = logging.getLogger(__name__)

# Number of binned rows that use as much memory as one row cached by MLlib.
_BINNED_ROWS_PER_VECTOR = 8
_TREE_COLUMNS = (
    "tree int, column array<long>, low array<long>, high array<long>, gain array<double>, left array<long>,"
    " value array<double>"
)


@dataclass(frozen=True)
class FittedModel:
    """A feature encoder and the predictor fitted on its output. The predictor is None if there was no training data."""

    encoder: Encoder
    predictor: Model | Ensemble | None
    train_rows: int = 0
    label_range: Sequence[float] = ()

    @classmethod
    def fit(cls, spec: Recipe, dataset: Examples) -> FittedModel:
        """Fit a model on the dataset's training split."""
        train_df, _ = dataset.sides_for(spec)
        encoder = dataset.encoder
        label = dataset.encoder.roles.label
        if train_df.isEmpty():
            log.warning(
                "%s has no usable training rows and will predict nothing", spec.name
            )
            return cls(encoder, None)
        estimator = spec.estimator(labelCol=label, **spec.settings)
        if dataset.are_binned_for(spec):
            reservation = room_to_fit(
                train_df.sparkSession, dataset.given_rows // _BINNED_ROWS_PER_VECTOR
            )
            with reservation, dataset.binned() as binned:
                row_count, *label_range = binned.label_figures()
                return cls(
                    encoder,
                    fit_ensemble(spec, binned, label_range),
                    row_count,
                    label_range,
                )
        if dataset.are_condensed_for(spec):
            moments = dataset.moments()
            return cls(
                encoder,
                estimator.fit(
                    synthesize_rows_from_moments(train_df.sparkSession, moments, label)
                ),
                moments.rows,
            )
        with room_to_fit(train_df.sparkSession, dataset.given_rows):
            if spec.is_linear:
                linear_model = estimator.fit(_zero_constant_features(train_df, dataset))
                return cls(encoder, linear_model, linear_model.summary.numInstances)
            row_count, *label_range = train_df.agg(
                F.count("*"), F.min(label), F.max(label)
            ).first()
            if row_count == 1:
                # MLlib needs two rows to accept features declared as binary. A single row cannot be split anyway.
                train_df = train_df.withMetadata(
                    "features", {"ml_attr": {"num_attrs": encoder.slot_count}}
                )
            return cls(encoder, estimator.fit(train_df), row_count, label_range)

    def predict(self, encoded_df: DataFrame) -> DataFrame:
        """Replace the encoder inputs, bin codes or ``features`` with ``prediction``, which is null without a predictor.

        A tree with an empty random sample predicts 0. To keep this from producing out-of-range values, predictions are
        clipped to the label range for forests, which average labels, and for tree models trained on a constant label.
        """
        predictor = self.predictor
        input_cols = self.encoder.input_columns
        if CODES in encoded_df.columns:

            @arrow_udf("double")
            def predict_from_codes(packed_codes: pa.Array) -> pa.Array:
                codes = np.frombuffer(
                    b"".join(packed_codes.to_pylist()), predictor.bins.code_type
                )
                return pa.array(
                    predictor.predict(
                        codes.reshape(len(packed_codes), len(predictor.bins.widths))
                    )
                )

            return encoded_df.withColumn("prediction", predict_from_codes(CODES)).drop(
                CODES
            )
        if isinstance(predictor, Ensemble):

            @arrow_udf("double")
            def predict_from_inputs(*columns: pa.Array) -> pa.Array:
                return pa.array(predictor.predict(predictor.bins.codes(columns)))

            return encoded_df.withColumn(
                "prediction", predict_from_inputs(*input_cols)
            ).drop(*input_cols)
        if set(input_cols) <= set(encoded_df.columns):
            encoded_df = self.encoder.vectorize(encoded_df)
        if self.predictor is None:
            return encoded_df.drop("features").withColumn(
                "prediction", lit(None).cast("double")
            )
        predictions_df = self.predictor.transform(encoded_df).drop("features")
        if len(set(self.label_range)) == 1 or isinstance(
            self.predictor, regression.RandomForestRegressionModel
        ):
            low, high = map(lit, self.label_range)
            return predictions_df.withColumn(
                "prediction", least(greatest("prediction", low), high)
            )
        return predictions_df

    def squared_errors(
        self, encoded_df: DataFrame, tree_counts: Sequence[int]
    ) -> dict[int, float]:
        """Return the mean squared error on labelled rows of the boosted model truncated to each of ``tree_counts``."""
        return compute_squared_errors([self], encoded_df, tree_counts)[0]

    def score(self, rows: DataFrame, keep: Sequence[str]) -> DataFrame:
        """Score raw rows, returning the ``keep`` columns, ``is_scored`` and ``prediction`` (null for invalid inputs).

        Also supports streaming DataFrames.
        """
        is_scored = col("has_inputs") & lit(self.predictor is not None)
        return self.predict(self.encoder.inputs(rows, keep)).select(
            *keep,
            is_scored.alias("is_scored"),
            when(is_scored, col("prediction")).alias("prediction"),
        )

    @property
    def intercept(self) -> float | None:
        """The intercept of a linear model, or None for other model types."""
        return getattr(self.predictor, "intercept", None)

    def weights(self) -> DataFrame:
        """Return each feature slot with its ``weight``: a linear coefficient or a tree feature importance."""
        if self.predictor is None:
            values = np.zeros(self.encoder.slot_count)
        elif isinstance(self.predictor, regression.LinearRegressionModel):
            values = self.predictor.coefficients.toArray()
        elif isinstance(self.predictor, Ensemble):
            values = self.predictor.importances()
        else:
            values = self.predictor.featureImportances.toArray()
        slots_df = self.encoder.slots()
        return slots_df.join(
            create_local_dataframe(
                slots_df.sparkSession, enumerate(values), "slot int, weight double"
            ),
            "slot",
        )

    def save(self, folder: Folder) -> None:
        """Save everything needed for scoring: the encoder, the predictor and its metadata."""
        self.encoder.save(folder)
        if isinstance(self.predictor, Ensemble):
            _save_ensemble(self.predictor, folder)
        elif self.predictor is not None:
            self.predictor.write().session(folder.spark).save(
                (folder / "predictor").path
            )
        class_name = self.predictor and type(self.predictor).__name__
        folder.write_json(
            "model",
            {
                "class": class_name,
                "train_rows": self.train_rows,
                "label_range": self.label_range,
            },
        )

    @classmethod
    def load(cls, folder: Folder) -> FittedModel:
        """Load a model written by ``save``."""
        metadata = folder.read_json("model")
        class_name = metadata.pop("class")
        if class_name == Ensemble.__name__:
            return cls(Encoder.load(folder), _load_ensemble(folder), **metadata)
        predictor = (
            getattr(regression, class_name).load((folder / "predictor").path)
            if class_name
            else None
        )
        return cls(Encoder.load(folder), predictor, **metadata)


def compute_squared_errors(
    models: Sequence[FittedModel], encoded_df: DataFrame, tree_counts: Sequence[int]
) -> list[dict[int, float]]:
    """Compute ``squared_errors`` for several models fitted on the same dataset.

    Ensembles trained on binned rows are evaluated together in one scan and also accept ``unchecked_inputs``.
    """
    predictors = [model.predictor for model in models]
    encoder = models[0].encoder
    if not all(isinstance(predictor, Ensemble) for predictor in predictors):
        errors_by_model = (
            predictor.evaluateEachIteration(encoded_df, "squared")
            for predictor in predictors
        )
        return [
            {count: errors[count - 1] for count in tree_counts}
            for errors in errors_by_model
        ]

    def sum_squared_errors(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for labels, *columns in (batch.columns for batch in batches):
            valid_indices = finite_row_indices(columns[-1])
            codes = predictors[0].bins.codes(columns)[valid_indices]
            for (model_id, predictor), count in product(
                enumerate(predictors), tree_counts
            ):
                error = np.square(
                    labels.to_numpy()[valid_indices] - predictor.predict(codes, count)
                ).sum()
                yield pa.record_batch(
                    {
                        "model": [model_id],
                        "trees": [count],
                        "rows": [len(codes)],
                        "error": [error],
                    }
                )

    labelled_df = encoded_df.select(
        col(encoder.roles.label).cast("double"), *encoder.input_columns
    )
    partial_sums_df = labelled_df.mapInArrow(
        sum_squared_errors, "model long, trees long, rows long, error double"
    )
    mse_rows = (
        partial_sums_df.groupBy("model", "trees")
        .agg(F.sum("error") / F.sum("rows"))
        .collect()
    )
    return [
        {count: error for model_id, count, error in mse_rows if model_id == i}
        for i in range(len(models))
    ]


def load_or_fit_model(
    train_df: DataFrame, spec: Recipe, roles: Roles, folder: Folder
) -> FittedModel:
    """Load the model from ``folder``, first fitting it on all rows and saving it if it does not exist."""

    def fit_and_save(attempt_folder: Folder) -> None:
        FittedModel.fit(
            spec, Examples(with_split(train_df, is_test=lit(False)), roles)
        ).save(attempt_folder)

    return FittedModel.load(folder.build_once(fit_and_save))


def _save_ensemble(ensemble: Ensemble, folder: Folder) -> None:
    tree_rows = ((tree_id, *tree) for tree_id, tree in enumerate(ensemble.trees))
    folder.write_table(
        "trees", create_local_dataframe(folder.spark, tree_rows, _TREE_COLUMNS)
    )
    folder.write_json(
        "ensemble", {"bins": asdict(ensemble.bins), "limits": ensemble.limits}
    )


def _load_ensemble(folder: Folder) -> Ensemble:
    metadata = folder.read_json("ensemble")
    trees = [
        Tree(*map(np.array, columns))
        for _, *columns in sorted(folder.read_table("trees").collect())
    ]
    return Ensemble(Bins(**metadata["bins"]), trees, metadata["limits"])


def _zero_constant_features(train_df: DataFrame, dataset: Examples) -> DataFrame:
    """Zero out constant numeric features, which could otherwise get huge coefficients from rounding error."""
    mask = np.ones(dataset.encoder.slot_count)
    mask[dataset.constant_slots()] = 0
    transformer = ElementwiseProduct(
        scalingVec=mask, inputCol="_unmasked", outputCol="features"
    )
    return transformer.transform(train_df.withColumnRenamed("features", "_unmasked"))
