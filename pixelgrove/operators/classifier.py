"""Fit and evaluate a pipeline of scaling, PCA, label indexing and classifiers."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.ml.feature import IndexToString, StandardScalerModel, StringIndexerModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pixelgrove.functions.vectors import (
    is_finite_vector,
    to_array,
    zeros,
    zeros_if_missing,
)
from pixelgrove.functions.votes import majority_vote
from pixelgrove.operators.classes import class_sizes
from pixelgrove.operators.forest_model import RandomForestModel
from pixelgrove.operators.learners import (
    INPUT,
    TARGET,
    Forest,
    Learner,
    TrainingSet,
    run_in_parallel,
    materialize_training_input,
)
from pixelgrove.operators.metrics import classification_metrics
from pixelgrove.operators.reduction import (
    COMPONENTS,
    PrincipalComponents,
    PrincipalComponentsModel,
)
from pixelgrove.operators.sampling import compute_oversampling_counts, is_training
from pixelgrove.operators.scaling import ArrayToVector, fit_scaler
from pixelgrove.runtime.stopwatch import StageTimer
from pixelgrove.runtime.storage import materialize
from pixelgrove.sources.tables import from_records

log = logging.getLogger(__name__)

PREDICTION = "predicted_label"
SCORES = ("accuracy", "f1_score", "weighted_precision", "weighted_recall")


@dataclass(frozen=True)
class ImageClassifier:
    """A fitted ``PipelineModel`` that predicts class labels from a ``features`` array."""

    pipeline: PipelineModel

    @classmethod
    def load(cls, path: str) -> "ImageClassifier":
        """Load a model written by :meth:`save`."""
        return cls(PipelineModel.load(path))

    def save(self, path: str) -> None:
        """Save the model to a new directory."""
        self.pipeline.save(path)

    @property
    def labels(self) -> list[str]:
        """The class labels in index order."""
        return self._stage(StringIndexerModel).labels

    @property
    def reduction(self) -> PrincipalComponentsModel | None:
        """The scaling and PCA stage, if there is one."""
        return self._stage(PrincipalComponentsModel)

    @property
    def forest(self) -> RandomForestModel | RandomForestClassificationModel | None:
        """The random forest, if there is one. Models saved with MLlib's forest are also supported."""
        return self._stage(RandomForestModel) or self._stage(
            RandomForestClassificationModel
        )

    @property
    def width(self) -> int:
        """The number of input features."""
        if self.reduction is None:
            return len(self._stage(StandardScalerModel).std)
        return len(self.reduction.loadings)

    def predict(self, rows: DataFrame) -> DataFrame:
        """Add ``predicted_label`` to a batch or streaming DataFrame. No label column is needed.

        Null or empty feature vectors are treated as zeros. Vectors of the wrong length, or with a
        null, NaN or infinite element, get a null prediction.
        """
        predicted = self.pipeline.transform(self._repaired(rows))
        predicted = _with_final_prediction(predicted, self.pipeline.stages)
        prediction = F.when(F.col("_usable"), F.col(PREDICTION)).alias(PREDICTION)
        return predicted.withColumn("features", F.col("_given")).select(
            *rows.columns, prediction
        )

    def guess(self, rows: DataFrame, count: int) -> DataFrame:
        """Replace ``features`` with ``guesses``: the forest's top ``count`` predictions.

        Each has a ``label`` and a ``probability``, sorted by descending probability and then label.
        Missing and invalid features are handled as in :meth:`predict`.
        """
        forest, stages = self.forest, self.pipeline.stages
        prepared = PipelineModel(stages[: stages.index(forest)]).transform(
            self._repaired(rows)
        )
        scored = forest.transform(prepared, {forest.probabilityCol: "_chances"})
        class_scores = F.zip_with(
            F.slice(to_array("_chances"), 1, len(self.labels)),
            F.lit(self.labels),
            lambda p, label: F.struct(-p, label.alias("label"), p.alias("probability")),
        )
        top_predictions = F.when(
            F.col("_usable"), F.slice(F.sort_array(class_scores), 1, count)
        )
        return scored.select(
            *rows.drop("features").columns, top_predictions.alias("guesses")
        )

    def _repaired(self, rows: DataFrame) -> DataFrame:
        """Replace missing or invalid feature vectors with zeros so that every stage accepts them.

        ``_given`` keeps the original vector, and ``_usable`` is false for invalid ones.
        """
        width = self.width
        features = zeros_if_missing("_given", width)
        return (
            rows.withColumn("_given", F.col("features"))
            .withColumn("_usable", is_finite_vector(features, width))
            .withColumn(
                "features", F.when(F.col("_usable"), features).otherwise(zeros(width))
            )
        )

    def _stage(self, stage_type: type):
        return next(
            (stage for stage in self.pipeline.stages if isinstance(stage, stage_type)),
            None,
        )


@dataclass(frozen=True)
class HoldoutResult:
    """A model fitted on the training split, with its predictions for all rows.

    ``prepared`` holds each row's ``model_input`` in place of its features. ``predictions`` holds
    ``<name>_label`` per classifier and ``predicted_label``. ``scores`` has the test metrics of each
    of those columns. Without training rows there is no classifier, and predictions are null.
    """

    classifier: ImageClassifier | None
    prepared: DataFrame | None
    predictions: DataFrame
    scores: dict[str, dict[str, float | None]]


def fit_pipeline(
    train_df: DataFrame, learners: Sequence[Learner], components: int | None = None
) -> ImageClassifier:
    """Fit one classifier, or a voting ensemble of three, on labelled rows with finite ``features``.

    The features are scaled and, if ``components`` is given, reduced to that many dimensions by PCA.
    """
    if train_df.isEmpty():
        raise ValueError("There are no labelled rows to train on")
    preprocessing, num_values = _fit_preprocessing(train_df, components)
    prepared = _preprocess(
        train_df.select("path", "label", "features"),
        preprocessing,
        num_values,
        learners,
    )
    classifier_stages = _fit_classifier_stages(
        TrainingSet(prepared, num_values), learners
    )
    return ImageClassifier(PipelineModel(preprocessing + classifier_stages))


def evaluate_holdout(
    rows: DataFrame,
    learners: Sequence[Learner],
    components: int | None = COMPONENTS,
    *,
    rebalance: bool = False,
    reduce_on_all: bool = False,
    clock: StageTimer | None = None,
) -> HoldoutResult:
    """Fit as in :func:`fit_pipeline` on the training ``split`` only, then evaluate on the test rows.

    With ``rebalance`` the classifiers, but not scaling or PCA, weight each training row by a new
    ``copies`` column. This has the effect of oversampling without duplicating rows.

    ``reduce_on_all`` fits scaling and PCA on the test features as well. The components then
    describe the whole dataset, but the leakage makes the scores slightly optimistic.
    """
    clock = clock or StageTimer()
    prediction_cols = [*(f"{learner.name}_label" for learner in learners), PREDICTION]
    train_df = rows.filter(is_training())
    if train_df.isEmpty():
        return _untrained_holdout_result(
            _with_oversampling_counts(rows) if rebalance else rows, prediction_cols
        )

    with clock.stage("preparation"):
        preprocessing, num_values = _fit_preprocessing(
            rows if reduce_on_all else train_df, components
        )
        prepared = _preprocess(rows, preprocessing, num_values, learners)
        if rebalance:
            prepared = materialize_training_input(
                _with_oversampling_counts(prepared), num_values
            )
    with clock.stage("model_training"):
        weight_col = "copies" if rebalance else None
        classifier_stages = _fit_classifier_stages(
            TrainingSet(prepared.filter(is_training()), num_values, weight_col),
            learners,
        )
    with clock.stage("evaluation"):
        predicted = _with_final_prediction(
            PipelineModel(classifier_stages).transform(prepared), classifier_stages
        )
        predictions = materialize(
            predicted.select(*prepared.drop(INPUT).columns, *prediction_cols)
        )
        scores = _compute_test_scores(predictions, prediction_cols)
    classifier = ImageClassifier(PipelineModel(preprocessing + classifier_stages))
    return HoldoutResult(classifier, prepared, predictions, scores)


def top_feature_importances(
    spark: SparkSession,
    forest: RandomForestModel | RandomForestClassificationModel | None,
    count: int = 20,
    prefix: str = "PCA_",
) -> DataFrame:
    """Return a forest's top ``count`` features by impurity decrease. Feature indices start at 0."""
    importances = [] if forest is None else forest.featureImportances.toArray().tolist()
    ranked = sorted(enumerate(importances), key=lambda entry: -entry[1])[:count]
    records = (
        (rank, index, f"{prefix}{index}", importance)
        for rank, (index, importance) in enumerate(ranked, start=1)
    )
    schema = "importance_rank int, component int, name string, importance double"
    return from_records(spark, records, schema)


def _untrained_holdout_result(
    rows: DataFrame, prediction_cols: list[str]
) -> HoldoutResult:
    null_predictions = dict.fromkeys(prediction_cols, F.lit(None).cast("string"))
    scores = {column: dict.fromkeys(SCORES) for column in prediction_cols}
    return HoldoutResult(
        None, None, rows.drop("features").withColumns(null_predictions), scores
    )


def _fit_preprocessing(
    train_df: DataFrame, components: int | None
) -> tuple[list[Transformer], int]:
    """Return the fitted preprocessing stages and the size of their output (rows x dimensions)."""
    if components is not None:
        pca = PrincipalComponents(components, outputCol="_components").fit(train_df)
        return [pca, ArrayToVector("_components", INPUT)], pca.rows * pca.count
    to_vector, scaler = fit_scaler(train_df, INPUT).stages
    return [to_vector, scaler], train_df.count() * len(scaler.std)


def _preprocess(
    rows: DataFrame,
    stages: list[Transformer],
    num_values: int,
    learners: Sequence[Learner],
) -> DataFrame:
    transformed = PipelineModel(stages).transform(rows)
    inputs = transformed.select(*rows.drop("features").columns, INPUT)
    # A forest is independent of row order and materializes its own binned rows. Recomputing the
    # scaling is cheaper than shuffling and storing the rows as doubles.
    only_scaled = isinstance(stages[-1], StandardScalerModel)
    if only_scaled and all(isinstance(learner, Forest) for learner in learners):
        return inputs
    return materialize_training_input(inputs, num_values)


def _with_oversampling_counts(rows: DataFrame) -> DataFrame:
    test_df = rows.filter(~is_training()).withColumn("copies", F.lit(0))
    return compute_oversampling_counts(rows.filter(is_training())).unionByName(test_df)


def _fit_classifier_stages(
    training_set: TrainingSet, learners: Sequence[Learner]
) -> list[Transformer]:
    """Return the label indexer, then each fitted classifier followed by its ``IndexToString``."""
    if len(learners) not in (1, 3):
        raise ValueError("Give one classifier, or three that vote")
    labels = list(class_sizes(training_set.rows))
    # "keep" adds an extra index for unseen labels. The fitted model needs it to accept any row;
    # training needs it only for single-class data, since MLlib's trees require two classes.
    indexer = StringIndexerModel.from_labels(
        labels, "label", TARGET, handleInvalid="keep"
    )
    indexer_params = {indexer.handleInvalid: "error"} if len(labels) > 1 else {}
    indexed = replace(
        training_set, rows=indexer.transform(training_set.rows, indexer_params)
    )
    models = run_in_parallel(
        training_set.rows.sparkSession, lambda learner: learner.fit(indexed), learners
    )
    stages = [indexer]
    for learner, model in zip(learners, models):
        name = learner.name
        stages += [
            model,
            IndexToString(
                inputCol=f"{name}_index", outputCol=f"{name}_label", labels=labels
            ),
        ]
    return stages


def _with_final_prediction(
    predicted: DataFrame, stages: list[Transformer]
) -> DataFrame:
    votes = [
        F.col(stage.getOutputCol())
        for stage in stages
        if isinstance(stage, IndexToString)
    ]
    return predicted.withColumn(
        PREDICTION, majority_vote(*votes) if len(votes) > 1 else votes[0]
    )


def _compute_test_scores(
    predictions: DataFrame, prediction_cols: list[str]
) -> dict[str, dict[str, float | None]]:
    test_df = predictions.filter(~is_training()).unpivot(
        "label", prediction_cols, "column", "prediction"
    )
    scores = {column: dict.fromkeys(SCORES) for column in prediction_cols}
    for row in classification_metrics(test_df, "label", "prediction", ["column"]).take(
        len(prediction_cols)
    ):
        scores[row["column"]] = {name: row[name] for name in SCORES}
        log.info(
            "%s on %d test rows: %s",
            row["column"],
            row["samples"],
            scores[row["column"]],
        )
    return scores
