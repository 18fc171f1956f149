"""Classification metrics, all derived from one small table of confusion matrix counts."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pixelgrove.functions.votes import majority_vote
from pixelgrove.runtime.layout import broadcast_if_small
from pixelgrove.sources.tables import from_records

# The voting ensemble: random forest, logistic regression and decision tree. The first breaks ties.
ENSEMBLE_MODELS = ("rf", "lr", "dt")


def is_valid_index(index_col: str) -> Column:
    """Check that a numeric class index is neither null nor NaN."""
    return F.col(index_col).isNotNull() & ~F.isnan(index_col)


def scorable_predictions(predictions_df: DataFrame) -> DataFrame:
    """Return deduplicated predictions that have valid true and predicted class indices."""
    return predictions_df.filter(
        is_valid_index("label_index") & is_valid_index("prediction")
    ).distinct()


def confusion_counts(
    rows: DataFrame, truth: str, prediction: str, by: Sequence[str] = ()
) -> DataFrame:
    """Count ``images`` per true and predicted class, with their ``share`` of the true class."""
    class_total = F.sum("images").over(Window.partitionBy(*by, truth))
    return _count_confusion_cells(rows, truth, prediction, by).withColumn(
        "share", F.col("images") / class_total
    )


def per_class_metrics(
    rows: DataFrame, truth: str, prediction: str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute row counts, precision, recall and F1 for each true or predicted ``class_index``."""
    zero = F.lit(0).cast("bigint")
    correct_count = F.when(
        F.col(truth) == F.col(prediction), F.col("images")
    ).otherwise(zero)
    true_class_values = (truth, "images", zero, correct_count)
    predicted_class_values = (prediction, zero, "images", zero)
    count_cols = ("true_rows", "predicted_rows", "correct_rows")
    unpivoted = F.stack(F.lit(2), *true_class_values, *predicted_class_values).alias(
        "class_index", *count_cols
    )
    true_rows, predicted_rows, correct_rows = map(F.col, count_cols)
    return (
        _count_confusion_cells(rows, truth, prediction, by)
        .select(*by, unpivoted)
        .groupBy(*by, "class_index")
        .agg(*(F.sum(name).alias(name) for name in count_cols))
        .withColumns(
            {
                "class_precision": F.zeroifnull(
                    F.try_divide(correct_rows, predicted_rows)
                ),
                "class_recall": F.zeroifnull(F.try_divide(correct_rows, true_rows)),
                "class_f1": 2 * correct_rows / (true_rows + predicted_rows),
            }
        )
    )


def classification_metrics(
    rows: DataFrame, truth: str, prediction: str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute accuracy and support-weighted precision, recall and F1.

    Matches MLlib's evaluator, but computes all metrics for all groups in a single pass. Without
    ``by``, always returns one row, with null metrics if ``rows`` is empty.
    """
    num_samples = F.sum("true_rows")

    def weighted_avg(metric_col: str) -> Column:
        return F.sum(F.col(metric_col) * F.col("true_rows")) / num_samples

    accuracy = F.sum("correct_rows") / num_samples
    return (
        per_class_metrics(rows, truth, prediction, by)
        .groupBy(*by)
        .agg(
            F.coalesce(num_samples, F.lit(0)).alias("samples"),
            accuracy.alias("accuracy"),
            weighted_avg("class_precision").alias("weighted_precision"),
            accuracy.alias("weighted_recall"),
            weighted_avg("class_f1").alias("f1_score"),
        )
    )


def join_predictions(
    model_outputs: Mapping[str, DataFrame], key: Sequence[str] = ("path",)
) -> DataFrame:
    """Inner join per-model outputs on a unique ``key``, renaming predictions to ``<model>_pred``.

    Keys missing from any model are dropped. Only the first DataFrame keeps its other columns.
    """
    first_df, *other_dfs = (
        (df.select(*key, "prediction") if index else df).withColumnRenamed(
            "prediction", f"{model}_pred"
        )
        for index, (model, df) in enumerate(model_outputs.items())
    )
    return reduce(
        lambda joined_df, df: joined_df.join(df, list(key)), other_dfs, first_df
    )


def ensemble_vote(predictions_df: DataFrame) -> DataFrame:
    """Compute the majority-vote ``prediction`` per run and image from one row per model.

    Images without a prediction from all three models are dropped. Grouping takes one shuffle where
    joins would take three, and is unaffected by duplicate rows.
    """

    def get_model_value(model: str, column: str) -> Column:
        return F.max(F.when(F.col("model_name") == model, F.col(column)))

    vote_cols = [f"{model}_pred" for model in ENSEMBLE_MODELS]
    return (
        predictions_df.filter(
            is_valid_index("prediction") & F.col("model_name").isin(*ENSEMBLE_MODELS)
        )
        .groupBy("run_id", "path")
        .agg(
            get_model_value(ENSEMBLE_MODELS[0], "label_index").alias("label_index"),
            *(
                get_model_value(model, "prediction").alias(name)
                for model, name in zip(ENSEMBLE_MODELS, vote_cols)
            ),
        )
        .dropna(subset=vote_cols)
        .withColumn("prediction", majority_vote(*map(F.col, vote_cols)))
    )


def score_runs(runs_df: DataFrame, predictions_df: DataFrame) -> DataFrame:
    """Add the forest's ``test_samples`` and metrics, plus ``ensemble_accuracy``, to each run."""
    forest_predictions_df = scorable_predictions(
        predictions_df.filter(F.col("model_name") == ENSEMBLE_MODELS[0])
    )
    forest_metrics_df = classification_metrics(
        forest_predictions_df, "label_index", "prediction", ["run_id"]
    )
    is_correct = (F.col("prediction") == F.col("label_index")).cast("double")
    ensemble_metrics_df = (
        ensemble_vote(predictions_df)
        .filter(is_valid_index("label_index"))
        .groupBy("run_id")
        .agg(F.avg(is_correct).alias("ensemble_accuracy"))
    )
    scored_df = runs_df.join(forest_metrics_df, "run_id", "left").join(
        ensemble_metrics_df, "run_id", "left"
    )
    return scored_df.withColumn("test_samples", F.coalesce("samples", F.lit(0))).drop(
        "samples"
    )


def misclassified_images(
    predictions_df: DataFrame, runs: Iterable[Mapping | Sequence]
) -> DataFrame:
    """Return the error rate and most common wrong class per misclassified image and true class.

    ``runs`` holds in-memory records of ``run_id`` and ``classes``, used to map each run's class
    indices to names. Rows with an unmapped true or predicted index are dropped, as are duplicates.
    """
    runs_df = from_records(
        predictions_df.sparkSession, runs, "run_id bigint, classes array<string>"
    )
    class_lookup_df = broadcast_if_small(
        runs_df.select("run_id", F.posexplode("classes")).dropna()
    )
    labelled_df = (
        predictions_df.distinct()
        .join(
            class_lookup_df.toDF("run_id", "label_index", "label"),
            ["run_id", "label_index"],
        )
        .join(
            class_lookup_df.toDF("run_id", "prediction", "guess"),
            ["run_id", "prediction"],
        )
    )
    is_error = F.col("guess") != F.col("label")
    return (
        labelled_df.groupBy("path", "label", "guess")
        .agg(F.count("*").alias("rows"), F.collect_set("run_id").alias("runs"))
        .groupBy("path", "label")
        .agg(
            F.size(F.array_distinct(F.flatten(F.collect_list("runs"))))
            .cast("long")
            .alias("runs"),
            F.sum("rows").alias("predictions"),
            F.sum(F.when(is_error, F.col("rows"))).alias("errors"),
            F.min(F.when(is_error, F.struct(-F.col("rows"), "guess", "rows"))).alias(
                "commonest"
            ),
        )
        .filter(F.col("errors") > 0)
        .select(
            *("path", "label", "runs", "predictions", "errors"),
            (F.col("errors") / F.col("predictions")).alias("error_rate"),
            F.col("commonest.guess").alias("mistaken_for"),
            F.col("commonest.rows").alias("mistaken_count"),
        )
    )


def _count_confusion_cells(
    rows: DataFrame, truth: str, prediction: str, by: Sequence[str]
) -> DataFrame:
    return rows.groupBy(*by, truth, prediction).agg(F.count("*").alias("images"))
