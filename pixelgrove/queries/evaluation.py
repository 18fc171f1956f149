"""Evaluation metrics and reports computed from the stored predictions of previous runs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pixelgrove.operators import metrics
from pixelgrove.runtime.layout import collect_if_small
from pixelgrove.runtime.storage import make_scratch_path
from pixelgrove.sources.reports import read_reports, write_reports
from pixelgrove.sources.tables import read_table

MAX_RUN_RECORDS = 100_000

PER_MODEL_METRIC_ARGS = {
    "truth": "label_index",
    "prediction": "prediction",
    "by": ("run_id", "model_name"),
}

SCORABLE_SQL = """(
    SELECT DISTINCT * FROM model_predictions WHERE NOT isnan(label_index) AND NOT isnan(prediction)
)"""


def _read_predictions(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "model_predictions")


def _read_scorable_predictions(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.scorable_predictions(_read_predictions(spark, folder))


JOINED_PREDICTIONS_SQL = """
WITH known AS (SELECT DISTINCT * FROM model_predictions WHERE NOT isnan(prediction))
SELECT run_id, path, rf.label_index,
       rf.prediction AS rf_pred, lr.prediction AS lr_pred, dt.prediction AS dt_pred
FROM known rf JOIN known lr USING (run_id, path) JOIN known dt USING (run_id, path)
WHERE rf.model_name = 'rf' AND lr.model_name = 'lr' AND dt.model_name = 'dt'
"""


def join_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Split the predictions into one DataFrame per model and join the three on run and path."""
    valid_predictions = (
        _read_predictions(spark, folder)
        .filter(metrics.is_valid_index("prediction"))
        .distinct()
    )
    predictions_by_model = {
        model: valid_predictions.filter(F.col("model_name") == model).drop("model_name")
        for model in metrics.ENSEMBLE_MODELS
    }
    return metrics.join_predictions(predictions_by_model, key=["run_id", "path"])


MAJORITY_VOTES_SQL = f"""
SELECT *,
       CASE WHEN rf_pred IN (lr_pred, dt_pred) OR lr_pred <> dt_pred THEN rf_pred ELSE lr_pred END
           AS prediction
FROM ({JOINED_PREDICTIONS_SQL})
"""


def ensemble_vote(spark: SparkSession, folder: str) -> DataFrame:
    """Return the three models' predictions and their majority vote for each run and image."""
    return metrics.ensemble_vote(_read_predictions(spark, folder))


MISCLASSIFIED_IMAGES_SQL = f"""
WITH names AS (
    SELECT run_id, unnest(range(len(classes))) AS position, unnest(classes) AS name FROM model_runs
),
named AS (
    SELECT p.run_id, path, t.name AS label, g.name AS guess,
           count(*) OVER (PARTITION BY path, t.name, g.name) AS alike
    FROM {SCORABLE_SQL} p
    JOIN names t ON t.run_id = p.run_id AND t.position = label_index
    JOIN names g ON g.run_id = p.run_id AND g.position = prediction
    WHERE t.name IS NOT NULL AND g.name IS NOT NULL
)
SELECT path, label, count(DISTINCT run_id) AS runs, count(*) AS predictions,
       count(*) FILTER (guess <> label) AS errors, errors / predictions AS error_rate,
       first(guess ORDER BY alike DESC, guess) FILTER (guess <> label) AS mistaken_for,
       max(alike) FILTER (guess <> label) AS mistaken_count
FROM named
GROUP BY path, label
HAVING errors > 0
"""


def misclassified_images(spark: SparkSession, folder: str) -> DataFrame:
    """Return each misclassified image's error rate and most frequent wrong class across runs."""
    run_classes = read_table(spark, folder, "model_runs").select("run_id", "classes")
    runs = collect_if_small(run_classes, MAX_RUN_RECORDS)
    if runs is None:
        raise ValueError(f"More than {MAX_RUN_RECORDS} runs cannot be held as records")
    return metrics.misclassified_images(
        _read_predictions(spark, folder), runs.to_pylist()
    )


CONFUSION_COUNTS_SQL = f"""
SELECT run_id, model_name, label_index, prediction, count(*) AS images,
       count(*) / sum(count(*)) OVER (PARTITION BY run_id, model_name, label_index) AS share
FROM {SCORABLE_SQL}
GROUP BY run_id, model_name, label_index, prediction
"""


def confusion_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Compute confusion matrix counts for each run and model."""
    return metrics.confusion_counts(
        _read_scorable_predictions(spark, folder), **PER_MODEL_METRIC_ARGS
    )


CLASS_SCORES_SQL = f"""
WITH counts AS (
    SELECT run_id, model_name, class_index,
           count(*) FILTER (label_index = class_index) AS true_rows,
           count(*) FILTER (prediction = class_index) AS predicted_rows,
           count(*) FILTER (label_index = prediction) AS correct_rows
    FROM (
        SELECT *, unnest(list_distinct([label_index, prediction])) AS class_index
        FROM {SCORABLE_SQL}
    )
    GROUP BY ALL
)
SELECT run_id, model_name, class_index,
       CASE WHEN class_index = floor(class_index) AND class_index >= 0
            THEN classes[try_cast(class_index AS INT) + 1] END AS label,
       true_rows, predicted_rows, correct_rows,
       correct_rows / greatest(predicted_rows, 1) AS class_precision,
       correct_rows / greatest(true_rows, 1) AS class_recall,
       2 * correct_rows / (true_rows + predicted_rows) AS class_f1
FROM counts LEFT JOIN model_runs USING (run_id)
"""


def per_class_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Compute per-class precision, recall and F1 for each run and model, with class names."""
    scores = metrics.per_class_metrics(
        _read_scorable_predictions(spark, folder), **PER_MODEL_METRIC_ARGS
    )
    class_names = read_table(spark, folder, "model_runs").select(
        "run_id", F.posexplode("classes").alias("class_index", "label")
    )
    labelled_scores = scores.join(class_names, ["run_id", "class_index"], "left")
    return labelled_scores.select(*scores.columns[:3], "label", *scores.columns[3:])


MODEL_SCORES_SQL = f"""
SELECT run_id, model_name, sum(true_rows)::BIGINT AS samples,
       sum(correct_rows) / samples AS accuracy,
       sum(class_precision * true_rows) / samples AS weighted_precision,
       sum(class_recall * true_rows) / samples AS weighted_recall,
       sum(class_f1 * true_rows) / samples AS f1_score
FROM ({CLASS_SCORES_SQL})
GROUP BY run_id, model_name
"""


def classification_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Compute accuracy and weighted precision, recall and F1 for each run and model."""
    return metrics.classification_metrics(
        _read_scorable_predictions(spark, folder), **PER_MODEL_METRIC_ARGS
    )


RUN_SUMMARIES_SQL = f"""
WITH forest AS (FROM ({MODEL_SCORES_SQL}) WHERE model_name = 'rf'),
votes AS (
    SELECT run_id, avg((prediction = label_index)::INT) AS ensemble_accuracy
    FROM ({MAJORITY_VOTES_SQL})
    WHERE NOT isnan(label_index)
    GROUP BY run_id
)
SELECT run_id,
       'results_' || strftime(make_timestamp(epoch_us(started_at)), '%Y%m%d_%H%M%S') AS run_name,
       extractor, pca_components, num_trees, max_depth, len(classes)::INT AS num_classes,
       coalesce(samples, 0) AS test_samples, accuracy, f1_score, ensemble_accuracy,
       list_sum([timing.elapsed FOR timing IN timings]) AS total_seconds
FROM model_runs LEFT JOIN forest USING (run_id) LEFT JOIN votes USING (run_id)
"""


def run_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Write a nested JSON report for each run and read back its settings, metrics and duration."""
    runs = read_table(spark, folder, "model_runs").withColumn(
        "num_classes", F.array_size("classes")
    )
    reports_path = make_scratch_path(spark, "reports")
    write_reports(
        metrics.score_runs(runs, _read_predictions(spark, folder)), reports_path
    )
    setting_cols = [
        "extractor",
        "pca_components",
        "num_trees",
        "max_depth",
        "num_classes",
    ]
    metric_cols = ["test_samples", "accuracy", "f1_score", "ensemble_accuracy"]
    return read_reports(spark, reports_path).select(
        "run_id", "run_name", *setting_cols, *metric_cols, "total_seconds"
    )
