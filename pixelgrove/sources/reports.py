"""Read and write run reports: flat rows in Spark, one nested JSON record per run on disk."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pixelgrove.functions.times import format_utc_timestamp
from pixelgrove.sources.datasets import overwrite_dataset, get_overwrite_writer
from pixelgrove.sources.tables import TIMINGS_TYPE, from_records

RUN_PREFIX = "results_"

# Field names and types for each report section. A run populates only those that apply to it.
REPORT_SECTIONS = {
    "data": {
        "total_images": "bigint",
        "processed_images": "bigint",
        "test_share": "double",
        "train_samples": "bigint",
        "test_samples": "bigint",
        "num_classes": "int",
        "classes": "array<string>",
        "class_counts": "array<struct<label:string,images:bigint>>",
    },
    "feature_extraction": {
        "extractor": "string",
        "input_side": "int",
        "feature_dimension": "int",
        "weights_bytes": "bigint",
    },
    "pca_analysis": {
        "pca_components": "int",
        "variance_explained": "double",
        "variance_shares": "array<double>",
        "variance_threshold": "double",
        "components_for_threshold": "int",
    },
    "model": {
        "setting": "string",
        "model_type": "string",
        "num_trees": "int",
        "max_depth": "int",
        "min_rows_per_leaf": "int",
        "max_bins": "int",
        "subsample": "double",
        "max_training_rows": "bigint",
        "input_features": "int",
        "seed": "bigint",
    },
    "performance": {
        "accuracy": "double",
        "f1_score": "double",
        "weighted_precision": "double",
        "weighted_recall": "double",
        "ensemble_accuracy": "double",
    },
    "timing": {
        "timings": TIMINGS_TYPE,
        "total_seconds": "double",
    },
}
RUN_METADATA_SCHEMA = "run_id bigint, started_at timestamp, " + ", ".join(
    f"{name} {dtype}"
    for fields in REPORT_SECTIONS.values()
    for name, dtype in fields.items()
)
MODEL_SCORES_SCHEMA = (
    "model string, accuracy double, f1_score double, weighted_precision double, "
    "weighted_recall double"
)
JSON_OPTIONS = {"timeZone": "UTC", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}


def write_reports(runs_df: DataFrame, location: str) -> None:
    """Write one JSON record per run, overwriting any existing reports at ``location``.

    ``runs_df`` needs ``run_id``, ``started_at`` and ``timings``. Other report fields are optional.
    """
    with_total_df = runs_df.withColumn(
        "total_seconds", _total_seconds(F.col("timings.elapsed"))
    )
    reports_df = with_total_df.to(StructType.fromDDL(RUN_METADATA_SCHEMA)).select(
        "run_id",
        F.concat(F.lit(RUN_PREFIX), format_utc_timestamp("started_at")).alias(
            "run_name"
        ),
        *(
            F.struct(*fields).alias(section)
            for section, fields in REPORT_SECTIONS.items()
        ),
        F.col("started_at").alias("timestamp"),
    )
    get_overwrite_writer(reports_df, location).options(
        **JSON_OPTIONS, ignoreNullFields=False
    ).json(location)


def read_reports(spark: SparkSession, location: str) -> DataFrame:
    """Read the reports at ``location`` (a path or glob) and flatten them to one row per run."""
    section_schemas = (
        f"{section} struct<{','.join(f'{name}:{dtype}' for name, dtype in fields.items())}>"
        for section, fields in REPORT_SECTIONS.items()
    )
    schema = ", ".join(
        ["run_id bigint", "run_name string", *section_schemas, "timestamp timestamp"]
    )
    reports_df = (
        spark.read.schema(schema)
        .options(**JSON_OPTIONS, mode="FAILFAST")
        .json(location)
    )
    return reports_df.select(
        "run_id",
        "run_name",
        F.col("timestamp").alias("started_at"),
        *(f"{section}.*" for section in REPORT_SECTIONS),
    )


def write_scores(
    spark: SparkSession, scores: Mapping[str, Mapping], location: str
) -> DataFrame:
    """Write one row of test metrics per model, overwriting any existing scores."""
    records = [
        {"model": model_name, **metrics} for model_name, metrics in scores.items()
    ]
    return overwrite_dataset(
        from_records(spark, records, MODEL_SCORES_SCHEMA).coalesce(1), location
    )


def _total_seconds(elapsed: Column) -> Column:
    null_double = F.lit(None).cast("double")
    return F.aggregate(elapsed, null_double, lambda acc, x: F.coalesce(acc + x, acc, x))
