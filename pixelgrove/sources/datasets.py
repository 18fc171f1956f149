"""Read and write feature tables as Parquet and component matrices as CSV."""

import re

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from pixelgrove.functions.vectors import component_columns, component_names
from pixelgrove.runtime.session import temporary_sql_conf
from pixelgrove.runtime.storage import join_path, list_entry_names, exists
from pixelgrove.sources.tables import FEATURES_SCHEMA

SUCCESS_MARKER = "_SUCCESS"

# Name prefixes of the entries that Spark and its committers create in an output directory.
OUTPUT_NAME_PATTERN = re.compile(
    r"\.?(part-|_SUCCESS|_temporary|__magic|spark-staging)"
)

# Use RFC 4180 quoting, which other tools expect, and preserve whitespace in labels.
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def is_complete(spark: SparkSession, location: str) -> bool:
    """Return whether ``location`` contains the success marker of a completed write."""
    return exists(spark, join_path(location, SUCCESS_MARKER))


def get_overwrite_writer(rows: DataFrame, location: str) -> DataFrameWriter:
    """Return an overwrite-mode writer, or raise if ``location`` holds anything but Spark output."""
    unexpected_names = [
        name
        for name in list_entry_names(rows.sparkSession, location)
        if not OUTPUT_NAME_PATTERN.match(name)
    ]
    if unexpected_names:
        raise FileExistsError(
            f"{location} is not an earlier result: it holds {unexpected_names[0]!r}"
        )
    return rows.write.mode("overwrite")


def overwrite_dataset(rows: DataFrame, location: str) -> DataFrame:
    """Overwrite the Parquet dataset at ``location`` with ``rows`` and read it back."""
    get_overwrite_writer(rows, location).parquet(location)
    return rows.sparkSession.read.schema(rows.schema).parquet(location)


def write_features(
    features_df: DataFrame, location: str, *, legacy: bool = False
) -> None:
    """Write ``path``, ``label`` and ``features`` as Parquet, overwriting any existing dataset.

    ``legacy`` selects the Parquet list encoding required by older Hive and Impala readers.
    """
    with temporary_sql_conf(
        features_df.sparkSession, "spark.sql.parquet.writeLegacyFormat", legacy
    ):
        get_overwrite_writer(
            features_df.select("path", "label", "features"), location
        ).parquet(location)


def read_features(spark: SparkSession, location: str) -> DataFrame:
    """Read a feature table written with either the standard or the legacy list encoding."""
    return spark.read.schema(FEATURES_SCHEMA).parquet(location)


def export_components_csv(
    components_df: DataFrame, location: str, count: int, *, single_file: bool = False
) -> None:
    """Write ``path,label,PC1,...,PC<count>`` as CSV with a header, overwriting any existing export.

    With ``single_file``, one task writes all rows, so use it only for small exports.
    """
    export_df = components_df.select("path", "label", "components")
    if single_file:
        # Unlike coalesce, repartition preserves upstream parallelism.
        export_df = export_df.repartition(1)
    wide_df = export_df.select("path", "label", *component_columns("components", count))
    get_overwrite_writer(wide_df, location).options(**CSV_OPTIONS).csv(location)


def read_components_csv(spark: SparkSession, location: str, count: int) -> DataFrame:
    """Read :func:`export_components_csv` output as ``path``, ``label`` and ``components``."""
    column_names = component_names(count)
    schema = ", ".join(
        ["path string", "label string", *(f"{name} double" for name in column_names)]
    )
    # Use a null marker that never occurs in text, so a quoted empty label is not read as null.
    reader = spark.read.schema(schema).options(
        **CSV_OPTIONS, multiLine=True, nullValue="\0"
    )
    components = F.expr(f"array({', '.join(column_names)})").alias("components")
    return reader.csv(location, mode="FAILFAST").select("path", "label", components)
