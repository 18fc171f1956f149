"""Define and read the standard image collection tables, and build DataFrames from records."""

from collections.abc import Iterable, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from pixelgrove.runtime.storage import join_path

FILES_SCHEMA = "path string, modification_time timestamp, length bigint, content binary"
UPLOADS_SCHEMA = (
    "upload_id bigint, path string, modification_time timestamp, received_at timestamp, "
    "content binary"
)
FEATURES_SCHEMA = "path string, label string, features array<float>"
TIMINGS_TYPE = "array<struct<stage:string,elapsed:double>>"

SCHEMAS = {
    "photo_files": FILES_SCHEMA,
    "image_files": FILES_SCHEMA,
    "image_uploads": UPLOADS_SCHEMA,
    "image_features": FEATURES_SCHEMA,
    "probe_vectors": "probe_id bigint, features array<float>",
    "image_hashes": "path string, folder string, phash array<bigint>",
    "model_predictions": (
        "path string, run_id bigint, model_name string, label_index double, prediction double"
    ),
    "model_runs": (
        "run_id bigint, started_at timestamp, extractor string, pca_components int, "
        f"num_trees int, max_depth int, classes array<string>, timings {TIMINGS_TYPE}"
    ),
    "backbone_weights": (
        "layer_no bigint, kernel_size int, in_channels int, out_channels int, "
        "weights array<float>, bias array<float>"
    ),
    "network_files": "network_id bigint, content binary",
    "documents": "doc_id bigint, text string",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
}


def get_table_path(data_dir: str, table_name: str) -> str:
    """Return the Parquet path of ``table_name`` under ``data_dir``."""
    return join_path(data_dir, f"{table_name}.parquet")


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a standard table with an explicit schema, avoiding a schema inference job."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        get_table_path(data_dir, table_name)
    )


def from_records(
    spark: SparkSession, records: Iterable[Mapping | Sequence], schema: StructType | str
) -> DataFrame:
    """Create a typed DataFrame from a few in-memory records, such as settings or timings.

    Each record has either named fields (missing ones become null) or one value per column. The
    result is a local relation of known size, so Spark broadcasts it in joins with large tables.
    """
    spark_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    rows = [_record_to_mapping(record, spark_schema.names) for record in records]
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, to_arrow_schema(spark_schema)), spark_schema
    )


def _record_to_mapping(record: Mapping | Sequence, columns: list[str]) -> Mapping:
    if isinstance(record, Row) and hasattr(record, "__fields__"):
        record = record.asDict(recursive=True)
    if not isinstance(record, Mapping):
        if len(record) != len(columns):
            raise ValueError(
                f"A record has {len(record)} values for {len(columns)} columns"
            )
        return dict(zip(columns, record))
    if unknown_fields := record.keys() - set(columns):
        raise ValueError(
            f"A record has fields that the schema lacks: {sorted(unknown_fields)}"
        )
    return record
