"""Command-line interface with one subcommand per end-to-end job."""

import argparse
import logging
from collections.abc import Callable, Sequence
from dataclasses import replace
from functools import partial
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

from pixelgrove.functions.networks import (
    ERROR_POLICIES,
    INPUT_SIDE,
    Network,
    find_feature_tensor,
)
from pixelgrove.operators.extraction import (
    Extractor,
    HandcraftedExtractor,
    NetworkExtractor,
)
from pixelgrove.operators.features import FEATURE_WIDTH
from pixelgrove.operators.learners import MAIN_FOREST, UNREDUCED_FOREST, Forest
from pixelgrove.operators.reduction import COMPONENTS
from pixelgrove.operators.thinning import KEEP_PER_FOLDER
from pixelgrove.plans import (
    charts,
    classify,
    deployment,
    featurize,
    ingest,
    store,
    thin,
)
from pixelgrove.plans.classify import (
    DEEP_SETTINGS,
    MAIN_SETTINGS,
    UNREDUCED_SETTINGS,
    Settings,
)
from pixelgrove.runtime.layout import repartition_small_scan
from pixelgrove.runtime.session import build_session
from pixelgrove.runtime.storage import resolve_existing_path, validate_no_path_overlap
from pixelgrove.sources.datasets import overwrite_dataset
from pixelgrove.sources.networks import network_from_table, read_onnx_network
from pixelgrove.sources.tables import FEATURES_SCHEMA, UPLOADS_SCHEMA
from pixelgrove.sources.trees import SCAN_METHODS, ScanConfig
from pixelgrove.streaming import scaler, uploads
from pixelgrove.streaming.inbox import read_inbox_stream

Arguments = argparse.Namespace
Options = Callable[[argparse.ArgumentParser], object]


def main(argv: Sequence[str] | None = None) -> None:
    """Run the requested job. Exit with a one-line error if a path is missing or unsafe."""
    parser = build_parser()
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    try:
        args.run(build_session(f"pixelgrove {args.job}"), args)
    except (FileNotFoundError, FileExistsError, ValueError) as error:
        parser.exit(1, f"pixelgrove {args.job}: {error}\n")


def build_parser() -> argparse.ArgumentParser:
    """Build the parser for all subcommands. Path arguments take local paths or file-system URIs."""
    parser = argparse.ArgumentParser(
        "pixelgrove", description="Spark jobs for image collections."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="job")

    def add_job(
        name: str, handler: Callable, positionals: str, *options: Options
    ) -> None:
        job = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        job.set_defaults(run=handler)
        for arg_name in positionals.split():
            job.add_argument(arg_name)
        for add_options in options:
            add_options(job)

    reduce_on_all = _make_option(
        "--reduce-on-all", "fit the reduction on test rows too", action="store_true"
    )
    legacy = _make_option(
        "--legacy", "use the older Parquet list layout", action="store_true"
    )
    single_file = _make_option(
        "--single-file", "write the CSV as one file", action="store_true"
    )
    resume = _make_option(
        "--resume", "continue a stopped copy in new_root", action="store_true"
    )
    fallback = _make_option(
        "--fallback-root", "read this root if the first does not load"
    )
    rebuild = _make_option(
        "--rebuild-from", "first build the store anew from this file table"
    )
    components = _make_option(
        "--components", "principal components to keep", type=int, default=COMPONENTS
    )
    keep = _make_option(
        "--keep", "images to keep per folder", type=int, default=KEEP_PER_FOLDER
    )
    width = _make_option(
        "--width", "values per feature vector", type=int, default=FEATURE_WIDTH
    )
    on_error = _make_option(
        "--on-error",
        "what a network gives unreadable files",
        choices=ERROR_POLICIES,
        default="blank",
    )
    tiff = _make_option("--tiff", "also read TIFF files", action="store_true")
    roots = _make_option("roots", "the trees, each as collection=root", nargs="+")
    top_k = _make_option(
        "--guesses",
        "classes per upload",
        type=int,
        default=deployment.TOP_K_PREDICTIONS,
    )
    batch_size = _make_option(
        "--files-per-slice",
        "files to commit at once",
        type=int,
        default=store.FILES_PER_BATCH,
    )
    main_forest = _make_forest_options(MAIN_FOREST)
    unreduced_forest = _make_forest_options(UNREDUCED_FOREST)
    main_run, deep_run, unreduced_run = map(
        _make_run_options, (MAIN_SETTINGS, DEEP_SETTINGS, UNREDUCED_SETTINGS)
    )
    network = partial(_add_extractor_options, handcrafted=False)
    extractor = _add_extractor_options
    scan = _add_scan_options
    stream = _add_stream_options

    add_job("featurize", _featurize, "root results", extractor, on_error, legacy, scan)
    add_job(
        "export-components",
        _export,
        "root results",
        extractor,
        components,
        single_file,
        scan,
    )
    add_job(
        "classify",
        _classify,
        "root results",
        extractor,
        fallback,
        components,
        reduce_on_all,
        main_run,
        scan,
    )
    add_job(
        "explore",
        _classify_and_analyze,
        "root results",
        extractor,
        components,
        reduce_on_all,
        deep_run,
        single_file,
        scan,
    )
    add_job(
        "classify-handcrafted",
        _classify_handcrafted,
        "root results",
        unreduced_run,
        scan,
    )
    add_job("compare-settings", _compare_settings, "root results", extractor, scan)
    add_job(
        "chart-features",
        _export_feature_projections,
        "root results",
        network,
        unreduced_forest,
        scan,
    )
    add_job(
        "train-model", _train_model, "files model", network, components, main_forest
    )
    add_job("score-uploads", _score_uploads, "uploads model result", top_k)
    add_job("ingest", _ingest, "results", roots, scan, tiff)
    add_job("thin-tree", _downsample_directory, "root new_root", keep, resume, tiff)
    add_job("thin-table", _downsample_table, "files results", keep, tiff)
    add_job(
        "resume-featurize",
        _resume_featurize,
        "files dataset",
        extractor,
        on_error,
        batch_size,
    )
    add_job("merge-uploads", _merge_uploads, "uploads store", extractor, rebuild)
    add_job("stream-features", _stream_features, "inbox folder", extractor, stream)
    add_job("stream-counts", _stream_counts, "inbox folder", stream)
    add_job(
        "stream-classes",
        _stream_predictions,
        "inbox folder files",
        unreduced_forest,
        stream,
    )
    add_job("stream-scaler", _stream_scaler, "inbox folder", width, stream)
    add_job("query", _run_query, "name tables result")
    return parser


def _featurize(spark: SparkSession, args: Arguments) -> None:
    """Store the features of a photo tree as Parquet."""
    extractor = _build_extractor(spark, args, args.on_error)
    featurize.featurize_photos(
        spark, args.root, args.results, extractor, legacy=args.legacy, scan=_scan(args)
    )


def _export(spark: SparkSession, args: Arguments) -> None:
    """Write the principal components of a photo tree as CSV."""
    options = _select_args(args, "components", "single_file") | {"scan": _scan(args)}
    extractor = _build_extractor(spark, args)
    featurize.export_photo_components(
        spark, args.root, args.results, extractor, **options
    )


def _classify(spark: SparkSession, args: Arguments) -> None:
    """Train three classifiers on a photo tree and report their scores."""
    inputs = (
        args.root,
        args.results,
        _build_extractor(spark, args),
        _build_settings(args),
    )
    classify.classify_photos(
        spark, *inputs, fallback_root=args.fallback_root, scan=_scan(args)
    )


def _classify_and_analyze(spark: SparkSession, args: Arguments) -> None:
    """Like classify, with a deeper forest, look-alikes and the component matrix."""
    inputs = (
        args.root,
        args.results,
        _build_extractor(spark, args),
        _build_settings(args),
    )
    classify.explore_photos(
        spark, *inputs, single_file=args.single_file, scan=_scan(args)
    )


def _classify_handcrafted(spark: SparkSession, args: Arguments) -> None:
    """Train a forest on the colour and texture of a photo tree and report its scores."""
    classify.classify_handcrafted(
        spark, args.root, args.results, _build_settings(args), scan=_scan(args)
    )


def _compare_settings(spark: SparkSession, args: Arguments) -> None:
    """Report a forest's scores on a photo tree under the three standard settings."""
    extractor = _build_extractor(spark, args)
    classify.compare_settings(
        spark, args.root, args.results, extractor, scan=_scan(args)
    )


def _export_feature_projections(spark: SparkSession, args: Arguments) -> None:
    """Write every photo as a 2-D point under network and under hand-crafted features."""
    inputs = (
        args.root,
        args.results,
        _load_network(spark, args),
        _build_forest_config(args),
    )
    charts.chart_feature_spaces(spark, *inputs, scan=_scan(args))


def _train_model(spark: SparkSession, args: Arguments) -> None:
    """Fit a forest on a Parquet table of files, and save it with its network in a new folder."""
    files = _read_file_table(spark, args.files)
    network = _load_network(spark, args)
    deployment.train_model(
        files, args.model, network, _build_forest_config(args), args.components
    )


def _score_uploads(spark: SparkSession, args: Arguments) -> None:
    """Give each upload of a Parquet table its likeliest classes under a saved model."""
    deployment.score_uploads(
        _read_table(spark, args.uploads), args.model, args.result, args.guesses
    )


def _ingest(spark: SparkSession, args: Arguments) -> None:
    """Pack the valid images of some trees into a table, and quarantine the damaged files."""
    if not all("=" in root for root in args.roots):
        raise ValueError("Name each tree as collection=root")
    roots = dict(root.split("=", 1) for root in args.roots)
    ingest.ingest_directories(spark, roots, args.results, _scan(args), tiff=args.tiff)


def _downsample_directory(spark: SparkSession, args: Arguments) -> None:
    """Copy a tree, keeping only the most different images of each folder."""
    thin.thin_tree(
        spark, args.root, args.new_root, args.keep, resume=args.resume, tiff=args.tiff
    )


def _downsample_table(spark: SparkSession, args: Arguments) -> None:
    """Thin a Parquet table of files, with a manifest and a summary."""
    thin.thin_table(
        _read_table(spark, args.files), args.results, args.keep, tiff=args.tiff
    )


def _resume_featurize(spark: SparkSession, args: Arguments) -> None:
    """Store the features of a Parquet table of files, skipping those already stored."""
    files = _read_table(spark, args.files)
    extractor = _build_extractor(spark, args, args.on_error)
    store.featurize_incremental(files, args.dataset, extractor, args.files_per_slice)


def _merge_uploads(spark: SparkSession, args: Arguments) -> None:
    """Merge a Parquet table of uploads into a feature store."""
    feature_store = store.FeatureStore(spark, args.store, _build_extractor(spark, args))
    if args.rebuild_from:
        feature_store.rebuild(_read_file_table(spark, args.rebuild_from))
    feature_store.merge(_read_table(spark, args.uploads))


def _stream_features(spark: SparkSession, args: Arguments) -> None:
    """Keep a feature store current as uploads arrive."""
    upload_stream = _read_inbox_stream(spark, args, UPLOADS_SCHEMA)
    extractor = _build_extractor(spark, args)
    uploads.featurize_uploads(
        upload_stream, args.folder, extractor, args.interval
    ).awaitTermination()


def _stream_counts(spark: SparkSession, args: Arguments) -> None:
    """Count valid and damaged uploads per class and day."""
    upload_stream = _read_inbox_stream(spark, args, UPLOADS_SCHEMA)
    uploads.count_uploads(upload_stream, args.folder, args.interval).awaitTermination()


def _stream_predictions(spark: SparkSession, args: Arguments) -> None:
    """Name the class of each upload with a model fitted once on a table of files."""
    upload_stream = _read_inbox_stream(spark, args, UPLOADS_SCHEMA)
    training_files = _read_file_table(spark, args.files)
    uploads.classify_uploads(
        upload_stream,
        args.folder,
        training_files,
        learners=[_build_forest_config(args)],
        interval=args.interval,
    ).awaitTermination()


def _stream_scaler(spark: SparkSession, args: Arguments) -> None:
    """Keep the scaling statistics of a growing feature table current."""
    feature_stream = _read_inbox_stream(spark, args, FEATURES_SCHEMA)
    scaler.track_scaler_stats(
        feature_stream, args.folder, args.width, args.interval
    ).awaitTermination()


def _run_query(spark: SparkSession, args: Arguments) -> None:
    """Store the result of a ready-made query, such as thinning.diverse_subset, as Parquet."""
    module_name, _, function_name = args.name.partition(".")
    try:
        query = getattr(
            import_module(f"pixelgrove.queries.{module_name}"), function_name
        )
    except (ModuleNotFoundError, AttributeError):
        raise ValueError(f"pixelgrove.queries has no query {args.name}") from None
    validate_no_path_overlap(spark, args.tables, args.result)
    overwrite_dataset(
        query(spark, resolve_existing_path(spark, args.tables)), args.result
    )


def _make_option(flag: str, help_text: str, **kwargs) -> Options:
    default_suffix = " (default: %(default)s)" if "default" in kwargs else ""
    return lambda job: job.add_argument(flag, help=help_text + default_suffix, **kwargs)


def _add_extractor_options(
    job: argparse.ArgumentParser, handcrafted: bool = True
) -> None:
    source_group = job.add_mutually_exclusive_group(required=True)
    source_group.add_argument("--weights", help="a Parquet table of network layers")
    source_group.add_argument("--onnx", help="a pretrained network as an ONNX file")
    if handcrafted:
        source_group.add_argument(
            "--handcrafted", action="store_true", help="use colour and texture"
        )
    tensor_group = job.add_mutually_exclusive_group()
    tensor_group.add_argument(
        "--feature-tensor", help="the tensor at which to cut the ONNX network"
    )
    tensor_group.add_argument(
        "--cut-class-layer", action="store_true", help="cut it before its last layer"
    )
    _make_option(
        "--input-side", "the ONNX network's input size", type=int, default=INPUT_SIDE
    )(job)


def _make_forest_options(preset: Forest) -> Options:
    def add_options(job: argparse.ArgumentParser) -> None:
        job.set_defaults(preset=preset)
        _make_option("--trees", "trees in the forest", type=int, default=preset.trees)(
            job
        )
        _make_option(
            "--max-depth", "their greatest depth", type=int, default=preset.max_depth
        )(job)
        min_leaf_rows = preset.min_rows_per_leaf
        max_rows = preset.max_training_rows
        _make_option(
            "--min-rows-per-leaf", "the smallest leaf", type=int, default=min_leaf_rows
        )(job)
        _make_option(
            "--max-training-rows",
            "the most rows that they see",
            type=int,
            default=max_rows,
        )(job)

    return add_options


def _make_run_options(preset: Settings) -> Options:
    def add_options(job: argparse.ArgumentParser) -> None:
        job.set_defaults(
            components=preset.components, reduce_on_all=preset.reduce_on_all
        )
        test_fraction = preset.test_share
        threshold = preset.variance_threshold
        _make_option(
            "--test-share",
            "the share of photos held out",
            type=float,
            default=test_fraction,
        )(job)
        _make_option(
            "--seed", "of the split and the classifiers", type=int, default=preset.seed
        )(job)
        _make_option(
            "--variance-threshold", "the share to reach", type=float, default=threshold
        )(job)
        _make_forest_options(preset.forest)(job)

    return add_options


def _add_scan_options(job: argparse.ArgumentParser) -> None:
    help_text = "walk the root on the executors, list it with Spark, or read it as a Parquet table"
    _make_option("--scan", help_text, choices=SCAN_METHODS, default=ScanConfig.method)(
        job
    )
    _make_option(
        "--glob", "take the file names that match this", default=ScanConfig.glob
    )(job)


def _add_stream_options(job: argparse.ArgumentParser) -> None:
    job.add_argument(
        "--interval", help="keep running, with a batch every so often: '5 minutes'"
    )
    job.add_argument(
        "--files-per-batch", type=int, help="the most inbox files in one batch"
    )


def _build_extractor(
    spark: SparkSession, args: Arguments, on_error: str = "zeros"
) -> Extractor:
    if args.handcrafted:
        return HandcraftedExtractor()
    return NetworkExtractor(_load_network(spark, args), on_error)


def _load_network(spark: SparkSession, args: Arguments) -> Network:
    if args.weights:
        return network_from_table(_read_table(spark, args.weights))
    network = read_onnx_network(spark, args.onnx, input_side=args.input_side)
    feature_tensor = (
        find_feature_tensor(network.model)
        if args.cut_class_layer
        else args.feature_tensor
    )
    return replace(network, feature_tensor=feature_tensor)


def _scan(args: Arguments) -> ScanConfig:
    return ScanConfig(args.glob, args.scan)


def _build_forest_config(args: Arguments) -> Forest:
    overrides = _select_args(
        args, "trees", "max_depth", "min_rows_per_leaf", "max_training_rows"
    )
    return replace(args.preset, **overrides)


def _build_settings(args: Arguments) -> Settings:
    names = ("test_share", "seed", "components", "variance_threshold", "reduce_on_all")
    return Settings(forest=_build_forest_config(args), **_select_args(args, *names))


def _read_table(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(resolve_existing_path(spark, path))


def _read_file_table(spark: SparkSession, path: str) -> DataFrame:
    return repartition_small_scan(_read_table(spark, path))


def _read_inbox_stream(spark: SparkSession, args: Arguments, schema: str) -> DataFrame:
    return read_inbox_stream(
        spark, resolve_existing_path(spark, args.inbox), schema, args.files_per_batch
    )


def _select_args(args: Arguments, *names: str) -> dict:
    return {name: getattr(args, name) for name in names}
