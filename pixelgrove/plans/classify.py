"""Jobs that train and evaluate classifiers on a directory tree of photos.

Each run writes a JSON ``report`` and Parquet chart tables to
``<results_dir>/results_<yyyyMMdd_HHmmss>``. Every job reads its report back and returns it as a
single flattened row.
"""

import logging
from collections.abc import Sequence
from dataclasses import dataclass, replace
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pixelgrove.functions.draws import SEED
from pixelgrove.functions.vectors import leading_components, to_array
from pixelgrove.operators.classes import class_sizes
from pixelgrove.operators.classifier import (
    PREDICTION,
    evaluate_holdout,
    top_feature_importances,
)
from pixelgrove.operators.extraction import (
    Extractor,
    HandcraftedExtractor,
    labelled_features,
)
from pixelgrove.operators.images import union_all
from pixelgrove.operators.learners import (
    DEEP_FOREST,
    INPUT,
    MAIN_FOREST,
    UNREDUCED_FOREST,
    Forest,
    ensemble,
    run_in_parallel,
)
from pixelgrove.operators.neighbors import class_anchors, cross_class_neighbors
from pixelgrove.operators.reduction import (
    COMPONENTS,
    PrincipalComponents,
    PrincipalComponentsModel,
    explained_variance,
)
from pixelgrove.operators.sampling import (
    TEST_FRACTION,
    dataset_counts,
    sample_capped,
    train_test_split,
)
from pixelgrove.plans.featurize import COMPONENTS_FOLDER
from pixelgrove.runtime.stopwatch import StageTimer
from pixelgrove.runtime.storage import join_path, validate_no_path_overlap
from pixelgrove.sources.datasets import export_components_csv
from pixelgrove.sources.reports import (
    RUN_METADATA_SCHEMA,
    RUN_PREFIX,
    read_reports,
    write_reports,
)
from pixelgrove.sources.tables import from_records
from pixelgrove.sources.trees import ScanConfig, scan_files, scan_first_available

log = logging.getLogger(__name__)

# Number of principal components to profile when the classifier does not use PCA.
PROFILED_COMPONENTS = 10


@dataclass(frozen=True)
class Settings:
    """Train/test split, PCA and model settings for a run.

    ``seed`` applies to both the split and the classifiers. Set ``components`` to None to skip PCA.
    The report records how many components are needed for the cumulative explained variance ratio
    to reach ``variance_threshold``.
    """

    name: str = "current"
    test_share: float = TEST_FRACTION
    seed: int = SEED
    components: int | None = COMPONENTS
    variance_threshold: float = 0.99
    reduce_on_all: bool = False
    forest: Forest = MAIN_FOREST

    @property
    def seeded_forest(self) -> Forest:
        """The random forest configuration with the run's seed applied."""
        return replace(self.forest, seed=self.seed)


# Default settings for classification, exploration and hand-crafted features, respectively.
MAIN_SETTINGS = Settings()
DEEP_SETTINGS = Settings(forest=DEEP_FOREST)
UNREDUCED_SETTINGS = Settings(components=None, forest=UNREDUCED_FOREST)

# Compare the main model with a smaller baseline and with that baseline on a different split.
_BASELINE_SETTINGS = Settings(
    "earlier", components=50, variance_threshold=0.95, forest=Forest(100, 15, 2)
)
COMPARED_SETTINGS = (
    MAIN_SETTINGS,
    _BASELINE_SETTINGS,
    replace(_BASELINE_SETTINGS, name="resplit", test_share=0.3, seed=7),
)


def classify_photos(
    spark: SparkSession,
    root: str,
    results_dir: str,
    extractor: Extractor,
    settings: Settings = MAIN_SETTINGS,
    *,
    fallback_root: str | None = None,
    scan: ScanConfig = ScanConfig(),
) -> DataFrame:
    """Apply PCA to the photo features and train a voting ensemble of three classifiers.

    Writes ``points_2d``, ``variance_profile`` and ``top_importances`` alongside the report.
    """
    roots = {"main": root} | ({"fallback": fallback_root} if fallback_root else {})
    run = TrainingRun(spark, results_dir, settings)
    with run.clock.stage("data_loading"):
        photos_df = scan_first_available(spark, roots, scan)
    if run.train(run.extract(photos_df, extractor), voting=True):
        run.write_chart_tables(run.points(), run.holdout.classifier.reduction)
    return run.write_report()


def explore_photos(
    spark: SparkSession,
    root: str,
    results_dir: str,
    extractor: Extractor,
    settings: Settings = DEEP_SETTINGS,
    *,
    single_file: bool = False,
    scan: ScanConfig = ScanConfig(),
) -> DataFrame:
    """Train as in :func:`classify_photos`, with a deeper forest and extra exploratory outputs.

    Also writes ``lookalikes`` and overwrites the CSV matrix of all photos' principal components in
    ``<results_dir>/components``.
    """
    components_path = join_path(results_dir, COMPONENTS_FOLDER)
    validate_no_path_overlap(spark, root, components_path)
    run = TrainingRun(spark, results_dir, settings)
    with run.clock.stage("data_loading"):
        photos_df = scan_files(spark, root, scan)
    if run.train(run.extract(photos_df, extractor), voting=True):
        points_df = run.points()
        run.write_chart_tables(points_df, run.holdout.classifier.reduction)
        with run.clock.stage("lookalikes"):
            points_2d_df = points_df.select(
                "path", "label", F.slice("components", 1, 2).alias("point")
            )
            run.write_table(
                "lookalikes",
                cross_class_neighbors(class_anchors(points_2d_df), points_2d_df),
            )
        with run.clock.stage("component_export"):
            export_components_csv(
                points_df,
                components_path,
                run.facts["pca_components"],
                single_file=single_file,
            )
    return run.write_report()


def classify_handcrafted(
    spark: SparkSession,
    root: str,
    results_dir: str,
    settings: Settings = UNREDUCED_SETTINGS,
    *,
    scan: ScanConfig = ScanConfig(),
) -> DataFrame:
    """Train a random forest on scaled colour and texture features, without a network or PCA.

    The report and chart tables use a separate PCA, fitted on all photos with the model's scaling.
    """
    run = TrainingRun(spark, results_dir, settings)
    with run.clock.stage("data_loading"):
        photos_df = scan_files(spark, root, scan)
    if run.train(run.extract(photos_df, HandcraftedExtractor())):
        with run.clock.stage("pca_analysis"):
            pca = PrincipalComponents(PROFILED_COMPONENTS, "components", scale=False)
            pca_model = pca.fit(run.points())
            run.describe_variance(pca_model)
        run.write_chart_tables(pca_model.transform(run.points()), pca_model)
    return run.write_report()


def compare_settings(
    spark: SparkSession,
    root: str,
    results_dir: str,
    extractor: Extractor,
    candidates: Sequence[Settings] = COMPARED_SETTINGS,
    *,
    scan: ScanConfig = ScanConfig(),
) -> DataFrame:
    """Train a random forest for each candidate configuration and return one report row per run.

    Features are extracted once and reused. Each report is written under ``<results_dir>/<name>``.
    """
    if not candidates or len({settings.name for settings in candidates}) < len(
        candidates
    ):
        raise ValueError("Give one or more settings with different names")
    extraction_run = TrainingRun(spark, results_dir, candidates[0])
    with extraction_run.clock.stage("data_loading"):
        photos_df = scan_files(spark, root, scan)
    features_df = extraction_run.extract(photos_df, extractor)

    def train_and_report(settings: Settings) -> DataFrame:
        run = TrainingRun(spark, join_path(results_dir, settings.name), settings)
        run.facts |= extractor.describe()
        run.clock.timings += extraction_run.clock.timings
        run.train(features_df)
        return run.write_report()

    return union_all(run_in_parallel(spark, train_and_report, candidates))


class TrainingRun:
    """Pipeline steps shared by the training jobs. Report metadata is collected in ``facts``."""

    def __init__(
        self, spark: SparkSession, results_dir: str, settings: Settings
    ) -> None:
        self.spark = spark
        self.settings = settings
        self.clock = StageTimer()
        started_at = self.clock.started_at
        forest = settings.forest
        self.folder = join_path(results_dir, f"{RUN_PREFIX}{started_at:%Y%m%d_%H%M%S}")
        self.holdout = None
        self.facts = {
            "run_id": int(started_at.timestamp() * 1000),
            "started_at": started_at,
            "setting": settings.name,
            "test_share": settings.test_share,
            "seed": settings.seed,
            "pca_components": settings.components,
            "variance_threshold": settings.variance_threshold,
            "num_trees": forest.trees,
            "max_depth": forest.max_depth,
            "min_rows_per_leaf": forest.min_rows_per_leaf,
            "max_bins": forest.max_bins,
            "subsample": forest.subsample,
            "max_training_rows": forest.max_training_rows,
        }

    def extract(self, files_df: DataFrame, extractor: Extractor) -> DataFrame:
        """Extract features from the readable, labelled files."""
        self.facts |= extractor.describe()
        with self.clock.stage("feature_extraction"):
            return labelled_features(files_df, extractor)

    def train(self, features_df: DataFrame, *, voting: bool = False) -> bool:
        """Split the data, then fit and evaluate the random forest or voting ensemble.

        Returns False if the training set is empty.
        """
        settings = self.settings
        forest = self.settings.seeded_forest
        self.holdout = evaluate_holdout(
            train_test_split(features_df, settings.test_share, settings.seed),
            ensemble(forest) if voting else [forest],
            settings.components,
            reduce_on_all=settings.reduce_on_all,
            clock=self.clock,
        )
        with self.clock.stage("class_counts"):
            self._describe_data(self.holdout.predictions)
        if self.holdout.classifier is None:
            log.warning("No readable, labelled photo fell into the training set")
            return False
        self._describe_model(voting)
        return True

    def points(self) -> DataFrame:
        """Return each photo's ``path``, ``label`` and classifier input array as ``components``."""
        return self.holdout.prepared.select(
            "path", "label", to_array(INPUT).alias("components")
        )

    def describe_variance(self, pca_model: PrincipalComponentsModel) -> None:
        """Record the PCA model's explained variance in the report metadata."""
        variance_ratios = pca_model.shares[: pca_model.count]
        cumulative_ratios = enumerate(accumulate(variance_ratios), start=1)
        qualifying_counts = (
            count
            for count, ratio in cumulative_ratios
            if ratio >= self.settings.variance_threshold
        )
        self.facts |= {
            "pca_components": pca_model.count,
            "variance_shares": variance_ratios,
            "variance_explained": (
                min(sum(variance_ratios), 1.0) if variance_ratios else None
            ),
            "components_for_threshold": next(qualifying_counts, None),
        }

    def write_table(self, name: str, df: DataFrame) -> None:
        """Write a small result table to the run's folder as a single Parquet file."""
        df.repartition(1).write.parquet(join_path(self.folder, name))

    def write_chart_tables(
        self, points_df: DataFrame, pca_model: PrincipalComponentsModel | None
    ) -> None:
        """Write top feature importances and, given a PCA model, variance and sampled 2-D points."""
        classifier = self.holdout.classifier
        prefix = "feature_" if classifier.reduction is None else "PCA_"
        with self.clock.stage("chart_tables"):
            importances_df = top_feature_importances(
                self.spark, classifier.forest, prefix=prefix
            )
            self.write_table("top_importances", importances_df)
            if pca_model is not None:
                sample_df = sample_capped(points_df, total=self.facts["total_images"])
                coordinates = leading_components("components")
                self.write_table(
                    "points_2d", sample_df.select("path", "label", *coordinates)
                )
                variance_df = explained_variance(self.spark, pca_model, pca_model.count)
                self.write_table("variance_profile", variance_df)

    def write_report(self) -> DataFrame:
        """Write the run metadata and timings as JSON, then read back and return the report."""
        report_path = join_path(self.folder, "report")
        record = self.facts | {"timings": self.clock.timings}
        write_reports(
            from_records(self.spark, [record], RUN_METADATA_SCHEMA), report_path
        )
        log.info("Wrote the report to %s", report_path)
        return read_reports(self.spark, report_path)

    def _describe_data(self, df: DataFrame) -> None:
        class_counts = class_sizes(df)
        log.info("Images per class: %s", class_counts)
        self.facts |= dataset_counts(df).first().asDict() | {
            "processed_images": sum(class_counts.values()),
            "classes": list(class_counts),
            "class_counts": sorted(class_counts.items()),
        }

    def _describe_model(self, voting: bool) -> None:
        classifier = self.holdout.classifier
        scores = self.holdout.scores
        forest = classifier.forest
        self.facts |= scores[f"{Forest.name}_label"] | {
            "ensemble_accuracy": scores[PREDICTION]["accuracy"] if voting else None,
            "feature_dimension": classifier.width,
            "model_type": type(forest).__name__,
            "input_features": forest.numFeatures,
        }
        if classifier.reduction is not None:
            self.describe_variance(classifier.reduction)
