"""Tests for writing features and principal components from an image directory tree."""

import numpy as np
import pytest

from pixelgrove.operators.extraction import featurize
from pixelgrove.plans.featurize import export_photo_components, featurize_photos
from pixelgrove.sources.trees import ScanConfig, scan_files
from tests.support import plain
from tests.support.builders import (
    make_sample_files,
    create_file_tree,
    make_small_layers,
    read_file_tree,
)
from tests.support.compare import assert_rows_equal, get_physical_plan
from tests.support.formats import read_image

IMAGES = {
    path: read_image(content)
    for path, content in make_sample_files().items()
    if plain.is_scanned({"path": path, "content": content})
}


@pytest.mark.parametrize("method", ["list", "walk"])
def test_rerun_overwrites_partial_output(spark, root, results, extractor, method):
    create_file_tree(
        results / "features",
        {"part-0.parquet": b"half", "_temporary/0/task_1/part-1.parquet": b"half"},
    )
    expected = [
        {
            "path": path,
            "label": plain.get_label(path),
            "features": plain.embedding(image, make_small_layers()),
        }
        for path, image in IMAGES.items()
    ]
    assert_rows_equal(
        featurize_photos(
            spark, root, str(results), extractor, scan=ScanConfig(method=method)
        ),
        expected,
        atol=1e-5,
    )


def test_featurize_with_list_scan_does_not_shuffle(spark, root, extractor):
    plan = get_physical_plan(
        featurize(scan_files(spark, root, ScanConfig(method="list")), extractor)
    )
    assert (
        "Exchange" not in plan
        and plan.count("EvalPython") == plan.count("ArrowEvalPython") == 1
    )


def test_walk_scan_shuffles_only_file_listing_and_prunes_unused_content(
    spark, root, extractor
):
    post_shuffle_plan, pre_shuffle_plan = get_physical_plan(
        featurize(scan_files(spark, root), extractor)
    ).split("Exchange")
    assert (
        post_shuffle_plan.count("ArrowEvalPython") == 2
        and "content" not in pre_shuffle_plan
    )
    assert "Python" not in get_physical_plan(scan_files(spark, root).select("path"))


def test_rejects_output_path_overlapping_source(spark, tmp_path, extractor):
    root = create_file_tree(tmp_path / "features", make_sample_files())
    with pytest.raises(ValueError, match="overlaps"):
        featurize_photos(spark, root, str(tmp_path), extractor)
    assert read_file_tree(root) == make_sample_files()


@pytest.mark.parametrize("asked, kept", [(2, 2), (100, 10)])
def test_exports_components_for_readable_labelled_photos(
    spark, root, results, extractor, asked, kept
):
    paths = [
        path for path, image in IMAGES.items() if image is not None and "/" in path
    ]
    points, _ = plain.principal_components(
        np.array(
            [plain.embedding(IMAGES[path], make_small_layers()) for path in paths]
        ),
        2,
    )
    exported_df = export_photo_components(
        spark, root, str(results), extractor, components=asked, single_file=True
    )
    expected = [
        {"path": path, "label": plain.get_label(path), "components": point}
        for path, point in zip(paths, points)
    ]
    assert_rows_equal(
        exported_df.selectExpr(
            "path", "label", "slice(components, 1, 2) AS components"
        ),
        expected,
        atol=1e-3,
    )
    (csv_path,) = (results / "components").glob("*.csv")
    assert csv_path.read_text().split("\n")[0] == "path,label," + ",".join(
        f"PC{n + 1}" for n in range(kept)
    )
