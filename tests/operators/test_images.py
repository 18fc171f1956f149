"""Test operators on DataFrames of image files, including augmentation."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from pixelgrove.operators import augmentation, images
from pixelgrove.operators.augmentation import Augmentation
from tests.support import plain
from tests.support.builders import (
    ERROR_PAGE,
    pixels_to_image,
    make_files_df,
    make_noise_image,
    make_edge_case_images,
    make_pixels_df,
    make_uploads_df,
)
from tests.support.compare import collect_by_path, get_physical_plan, records
from tests.support.formats import write_bmp, write_png

IMAGE = plain.resize(make_noise_image(2, 3), 48, 32)
FILES = {
    "a/x.jpg": write_png(IMAGE),
    "y.txt": write_bmp(IMAGE),
    "a/z.png": ERROR_PAGE,
    "a/lost.png": None,
}


def test_detects_images_by_content_not_extension(spark):
    files_df = make_files_df(spark, FILES)
    assert collect_by_path(images.filter_valid_images(files_df), "content") == {
        p: FILES[p] for p in ("a/x.jpg", "y.txt")
    }
    assert set(collect_by_path(images.decode_images(files_df), "pixels")) == {
        "a/x.jpg",
        "y.txt",
    }
    assert set(
        collect_by_path(images.decode_images(files_df, keep_unreadable=True), "pixels")
    ) == set(FILES)


def test_each_file_is_decoded_once(spark):
    decoded_df = images.decode_images(make_files_df(spark, FILES)).select(
        "pixels.width", "pixels.data"
    )
    assert get_physical_plan(decoded_df).count("ImageCodec.Decode") == 1


def test_discovery_counts_images_by_full_folder_path(spark, either_join):
    paths = [
        "a/b/1.JPG",
        "a/b/.2.tiff",
        "c/b/1.webp",
        "a/1.Bmp",
        "x.png",
        "y.jpeg",
        "a/1.tif",
        "a/1.jpg.bak",
        "png",
    ]
    discovered_df = images.discover_images(
        make_files_df(spark, dict.fromkeys(paths, b""))
    )
    assert collect_by_path(discovered_df, "folder_files") == dict(
        zip(paths, [2, 2, 1, 1, 2, 2])
    )


def test_union_preserves_duplicate_rows(spark):
    uploads_df = make_uploads_df(
        spark, [(1, "k/x.png", 0, b"abc")] * 2 + [(2, "y.png", 0, None)]
    )
    union_df = images.union_collections(
        {"files": make_files_df(spark, {"k/x.png": b"a"}), "uploads": uploads_df}
    )
    rows = union_df.select("collection", "label", "length").orderBy("length").collect()
    assert list(map(tuple, rows)) == [
        ("uploads", None, None),
        ("files", "k", 1),
        *[("uploads", "k", 3)] * 2,
    ]


def test_class_color_profile_is_weighted_by_pixel_count(spark):
    df = make_pixels_df(
        spark,
        {
            "a": np.full((1, 1, 3), 255, np.uint8),
            "b": np.full((1, 3, 3), (15, 255, 255), np.uint8),
        },
    )
    profile = {
        row["channel"]: row
        for row in records(images.class_color_profile(images.with_label(df)))
    }
    assert (
        profile["R"]["label"],
        profile["R"]["images"],
        profile["R"]["mean_value"],
    ) == (None, 2, 75)
    assert profile["R"]["std_value"] == pytest.approx(np.std([255, 15, 15, 15]))
    assert profile["R"]["histogram"] == [3, *[0] * 14, 1]
    assert profile["G"]["std_value"] == 0


def test_augmentation_depends_only_on_seed_and_path(spark):
    df = make_pixels_df(
        spark, make_edge_case_images() | {f"copy {i}": IMAGE for i in range(20)}
    )
    augmented = collect_by_path(augmentation.augment_images(df), "pixels")
    assert augmented == collect_by_path(
        augmentation.augment_images(df.repartition(3)), "pixels"
    )
    assert augmented != collect_by_path(
        augmentation.augment_images(df, Augmentation(seed=1)), "pixels"
    )
    assert augmented["missing"] is None


def test_adds_augmented_copies_only_for_matching_rows(spark):
    df = make_pixels_df(spark, {"train": IMAGE, "test": IMAGE})
    always_augment = Augmentation(chance=1)
    result_df = augmentation.with_augmented_copies(
        df, F.col("path") == "train", always_augment
    )
    assert collect_by_path(
        result_df.filter(~F.col("augmented")), "pixels"
    ) == collect_by_path(df, "pixels")
    augmented = collect_by_path(
        augmentation.augment_images(df, always_augment), "pixels"
    )
    assert collect_by_path(result_df.filter("augmented"), "pixels") == {
        "train": augmented["train"]
    }


def test_jpeg_output_contains_augmented_pixels(spark):
    flip_only = Augmentation(chance=1, angles=(0, 0), factors=(1, 1))
    encoded_df = augmentation.augment_to_jpeg(make_files_df(spark, FILES), flip_only)
    assert collect_by_path(encoded_df.filter(~F.col("is_valid")), "content") == {
        "a/z.png": ERROR_PAGE,
        "a/lost.png": None,
    }
    for pixels in collect_by_path(images.decode_images(encoded_df), "pixels").values():
        assert np.abs(pixels_to_image(pixels).astype(int) - IMAGE[:, ::-1]).mean() < 4
