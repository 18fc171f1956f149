"""Pixel transforms and descriptors on edge-case images, checked against reference implementations."""

import tracemalloc

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pixelgrove.functions import descriptors, pixels, resampling
from pixelgrove.functions.hashes import perceptual_hash
from pixelgrove.functions.resampling import METHODS, resample_image
from pixelgrove.operators.extraction import HandcraftedExtractor
from tests.support import plain
from tests.support.builders import (
    pixels_to_image,
    make_noise_image,
    make_edge_case_images,
    make_pixels_df,
)
from tests.support.compare import collect_by_path, get_physical_plan

IMAGES = make_edge_case_images()
SIDE_LENGTHS = st.integers(1, 90)


def results(spark, column_fn, images=IMAGES) -> dict:
    return collect_by_path(
        make_pixels_df(spark, images).withColumn("result", column_fn("pixels")),
        "result",
    )


TRANSFORMS = {
    "enlarge": (
        lambda p: pixels.resize(p, 224, 224),
        lambda image: plain.resize(image, 224, 224),
    ),
    "squeeze": (
        lambda p: pixels.resize(p, 40, 3),
        lambda image: plain.resize(image, 40, 3),
    ),
    "rotate": (
        lambda p: pixels.rotate(p, -13.5),
        lambda image: plain.rotate(image, -13.5),
    ),
    "half turn": (lambda p: pixels.rotate(p, 180), lambda image: image[::-1, ::-1]),
    "flip": (pixels.flip, lambda image: image[:, ::-1]),
    "flip twice": (lambda p: pixels.flip(pixels.flip(p)), lambda image: image),
    "darken": (
        lambda p: pixels.adjust_brightness(p, 0.7),
        lambda image: plain.brighten(image, 0.7),
    ),
    "lighten": (
        lambda p: pixels.adjust_brightness(p, 1.2),
        lambda image: plain.brighten(image, 1.2),
    ),
}


@pytest.mark.parametrize("name", TRANSFORMS)
def test_transforms_match_reference(spark, name):
    column_fn, reference_fn = TRANSFORMS[name]
    for path, result in results(spark, column_fn).items():
        expected = None if IMAGES[path] is None else reference_fn(IMAGES[path])
        np.testing.assert_array_equal(pixels_to_image(result), expected, path)


MEASURES = {
    "normalize": (pixels.normalize, lambda image: image.ravel() / 127.5 - 1),
    "gray": (descriptors.to_grayscale, lambda image: plain.gray(image).ravel()),
    "histogram": (descriptors.color_histogram, plain.histogram),
    "7 bins": (
        lambda p: descriptors.color_histogram(p, 7),
        lambda image: plain.histogram(image, 7),
    ),
}


@pytest.mark.parametrize("name", MEASURES)
def test_descriptors_match_reference(spark, name):
    column_fn, reference_fn = MEASURES[name]
    actual = results(spark, column_fn)
    assert actual.pop("missing") is None
    for path, result in actual.items():
        np.testing.assert_allclose(
            result, reference_fn(IMAGES[path]), rtol=1e-7, err_msg=path
        )


def test_channel_stats_of_one_pixel(spark):
    stats = results(spark, descriptors.channel_stats)["dot"]
    intensities = IMAGES["dot"].ravel().tolist()
    assert [tuple(row.values()) for row in stats] == [
        (c, v, 0, v, v) for c, v in zip("RGB", intensities)
    ]


def test_gradients_are_null_along_single_pixel_axis(spark):
    stats = results(spark, descriptors.gradient_stats)
    assert list(stats["plain"].values()) == [0, 0, 0, 0]
    for path in ("dot", "row", "column", "wide"):
        assert list(stats[path].values()) == pytest.approx(
            plain.gradient_stats(IMAGES[path])
        )


def test_handcrafted_features(spark):
    for path, features in results(spark, HandcraftedExtractor()).items():
        np.testing.assert_allclose(
            features, plain.handcrafted(IMAGES[path]), 1e-7, 1e-9, err_msg=path
        )


def test_perceptual_hashes(spark):
    hashes = results(spark, perceptual_hash)
    assert hashes == {
        path: plain.perceptual_hash(image) for path, image in IMAGES.items()
    }
    assert hashes["black"] == [0, 0, 0, 0] and hashes["plain"] == [-(2**63), 0, 0, 0]


def test_similar_images_have_small_hamming_distance(spark):
    original = plain.resize(make_noise_image(12, 12), 90, 90)
    images = {
        "picture": original,
        "retouched": plain.brighten(plain.resize(original, 60, 70), 0.9),
        "another": plain.resize(make_noise_image(12, 12, seed=1), 90, 90),
    }
    hashes = results(spark, perceptual_hash, images)
    assert plain.hamming_distance(hashes["picture"], hashes["retouched"]) < 16
    assert plain.hamming_distance(hashes["picture"], hashes["another"]) > 90
    assert len(results(spark, lambda p: perceptual_hash(p, 8), images)["picture"]) == 1


def test_nested_transforms_share_one_python_eval_node(spark):
    df = make_pixels_df(spark, IMAGES)
    nested = descriptors.color_histogram(pixels.flip(pixels.resize("pixels", 8, 8)))
    assert get_physical_plan(df.select(nested)).count("EvalPython") == 1


@settings(deadline=None, database=None)
@given(
    SIDE_LENGTHS,
    SIDE_LENGTHS,
    SIDE_LENGTHS,
    SIDE_LENGTHS,
    st.sampled_from(["bicubic", "lanczos"]),
)
def test_resampling_matches_integer_arithmetic_reference(
    height, width, new_height, new_width, method
):
    image = make_noise_image(height, width)
    kernel = plain.cubic_kernel if method == "bicubic" else plain.lanczos
    expected = plain.resize(image, new_width, new_height, kernel)
    np.testing.assert_array_equal(
        resample_image(image, new_width, new_height, method), expected
    )


@settings(deadline=None, database=None)
@given(
    SIDE_LENGTHS,
    SIDE_LENGTHS,
    SIDE_LENGTHS,
    st.integers(0, 255),
    st.sampled_from(METHODS),
)
def test_resampling_preserves_solid_color(height, width, side, intensity, method):
    assert (
        resample_image(
            np.full((height, width, 3), intensity, np.uint8), side, side, method
        )
        == intensity
    ).all()


def test_nearest_neighbor_upsampling_repeats_pixels():
    image = make_noise_image(3, 4)
    expected = image.repeat(2, axis=0).repeat(3, axis=1)
    np.testing.assert_array_equal(resample_image(image, 12, 6, "nearest"), expected)


@pytest.mark.parametrize(
    "call",
    [
        lambda: pixels.resize("pixels", 8, 8, "sharpest"),
        lambda: pixels.resize("pixels", 0, 8),
        lambda: descriptors.color_histogram("pixels", 300),
        lambda: descriptors.color_and_texture("pixels", 1),
        lambda: perceptual_hash("pixels", 12),
    ],
)
def test_invalid_arguments_raise_before_any_job_runs(call):
    with pytest.raises(ValueError):
        call()


def test_resampling_large_image_uses_bounded_memory(monkeypatch):
    image = np.random.default_rng(0).integers(0, 256, (3000, 4000, 3), np.uint8)
    tracemalloc.start()
    chunked_result = resampling.resample_image(image, 224, 224)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak_bytes < image.nbytes
    monkeypatch.setattr(resampling, "STRIP_SAMPLES", image.size)
    np.testing.assert_array_equal(
        chunked_result, resampling.resample_image(image, 224, 224)
    )
