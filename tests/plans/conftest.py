"""Fixtures for a small directory tree of synthetic fruit images and a fast feature extractor."""

import pytest

from pixelgrove.operators.extraction import NetworkExtractor
from tests.support.builders import (
    make_sample_files,
    create_file_tree,
    make_small_network,
)


@pytest.fixture
def root(tmp_path) -> str:
    return create_file_tree(tmp_path / "photos", make_sample_files())


@pytest.fixture
def results(tmp_path):
    return tmp_path / "results"


@pytest.fixture
def extractor(spark) -> NetworkExtractor:
    return NetworkExtractor(make_small_network(spark), on_error="blank")
