"""Test feature table cleaning and class label operations."""

from math import inf, nan

import pytest

from pixelgrove.operators import classes, features
from tests.support.builders import make_features_df
from tests.support.compare import collect_by_path, get_physical_plan, records

ROWS = [
    ("p10", "Q 10", [1, 2]),
    ("p2", "Q 10", [3, 4]),
    ("p3", "Q 2", None),
    ("p4", "Q 2", []),
    ("p0", "q 2", [nan, 1]),
    ("p5", "q 2", [inf, 1]),
    ("p6", "q 2", [5, 6]),
    ("P7", None, [7, 8]),
    ("p8", "\U0001f34e", [1, None]),
    ("p9", "Ａ", [1, 2, 3]),
]


@pytest.fixture
def table(spark):
    return make_features_df(spark, ROWS).repartition(3)


def test_drops_invalid_rows_and_zero_fills_missing_vectors(table):
    expected = {"p10": [1, 2], "p2": [3, 4], "p3": [0, 0], "p4": [0, 0], "p6": [5, 6]}
    assert (
        collect_by_path(features.filter_usable_rows(table, width=2), "features")
        == expected
    )


def test_feature_shape_counts_all_vectors(table):
    assert tuple(features.feature_shape(table, width=2).first()) == (10, 1, 0, 3, 2)
    assert tuple(features.feature_shape(table.limit(0)).first()) == (
        0,
        0,
        None,
        None,
        0,
    )


def test_preview_sorts_by_bytes_and_pushes_down_filter(spark, table, tmp_path):
    table.write.parquet(str(tmp_path / "stored"))
    preview_df = features.preview(spark.read.parquet(str(tmp_path / "stored")), 4)
    assert collect_by_path(preview_df, "row_no") == {
        "P7": 1,
        "p0": 2,
        "p10": 3,
        "p2": 4,
    }
    assert "PushedFilters: [In(path" in get_physical_plan(preview_df)
    assert features.preview(table.limit(0)).count() == 0


def test_filter_class_and_mark_class_drop_unlabelled_rows(table):
    class_rows, other_rows = (
        collect_by_path(classes.filter_class(table, "Q 2", exclude=exclude), "label")
        for exclude in (False, True)
    )
    assert set(class_rows) == {"p3", "p4"} and len(other_rows) == 7
    expected = dict.fromkeys(class_rows, "class") | dict.fromkeys(other_rows, "others")
    assert collect_by_path(classes.mark_class(table, "Q 2"), "side") == expected


def test_class_balance_is_relative_to_smallest_class(table):
    ratios = {
        row["label"]: row["ratio"] for row in records(classes.class_balance(table))
    }
    assert ratios == {"q 2": 1 / 3, "Q 10": 0.5, "Q 2": 0.5, "Ａ": 1, "\U0001f34e": 1}


def test_labels_are_indexed_by_frequency_then_by_utf8_bytes(table, either_join):
    order = ["q 2", "Q 10", "Q 2", "Ａ", "\U0001f34e"]
    assert list(classes.class_sizes(table)) == order
    expected = {path: order.index(label) for path, label, _ in ROWS if label}
    assert collect_by_path(classes.index_labels(table), "label_index") == expected


def test_class_sizes_rejects_too_many_classes(table, monkeypatch):
    monkeypatch.setattr(classes, "MAX_MODEL_CLASSES", 4)
    with pytest.raises(ValueError, match="classes"):
        classes.class_sizes(table)


def test_representatives_use_minimum_path_per_class(table, either_join):
    representatives_df = classes.class_representatives(
        features.filter_usable_rows(table, width=2)
    ).orderBy("class_rank")
    expected = [
        ("Q 10", 1, "p10", [1, 2]),
        ("Q 2", 2, "p3", [0, 0]),
        ("q 2", 3, "p6", [5, 6]),
    ]
    assert list(map(tuple, representatives_df.collect())) == expected
