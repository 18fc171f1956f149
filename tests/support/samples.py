"""Sample table loaders and expected results computed with the reference implementations."""

from functools import cache

import numpy as np

from tests.support import plain
from tests.support.compare import read_table_records
from tests.support.formats import read_image


@cache
def load_all_images(folder: str) -> dict[str, np.ndarray | None]:
    """Return decoded pixels by path for each row of the image table, or None where unreadable."""
    return {
        row["path"]: read_image(row["content"])
        for row in read_table_records(folder, "image_files")
    }


def load_readable_images(folder: str) -> dict[str, np.ndarray]:
    return {
        path: image
        for path, image in load_all_images(folder).items()
        if image is not None
    }


@cache
def layers(folder: str) -> list[dict]:
    rows = sorted(
        read_table_records(folder, "backbone_weights"), key=lambda row: row["layer_no"]
    )
    return [
        row | {"weights": np.array(row["weights"]), "bias": np.array(row["bias"])}
        for row in rows
    ]


@cache
def embeddings(folder: str) -> dict[str, np.ndarray]:
    images = load_readable_images(folder)
    return {
        path: plain.embedding(image, layers(folder)) for path, image in images.items()
    }


@cache
def load_usable_features(folder: str) -> tuple[list[dict], np.ndarray]:
    """Return path/label records and the feature matrix for labeled rows with valid vectors."""
    rows, vectors = [], []
    for row in read_table_records(folder, "image_features"):
        vector = plain.to_finite_vector(row["features"])
        if row["label"] is not None and vector is not None:
            rows.append({"path": row["path"], "label": row["label"]})
            vectors.append(vector)
    return rows, np.array(vectors)


@cache
def components(folder: str) -> tuple[np.ndarray, np.ndarray]:
    """Return the 100-component PCA projection of usable rows and all explained variance ratios."""
    return plain.principal_components(load_usable_features(folder)[1], 100)


def reference_feature_store(folder: str, initial_files: list[dict]) -> list[dict]:
    """Return the expected feature store after upserting all uploads into ``initial_files``."""
    store = {}
    for row in initial_files + read_table_records(folder, "image_uploads"):
        # Initial files take precedence over uploads with the same modification time.
        version = (row["modification_time"], row.get("upload_id", float("inf")))
        is_newer = row["path"] not in store or version > store[row["path"]][0]
        if is_newer and (image := read_image(row["content"])) is not None:
            store[row["path"]] = version, row, image
    return [
        {
            "path": path,
            "label": plain.get_label(path),
            "modification_time": row["modification_time"],
            "upload_id": row.get("upload_id"),
            "features": plain.embedding(image, layers(folder)),
        }
        for path, (_, row, image) in store.items()
    ]
