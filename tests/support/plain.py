"""Naive single-machine reference implementations of the library's algorithms, for small inputs."""

import math
from collections import defaultdict
from fractions import Fraction
from functools import cache

import numpy as np


def get_label(path: str) -> str | None:
    return path.split("/")[-2] if "/" in path else None


def get_parent_dir(path: str) -> str | None:
    return path.rsplit("/", 1)[0] if "/" in path else None


def is_scanned(row: dict) -> bool:
    is_hidden = any(
        segment.startswith(("_", ".")) for segment in row["path"].split("/")
    )
    return bool(row["content"]) and row["path"].endswith(".jpg") and not is_hidden


def has_image_extension(path: str) -> bool:
    return path.lower().endswith((".jpg", ".jpeg", ".png", ".webp", ".bmp", ".tiff"))


def cubic_kernel(x: float, a: float = -0.5) -> float:
    x = abs(x)
    if x < 1:
        return ((a + 2) * x - (a + 3)) * x * x + 1
    return (((x - 5) * x + 8) * x - 4) * a if x < 2 else 0.0


def lanczos(x: float) -> float:
    if x == 0 or abs(x) >= 3:
        return float(x == 0)
    return 3 * math.sin(math.pi * x) * math.sin(math.pi * x / 3) / (math.pi * x) ** 2


@cache
def _fixed_point_weights(source: int, target: int, kernel) -> np.ndarray:
    scale = source / target
    rows = [
        [kernel((j + 0.5 - (i + 0.5) * scale) / max(scale, 1)) for j in range(source)]
        for i in range(target)
    ]
    return np.array(
        [np.floor(np.array(row) / sum(row) * 2**22 + 0.5) for row in rows], np.int64
    )


def resize(
    image: np.ndarray, width: int, height: int, kernel=cubic_kernel
) -> np.ndarray:
    """Resize an image using fixed-point integer arithmetic."""
    for axis, target in ((1, width), (0, height)):
        weights = _fixed_point_weights(image.shape[axis], target, kernel)
        sums = np.moveaxis(
            np.tensordot(weights, image.astype(np.int64), (1, axis)), 0, axis
        )
        image = np.clip((sums + 2**21) >> 22, 0, 255).astype(np.uint8)
    return image


def rotate(image: np.ndarray, degrees: float) -> np.ndarray:
    height, width, _ = image.shape
    cos = math.cos(math.radians(degrees))
    sin = math.sin(math.radians(degrees))
    result = np.full_like(image, 255)
    for y, x in np.ndindex(height, width):
        dx, dy = x + 0.5 - width / 2, y + 0.5 - height / 2
        src_x = math.floor(width / 2 + dx * cos - dy * sin)
        src_y = math.floor(height / 2 + dx * sin + dy * cos)
        if 0 <= src_x < width and 0 <= src_y < height:
            result[y, x] = image[src_y, src_x]
    return result


def brighten(image: np.ndarray, factor: float) -> np.ndarray:
    lookup_table = [
        min(math.floor(level * Fraction(str(factor))), 255) for level in range(256)
    ]
    return np.array(lookup_table, np.uint8)[image]


def gray(image: np.ndarray) -> np.ndarray:
    return (image * [0.2989, 0.5870, 0.1140]).sum(axis=2)


def histogram(image: np.ndarray, bins: int = 16) -> list[int]:
    return [
        int(n) for c in range(3) for n in np.histogram(image[..., c], bins, (0, 256))[0]
    ]


def channel_stats(image: np.ndarray) -> list[tuple]:
    planes = [image[..., channel] for channel in range(3)]
    return [
        (plane.mean(), plane.std(), int(plane.min()), int(plane.max()))
        for plane in planes
    ]


def gradient_stats(image: np.ndarray) -> list[float | None]:
    gradients = [np.diff(gray(image), axis=axis) for axis in (1, 0)]
    stats = [
        (np.abs(grad).mean(), grad.std()) if grad.size else (None, None)
        for grad in gradients
    ]
    return [*stats[0], *stats[1]]


def handcrafted(image: np.ndarray | None) -> list[float]:
    if image is None:
        return [0.0] * 512
    resized = resize(image, 128, 128)
    return [
        *histogram(resized),
        *np.ravel(channel_stats(resized)),
        *gradient_stats(resized),
    ] + [0] * 448


def perceptual_hash(image: np.ndarray | None) -> list[int] | None:
    if image is None:
        return None
    luma = (image.astype(np.int64) @ [19595, 38470, 7471] + 32768) // 65536
    resized = resize(luma, 64, 64, lanczos)
    dct_basis = np.array(
        [np.cos(np.pi * u * (2 * np.arange(64) + 1) / 128) for u in range(16)]
    )
    coeffs = np.einsum(
        "yx,uy,vx->uv", resized, dct_basis, dct_basis, optimize=True
    ).ravel()
    median = np.sort(coeffs)[127:129].mean()
    hash_bytes = int(
        "".join("1" if coeff - median > 1e-6 else "0" for coeff in coeffs), 2
    ).to_bytes(32, "big")
    return [
        int.from_bytes(hash_bytes[i : i + 8], "big", signed=True)
        for i in range(0, 32, 8)
    ]


def feature_map(image: np.ndarray | None, layers: list[dict]) -> np.ndarray:
    """Run the forward pass in double precision, treating a None image as an all-zero input."""
    features = (
        np.zeros((224, 224, 3))
        if image is None
        else resize(image, 224, 224) / 127.5 - 1
    )
    for layer in layers:
        size = layer["kernel_size"]
        kernel = np.reshape(layer["weights"], (size, size, layer["in_channels"], -1))
        conv_out = sum(
            features[y::size, x::size] @ kernel[y, x] for y, x in np.ndindex(size, size)
        )
        features = np.clip(conv_out + layer["bias"], 0, 6)
    return features


def embedding(image: np.ndarray | None, layers: list[dict]) -> np.ndarray:
    return feature_map(image, layers).mean(axis=(0, 1))


def to_finite_vector(features: list | None, width: int = 1280) -> np.ndarray | None:
    vector = np.array(features or [0] * width, float)
    return vector if len(vector) == width and np.isfinite(vector).all() else None


def scale(matrix: np.ndarray) -> np.ndarray:
    has_variance = matrix.min(axis=0) < matrix.max(axis=0)
    return matrix / np.where(has_variance, matrix.std(axis=0, ddof=1), np.inf)


def principal_components(
    matrix: np.ndarray, count: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the PCA projection of the scaled rows and all explained variance ratios, using SVD."""
    scaled = scale(matrix)
    _, singular_values, axes = np.linalg.svd(
        scaled - scaled.mean(axis=0), full_matrices=False
    )
    oriented_axes = [
        axis * np.sign(axis[np.abs(axis).argmax()]) for axis in axes[:count]
    ]
    return (
        scaled @ np.transpose(oriented_axes),
        singular_values**2 / (singular_values**2).sum(),
    )


def nearest(
    point, rows: list[dict], points: np.ndarray, k: int, unlike: str | None = None
):
    """Return (distance, path, label) for the k nearest neighbors, excluding class ``unlike``."""
    distances = np.sqrt(((points - point) ** 2).sum(axis=1)).round(9).tolist()
    ranked = sorted(
        (distance, row["path"], row["label"]) for distance, row in zip(distances, rows)
    )
    return [
        entry for entry in ranked if unlike is None or entry[2] not in (unlike, None)
    ][:k]


def class_neighbors(
    rows: list[dict], points: np.ndarray, classes: int | None, k: int
) -> list[dict]:
    neighbors = []
    for label in sorted({row["label"] for row in rows} - {None})[:classes]:
        path, index = min(
            (row["path"], i) for i, row in enumerate(rows) if row["label"] == label
        )
        for rank, hit in enumerate(
            nearest(points[index], rows, points, k, unlike=label), start=1
        ):
            anchor = {"anchor_label": label, "neighbor_rank": rank, "anchor_path": path}
            neighbors.append(
                anchor
                | {
                    "neighbor_path": hit[1],
                    "neighbor_label": hit[2],
                    "distance": hit[0],
                }
            )
    return neighbors


def hamming_distance(left: list[int], right: list[int]) -> int:
    return sum(((a ^ b) % 2**64).bit_count() for a, b in zip(left, right))


def farthest_first_by_folder(
    hashes: dict[str, list[int]], max_picks: int = 5
) -> dict[str, dict]:
    """Run a brute-force farthest-first traversal per folder and return the results by path."""
    paths_by_folder, results = defaultdict(list), {}
    for path in sorted(hashes):
        paths_by_folder[get_parent_dir(path)].append(path)
    for paths in paths_by_folder.values():
        dist = {
            a: {b: hamming_distance(hashes[a], hashes[b]) for b in paths} for a in paths
        }
        picks = [max(paths, key=lambda path: sum(dist[path].values()))]
        while len(picks) < min(max_picks, len(paths)):
            candidates = [path for path in paths if path not in picks]
            picks.append(
                max(
                    candidates, key=lambda path: min(dist[path][pick] for pick in picks)
                )
            )
        for path in paths:
            prior_picks = picks[: picks.index(path)] if path in picks else picks
            results[path] = {
                "images": len(paths),
                "total_distance": sum(dist[path].values()),
                "pick_order": len(prior_picks) + 1 if path in picks else None,
                "nearest_distance": min(
                    (dist[path][pick] for pick in prior_picks), default=None
                ),
            }
    return results


def manifest(hashes: dict[str, list[int] | None]) -> list[dict]:
    traversal = farthest_first_by_folder(
        {path: phash for path, phash in hashes.items() if phash}
    )
    rows = []
    for path in hashes:
        order = traversal.get(path, {}).get("pick_order")
        action = "keep" if order else "drop" if path in traversal else "unreadable"
        rows.append(
            {
                "path": path,
                "folder": get_parent_dir(path),
                "action": action,
                "pick_order": order,
            }
        )
    return rows
