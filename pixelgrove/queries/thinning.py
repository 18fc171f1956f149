"""Queries that thin each folder to its 5 most diverse images, using stored hashes or raw files."""

from pyspark.sql import DataFrame, SparkSession

from pixelgrove.operators import thinning
from pixelgrove.operators.extraction import NetworkExtractor
from pixelgrove.plans.thin import thin_and_featurize, thin_table
from pixelgrove.queries.inputs import load_backbone
from pixelgrove.runtime.storage import make_scratch_path
from pixelgrove.sources.tables import read_table

IS_HASHED_SQL = "coalesce(len(phash) = 4 AND list_count(phash) = 4, false)"

# Brute-force farthest-first traversal over all pairwise distances within each folder.
TRAVERSAL_SQL = f"""
WITH RECURSIVE hashed AS (FROM image_hashes WHERE {IS_HASHED_SQL}),
distances AS MATERIALIZED (
    SELECT folder, a.path AS path, b.path AS other,
           list_sum([bit_count(xor(a.phash[w], b.phash[w])) FOR w IN [1, 2, 3, 4]])::INT AS distance
    FROM hashed a JOIN hashed b USING (folder)
),
starts AS (
    SELECT folder, path, sum(distance)::BIGINT AS total_distance, count(*) AS images
    FROM distances
    GROUP BY folder, path
    QUALIFY row_number() OVER (PARTITION BY folder ORDER BY total_distance DESC, path) = 1
),
picks AS (
    SELECT folder, 1 AS pick_order, path, NULL::INT AS nearest_distance, [path] AS chosen
    FROM starts
    UNION ALL
    SELECT d.folder, p.pick_order + 1, d.path, min(d.distance), list_append(p.chosen, d.path)
    FROM picks p JOIN distances d USING (folder)
    WHERE p.pick_order < 5 AND d.other IN p.chosen AND d.path NOT IN p.chosen
    GROUP BY d.folder, p.pick_order, d.path, p.chosen
    QUALIFY row_number() OVER (PARTITION BY d.folder ORDER BY min(d.distance) DESC, d.path) = 1
)
"""


def _read_hashes(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "image_hashes")


PAIR_DISTANCES_SQL = f"""{TRAVERSAL_SQL}
SELECT path AS path_a, other AS path_b, folder, distance FROM distances WHERE path < other
"""


def pairwise_hamming(spark: SparkSession, folder: str) -> DataFrame:
    """Compute pairwise Hamming distances between image hashes within each folder."""
    return thinning.pairwise_hamming(_read_hashes(spark, folder))


MOST_DISTANT_IMAGES_SQL = (
    f"{TRAVERSAL_SQL} SELECT folder, path, total_distance, images FROM starts"
)


def most_distant_image(spark: SparkSession, folder: str) -> DataFrame:
    """Find the image with the largest total distance in each folder, which seeds the traversal."""
    return thinning.most_distant_image(_read_hashes(spark, folder))


DIVERSE_SUBSETS_SQL = (
    f"{TRAVERSAL_SQL} SELECT folder, pick_order, path, nearest_distance FROM picks"
)


def diverse_subset(spark: SparkSession, folder: str) -> DataFrame:
    """Select the 5 most diverse images per folder, numbered in selection order."""
    return thinning.diverse_subset(_read_hashes(spark, folder))


NEAREST_KEPT_IMAGES_SQL = f"""{TRAVERSAL_SQL}
SELECT d.path, d.folder, d.other AS kept_path, p.pick_order, d.distance
FROM distances d JOIN picks p ON p.path = d.other
WHERE d.path NOT IN (SELECT path FROM picks)
QUALIFY row_number() OVER (PARTITION BY d.path ORDER BY d.distance, d.other) = 1
"""


def nearest_kept_image(spark: SparkSession, folder: str) -> DataFrame:
    """For each dropped image, return the nearest retained image in its folder and the distance."""
    return thinning.nearest_kept_image(_read_hashes(spark, folder))


PRUNE_MANIFEST_SQL = f"""{TRAVERSAL_SQL}
SELECT path, folder,
       CASE WHEN NOT {IS_HASHED_SQL} THEN 'unreadable'
            WHEN path IN (SELECT path FROM picks) THEN 'keep'
            ELSE 'drop' END AS action
FROM image_hashes
"""


def prune_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Return the pruning action for each file: ``keep``, ``drop`` or ``unreadable``."""
    return thinning.build_prune_manifest(_read_hashes(spark, folder)).select(
        "path", "folder", "action"
    )


REMAINING_HASHES_SQL = f"""
SELECT path, folder, phash
FROM image_hashes
WHERE path NOT IN (SELECT path FROM ({PRUNE_MANIFEST_SQL}) WHERE action = 'drop')
"""


def remaining_after_pruning(spark: SparkSession, folder: str) -> DataFrame:
    """Return the image hashes, excluding files dropped by thinning."""
    manifest = thinning.build_prune_manifest(_read_hashes(spark, folder))
    return manifest.filter(manifest.action != thinning.DROP).select(
        "path", "folder", "phash"
    )


PRUNE_SUMMARY_SQL = f"""
WITH folders AS (
    SELECT folder, count(*) AS found, count(*) FILTER ({IS_HASHED_SQL}) AS readable
    FROM image_hashes
    GROUP BY folder
)
SELECT grouping(folder) = 1 AS is_total, folder,
       coalesce(sum(found), 0)::BIGINT AS files_found,
       coalesce(sum(readable), 0)::BIGINT AS files_readable,
       coalesce(sum(greatest(readable - 5, 0)), 0)::BIGINT AS files_dropped
FROM folders
GROUP BY ROLLUP (folder)
"""


def prune_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Count the files dropped by thinning, per folder and in total."""
    return thinning.prune_summary(_read_hashes(spark, folder))


DIVERSITY_GAIN_SQL = f"""{TRAVERSAL_SQL},
marked AS (
    SELECT d.*, d.path IN p.chosen AS kept, d.other IN p.chosen AS other_kept
    FROM distances d JOIN picks p USING (folder)
    WHERE p.pick_order = 5
),
gaps AS (
    SELECT folder, min(distance) AS gap
    FROM marked
    WHERE other_kept AND NOT kept
    GROUP BY folder, path
)
SELECT folder, count(DISTINCT path) AS images,
       avg(distance) AS mean_before,
       avg(distance) FILTER (kept AND other_kept) AS mean_after,
       cover_radius
FROM marked JOIN (SELECT folder, max(gap) AS cover_radius FROM gaps GROUP BY folder) USING (folder)
WHERE path <> other
GROUP BY folder, cover_radius
"""


def thinning_diversity_gain(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each thinned folder's covering radius and mean pairwise distance before and after."""
    return thinning.diversity_gain(_read_hashes(spark, folder))


def thin_image_folders(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return a manifest of the image files retained per folder, in selection order."""
    return thin_table(
        read_table(spark, folder, "image_files"), make_scratch_path(spark, "thinned")
    )


def thin_then_featurize(spark: SparkSession, folder: str) -> DataFrame:
    """Extract, write and return network features for only the images retained by thinning."""
    files_df = read_table(spark, folder, "image_files")
    extractor = NetworkExtractor(load_backbone(spark, folder))
    return thin_and_featurize(
        files_df, make_scratch_path(spark, "working-set"), extractor
    )
