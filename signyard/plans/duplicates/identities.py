"""Entity resolution on raw rows: id collisions across vendors, and site linkage by photo."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from signyard.functions.text import comma_list, strip
from signyard.operators.components import connected_components
from signyard.operators.groups import salted_lookup
from signyard.sources.workspace import materialize

SITE_KEY = ["vendor_id", "file_name", "billboard_id"]
# Photos used by more sites than this are treated as placeholders and excluded from matching.
MAX_SITES_PER_PHOTO = 20


def _clean_site_ids(raw_rows: DataFrame) -> DataFrame:
    return raw_rows.withColumn("billboard_id", strip("billboard_id")).filter(
        "billboard_id <> ''"
    )


def find_shared_ids(raw_rows: DataFrame) -> DataFrame:
    """Find ids used by multiple vendors, whose profiles would overwrite each other.

    A cheap aggregation finds these ids first, so the costly distinct counts run only on their rows.
    """
    rows_with_id = _clean_site_ids(raw_rows)
    is_shared = (F.min("vendor_id") < F.max("vendor_id")).alias("is_shared")
    shared_ids = rows_with_id.groupBy("billboard_id").agg(is_shared).filter("is_shared")
    return (
        salted_lookup(
            rows_with_id, shared_ids, ["billboard_id"], ["row_id"], "left_semi"
        )
        .groupBy("billboard_id")
        .agg(
            F.count_distinct("vendor_id").alias("vendor_count"),
            F.count_distinct("upload_id").alias("uploads"),
            F.count("*").alias("records"),
            F.max_by("vendor_id", F.struct("uploaded_at", "row_id")).alias(
                "last_vendor_id"
            ),
        )
    )


def cluster_sites_by_photo(
    raw_rows: DataFrame, max_sites_per_photo: int = MAX_SITES_PER_PHOTO
) -> DataFrame:
    """Cluster sites that are linked by shared photos, directly or transitively.

    Each site gets an edge only to the lowest node id that shares the photo. This yields the same
    connected components as generating all pairs.
    """
    rows_with_id = _clean_site_ids(raw_rows)
    sites = materialize(
        rows_with_id.groupBy(*SITE_KEY).agg(F.min("row_id").alias("node"))
    )
    photos = (
        rows_with_id.select(
            *SITE_KEY, F.explode(comma_list("image_urls")).alias("photo")
        )
        .filter(F.col("photo").startswith("http"))
        .distinct()
    )
    site_photos = salted_lookup(
        photos, sites, SITE_KEY, ["photo"], keys_like=rows_with_id
    )
    photo_nodes = materialize(site_photos.select("photo", "node"))
    shared_photos = (
        photo_nodes.groupBy("photo")
        .agg(F.count("*").alias("sites"), F.min("node").alias("a"))
        .filter(F.col("sites").between(2, max_sites_per_photo))
    )
    edges = salted_lookup(photo_nodes, shared_photos, ["photo"], ["node"], "inner")

    components = connected_components(
        edges.selectExpr("a", "node AS b").filter("a <> b")
    )
    labelled = sites.join(components, "node", "left")
    members = materialize(
        labelled.withColumn("component", F.coalesce("component", "node"))
    )
    clusters = members.groupBy("component").agg(
        F.min("node").alias("group_id"),
        F.count("*").alias("group_size"),
        F.count_distinct("vendor_id").alias("vendor_count"),
    )
    clustered = salted_lookup(members, clusters, ["component"], ["node"])
    return clustered.select(*SITE_KEY, "group_id", "group_size", "vendor_count")
