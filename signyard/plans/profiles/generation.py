"""Compute profiles from the inventory and a gazetteer, without a profile service.

Scores are interpretable indexes from 0 to 100 for comparing sites, not audience measurements.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from signyard.functions.numbers import plain_decimal
from signyard.functions.sphere import has_coordinates, is_valid_coordinate, to_point
from signyard.functions.text import empty_as_null, squeeze
from signyard.operators.groups import salted_lookup
from signyard.operators.proximity import distance_weighted_sums
from signyard.plans.addresses.gazetteer import nearest_places
from signyard.plans.listings.categories import with_clean_format
from signyard.plans.listings.texts import with_lighting_code

NEARBY_RADIUS_M = 500.0
# Traffic generated by each kind of place, relative to a station.
TRAFFIC_WEIGHT_BY_KIND = {
    "station": 1.0,
    "junction": 0.9,
    "market": 0.8,
    "cinema": 0.6,
    "office": 0.5,
    "school": 0.5,
    "fuel stop": 0.4,
    "depot": 0.3,
    "clinic": 0.3,
    "park": 0.3,
    "other": 0.2,
}
# Weighted traffic that yields a score of 50. The score increases monotonically toward 100.
TRAFFIC_HALF_SATURATION = 2.0
# Relative visibility over a full day and night, by lighting code.
BRIGHTNESS = {"Digital": 1.0, "BL": 0.8, "FL": 0.7, "Ambilit": 0.4, "NL": 0.1}
# Face area at which the size score reaches its maximum.
FULL_SIZE_SQ_FT = 1_200.0
VISIBILITY_WEIGHTS = {"size": 45, "light": 30, "traffic": 25}


def build_site_profiles(
    inventory: DataFrame, places: DataFrame, radius_m: float = NEARBY_RADIUS_M
) -> DataFrame:
    """Build one profile per inventory row, both as columns and as JSON for the store.

    ``nearby`` lists the closest place of each kind, sorted by distance, so its size is bounded
    regardless of gazetteer density. The traffic score includes every place within the radius and
    is null for sites without valid coordinates.
    """
    sites = with_lighting_code(with_clean_format(inventory))
    nearby_places = _aggregate_nearby_places(inventory, places, radius_m)
    enriched = salted_lookup(sites, nearby_places, ["lat", "lon"], ["row_id"])

    raw_traffic = F.zeroifnull("draw")
    traffic = F.when(
        is_valid_coordinate() & has_coordinates(),
        raw_traffic / (raw_traffic + TRAFFIC_HALF_SATURATION),
    )
    face_area = F.expr("if(width_ft > 0 AND height_ft > 0, width_ft * height_ft, 0)")
    subscores = {
        "size": F.least(F.sqrt(face_area / FULL_SIZE_SQ_FT), F.lit(1.0)),
        "light": _lookup_weight("lighting_code", BRIGHTNESS),
        "traffic": F.zeroifnull(traffic),
    }
    visibility = sum(
        subscores[name] * weight for name, weight in VISIBILITY_WEIGHTS.items()
    )
    profile_fields = {
        **_build_text_columns(),
        "nearby": F.coalesce("nearby", F.array()),
        "traffic_score": F.round(traffic * 100).cast("int"),
        "visibility_score": F.round(visibility).cast("int"),
    }
    columns = (value.alias(name) for name, value in profile_fields.items())
    profiles = enriched.select("row_id", "sheet_id", "billboard_id", *columns)
    return profiles.withColumn("profile", F.to_json(F.struct(*profile_fields)))


def _lookup_weight(column: str, weights: dict[str, float]) -> Column:
    entries = ", ".join(f"'{key}', {weight}D" for key, weight in weights.items())
    return F.expr(f"map({entries})[{column}]")


def _aggregate_nearby_places(
    inventory: DataFrame, places: DataFrame, radius_m: float
) -> DataFrame:
    """Return each coordinate's nearest places and distance-weighted traffic within the radius."""
    kind = F.lower(squeeze("kind"))
    categorized = places.withColumn(
        "kind", F.when(kind.isin(*TRAFFIC_WEIGHT_BY_KIND), kind).otherwise("other")
    )
    sites = inventory.filter(is_valid_coordinate() & has_coordinates())
    closest = nearest_places(sites, categorized, radius_m, per=["kind"])
    place = F.struct(
        F.round("distance_m").cast("int").alias("distance_m"), "kind", "name"
    )
    nearby = closest.groupBy("lat", "lon").agg(
        F.sort_array(F.collect_list(place)).alias("nearby")
    )

    weighted_points = categorized.filter(is_valid_coordinate()).select(
        to_point().alias("point"),
        _lookup_weight("kind", TRAFFIC_WEIGHT_BY_KIND).alias("weight"),
    )
    traffic_totals = distance_weighted_sums(
        sites, weighted_points, radius_m, radius_m / 50
    ).withColumnRenamed("total", "draw")
    return nearby.join(traffic_totals, ["lat", "lon"], "left")


def _build_text_columns() -> dict[str, Column]:
    """Build the title and description. Phrases with a null input become null and are omitted."""

    def build_phrase(*parts: str | Column) -> Column:
        return F.concat(
            *(F.lit(part) if isinstance(part, str) else part for part in parts)
        )

    def clean_text(text: Column | str) -> Column:
        return empty_as_null(squeeze(text))

    format_label = F.coalesce(
        clean_text(F.lower(F.translate("format_type", "_", " "))), F.lit("site")
    )
    site_label = build_phrase(F.col("lighting_label"), " ", format_label)
    district = empty_as_null(F.concat_ws(", ", clean_text("area"), clean_text("city")))
    landmark = F.expr("get(filter(nearby, place -> place.name <> ''), 0)")
    width, height = (
        plain_decimal(F.when(F.col(dim) > 0, F.round(dim, 1)))
        for dim in ("width_ft", "height_ft")
    )
    face_count = F.expr("if(quantity > 1, CAST(quantity AS STRING), NULL)")
    return {
        "title": F.concat_ws(
            "",
            site_label,
            build_phrase(" near ", landmark["name"]),
            build_phrase(" in ", district),
        ),
        "description": F.concat_ws(
            " ",
            F.concat_ws(
                "", site_label, build_phrase(" at ", clean_text("location")), F.lit(".")
            ),
            build_phrase("It measures ", width, " x ", height, " ft."),
            build_phrase("It has ", face_count, " faces."),
            build_phrase(
                landmark["name"],
                " is ",
                landmark["distance_m"].cast("string"),
                " m away.",
            ),
        ),
    }
