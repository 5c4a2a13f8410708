"""Validate file headers against the standard fields and suggest column mappings.

The field list is the target schema, so it does not grow with the data. It is embedded in the plan
as a literal, and matching is an expression over each file's header array that needs neither a join
nor a shuffle.
"""

import json
from collections.abc import Collection, Mapping, Sequence
from itertools import combinations
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from signyard.operators.barrier import with_columns_barrier
from signyard.operators.groups import top_n_per_group
from signyard.plans.intake.mapping import SPEC_SCHEMA


class Field(NamedTuple):
    """A standard field, with its aliases (header substrings) in priority order."""

    field_pos: int
    field: str
    aliases: list[str]
    required: bool
    stand_in: str | None
    waivable: bool


def load_fields(target_fields: DataFrame) -> list[Field]:
    """Collect the standard fields, sorted by position."""
    return sorted(Field(*row) for row in target_fields.select(*Field._fields).collect())


def _fields_literal(fields: Sequence[Field]) -> Column:
    schema = "array<struct<field string, aliases array<string>, stand_in string>>"
    return F.from_json(F.lit(json.dumps([field._asdict() for field in fields])), schema)


def _get_combined_field_positions(fields: Sequence[Field]) -> dict[str, int]:
    """Map each combined field to the position of the first field it can replace."""
    return {
        field.stand_in: field.field_pos for field in reversed(fields) if field.stand_in
    }


def _get_candidate_fields(
    fields: Sequence[Field], combined: Collection[str]
) -> list[Field]:
    """Return the fields, lowest priority first, with ``combined`` replacing their components."""
    positions = _get_combined_field_positions(fields)
    unused = positions.keys() - set(combined)
    candidates = (
        f for f in fields if f.field not in unused and f.stand_in not in combined
    )
    return sorted(
        candidates, key=lambda field: positions.get(field.field, field.field_pos)
    )


# Match each field by exact name, falling back to the first header containing its best alias.
_HEADER_MATCHES_EXPR = """
    transform(fields, f -> get(filter(
        array(struct(f.field, array_position(headers, f.field) AS col_no, NULL AS alias))
        || transform(f.aliases, alias -> struct(
            f.field,
            array_position(transform(plain_headers, h -> contains(h, alias)), true) AS col_no,
            alias AS alias)),
        pick -> pick.col_no > 0), 0))
"""
_RESOLVED_MATCHES_EXPR = """
    filter(picks, (pick, index) -> pick IS NOT NULL
        AND array_position(slice(picks.col_no, index + 2, size(picks)), pick.col_no) = 0)
"""


def suggest_mapping(
    files: DataFrame, fields: Sequence[Field], keep: Sequence[str] = ("file_id",)
) -> DataFrame:
    """Suggest a source column for each field, per file and mode.

    If several fields match the same column, the last field takes precedence.
    """
    return _build_suggestions(
        files,
        fields,
        {"split": (), "combined": _get_combined_field_positions(fields)},
        keep,
    )


def _build_suggestions(
    files: DataFrame,
    fields: Sequence[Field],
    combined_by_mode: Mapping[str, Collection[str]],
    keep: Sequence[str],
) -> DataFrame:
    modes = (
        F.struct(
            F.lit(mode).alias("mode"),
            _fields_literal(_get_candidate_fields(fields, combined)).alias("fields"),
        )
        for mode, combined in combined_by_mode.items()
    )
    normalized_headers = F.expr(
        "transform(headers, h -> translate(lower(h), ' .', '_'))"
    )
    headers = with_columns_barrier(
        files.select(*keep, "headers"), plain_headers=normalized_headers
    )
    matched = with_columns_barrier(
        headers.select("*", F.inline(F.array(*modes))),
        picks=F.expr(_HEADER_MATCHES_EXPR),
    )
    return matched.select("*", F.inline(F.expr(_RESOLVED_MATCHES_EXPR))).selectExpr(
        *keep,
        "mode",
        "field",
        "CAST(col_no AS INT) AS col_no",
        "element_at(headers, CAST(col_no AS INT)) AS header",
        "alias",
    )


def score_suggestions(
    files_with_spec: DataFrame, target_fields: DataFrame
) -> DataFrame:
    """Compute per-field precision and recall of suggestions against user-confirmed mappings."""
    fields = load_fields(target_fields)
    combined_fields = sorted({field.stand_in for field in fields} - {None})
    labelled = files_with_spec.filter("size(renames) > 0")

    confirmed = labelled.selectExpr(
        "explode(map_values(renames)) AS field", "true AS confirmed"
    )
    suggested = (
        suggest_mapping(labelled, fields, keep=["renames"])
        .filter((F.col("mode") == "combined") == F.col("field").isin(combined_fields))
        .selectExpr("field", "try_element_at(renames, header) <=> field AS agreed")
    )
    counts = (
        confirmed.unionByName(suggested, allowMissingColumns=True)
        .groupBy("field")
        .agg(
            F.count("confirmed").alias("confirmed"),
            F.count("agreed").alias("suggested"),
            F.count_if("agreed").alias("agreed"),
        )
    )
    return (
        target_fields.select("field")
        .join(counts, "field", "left")
        .fillna(0)
        .withColumn("precision", F.try_divide("agreed", "suggested"))
        .withColumn("recall", F.try_divide("agreed", "confirmed"))
    )


def with_field_check(files_with_spec: DataFrame, fields: Sequence[Field]) -> DataFrame:
    """Add ``missing`` and ``waived`` columns listing each file's unmapped required fields.

    ``passed`` is true if the file maps at least one field and none are missing.
    """

    def get_unmapped_fields(waivable: bool) -> Column:
        required = [
            field for field in fields if field.required and field.waivable == waivable
        ]

        def is_unmapped(field: Column) -> Column:
            is_mapped = F.array_contains("mapped_fields", field["field"])
            is_mapped |= F.array_contains("mapped_fields", field["stand_in"])
            return ~is_mapped.eqNullSafe(True)

        return F.filter(_fields_literal(required), is_unmapped)["field"]

    checked = with_columns_barrier(
        files_with_spec,
        missing=get_unmapped_fields(False),
        waived=get_unmapped_fields(True),
    )
    return checked.withColumn(
        "passed", F.expr("size(mapped_fields) > 0 AND size(missing) = 0")
    )


def draft_specs(files: DataFrame, fields: Sequence[Field]) -> DataFrame:
    """Draft a mapping spec for each file with suggestions, and list the fields still ``missing``.

    Coordinates and dimensions each use separate columns or a combined one, whichever leaves fewer
    required fields missing. Ties are broken by how much of each header the aliases cover, then by
    preferring separate columns. ``combined`` lists the combined fields that the draft uses.
    """
    file_keys = ["file_id", "original_filename"]
    combined_fields = sorted(_get_combined_field_positions(fields))
    subsets = (
        c
        for size in range(len(combined_fields) + 1)
        for c in combinations(combined_fields, size)
    )
    renames = F.map_from_entries(
        F.sort_array(F.collect_list(F.struct("header", "field")))
    )
    match_score = F.expr(
        "round(avg(length(nvl(alias, header)) / greatest(length(header), 1)), 6) AS fit"
    )
    drafts = (
        _build_suggestions(
            files,
            fields,
            {"+".join(subset): subset for subset in subsets},
            keep=file_keys,
        )
        .groupBy(*file_keys, "mode")
        .agg(renames.alias("rename_mapping"), match_score)
        .withColumn("mapped_fields", F.map_values("rename_mapping"))
    )
    order_by = [F.size("missing"), F.desc("fit"), F.length("mode"), "mode"]
    best_drafts = top_n_per_group(
        with_field_check(drafts, fields), ["file_id"], order_by, 1, "choice"
    )
    spec = F.struct(
        F.col("original_filename").alias("source_file"),
        "rename_mapping",
        F.col("mapped_fields").alias("keep_columns"),
    )
    serialized = best_drafts.withColumn("mapping_spec", F.to_json(spec))
    combined = F.array_intersect(F.lit(combined_fields), "mapped_fields").alias(
        "combined"
    )
    return serialized.select(*file_keys, combined, "mapping_spec", "missing", "passed")


def write_drafts(drafts: DataFrame, path: str) -> None:
    """Write each spec from ``draft_specs`` to its own JSON file for manual completion."""
    parsed_spec = F.from_json(
        "mapping_spec", f"source_file string, {SPEC_SCHEMA}"
    ).alias("spec")
    specs = drafts.select(parsed_spec, "missing").select("spec.*", "missing")
    specs.write.option("maxRecordsPerFile", 1).json(path)


def diff_columns(files: DataFrame, required: Sequence[str]) -> DataFrame:
    """Classify each file's columns as 'present', 'missing' or 'extra'.

    A file is ``blocked`` if any required column is missing.
    """
    expected = F.lit(list(required))
    file_columns = files.select(
        "file_id",
        "headers",
        (F.size(F.array_except(expected, "headers")) > 0).alias("blocked"),
    ).withColumn("column_name", F.explode(F.array_union(expected, "headers")))
    state = (
        F.when(~F.col("column_name").isin(*required), "extra")
        .when(F.array_contains("headers", F.col("column_name")), "present")
        .otherwise("missing")
    )
    return file_columns.select(
        "file_id", "column_name", state.alias("state"), "blocked"
    )
