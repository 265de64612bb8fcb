"""Queries over a catalog listing, where each row has an ``object_name`` and a stringified list of ``versions``."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from modelmill.functions.versions import (
    parse_list,
    short_name,
    increment_version,
    version_number,
    version_prefix,
)


def listed_versions(listing: DataFrame) -> DataFrame:
    """Explode the listing to one row per version, with its parsed prefix and number."""
    items = F.posexplode(parse_list(F.col("versions"))).alias(
        "item_index", "version_name"
    )
    exploded = listing.select(
        "object_name", short_name(F.col("object_name")).alias("short_name"), items
    )
    version = F.col("version_name")
    return exploded.withColumns(
        {"prefix": version_prefix(version), "version_number": version_number(version)}
    )


def next_versions(listing: DataFrame) -> DataFrame:
    """Return the next ``V_<n>`` for each short name. Gaps in the numbering are never reused."""
    max_number = F.array_max(F.transform(parse_list(F.col("versions")), version_number))
    by_name = listing.groupBy(short_name(F.col("object_name")).alias("short_name"))
    max_versions = by_name.agg(F.max(max_number).alias("highest_number"))
    return max_versions.withColumn(
        "next_version", increment_version(F.lit("V"), F.col("highest_number"))
    )


def ordered_versions(listing: DataFrame) -> DataFrame:
    """Return each object's distinct numbered versions in numeric order, plus its latest and next version.

    Versions are deduplicated before aggregation, so each group collects only the values in its output row.
    """
    version = F.col("version")
    latest = F.col("latest_version")
    items = listing.select(
        "object_name", F.explode_outer(parse_list(F.col("versions"))).alias("version")
    ).distinct()
    number = version_number(version)
    sorted_versions = F.sort_array(
        F.collect_list(F.when(number.isNotNull(), F.struct(number, version)))
    )["version"]
    return (
        items.groupBy("object_name")
        .agg(sorted_versions.alias("ordered_versions"))
        .withColumn("latest_version", F.try_element_at("ordered_versions", F.lit(-1)))
        .withColumn(
            "successor",
            increment_version(version_prefix(latest), version_number(latest)),
        )
    )
