"""Column expressions for version names such as ``V_12`` and version lists serialized as strings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

FIRST_VERSION = "V_1"

# Possessive quantifiers keep matching iterative, which avoids a stack overflow on long lists.
_LIST_ITEM_PATTERN = r"""(?:"[^"'\\]*+"|'[^"'\\]*+')"""
_LIST_PATTERN = (
    rf"\A *+\[ *+(?:{_LIST_ITEM_PATTERN} *+(?:, *+{_LIST_ITEM_PATTERN} *+)*+)?+\] *+\z"
)
_ITEM_TEXT_PATTERN = r"""["']([^"']*+)["']"""
# An 18-digit number always fits in a bigint, even after incrementing.
_VERSION_SUFFIX_PATTERN = r"_[0-9]{1,18}\z"


def short_name(name: Column) -> Column:
    """Return the last component of a dot-separated name."""
    return F.substring_index(name, ".", -1)


def parse_list(text: Column) -> Column:
    """Parse a list literal such as ``["V_1", 'V_2']`` into an array; null for malformed input."""
    return F.when(
        text.rlike(_LIST_PATTERN),
        F.regexp_extract_all(text, F.lit(_ITEM_TEXT_PATTERN), 1),
    )


def version_number(version: Column) -> Column:
    """Extract the number from ``<prefix>_<number>``; null if the name has no numeric suffix."""
    return F.when(
        version.rlike(_VERSION_SUFFIX_PATTERN),
        F.substring_index(version, "_", -1).try_cast("bigint"),
    )


def version_prefix(version: Column) -> Column:
    """Extract the prefix from ``<prefix>_<number>``; null if the name has no numeric suffix."""
    return F.when(
        version.rlike(_VERSION_SUFFIX_PATTERN),
        F.regexp_replace(version, _VERSION_SUFFIX_PATTERN, ""),
    )


def increment_version(prefix: Column, number: Column) -> Column:
    """Return the version after ``<prefix>_<number>``, or the first version if either argument is null."""
    return F.coalesce(
        F.concat(prefix, F.lit("_"), (number + 1).cast("string")), F.lit(FIRST_VERSION)
    )
