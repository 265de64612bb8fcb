"""Schema-enforced loads that insert rows by column position and quarantine invalid rows in a rejects table."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from modelmill.functions.rules import first_match
from modelmill.operators.joins import lookup_join
from modelmill.sources.frames import SchemaError
from modelmill.sources.store import Store

REJECT_REASON = "reject_reason"


@dataclass(frozen=True)
class TableDefinition:
    """A table's schema and constraints.

    ``text_limits`` are maximum lengths in code points. ``parents`` defines foreign keys: it maps a column to the
    stored table that must contain its value in a column of the same name.
    """

    name: str
    schema: str
    text_limits: Mapping[str, int] = field(default_factory=dict)
    parents: Mapping[str, str] = field(default_factory=dict)

    @property
    def rejects(self) -> str:
        return f"{self.name}_rejects"


def load_table(store: Store, definition: TableDefinition, df: DataFrame) -> None:
    """Overwrite the table with the valid rows, and its rejects table with the raw invalid rows and a reject reason.

    Overlong strings and failed casts reject the row; values are never truncated or silently set to null.
    """
    schema = StructType.fromDDL(definition.schema)
    if len(df.columns) != len(schema):
        raise SchemaError(
            f"{definition.name} has {len(schema)} columns, but the rows have {len(df.columns)}"
        )
    df = df.toDF(*schema.names)
    cast_columns = {
        column.name: F.col(column.name).try_cast(column.dataType) for column in schema
    }

    reject_rules = [
        (F.col(name).isNotNull() & value.isNull(), f"{name} has the wrong type")
        for name, value in cast_columns.items()
    ]
    for name, max_length in definition.text_limits.items():
        reject_rules.append(
            (F.length(name) > max_length, f"{name} is longer than {max_length}")
        )
    for name, parent_table in definition.parents.items():
        match_column = f"_known_{name}"
        parent_keys_df = (
            store.table(parent_table)
            .read()
            .select(F.col(name).alias("_parent"))
            .distinct()
        )
        # A separate shuffle after the aggregation lets adaptive query execution rebalance any remaining skew.
        lookup_df = parent_keys_df.hint("rebalance").withColumn(
            match_column, F.lit(True)
        )
        df = lookup_join(
            df.withColumn("_parent", cast_columns[name]), lookup_df, ["_parent"], "left"
        )
        reject_rules.append(
            (F.col(match_column).isNull(), f"{name} is not in {parent_table}")
        )
    checked_df = df.select(
        *schema.names, first_match(reject_rules).cast("string").alias(REJECT_REASON)
    )

    store.table(definition.rejects).replace(
        checked_df.filter(F.col(REJECT_REASON).isNotNull())
    )
    valid_df = checked_df.filter(F.col(REJECT_REASON).isNull())
    store.table(definition.name).replace(
        valid_df.select(*(value.alias(name) for name, value in cast_columns.items()))
    )
