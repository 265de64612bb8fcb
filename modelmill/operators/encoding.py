"""Scalers and encoders that are fitted on training data, saved, and later applied to new data."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from modelmill.functions.rules import decode
from modelmill.operators.joins import join_null_safe, lookup_join
from modelmill.operators.ordered import with_running_totals
from modelmill.operators.reshape import unpivot_columns
from modelmill.operators.sizing import fits_broadcast
from modelmill.session import checkpoint_dataframe
from modelmill.sources.files import Folder
from modelmill.sources.frames import literal_frame
from modelmill.sources.tables import Table

# Limits on category count and bytes per category for indexing on the driver. Larger vocabularies use a range shuffle.
MAX_LOCAL_CATEGORIES = 10_000
MAX_LOCAL_CATEGORY_BYTES = 4096

_VOCABULARY_SCHEMA = "column_name string, category string, category_index int"


def ordinal_code(value: Column, order: Sequence[str]) -> Column:
    """Return the zero-based index of ``value`` in ``order``, or null if there is no exact match."""
    return decode(value, {category: code for code, category in enumerate(order)})


@dataclass(frozen=True)
class MinMaxScaler:
    """Scales each column's training range to [0, 1]. Values outside the range are not clipped."""

    ranges: Mapping[str, Sequence[float | None]]

    @classmethod
    def fit(cls, df: DataFrame, columns: Sequence[str]) -> MinMaxScaler:
        if not columns:
            return cls({})
        bounds = (
            F.array(F.min(name), F.max(name)).cast("array<double>").alias(name)
            for name in columns
        )
        return cls(df.agg(*bounds).first().asDict())

    def scaled(self, column: str) -> Column:
        """Return the scaled column. Constant columns are only shifted; columns with no training values become null."""
        low, high = self.ranges[column]
        if low is None:
            return F.lit(None).cast("double")
        return F.expr(
            f"(double(`{column}`) - double('{low}')) / double('{high - low or 1.0}')"
        )

    def transform(self, df: DataFrame) -> DataFrame:
        return df.withColumns({name: self.scaled(name) for name in self.ranges})

    def save(self, folder: Folder) -> None:
        folder.create_json("ranges.json", self.ranges)

    @classmethod
    def load(cls, folder: Folder) -> MinMaxScaler:
        return cls(folder.read_json("ranges.json"))


@dataclass(frozen=True)
class OneHotEncoder:
    """Indexes each column's training categories in code point order, nulls last, and encodes them as 0/1 indicators.

    ``sizes`` and ``text_bytes`` hold each vocabulary's category count and byte size, which decide if it is broadcast.
    """

    vocabulary: DataFrame
    sizes: Mapping[str, int]
    text_bytes: Mapping[str, int]

    @classmethod
    def fit(cls, df: DataFrame, columns: Sequence[str]) -> OneHotEncoder:
        if not columns:
            return cls(literal_frame(df.sparkSession, [], _VOCABULARY_SCHEMA), {}, {})
        string_exprs = {name: F.col(name).cast("string") for name in columns}
        categories_df = unpivot_columns(
            df, [], string_exprs, "column_name", "category"
        ).distinct()
        byte_length = F.coalesce(F.octet_length("category"), F.lit(0))
        short_category = F.when(
            byte_length <= MAX_LOCAL_CATEGORY_BYTES, F.col("category")
        ).alias("category")
        category_rows = categories_df.select(
            "column_name", short_category, byte_length.alias("size")
        ).take(MAX_LOCAL_CATEGORIES + 1)
        sizes = dict.fromkeys(columns, 0)
        text_bytes = dict.fromkeys(columns, 0)
        if len(category_rows) <= MAX_LOCAL_CATEGORIES and all(
            row.size <= MAX_LOCAL_CATEGORY_BYTES for row in category_rows
        ):
            vocabulary_rows = []
            for name, category, n_bytes in sorted(
                category_rows,
                key=lambda row: (row.category is None, row.category or ""),
            ):
                vocabulary_rows.append((name, category, sizes[name]))
                sizes[name] += 1
                text_bytes[name] += n_bytes
            vocabulary_df = literal_frame(
                df.sparkSession, vocabulary_rows, _VOCABULARY_SCHEMA
            ).coalesce(1)
        else:
            counts_df = categories_df.withColumn("n", F.lit(1))
            ranked_df = with_running_totals(
                counts_df, ["column_name"], [F.asc_nulls_last("category")], ["n"]
            )
            index = (F.col("n_running") - 1).cast("int").alias("category_index")
            vocabulary_df = checkpoint_dataframe(
                ranked_df.select("column_name", "category", index)
            )
            for name, count, n_bytes in (
                vocabulary_df.groupBy("column_name")
                .agg(F.count("*"), F.sum(byte_length))
                .collect()
            ):
                sizes[name], text_bytes[name] = count, n_bytes
        return cls(vocabulary_df, sizes, text_bytes)

    def indexed(self, df: DataFrame) -> DataFrame:
        """Join each encoded column to its vocabulary, so ``index`` and ``indicators`` can be selected from the result."""
        for name, size in self.sizes.items():
            lookup_df = self.vocabulary.filter(F.col("column_name") == name).select(
                F.col("category").alias("_category"),
                F.col("category_index").alias(f"_{name}_index"),
            )
            df = df.withColumn("_category", F.col(name).cast("string"))
            if fits_broadcast(size, self.text_bytes[name]):
                df = join_null_safe(df, F.broadcast(lookup_df), ["_category"], "left")
            else:
                df = lookup_join(df, lookup_df, ["_category"], "left", join_null_safe)
        return df.drop("_category")

    def index(self, column: str) -> Column:
        """Return the zero-based category index, or null for a category not seen in training."""
        return F.col(f"_{column}_index")

    def indicators(self, column: str) -> Column:
        """Return the one-hot array. Unseen categories give null so they cannot be mistaken for an all-zero vector."""
        index, zero = self.index(column), F.lit(0)
        trailing_zeros = F.array_repeat(zero, self.sizes[column] - index - 1)
        return F.concat(F.array_repeat(zero, index), F.array(F.lit(1)), trailing_zeros)

    def save(self, folder: Folder) -> None:
        Table(folder / "categories").create(self.vocabulary)
        folder.create_json(
            "category_sizes.json", {"sizes": self.sizes, "text_bytes": self.text_bytes}
        )

    @classmethod
    def load(cls, folder: Folder) -> OneHotEncoder:
        return cls(
            Table(folder / "categories").read(),
            **folder.read_json("category_sizes.json"),
        )
