"""Synthetic documents for testing the text operators."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from modelmill.sources.frames import literal_frame

# Names that the operators use for their intermediate and output columns.
CONFLICTING_COLUMNS = "id key row digest number count set size range run host rule verdict kept keep_id score spans".split()


def generate_text(seed: int, num_words: int, vocab_size: int = 5000) -> str:
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocab_size)}" for _ in range(num_words))


def replace_words(text: str, positions, prefix: str = "x") -> str:
    words = text.split()
    for position in positions:
        words[position] = f"{prefix}{position}"
    return " ".join(words)


def add_conflicting_columns(df):
    return df.withColumns(
        {name: F.lit(name) for name in CONFLICTING_COLUMNS if name not in df.columns}
    )


def documents(spark, rows):
    """Create a multi-partition (doc_id, text) DataFrame with extra columns whose names collide with the operators'."""
    return add_conflicting_columns(
        literal_frame(spark, rows, "doc_id long, text string").repartition(3)
    )


def get_physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
