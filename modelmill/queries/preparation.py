"""Queries that validate, split and encode the customer dataset for training."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from modelmill.models.preparation import STATUS, ColumnTransform
from modelmill.operators.encoding import MinMaxScaler, OneHotEncoder, ordinal_code
from modelmill.operators.quantiles import approximate_quantiles
from modelmill.operators.reshape import unpivot_columns
from modelmill.operators.split import SPLIT, TRAIN, filter_split, split_by_exact_size
from modelmill.plans.training import QUARANTINE_TABLE, prepare
from modelmill.queries.common import (
    KEYS,
    MODEL,
    ROLES,
    TARGET,
    VIEW,
    build_customer_dataset,
    create_project,
    build_split_dataset,
    build_customer_view,
)
from modelmill.session import checkpoint_dataframe, scratch_folder
from modelmill.sources.inputs import read_source

CANDIDATE_BINS = 32


def model_input_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write valid rows, quarantine invalid rows, and return each customer's validation status."""
    project = create_project(spark, data_dir)
    data = prepare(
        project, checkpoint_dataframe(build_customer_dataset(spark, data_dir))
    )
    accepted_table = project.model_table("accepted")
    accepted_table.replace(data.accepted)
    return (
        accepted_table.read()
        .unionByName(project.model_table(QUARANTINE_TABLE).read())
        .select(*KEYS, *ROLES.text, STATUS)
    )


def train_val_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split labelled customers with about 20% for validation. Assignments are stable across dataset versions."""
    return build_split_dataset(spark, data_dir)


def train_val_split_sized(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split labelled customers with exactly 20% (rounded up) sampled for validation."""
    labelled_df = (
        build_customer_dataset(spark, data_dir)
        .filter(MODEL.is_labelled())
        .select(*KEYS, TARGET)
    )
    return split_by_exact_size(labelled_df, KEYS, MODEL.validation_share, MODEL.seed)


def minmax_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Min-max scale the full feature view's numeric features using a saved scaler fitted on the training set only."""
    scaler_dir = scratch_folder(spark, "scaler")
    MinMaxScaler.fit(
        filter_split(build_split_dataset(spark, data_dir), TRAIN), ROLES.numeric
    ).save(scaler_dir)
    numeric_df = build_customer_view(spark, data_dir).select(
        *KEYS, VIEW.time_column, *ROLES.numeric
    )
    return MinMaxScaler.load(scaler_dir).transform(numeric_df)


def one_hot_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode each customer's gender and state using the saved training categories, flagging unseen values."""
    columns = ["gender", "state"]
    customers_df = read_source(spark, data_dir, "customers")
    encoder_dir = scratch_folder(spark, "encoder")
    OneHotEncoder.fit(customers_df.filter(MODEL.side(KEYS) == TRAIN), columns).save(
        encoder_dir
    )
    encoder = OneHotEncoder.load(encoder_dir)
    encodings = {
        name: F.struct(
            F.col(name).alias("category"),
            encoder.index(name).alias("category_index"),
            encoder.indicators(name).alias("indicators"),
            encoder.index(name).isNull().alias("is_unseen"),
        )
        for name in columns
    }
    return unpivot_columns(
        encoder.indexed(customers_df), KEYS, encodings, "column_name"
    ).select(*KEYS, "column_name", "value.*")


def ordinal_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ordinal-encode each customer's loyalty tier in the configured order, flagging invalid values."""
    code = ordinal_code(F.col("loyalty_tier"), ROLES.ordinal["loyalty_tier"])
    customers_df = read_source(spark, data_dir, "customers")
    return customers_df.select(
        *KEYS,
        "loyalty_tier",
        code.alias("loyalty_code"),
        code.isNull().alias("is_invalid"),
    )


def column_transform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the feature matrix for all valid rows using a saved transform fitted on the training set."""
    project = create_project(spark, data_dir)
    data = prepare(
        project, checkpoint_dataframe(build_customer_dataset(spark, data_dir))
    )
    transform_dir = project.store.root / "transform"
    data.transform.save(transform_dir)
    matrix_df = ColumnTransform.load(transform_dir).matrix(
        data.accepted, [*KEYS, SPLIT], [TARGET]
    )
    return matrix_df.withColumnRenamed("loyalty_tier_code", "loyalty_code")


def split_candidates_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 31 approximate quantile split candidates per numeric feature from the training set."""
    return approximate_quantiles(
        filter_split(build_split_dataset(spark, data_dir), TRAIN),
        ROLES.numeric,
        CANDIDATE_BINS,
    )
