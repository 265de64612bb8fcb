"""Queries for loading the subscription tables, labelling churn and training churn models."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from modelmill.config import preset
from modelmill.functions.dates import timestamp_ntz_lit, shift_days, shift_months
from modelmill.functions.draws import uniform_int
from modelmill.functions.numbers import percent, exact_integer_sum
from modelmill.functions.rules import decode
from modelmill.functions.subscriptions import MAX_NOISE, churn_rule, price_band
from modelmill.models.boosting import BoostParams
from modelmill.monitoring.spec import VERSION, WINDOW
from modelmill.operators.ordered import with_row_number
from modelmill.operators.reshape import SEGMENT_KEYS, TOTAL_SEGMENT, explode_segments
from modelmill.operators.split import SPLIT
from modelmill.plans import feature, training
from modelmill.plans.loading import TableDefinition, load_table
from modelmill.plans.runner import run_stages
from modelmill.queries.common import create_project
from modelmill.sources.datasets import VERSION_COLUMN
from modelmill.sources.frames import literal_frame
from modelmill.sources.inputs import read_source
from modelmill.sources.schemas import SCHEMAS

CHURN_CONFIG = preset("subscriber_churn")
KEY = "subscriber_id"
LABEL = CHURN_CONFIG.model.columns.target
SEED = CHURN_CONFIG.model.seed

# Typed table definitions, with the maximum character length of each string column.
SUBSCRIBERS = TableDefinition(
    "subscribers",
    SCHEMAS["subscribers"],
    text_limits={
        "gender": 10,
        "region": 20,
        "plan_type": 20,
        "contract_type": 20,
        "payment_method": 30,
    },
)
USAGE = TableDefinition(
    "usage_behavior", SCHEMAS["usage_behavior"], parents={KEY: SUBSCRIBERS.name}
)

BILLING_RUN = datetime(2024, 7, 31, 6)
REMINDER_DAYS = 7
CLASSIFIER_PARAMS = BoostParams(
    max_depth=3, eta=0.5, n_estimators=20, reg_lambda=10.0, random_state=SEED
)


def churn_tables_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load both typed tables and report their loaded and rejected row counts and churn rate for verification."""
    project = create_project(spark, data_dir)
    summaries = []
    for table in (SUBSCRIBERS, USAGE):
        load_table(project.store, table, project.source(table.name))
        loaded_df, rejected_df = (
            project.store.table(name).read() for name in (table.name, table.rejects)
        )
        rate = (
            percent(exact_integer_sum(LABEL), F.count(LABEL))
            if LABEL in loaded_df.columns
            else F.lit(None).cast("double")
        )
        summary_df = loaded_df.agg(
            F.count("*").alias("row_count"), rate.alias("churn_rate_pct")
        )
        n_rejected = rejected_df.agg(F.count("*")).scalar().alias("n_rejected")
        summaries.append(
            summary_df.select(
                F.lit(table.name).alias("table_name"),
                "row_count",
                n_rejected,
                "churn_rate_pct",
            )
        )
    return DataFrame.unionByName(*summaries)


def churn_rule_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each usage row using the weighted churn rule plus deterministic noise derived from the row's values."""
    usage_columns = [
        name for name in CHURN_CONFIG.view.activity.output_names if name != LABEL
    ]
    rule_columns = churn_rule(
        uniform_int(0, MAX_NOISE, SEED, "noise", [KEY, *usage_columns])
    )
    return (
        _usage_with_profiles(spark, data_dir)
        .withColumns(rule_columns)
        .select(KEY, CHURN_CONFIG.view.time_column, *rule_columns)
    )


def label_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the churn percentage overall (even for empty input) and by plan, contract and region."""
    segments = ["plan_type", "contract_type", "region"]
    agg_exprs = {
        "n_rows": F.count("*"),
        "n_labelled": F.count(LABEL),
        "n_churned": exact_integer_sum(LABEL),
    }
    usage_df = _usage_with_profiles(spark, data_dir)
    counts_df = usage_df.groupBy(segments).agg(
        *(expr.alias(name) for name, expr in agg_exprs.items())
    )
    exploded_df = explode_segments(counts_df, segments).select(
        *SEGMENT_KEYS, *agg_exprs
    )
    zero_total_df = literal_frame(
        spark, [(TOTAL_SEGMENT, None, 0, 0, 0)], exploded_df.schema
    )
    totals_df = (
        exploded_df.union(zero_total_df)
        .groupBy(*SEGMENT_KEYS)
        .agg(*(F.sum(name).alias(name) for name in agg_exprs))
    )
    return totals_df.withColumn(
        "churn_rate_pct", percent(F.col("n_churned"), F.col("n_labelled"))
    ).drop("n_churned")


def gap_free_row_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign consecutive row numbers to subscribers in signup order, starting at 1."""
    subscribers_df = read_source(spark, data_dir, SUBSCRIBERS.name).select(
        KEY, "signup_date"
    )
    return with_row_number(
        subscribers_df, [F.asc_nulls_last("signup_date"), KEY], "sequence_number"
    )


def seeded_uniform_draw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deterministically assign each subscriber an experiment group and, independently, a cross-validation fold."""
    group_code = uniform_int(1, 3, SEED, "group_code", [KEY])
    return read_source(spark, data_dir, SUBSCRIBERS.name).select(
        KEY,
        group_code.alias("group_code"),
        decode(group_code, {1: "control", 2: "offer"}, "holdout").alias("group_name"),
        uniform_int(1, 10, SEED, "fold", [KEY]).alias("fold"),
    )


def plan_price_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each subscriber's monthly charge with their plan's price range."""
    charges_df = read_source(spark, data_dir, SUBSCRIBERS.name).select(
        KEY, "plan_type", "monthly_charge"
    )
    return charges_df.withColumns(
        price_band(F.col("plan_type"), F.col("monthly_charge"))
    )


def subscriber_date_shift(
    spark: SparkSession, data_dir: str, run_at: datetime = BILLING_RUN
) -> DataFrame:
    """Return each subscriber's tenure start, next billing date and reminder date, with the run timestamp."""
    run_ts = timestamp_ntz_lit(run_at)
    tenure = F.col("tenure_months")
    next_billing = shift_months(F.col("signup_date"), F.try_add(tenure, F.lit(1)))
    return read_source(spark, data_dir, SUBSCRIBERS.name).select(
        KEY,
        run_ts.alias("run_at"),
        F.lit(run_at.isoformat(" ", "seconds")).alias("run_label"),
        shift_months(run_ts.cast("date"), F.try_subtract(F.lit(0), tenure)).alias(
            "tenure_start"
        ),
        next_billing.alias("next_billing_date"),
        shift_days(next_billing, F.lit(-REMINDER_DAYS)).alias("reminder_date"),
    )


def subscriber_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the feature stage with the churn configuration, and return the stored point-in-time dataset."""
    project = create_project(spark, data_dir, CHURN_CONFIG)
    feature.run(project)
    return project.dataset.read().drop(VERSION_COLUMN)


def churn_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, save and register a churn model, then predict churn probability for each subscriber with usage data."""
    project = create_project(spark, data_dir, CHURN_CONFIG)
    version = "V_1"
    project.dataset.write(
        CHURN_CONFIG.view.snapshot(*project.view_sources(), CHURN_CONFIG.dataset.asof)
    )
    data = training.prepare(project, project.dataset.read())
    training.train_versions(project, data, {version: CLASSIFIER_PARAMS})
    active_df = data.rows.filter(F.col(CHURN_CONFIG.view.time_column).isNotNull())
    return (
        project.registry.load_model(CHURN_CONFIG.model.name, version)
        .predict(active_df, "churn_probability")
        .select(
            KEY,
            F.when(CHURN_CONFIG.model.is_labelled(), F.col(SPLIT))
            .otherwise("unlabelled")
            .alias(SPLIT),
            LABEL,
            "churn_probability",
            (F.col("churn_probability") > 0.5).cast("int").alias("predicted_churn"),
        )
    )


def churn_stages_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all pipeline stages with the churn configuration, and return monitoring metrics by day and segment."""
    project = create_project(spark, data_dir, CHURN_CONFIG)
    run_stages(project)
    rates = [
        F.col("mean_scored_actual").alias("churn_rate"),
        F.col("mean_scored_prediction").alias("mean_probability"),
    ]
    metric_columns = [
        "n_rows",
        "n_labelled",
        *rates,
        "roc_auc",
        "log_loss",
        "accuracy",
        "psi",
        "js",
    ]
    return project.metrics.read().select(
        WINDOW, VERSION, *SEGMENT_KEYS, *metric_columns
    )


def _usage_with_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    subscribers_df, usage_df = (
        read_source(spark, data_dir, table.name) for table in (SUBSCRIBERS, USAGE)
    )
    return CHURN_CONFIG.view.active_rows(subscribers_df, usage_df)
