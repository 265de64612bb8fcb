import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from modelmill.queries import subscribers, subscribers_sql
from tests.support import assert_same_rows, connect_duckdb, collect_sorted


def test_rule_labels_derive_from_score_and_deterministic_noise(spark, awkward, sql):
    labels_df = subscribers.churn_rule_label(spark, awkward)
    assert_same_rows(
        labels_df.drop("noise", "rule_label").toArrow(),
        sql(subscribers_sql.RULE_SCORES),
    )
    assert all(
        0 <= row.noise <= 30 and row.rule_label == (row.rule_score + row.noise > 70)
        for row in labels_df.collect()
    )
    assert collect_sorted(labels_df) == collect_sorted(
        subscribers.churn_rule_label(spark, awkward)
    )


def test_group_and_fold_combinations_are_uniformly_distributed(spark, medium):
    rows = subscribers.seeded_uniform_draw(spark, medium).collect()
    counts = Counter(row[1:] for row in rows)
    expected = len(rows) / 30
    groups = [(1, "control"), (2, "offer"), (3, "holdout")]
    assert set(counts) == {(*group, fold) for group in groups for fold in range(1, 11)}
    assert all(
        abs(count - expected) <= 4 * math.sqrt(expected) for count in counts.values()
    )


def test_churn_model_beats_baseline_and_approximates_actual_churn_rate(spark, medium):
    metrics_df = subscribers.churn_stages_job(spark, medium)
    expected_sql = """
        select count(*), avg(churned) from usage_behavior u join subscribers using (subscriber_id)
        where u.updated_at is not null"""
    row_count, churn_rate = connect_duckdb(medium).sql(expected_sql).fetchall()[0]
    weighted_means = (
        F.expr(f"sum(n_labelled * {name}) / sum(n_labelled)")
        for name in ("mean_probability", "log_loss")
    )
    segments = (
        metrics_df.groupBy("segment_column")
        .agg(F.sum("n_rows"), *weighted_means, F.avg("roc_auc"))
        .collect()
    )
    assert sorted(row[0] for row in segments) == ["all", "contract_type", "plan_type"]
    for _, n_rows, mean_probability, log_loss, roc_auc in segments:
        assert (n_rows, mean_probability) == pytest.approx(
            (row_count, churn_rate), abs=0.03
        )
        # A constant predictor has a ROC AUC of 0.5, and its log loss is at least the entropy of the churn rate.
        assert roc_auc > 0.75 and log_loss < -0.8 * (
            churn_rate * math.log(churn_rate)
            + (1 - churn_rate) * math.log(1 - churn_rate)
        )
    assert all(
        row.psi >= 0 and 0 <= row.js <= 1 and 0 <= (row.accuracy or 0) <= 1
        for row in metrics_df.collect()
    )


@pytest.mark.parametrize(
    "query", [subscribers.label_rate, subscribers.churn_tables_load]
)
def test_churn_rate_handles_label_sum_overflowing_bigint(spark, small, folder, query):
    spark.read.parquet(f"{small}/subscribers.parquet").write.parquet(
        f"{folder.path}/subscribers.parquet"
    )
    usage_df = spark.read.parquet(f"{small}/usage_behavior.parquet")
    usage_df.withColumn("churned", F.lit(2**63 - 1)).write.parquet(
        f"{folder.path}/usage_behavior.parquet"
    )
    rates = collect_sorted(
        query(spark, folder.path).select("churn_rate_pct").dropna().distinct()
    )
    assert rates == [pytest.approx((100.0 * 2**63,))]
