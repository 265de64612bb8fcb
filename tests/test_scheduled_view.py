"""A scheduled run refreshes the stored view incrementally only when the result matches a full recompute."""

from dataclasses import replace

import pyarrow.parquet as pq
import pytest
from modelmill.queries.common import VIEW
from modelmill.sources import tables
from modelmill.sources.frames import literal_frame
from tests.support import collect_sorted


def test_replace_unless_retains_flagged_rows_across_compactions_and_appends(
    spark, store, monkeypatch
):
    monkeypatch.setattr(tables, "MAX_PENDING_UPSERTS", 2)
    table = store.table("flagged", "id % 2", ["flagged_rows"])
    schema = "id int, stays boolean"
    table.replace(literal_frame(spark, [(0, True), (0, False)], schema), "start")
    retained_rows, part_counts = [(0, True)], []
    batches = (
        [(1, True), (1, True), (1, None)],
        [],
        [(None, True), (2, False)],
        [(3, True)],
        [(4, False)],
    )
    for step, rows in enumerate(batches):
        if step == 4:
            table.append(literal_frame(spark, [(9, True), (9, False)], schema))
            retained_rows.append((9, True))
        table.replace_unless(
            "stays", literal_frame(spark, rows, schema), f"step {step}"
        )
        expected = collect_sorted(literal_frame(spark, retained_rows + rows, schema))
        assert (
            collect_sorted(table.read())
            == collect_sorted(spark.table("flagged_rows"))
            == expected
        )
        retained_rows += [row for row in rows if row[1]]
        part_counts.append(len(table._head().parts))
    spark.sql("drop view flagged_rows")
    assert part_counts == [2, 3, 4, 2, 2]
    assert len(table.superseded()) == len((table.folder / "data").names()) - 2
