"""Every library query with a DuckDB reference, on the smallest tables and on the odd ones."""

from collections import Counter

import pytest

from helpers import assert_same_rows, sf_dir, spark_rows
from record_bridge.operators.reports import duplicate_input_rows
from record_bridge.plans import  log, translation


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_salted_shuffle_lookups_match_reference(spark, folder):
    from record_bridge.operators import (
        adapt_and_split,
        branch_decoder,
        counting,
        flatten_dead_letters,
        flatten_documents,
        insurance_resolver,
    )
    from record_bridge.operators.joins import BroadcastLimit

    f = sf_dir(folder)
    nothing = BroadcastLimit(max_rows=0)
    split = adapt_and_split(
        translation.envelopes(spark, f),
        [insurance_resolver(translation.insurers(spark, f), limit=nothing),
         branch_decoder(translation.branches(spark, f), limit=nothing)],
    )
    rows = flatten_documents(split.documents).unionByName(flatten_dead_letters(split.dead_letters))
    assert_same_rows(rows, translation.TRANSLATED_ROWS_SQL, f)
    counted = counting.with_match_counts(translation.legacy(spark, f), translation.insurers(spark, f),
                                         translation.branches(spark, f), limit=nothing)
    want = f"SELECT * FROM ({translation.OUTCOME_COUNTS_SQL}) WHERE envelopes > 0"
    assert_same_rows(counting.outcome_counts(counted), want, f)


def test_repeated_lines_are_counted_in_tasks_of_bounded_size(spark):
    lines = spark.range(0, 3000, 1, 1).selectExpr("concat('f', id % 2900 % 7) AS sourceFile", "id % 2900 AS lineNo")
    plan = duplicate_input_rows(lines, lines_per_task=100)
    assert "hashpartitioning(sourceFile" in plan._jdf.queryExecution().executedPlan().toString()
    assert plan.rdd.getNumPartitions() == 31
    want = Counter((f"f{k % 2900 % 7}", k % 2900) for k in range(3000))
    assert spark_rows(plan) == Counter((*line, n) for line, n in want.items() if n > 1)
