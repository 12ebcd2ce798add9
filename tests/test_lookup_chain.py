"""The lookup chain on small inline tables: single lookups, the whole chain and edge cases."""

import pytest
from pyspark.sql import functions as F
from pyspark.testing import assertDataFrameEqual

from record_bridge.model import ADMINISTRATIVE, BRANCH, BRANCH_ERROR, INSURANCE_ERROR
from record_bridge.operators import (
    adapt_and_split,
    branch_decoder,
    conform_schema,
    error_texts,
    init_envelope,
    insurance_resolver,
    project_document,
    translator_chain,
)
from record_bridge.sources.csv import conform_insurers, conform_legacy_records

ENV = ADMINISTRATIVE.envelope_schema


def records(spark, rows):
    raw = spark.createDataFrame(rows, "branchCode string, insuranceId string")
    return init_envelope(conform_legacy_records(raw))


def branches(spark, codes):
    return spark.createDataFrame([(c, "branchName", "townName", "countryName") for c in codes], BRANCH)


def insurers(spark, ids):
    return conform_insurers(spark.createDataFrame([(i, "insuranceName") for i in ids], "id string, companyName string"))


def row(branch, insurance, errors, code="1234", ins=4321):
    return ((code, ins), branch, insurance, [(e,) for e in errors])


def B(c):
    return (c, "branchName", "townName", "countryName")


def I(n):
    return (n, "insuranceName")


def test_branch_hit(spark):
    out = branch_decoder(branches(spark, ["1234"]))(records(spark, [("1234", "4321")]))
    assertDataFrameEqual(out, spark.createDataFrame([row(B("1234"), None, [])], ENV))


def test_branch_miss(spark):
    out = branch_decoder(branches(spark, ["1235"]))(records(spark, [("1234", "4321")]))
    assertDataFrameEqual(out, spark.createDataFrame([row(None, None, [BRANCH_ERROR])], ENV))


def test_insurance_hit(spark):
    out = insurance_resolver(insurers(spark, ["4321"]))(records(spark, [("1234", "4321")]))
    assertDataFrameEqual(out, spark.createDataFrame([row(None, I(4321), [])], ENV))


def test_insurance_miss(spark):
    out = insurance_resolver(insurers(spark, ["4322"]))(records(spark, [("1234", "4321")]))
    assertDataFrameEqual(out, spark.createDataFrame([row(None, None, [INSURANCE_ERROR])], ENV))


def test_whole_chain_gives_one_document(spark):
    env = records(spark, [("1234", "4321")])
    split = adapt_and_split(env, [insurance_resolver(insurers(spark, ["4321"])), branch_decoder(branches(spark, ["1234"]))])
    assert split.documents.count() == 1
    assert split.dead_letters.count() == 0
    assert env.count() == split.documents.count() + split.dead_letters.count()
    assertDataFrameEqual(split.documents, spark.createDataFrame([(B("1234"), I(4321))], ADMINISTRATIVE.document_schema))


EDGE = [
    ("1234", "1", "doc", []),
    ("1234", "2", "dead", [INSURANCE_ERROR]),
    ("9999", "1", "dead", [BRANCH_ERROR]),
    ("9999", "2", "dead", [INSURANCE_ERROR, BRANCH_ERROR]),
    (" 1234", "1", "dead", [BRANCH_ERROR]),
    ("dup", "1", "doc2", []),
    (None, "1", "dead", [BRANCH_ERROR]),
    ("1234", "A1", "dead", [INSURANCE_ERROR]),
    ("0042", "1", "doc", []),
]


@pytest.mark.parametrize("code,raw_id,kind,errors", EDGE)
def test_edge_cases(spark, code, raw_id, kind, errors):
    dims_b = branches(spark, ["1234", "0042", "dup", "dup"])
    dims_i = insurers(spark, ["1"])
    split = adapt_and_split(records(spark, [(code, raw_id)]), [insurance_resolver(dims_i), branch_decoder(dims_b)])
    docs, dead = split.documents.count(), split.dead_letters.collect()
    if kind == "doc":
        assert (docs, len(dead)) == (1, 0)
    elif kind == "doc2":
        assert (docs, len(dead)) == (2, 0)
    else:
        assert docs == 0 and len(dead) == 1
        assert [e.translatorDescription for e in dead[0].translationErrors] == errors
        # a slot is null exactly when its error is present
        assert (dead[0].insurance is None) == (INSURANCE_ERROR in errors)
        assert (dead[0].branch is None) == (BRANCH_ERROR in errors)
    if raw_id == "A1":
        assert dead[0].legacyAdministrativeDocument.insuranceId is None


def test_hit_on_dimension_row_with_all_null_fields_is_a_hit(spark):
    dims = spark.createDataFrame([("1234", None, None, None)], BRANCH)
    out = branch_decoder(dims)(records(spark, [("1234", "1")])).first()
    assert out.branch is not None and out.branch.code == "1234" and out.translationErrors == []


def test_null_code_does_not_match_null_dimension_key(spark):
    dims = spark.createDataFrame([(None, "x", "y", "z")], BRANCH)
    out = branch_decoder(dims)(records(spark, [(None, "1")])).first()
    assert out.branch is None and [e.translatorDescription for e in out.translationErrors] == [BRANCH_ERROR]


def test_empty_chain_is_an_error(spark):
    with pytest.raises(ValueError):
        translator_chain([])


def test_missing_slot_fails_with_its_name(spark):
    env = insurance_resolver(insurers(spark, ["1"]))(records(spark, [("1234", "1")]))
    with pytest.raises(Exception, match="'branch' slot"):
        project_document(env).collect()


def test_missing_input_column_fails(spark):
    raw = spark.createDataFrame([("1",)], "branchCode string")
    with pytest.raises(ValueError, match="insuranceId"):
        conform_legacy_records(raw)


def test_conform_binds_by_name_and_reads_integers_strictly(spark):
    # made-up raw ids covering each integer-reading rule
    values = ["12", " 12\t", "+7", "-3", "00012345", "12.0", "1e3", "#REF!", "", "１２", "\u00a012", "2147483647",
              "2147483648", "-2147483648", None]
    raw = spark.createDataFrame([(v, "c", 1) for v in values], "insuranceId string, branchCode string, extra int")
    out = [r.insuranceId for r in conform_schema(raw, ADMINISTRATIVE.input_schema).collect()]
    assert out == [12, 12, 7, -3, 12345, None, None, None, None, None, None, 2147483647, None, -2147483648, None]


def test_swapping_lookups_changes_only_error_order(spark):
    env = records(spark, [("9999", "2"), ("1234", "1"), ("1234", "2")])
    ins, br = insurance_resolver(insurers(spark, ["1"])), branch_decoder(branches(spark, ["1234"]))
    a = translator_chain([ins, br])(env).select("branch", "insurance", F.array_sort(error_texts()).alias("e"))
    b = translator_chain([br, ins])(env).select("branch", "insurance", F.array_sort(error_texts()).alias("e"))
    assertDataFrameEqual(a, b)


def test_translation_plan_has_no_python_evaluation(spark):
    env = records(spark, [("1234", "1")])
    out = translator_chain([insurance_resolver(insurers(spark, ["1"])), branch_decoder(branches(spark, ["1234"]))])(env)
    plan = out._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


@pytest.mark.parametrize("strategy", ["broadcast", "shuffle", "salted"])
def test_join_strategies_agree(spark, strategy):
    from record_bridge.operators.joins import SaltPolicy

    # a made-up skewed extract: one hot code, many nulls, fan-out on 'dup'
    rows = [("1234", "1")] * 300 + [(None, "1")] * 100 + [("dup", "2")] * 50 + [(f"c{i}", str(i)) for i in range(200)]
    env = records(spark, rows)
    b = branches(spark, ["1234", "dup", "dup"] + [f"c{i}" for i in range(0, 200, 2)])
    i = insurers(spark, ["1", "2", "2"] + [str(k) for k in range(0, 200, 3)])
    policy = SaltPolicy(sample_fraction=0.5, min_share=0.05, buckets=4)
    chain = [insurance_resolver(i, strategy=strategy, salt=policy), branch_decoder(b, strategy=strategy, salt=policy)]
    got = translator_chain(chain)(env)
    want = translator_chain([insurance_resolver(i, strategy="broadcast"), branch_decoder(b, strategy="broadcast")])(env)
    assertDataFrameEqual(got, want)


def test_match_counts_agree_with_the_chain_when_salted(spark):
    from record_bridge.operators import counting as C
    from record_bridge.operators.envelope import outcome
    from record_bridge.operators.joins import BroadcastLimit, SaltPolicy

    # a made-up skewed extract with repeated lookup keys
    rows = [("1234", "1")] * 200 + [(None, "2")] * 50 + [("dup", "2")] * 30 + [(f"c{i}", str(i)) for i in range(100)]
    raw = spark.createDataFrame(rows, "branchCode string, insuranceId string")
    recs = conform_legacy_records(raw)
    b = branches(spark, ["1234", "dup", "dup"] + [f"c{i}" for i in range(0, 100, 2)])
    i = insurers(spark, ["1", "2", "2"] + [str(k) for k in range(0, 100, 3)])
    counted = C.with_match_counts(recs, i, b, BroadcastLimit(max_rows=0), SaltPolicy(sample_fraction=0.5, min_share=0.05, buckets=4))
    got = {r.outcome: r.envelopes for r in C.outcome_counts(counted).collect()}
    chained = translator_chain([insurance_resolver(i), branch_decoder(b)])(init_envelope(recs))
    want = {r.outcome: r["count"] for r in chained.groupBy(outcome().alias("outcome")).count().collect()}
    assert got == want
