"""Decoding log messages and rendering documents and dead letters as JSON."""

import json

from pyspark.sql import functions as F

from record_bridge.functions.json import decode_messages, json_body, json_line
from record_bridge.model import ADMINISTRATIVE, LEGACY_RECORD
from record_bridge.operators.scored_log import message_problems

MESSAGES = [
    ('{"branchCode":"1","insuranceId":1}', [("1", 1)]),
    ('{"branchCode":12,"insuranceId":1}', [("12", 1)]),
    ('{"branchCode":"1","insuranceId":"1"}', [("1", None)]),
    ('{"branchCode":"1"}', [("1", None)]),
    ('{"BranchCode":"1","insuranceId":1,"extra":2}', [(None, 1)]),
    ("{oops", [(None, None)]),
    ('[{"branchCode":"1","insuranceId":1},{"branchCode":"2","insuranceId":2}]', [("1", 1), ("2", 2)]),
    ("[]", []),
    ("{'branchCode':'1','insuranceId':1}", [(None, None)]),
    ('{"branchCode":"1","insuranceId":NaN}', [(None, None)]),
    ('{"branchCode":"1","insuranceId":1} trailing', [(None, None)]),
    ('{"branchCode":"1","insuranceId":1}}', [(None, None)]),
    ('{"branchCode":"1"},{"branchCode":"2"}', [(None, None)]),
    ('{"branchCode":"1"},"x":2', [(None, None)]),
    ('{"branchCode":"1"}],"ok":true}', [(None, None)]),
    (' \n{"branchCode":"a \\u00e9\\n","insuranceId":1} ', [("a é\n", 1)]),
    ("5", [(None, None)]),
    ("", []),
    ("  ", []),
    ('{"branchCode":"1","insuranceId":3000000000}', [("1", None)]),
    ('{"branchCode":"1","insuranceId":12.5}', [("1", None)]),
]


def test_decoding_rules(spark):
    df = spark.createDataFrame([(i, m) for i, (m, _) in enumerate(MESSAGES)], "i int, member string")
    got = {}
    for r in decode_messages(df, "member", LEGACY_RECORD, keep=("i",)).collect():
        got.setdefault(r.i, []).append((r.branchCode, r.insuranceId))
    for i, (_, want) in enumerate(MESSAGES):
        assert sorted(got.get(i, []), key=str) == sorted(want, key=str), MESSAGES[i][0]


def test_message_problems(spark):
    rows = [("k", m, float(i)) for i, m in enumerate(["", " ", "[]", "{oops", '{"auditId": 1}', '{"branchCode":"1"}',
                                                      '[{"branchCode":"1"},{"other":2}]'])]
    df = spark.createDataFrame(rows, "key string, member string, score double")
    got = {r.member: r.problem for r in message_problems(df).collect()}
    assert got == {"": "empty", " ": "empty", "[]": "empty", "{oops": "malformed", '{"auditId": 1}': "no_fields",
                   '[{"branchCode":"1"},{"other":2}]': "no_fields"}


def test_body_writes_nulls_and_escapes_only_what_json_requires(spark):
    # made-up text with quotes, control characters, non-ASCII letters and a slash
    name = 'Caf\u00e9 "A/B"\t\\ \u2028'
    df = spark.createDataFrame([((" 01", name, None, "FR"), (7, None))], ADMINISTRATIVE.document_schema)
    body = df.select(json_body("branch", "insurance").alias("b")).first().b
    assert body == ('{"branch":{"code":" 01","legalName":"Caf\u00e9 \\"A/B\\"\\t\\\\ \u2028","town":null,"country":"FR"},'
                    '"insurance":{"id":7,"companyName":null}}')
    assert json.loads(body) == {"branch": {"code": " 01", "legalName": name, "town": None, "country": "FR"},
                                "insurance": {"id": 7, "companyName": None}}


def test_dead_letter_line_leaves_nulls_out(spark):
    env = spark.createDataFrame(
        [(("x", None), (None, None, None, None), None, [("e1",), ("e2",)])], ADMINISTRATIVE.envelope_schema
    )
    line = env.select(json_line(*ADMINISTRATIVE.envelope_columns).alias("l")).first().l
    assert line == ('{"legacyAdministrativeDocument":{"branchCode":"x"},"branch":{},'
                    '"translationErrors":[{"translatorDescription":"e1"},{"translatorDescription":"e2"}]}')
    back = spark.createDataFrame([(line,)], "l string").select(F.from_json("l", ADMINISTRATIVE.envelope_schema).alias("e"))
    assert back.select("e.*").first() == env.first()
