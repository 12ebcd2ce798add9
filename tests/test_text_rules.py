"""Text rules against plain-Python statements of them, on generated text."""

import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from record_bridge.functions.text import ASCII_WHITE_SPACE, code_normal_form, parse_int32

ALPHABET = st.sampled_from(list("0123456789+-. \t\n\rxA １٣e") + ["\x0b", "\x0c"])


def int_rule(text):
    if text is None:
        return None
    t = text.strip(ASCII_WHITE_SPACE)
    if not re.fullmatch(r"[+-]?[0-9]+", t, flags=re.ASCII):
        return None
    v = int(t)
    return v if -(2**31) <= v < 2**31 else None


def normal_form(text):
    t = text.strip(ASCII_WHITE_SPACE)
    t = "".join(c.upper() if "a" <= c <= "z" else c for c in t)
    stripped = t.lstrip("0")
    return stripped if stripped or not t else "0"


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.one_of(st.none(), st.text(ALPHABET, max_size=12), st.integers(-(2**33), 2**33).map(str)), min_size=1, max_size=60))
def test_integer_reading(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "t string")
    got = [r.v for r in df.select(parse_int32("t").alias("v")).collect()]
    assert got == [int_rule(v) for v in values]


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.text(st.sampled_from(list("00aZ9 \t-é")), max_size=8), min_size=1, max_size=40))
def test_code_normal_form(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "t string")
    got = [r.v for r in df.select(code_normal_form("t").alias("v")).collect()]
    assert got == [normal_form(v) for v in values]
