"""Property tests: Spark column rules agree with plain-Python models of the same rules."""

import math
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from listory.functions import cleaning_rules as R
from listory.functions import loading_rules as L

ALPHABET = "0123456789 .,-+eE \tabcF"
values = st.lists(st.one_of(st.none(), st.text(alphabet=ALPHABET, max_size=12)), min_size=1, max_size=60)
SETTINGS = settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))

_DECIMAL = re.compile(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?")


def model_decimal(x):
    if x is None:
        return None
    s = x.strip()
    s = s.replace(",", "") if ("," in s and "." in s) else s.replace(",", ".")
    if not _DECIMAL.fullmatch(s):
        return None
    v = float(s)
    return v if math.isfinite(v) else None


def model_zip(x):
    if x is None:
        return None
    s = x.strip()
    if s.endswith(".0"):
        s = s[:-2]
    m = re.search(r"[0-9]{5}", s)
    if m:
        return m.group(0)
    digits = re.sub(r"[^0-9]", "", s)
    if len(digits) == 5:
        return digits
    if len(digits) == 4:
        return digits.zfill(5)
    return None


def model_load_zip(x):
    if x is None or x.strip(" ") == "":
        return None
    digits = re.sub(r"[^0-9]", "", x)
    return digits.zfill(5) if re.fullmatch(r"[0-9]{1,5}", digits) else None


def _run(spark, xs, fn):
    df = spark.createDataFrame([(i, x) for i, x in enumerate(xs)], "i int, v string")
    return [r[0] for r in df.orderBy("i").select(fn(F.col("v"))).collect()]


@SETTINGS
@given(values)
def test_decimal_rule_matches_model(spark, xs):
    got = _run(spark, xs, R.clean_decimal)
    want = [model_decimal(x) for x in xs]
    assert got == want


@SETTINGS
@given(values)
def test_zip_rules_match_models(spark, xs):
    assert _run(spark, xs, R.clean_zipcode) == [model_zip(x) for x in xs]
    assert _run(spark, xs, L.type_zipcode) == [model_load_zip(x) for x in xs]


@SETTINGS
@given(values)
def test_integer_rule_rounds_half_to_even(spark, xs):
    got = _run(spark, xs, R.clean_integer)
    want = []
    for x in xs:
        v = model_decimal(x)
        want.append(None if v is None or abs(v) >= 2 ** 63 else int(round(v)))
    assert got == want
