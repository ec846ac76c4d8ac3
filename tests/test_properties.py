import decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from farebox.functions.casts import lenient_long
from farebox.functions.trips import snake_case, surrogate_key

NAMES = st.from_regex(r"[A-Za-z][A-Za-z0-9_]{0,20}", fullmatch=True)


@given(NAMES)
def test_snake_case_is_lower_and_stable(name):
    once = snake_case(name)
    assert once == once.lower()
    assert snake_case(once) == once
    assert once.replace("_", "") == name.lower().replace("_", "")


@settings(max_examples=25, deadline=None)
@given(st.lists(st.one_of(st.integers(-10**12, 10**12), st.decimals(-10**6, 10**6, places=3, allow_nan=False)), min_size=1, max_size=20))
def test_lenient_long_rounds_half_up(spark, values):
    texts = [str(v) for v in values]
    got = [r[0] for r in spark.createDataFrame([(t,) for t in texts], "t string").select(lenient_long(F.col("t"))).collect()]
    want = [int(decimal.Decimal(t).quantize(decimal.Decimal(1), rounding=decimal.ROUND_HALF_UP)) for t in texts]
    assert got == want


@settings(max_examples=20, deadline=None)
@given(st.lists(st.tuples(st.one_of(st.none(), st.text(alphabet='ab-_|:1', max_size=4)), st.one_of(st.none(), st.text(alphabet='ab-_|:1', max_size=4))), min_size=1, max_size=15, unique=True))
def test_surrogate_keys_differ_for_different_parts(spark, pairs):
    df = spark.createDataFrame(pairs, "a string, b string")
    keys = [r[0] for r in df.select(surrogate_key(F.col("a"), F.col("b"))).collect()]
    assert len(set(keys)) == len(keys)
