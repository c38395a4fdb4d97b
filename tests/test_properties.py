"""Property tests of numeric text parsing against Python's own parser."""

import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from flowsight.functions.numbers import DECIMAL_PATTERN, decimal_text_to_double

digits = st.text(alphabet="0123456789", min_size=1, max_size=12)
decimal_texts = st.builds(
    lambda sign, whole, frac, exp: f"{sign}{whole}{'.' + frac if frac is not None else ''}{exp}",
    st.sampled_from(["", "-", "+"]), digits, st.one_of(st.none(), digits),
    st.one_of(st.just(""), st.builds(lambda e, n: f"{e}{n}", st.sampled_from(["e", "E", "e-", "e+"]),
                                     st.integers(0, 30).map(str))))
other_texts = st.text(alphabet="0123456789.,eE+- abcx/", max_size=10).filter(lambda t: not re.match(DECIMAL_PATTERN, t))


@settings(max_examples=40, deadline=None)
@given(st.lists(decimal_texts, min_size=1, max_size=30), st.lists(other_texts, max_size=10))
def test_decimal_text_parses_like_python(spark, good, bad):
    rows = spark.createDataFrame([(t,) for t in good + bad], "t string")
    got = {r.t: r.v for r in rows.select("t", decimal_text_to_double("t").alias("v")).collect()}
    for t in good:
        assert got[t] == float(t), t
    for t in bad:
        assert got[t] is None, t
