"""Property tests: column functions against exact Python definitions.

Each example is a batch of values evaluated in one Spark job.
"""

from __future__ import annotations

import math
from fractions import Fraction

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from reelstat.functions import exact_mean_rounded, rounded_ratio, split_tokens, split_trimmed, trim_token

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))

pieces = st.text(alphabet=st.sampled_from(list("ab /\t　 剧")), max_size=12)


def half_up(q: Fraction, digits: int) -> float:
    scale = 10**digits
    return math.floor(q * scale + Fraction(1, 2)) / scale


@SETTINGS
@given(st.lists(st.tuples(st.integers(0, 10**12), st.integers(1, 10**9)), min_size=1, max_size=40),
       st.integers(0, 4))
def test_rounded_ratio_is_exact_half_up(spark, pairs, digits):
    df = spark.createDataFrame(pairs, "a long, b long")
    got = [r[0] for r in df.select(rounded_ratio("a", "b", digits)).collect()]
    assert got == [half_up(Fraction(a, b), digits) for a, b in pairs]


@SETTINGS
@given(st.lists(st.integers(0, 100), min_size=1, max_size=60))
def test_exact_mean_of_tenths(spark, tenths):
    df = spark.createDataFrame([(t / 10,) for t in tenths], "x double")
    got = df.agg(exact_mean_rounded("x", 2)).first()[0]
    assert got == half_up(Fraction(sum(tenths), 10 * len(tenths)), 2)


@SETTINGS
@given(st.lists(pieces, min_size=1, max_size=30))
def test_split_and_trim_match_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    rows = df.select(split_tokens("s").alias("raw"), split_trimmed("s").alias("space"),
                     split_trimmed("s", whitespace="unicode").alias("uni"),
                     trim_token("s", "unicode").alias("edge")).collect()
    for v, r in zip(values, rows):
        assert r.raw == v.split("/")
        assert r.space == [p.strip(" ") for p in v.split("/")]
        assert r.uni == [p.strip() for p in v.split("/")]
        assert r.edge == v.strip()
