"""Property tests on generated inputs: co-occurrence invariants and the similarity join against brute force."""

from __future__ import annotations

from decimal import ROUND_HALF_UP, Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from spindle.operators import text
from tests.conftest import rows

WORDS = st.sampled_from(["a", "b", "c", "Dé", "e-f", "g\\h", "ΑΣ", "x1", ""])
LINES = st.lists(st.lists(WORDS, max_size=12).map(" ".join), min_size=1, max_size=8)
SETS = st.lists(st.lists(st.sampled_from(list("abcdefgh")), max_size=7), min_size=1, max_size=12)
SLOW = settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@SLOW
@given(LINES)
def test_cooccurrence_invariants(spark, lines):
    df = spark.createDataFrame(list(enumerate(lines)), "line_id long, line string")
    pairs = rows(text.cooccurrence_pairs(df, block=3))
    assert pairs == rows(text.flatten_stripes(text.cooccurrence_stripes(df)))
    toks = {}
    for r in text.tokenize(df).collect():
        toks[r.line_id] = toks.get(r.line_id, 0) + 1
    assert sum(n for *_, n in pairs) == sum(m * (m - 1) // 2 for m in toks.values())
    sums = text.relative_frequency(df, block=3).groupBy("term1").agg(F.sum("rel_freq").alias("s")).collect()
    assert all(abs(r.s - 1.0) < 1e-9 for r in sums)


def _brute(r, s, t):
    out = []
    for i, a in r:
        for j, b in s:
            inter = len(set(a) & set(b))
            if inter:
                sim = float(Decimal(inter / len(set(a) | set(b))).quantize(Decimal("0.000001"), ROUND_HALF_UP))
                if sim >= t:
                    out.append((i, j, sim))
    return sorted(out)
