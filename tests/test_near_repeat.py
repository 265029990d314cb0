import datetime as dt
import random

from riskmesh.functions import geo
from riskmesh.operators import exposure


def made_up_incidents(spark, rng, n):
    """Incidents in a few close cells and one far away, some without a number or date, some in several rows."""
    base = (geo.HEX_AXIS_OFFSET - 1000) * geo.HEX_AXIS_SPAN + geo.HEX_AXIS_OFFSET + 500
    rows = []
    for i in range(n):
        q, r = (rng.randrange(5), rng.randrange(5)) if rng.random() < 0.9 else (40, 40)
        day = dt.date(2023, 1, 1) + dt.timedelta(rng.randrange(220)) if rng.random() < 0.95 else None
        row = (f"b{i}" if rng.random() < 0.7 else None, f"{base + q * geo.HEX_AXIS_SPAN + r:015x}", day)
        rows += [row] * rng.choice([1, 1, 2])
    return rows, spark.createDataFrame(rows, "NUM_BO string, H3_INDEX string, DATAOCORRENCIA date")


def cells_apart(a, b):
    (qa, ra), (qb, rb) = (divmod(int(c, 16), geo.HEX_AXIS_SPAN) for c in (a, b))
    return max(abs(qa - qb), abs(ra - rb), abs(qa + ra - qb - rb))


def test_pairs_equal_brute_force(spark):
    rows, table = made_up_incidents(spark, random.Random(3), 250)
    dated = [r for r in rows if r[2]]
    one = list({r for r in dated if r[0]}) + [r for r in dated if not r[0]]
    pairs = [(cells_apart(a[1], b[1]), abs((a[2] - b[2]).days) // 7) for i, a in enumerate(one) for b in one[:i]]
    got = {(r.steps, r.weeks): r for r in exposure.near_repeat(table).collect()}
    assert set(got) == {(s, w) for s in range(4) for w in range(13)}
    for (s, w), r in got.items():
        expected = sum(p[0] == s for p in pairs) * sum(p[1] == w for p in pairs) / len(pairs)
        assert r.pairs == pairs.count((s, w)) and abs(r.expected - expected) < 1e-6 and abs(r.ratio - r.pairs / expected) < 1e-9


def test_without_pairs_there_is_nothing_to_expect(spark):
    rows = [("b", "000000000000001", dt.date(2024, 1, 1))] * 3 + [(None, "000000000000001", None)]
    for some in (rows, []):
        got = exposure.near_repeat(spark.createDataFrame(some, "NUM_BO string, H3_INDEX string, DATAOCORRENCIA date")).collect()
        assert len(got) == 52 and {(r.pairs, r.expected, r.ratio) for r in got} == {(0, 0.0, None)}
