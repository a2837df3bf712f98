"""Period figures, rising postcodes and column dependencies against plain versions of their
rules, on made-up rows."""

import datetime as dt
import math
import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest

from pinpost.operators import dependencies
from pinpost.operators.dependencies import attribute_dependencies
from pinpost.operators.summaries import daily_summaries, period_figures
from pinpost.operators.trends import binomial_tail, rising_postcodes

FIRST = dt.date(2026, 1, 1)


def test_periods_are_answered_from_daily_summaries(spark):
    rng, rows = random.Random(1), []
    for day in [*range(0, 50), 100]:
        for _ in range(rng.randrange(1, 400) if day != 100 else 3):
            code = f"P{rng.randrange(day * 20, day * 20 + 900)}" if rng.random() < 0.8 and day != 100 else None
            rows.append((FIRST + dt.timedelta(days=day), code, rng.random() * 100 if code else None))
    got = {r.period_end: r for r in period_figures(daily_summaries(
        spark.createDataFrame(rows, "day date, postcode string, distance double"))).collect()}
    assert set(got) == {r[0] for r in rows}
    for end, r in got.items():
        own = [x for x in rows if 0 <= (end - x[0]).days < 30]
        codes, far = {x[1] for x in own} - {None}, sorted(x[2] for x in own if x[1])
        assert (r.total_records, r.valid_postcodes) == (len(own), len(far))
        assert abs(r.distinct_postcodes - len(codes)) <= max(2, 0.03 * len(codes))
        assert r.median_distance is None if not far else abs(far.index(r.median_distance) + 1 - len(far) / 2) <= 0.01 * len(far) + 1


def test_binomial_tail_equals_the_sum_of_its_terms():
    cases = [(0, 5), (1, 1), (3, 10), (10, 10), (40, 100), (2, 500), (499, 500), (120, 1000)]
    for p in (0.2, 0.5, 0.93):
        want = [math.fsum(math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(r, n + 1)) for r, n in cases]
        assert binomial_tail(*np.array(cases).T, p) == pytest.approx(want, rel=1e-9)
    assert binomial_tail([5, 0], [5, 5], 1.0).tolist() == [1, 1] and binomial_tail([0], [5], 0.0).tolist() == [1]
    assert binomial_tail([200_100_000], [10**9], 0.2)[0] == pytest.approx(0.5 * math.erfc(1e5 / math.sqrt(2 * 10**9 * 0.16)), rel=0.01)


def test_only_growth_beyond_chance_rises(spark):
    rng = random.Random(2)
    day = lambda n: dt.datetime(2026, 3, 1, 12, tzinfo=dt.timezone.utc) + dt.timedelta(days=n)
    rows = [(f"P{i % 200}", day(rng.randrange(35))) for i in range(20_000)]
    rows += [("UP", day(n)) for n in range(28, 35) for _ in range(12)] + [("UP", day(n)) for n in range(28)]
    old = [("OLD", day(-n)) for n in range(1, 60)] * 40
    df = spark.createDataFrame(rows + old + [(None, day(50)), ("P1", None)], "postcode string, recorded_at timestamp")
    got = {r.postcode: r for r in rising_postcodes(df).collect()}
    count = Counter((c, (t - day(28)).days >= 0) for c, t in rows)
    assert {c: (r.recent_points, r.earlier_points) for c, r in got.items()} == {c: (count[c, True], count[c, False]) for c in {r[0] for r in rows}}
    assert [c for c, r in got.items() if r.rising] == ["UP"]
    assert rising_postcodes(df.limit(0)).count() == 0


def plain_dependencies(rows: list[tuple], names: list[str]) -> set[tuple]:
    out = set()
    for size in range(1, len(names)):
        for x in combinations(range(len(names)), size):
            for y in set(range(len(names))) - set(x):
                groups = defaultdict(Counter)
                for r in rows:
                    groups[tuple(r[i] for i in x)][r[y]] += 1
                broken = len(rows) - sum(max(c.values()) for c in groups.values())
                if broken <= 0.01 * len(rows) and not any(o[1] == y and set(o[0]) < set(x) for o in out):
                    out.add((x, y, broken))
    return {(",".join(names[i] for i in x), names[y], n) for x, y, n in out}


def test_dependencies_equal_a_check_of_every_rule(spark):
    rng = random.Random(3)
    rows = []
    for i in range(900):
        town, street = rng.randrange(8), rng.randrange(6)
        code = f"{town}-{street}" if rng.random() > 0.004 else None
        rows.append((code, f"T{town}" if town else None, street, rng.choice([0.0, 1.5, None]), town * 10 + street if i % 150 else -1))
    names = ["code", "town", "street", "x", "both"]
    df = spark.createDataFrame(rows + rows[:100], "code string, town string, street int, x double, both int")
    want = plain_dependencies(rows + rows[:100], names)
    assert {tuple(r) for r in attribute_dependencies(df).collect()} == want and len(want) > 5


def test_dependencies_with_values_too_frequent_for_one_task(spark, monkeypatch):
    monkeypatch.setattr(dependencies, "ROWS_PER_TASK", 40)
    rng = random.Random(5)
    rows = [(None if i // 3 % 5 < 2 else i // 3, rng.choice([0.0, -0.0, float(i)]), rng.randrange(4), i // 3 if i % 150 else None) for i in range(900)]
    names = ["a", "b", "c", "d"]
    df = spark.createDataFrame([(*r, r[2] * 2) for r in rows], "a int, b double, c int, d int, twice int")
    want = plain_dependencies([(*r, r[2] * 2) for r in rows], [*names, "twice"])
    assert {tuple(r) for r in attribute_dependencies(df).collect()} == want and len(want) > 2


def test_rules_that_share_a_determinant_are_counted_where_its_rows_lie(spark):
    rows = spark.range(1000).selectExpr("id % 100 a", "id % 7 b", "id % 5 c", "1L n")
    rules = {0: (frozenset("a"), "b"), 1: (frozenset("a"), "c"), 2: (frozenset("ab"), "c")}
    kept = dependencies._kept(rows.repartition(4, "a"), rules, "a")
    assert {r["_rule"]: r["n"] for r in kept.collect()} == {0: 200, 1: 1000, 2: 1000}
    dealt = kept._jdf.queryExecution().executedPlan().initialPlan().toString()
    assert dealt.count("Exchange hashpartitioning") == 2  # by a, and the sums of each rule
