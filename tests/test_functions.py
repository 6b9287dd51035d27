"""Column helpers against brute-force Python: Python-style rounding and exact half-up means."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from marketlake.functions import half_up_quotient, py_round


def test_py_round_matches_python_round(spark):
    rnd = random.Random(11)
    values = [1.005, 2.675, 0.125, 0.375, -2.675, -0.125, 1e15 + 0.5, 90540.000000005, 0.0, -0.0, 2.5, 3.5]
    values += [round(rnd.uniform(-1e6, 1e6), rnd.randint(0, 9)) for _ in range(4000)]
    values += [rnd.randint(0, 10**7) / 1000 + 0.0005 for _ in range(2000)]  # near half-cent ties
    values += [rnd.uniform(-1, 1) * 10 ** rnd.randint(-6, 12) for _ in range(2000)]
    df = spark.createDataFrame([(v,) for v in values] + [(None,)], "x double")
    for digits in (2, 4, 8):
        got = df.select("x", py_round("x", digits).alias("r")).collect()
        for row in got:
            if row.x is None:
                assert row.r is None
            else:
                assert row.r == round(row.x, digits), (row.x, digits, row.r, round(row.x, digits))


def test_half_up_quotient_is_exact(spark):
    rnd = random.Random(5)
    pairs = [(rnd.randint(-10**14, 10**14), rnd.randint(1, 60)) for _ in range(3000)]
    pairs += [(5, 2), (-5, 2), (7, 2), (-7, 2), (25, 10), (-25, 10), (0, 3)]
    df = spark.createDataFrame(pairs, "s long, n long")
    for r in df.select("s", "n", half_up_quotient(F.col("s"), F.col("n")).alias("q")).collect():
        q, rem = divmod(abs(r.s), r.n)
        want = q + (1 if 2 * rem >= r.n else 0)
        assert r.q == (want if r.s >= 0 else -want), (r.s, r.n, r.q)
