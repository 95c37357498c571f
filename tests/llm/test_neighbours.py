import numpy as np

from logkiln.llm.neighbours import nearest_vectors

SCHEMA = "vec_id long, embedding array<float>, label int, rank string, lane int"


def brute_force(rows, asked, k):
    good = {i: np.array(v, np.float32).astype(np.float64) for i, v in rows if i is not None and v and None not in v and np.isfinite(v).all() and any(v)}
    out = set()
    for q in asked:
        if q in good:
            near = sorted((float(np.sqrt(np.square(v - good[q]).sum())), i) for i, v in good.items() if i != q and len(v) == len(good[q]))
            out |= {(q, n, i, d) for n, (d, i) in enumerate(near[:k], 1)}
    return out


def check(spark, rows, k=10, **options):
    table = spark.createDataFrame([(i, v, 1, "x", 2) for i, v in rows], SCHEMA).repartition(3)
    found = {tuple(r) for r in nearest_vectors(table, table.where("vec_id % 10 = 0"), k, **options).collect()}
    assert found == brute_force(rows, [i for i, _ in rows if i is not None and i % 10 == 0], k)


def test_equals_brute_force(spark):
    """Random vectors with many copies, near ties and odd rows, made up for the test."""
    rng = np.random.default_rng(2)
    base = rng.normal(size=(400, 24)).astype(np.float32)
    base[100:250] = base[100]
    base[250:300] = base[7] + rng.normal(size=(50, 24)).astype(np.float32) * 1e-6
    rows = [(i, v.tolist()) for i, v in enumerate(base)]
    rows += [(400, None), (410, []), (420, [0.0] * 24), (430, [1.0] * 23 + [float("nan")]), (440, [float("inf")] * 24), (450, [None] + [1.0] * 23), (460, [1.0, 2.0]), (470, [1.5, 2.0]), (480, [1e30] * 24), (490, [1e-30] * 24), (None, [1.0] * 24), rows[5], rows[10]]
    check(spark, rows)
    check(spark, rows, lane_rows=9)


def test_fewer_candidates_than_asked(spark):
    check(spark, [(i, [float(i), 1.0]) for i in range(0, 40, 10)])


def test_empty_table(spark):
    nothing = spark.createDataFrame([], SCHEMA)
    assert nearest_vectors(nothing, nothing).count() == 0
