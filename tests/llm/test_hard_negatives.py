"""Hard negatives against an exhaustive comparison of all rows."""

import numpy as np
import pytest

from dunlin.llm.hard_negatives import Bucket, Mining, feasible, find_on_shelf, hard_negatives


def expected(rows, anchors, m):
    ids, labels = [r[0] for r in rows], np.array([r[2] for r in rows])
    x = np.floor(m.scale * np.array([r[1] for r in rows], np.float32).astype(float)).astype(int)
    out = []
    for a in anchors:
        at = ids.index(a)
        scores = (x @ x[at]).tolist()
        order = sorted((i for i in range(len(ids)) if i != at), key=lambda i: (-scores[i], ids[i]))
        for p in [i for i in order if labels[i] == labels[at]][: m.positives]:
            ok = [i for i in order if labels[i] != labels[at] and m.from_percent * scores[p] <= 100 * scores[i] <= m.to_percent * scores[p]]
            out += [(a, ids[p], rank, ids[n], scores[p], scores[n]) for rank, n in enumerate(ok[: m.negatives], 1)]
    return sorted(out)


def vectors(n, size, seed):
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(6, size))
    x = centres[rng.integers(0, 6, n)] + rng.normal(size=(n, size)) * 0.7
    x *= rng.uniform(0.05, 2, (n, 1))
    return [(i, v.tolist(), int(rng.integers(0, 4))) for i, v in enumerate(x.astype(np.float32))]


@pytest.mark.parametrize("m", [Mining(), Mining(bucket_rows=50, anchor_block=7, sample=100, focus=2)])
def test_every_anchor_gets_the_hardest_negatives(spark, m):
    rows = vectors(900, 12, 1)
    rows += [(2000 + i, rows[10][1], rows[10][2] if i % 2 else 9) for i in range(300)]  # copies under two labels
    rows += [(3000, [0.0] * 12, 1), (3010, [0.0] * 12, 2), (3020, [0.001] * 12, 1)]
    odd = [(None, rows[0][1], 1), (4000, None, 1), (4010, rows[0][1], None), (4020, [float("nan")] * 12, 1), (4030, [None] * 12, 1), (4040, [1.0] * 3, 1), rows[3], rows[10]]
    frame = spark.createDataFrame([(*r, 0) for r in rows + odd], "vec_id long, embedding array<float>, label int, rank int").repartition(3)
    found = hard_negatives(frame, "vec_id % 10 = 0", m)
    assert found.columns == ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
    assert sorted(map(tuple, found.collect())) == expected(rows, [r[0] for r in rows if r[0] % 10 == 0], m)


def test_coordinates_prune_without_losing_rows():
    rows = vectors(3000, 8, 2)
    x = np.floor(256 * np.array([r[1] for r in rows])).astype(np.int64)
    bucket = Bucket(x, np.zeros(len(x)), [[i] for i in range(len(x))])
    for anchor in x[:40]:
        scores = x @ anchor
        least = int(np.sort(scores)[-20])
        if least > 0:
            kept = bucket.candidates(anchor, least, 4)
            assert set(np.flatnonzero(scores >= least)) <= set(kept.tolist())
    assert len(bucket.candidates(x[np.argmax((x * x).sum(1))], int((x * x).sum(1).max() * 0.9), 4)) < 600


def test_a_shelf_yields_the_best_rows_of_all_its_buckets():
    x = np.floor(256 * np.array([r[1] for r in vectors(600, 8, 4)])).astype(np.int64)
    shelf = [Bucket(x[i : i + 100], np.zeros(100), [[n] for n in range(i, i + 100)]) for i in range(0, 600, 100)]
    for at in range(20):
        scores = (x @ x[at]).tolist()
        best = sorted((i for i in range(600) if i != at), key=lambda i: (-scores[i], i))[:5]
        found = find_on_shelf(shelf, (at, 0, x[at], [(None, -(1 << 62), 1 << 62)]), Mining())
        assert list(found) == [(None, i, scores[i]) for i in best]


def test_feasible_values_hold_for_random_directions():
    rng = np.random.default_rng(3)
    u = rng.normal(size=(20_000, 3))
    u /= np.sqrt((u * u).sum(1))[:, None]
    for q in u[:20]:
        for cosine in (-0.5, 0.0, 0.4, 0.95):
            near = u[u @ q >= cosine]
            for c in range(3):
                low, high = feasible(q[c], cosine)
                assert low - 1e-9 <= near[:, c].min() and near[:, c].max() <= high + 1e-9


def test_an_empty_table(spark):
    assert hard_negatives(spark.createDataFrame([], "vec_id long, embedding array<float>, label int"), "true").count() == 0
