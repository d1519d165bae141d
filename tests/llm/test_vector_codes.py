"""Vector codes against plain Lloyd rounds."""

import numpy as np
import pytest

from voyagelake.llm import vector_codes
from voyagelake.llm.vector_codes import assign, compress, compression_report, tree_depth, tree_order


def _plain(vectors):
    books = np.array(np.split(vectors[:256], 4, axis=1))
    for last in [False] * 4 + [True]:
        codes = []
        for part, own in enumerate(np.split(vectors, 4, axis=1)):
            near = ((own[:, None] - books[part]) ** 2).sum(2).argmin(1)
            codes.append(near)
            for e in set(near) if not last else ():
                books[part, e] = own[near == e].sum(0) // (near == e).sum()
    errors = sum(((own - books[p][codes[p]]) ** 2).sum(1) for p, own in enumerate(np.split(vectors, 4, axis=1)))
    return np.array(codes).T, errors, books


@pytest.mark.parametrize("spread", [1, 40, 3000])
def test_nearest_entries_equal_all_comparisons(spread):
    draw = np.random.default_rng(spread)
    centres = draw.integers(-9000, 9000, (12, 5))
    for rows, entries in ((1, 1), (40, 3), (900, 200), (3000, 256)):
        parts = centres[draw.integers(0, 12, rows)] + draw.integers(-spread, spread, (rows, 5))
        book = centres[draw.integers(0, 12, entries)] + draw.integers(-spread, spread, (entries, 5))
        parts = parts[tree_order(parts, tree_depth(rows, vector_codes.LEAF_ROWS))]
        codes, counts, sums = assign(parts, book)
        want = ((parts[:, None] - book) ** 2).sum(2).argmin(1)
        assert (codes == want).all() and (counts == np.bincount(want, minlength=entries)).all()
        assert all((sums[e] == parts[want == e].sum(0)).all() for e in range(entries))


def test_codes_equal_plain_rounds_whatever_the_partitions(spark):
    draw = np.random.default_rng(7)
    vectors = draw.normal(0, 0.3, (700, 8)).astype(np.float32)
    vectors[300:400] = vectors[299]
    rows = [(i, v.tolist(), i % 3 or None) for i, v in enumerate(vectors)]
    # Rows that are left out.
    rows += [(900, None, 1), (901, [None] * 8, 1), (902, [float("nan")] * 8, 1), (903, [float("inf")] * 8, 1), (-1, [], 1), (904, [0.5] * 4, 1)]
    codes, errors, books = _plain(np.floor(vectors.astype(np.float64) * 1024).astype(np.int64))
    frame = spark.createDataFrame(rows, "vec_id bigint, embedding array<float>, label int")
    for parts in (1, 5):
        found = compress(frame.repartition(parts))
        got = {r.vec_id: (r.code, r.error) for r in found.vectors.collect()}
        assert (found.codebooks == books).all()
        assert got == {i: (bytes(c.astype(np.uint8)).hex(), e) for i, (c, e) in enumerate(zip(codes, errors))}
    report = compression_report(frame).collect()
    assert len(report) == 700
    assert {r.label_error for r in report if r.vec_id % 3 == 0} == {errors[::3].sum()}


def test_few_repeated_and_no_rows(spark):
    rows = [(None, [1.0, 2.0, 3.0, 4.0], None), (5, [1.0, 2.0, 3.0, 4.0], None), (5, [3e38, -3e38, 0.0, 1.0], 1)]
    frame = spark.createDataFrame(rows, "vec_id bigint, embedding array<float>, label int").selectExpr("*", "1 as code", "2 as parts", "3 as error")
    found = compression_report(frame).collect()
    assert sorted((r.vec_id or 0, r.error) for r in found) == [(0, 0), (5, 0), (5, 0)]
    assert compression_report(frame.limit(0)).count() == 0
