from __future__ import annotations

import hashlib
from itertools import pairwise
from math import floor, isfinite

import numpy as np
import pytest

from patrolscope.llm import vector_codes
from patrolscope.llm.storage import work_folder


def plain_codes(rows):
    """The same codes by comparing every part with every entry; rows of (vec_id, embedding, label)."""
    kept = [(i, [floor(4096 * x) for x in v], label) for i, v, label in rows if v and all(x is not None and isfinite(x) for x in v)]
    kept.sort(key=lambda row: row[0])
    width = len(kept[0][1]) // 8
    cut = [[v[width * p : width * (p + 1)] for p in range(8)] for _, v, _ in kept]
    books = [[c[p] for c in cut[:16]] for p in range(8)]

    def nearest(part, book):
        return min((sum((x - y) ** 2 for x, y in zip(part, entry, strict=True)), at) for at, entry in enumerate(book))

    for _ in range(6):
        for p, book in enumerate(books):
            groups = {}
            for parts in cut:
                groups.setdefault(nearest(parts[p], book)[1], []).append(parts[p])
            books[p] = [[sum(column) // len(groups[at]) for column in zip(*groups[at], strict=True)] if at in groups else entry for at, entry in enumerate(book)]
    digest = hashlib.sha256(",".join(str(x) for book in books for entry in book for x in entry).encode()).hexdigest()
    found = [[nearest(parts[p], books[p]) for p in range(8)] for parts in cut]
    by_label = {}
    for (_, _, label), pairs in zip(kept, found, strict=True):
        by_label[label] = by_label.get(label, 0) + sum(d for d, _ in pairs)
    return sorted(
        (i, "".join(f"{at:02x}" for _, at in pairs), sum(d for d, _ in pairs), by_label[label], digest)
        for (i, _, label), pairs in zip(kept, found, strict=True)
    )


def report(spark, rows, columns="vec_id long, embedding array<float>, label int"):
    folder = work_folder(spark, "tables")
    spark.createDataFrame(rows, columns).repartition(3).write.parquet(f"{folder}/embeddings.parquet")
    return vector_codes.vector_code_report(spark, folder)


def test_codes_equal_those_of_a_full_comparison(spark):
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(6, 24))
    rows = [(i, (centres[i % 6] + rng.normal(scale=0.2, size=24)).astype(np.float32).tolist(), None if i % 7 == 0 else i % 3) for i in range(3, 700)]
    rows += [(700 + i, [0.25] * 24, 9) for i in range(150)]  # copies
    odd = [(1000, None, 1), (1001, [], 1), (1002, [None] + [0.0] * 23, 1), (1003, [float("nan")] * 24, 1), (1, [float("-inf")] + [0.0] * 23, 1)]
    assert sorted(map(tuple, report(spark, rows + odd).collect())) == plain_codes(rows + odd)


def test_sample_embeddings(spark, data_root):
    found = vector_codes.vector_code_report(spark, f"{data_root}/odd").collect()
    rows = [tuple(r) for r in spark.read.parquet(f"{data_root}/odd/embeddings.parquet").select("vec_id", "embedding", "label").collect()]
    assert sorted(map(tuple, found)) == plain_codes(rows)


def test_few_vectors_and_none(spark):
    rows = [(5, [1.0] * 8, None), (4, [-0.5] * 8, None), (5, [1.0] * 8, None)]
    assert sorted(map(tuple, report(spark, rows).collect())) == plain_codes(rows)
    assert report(spark, []).collect() == []
    assert report(spark, [(1, None, 2)]).collect() == []


def test_repeated_and_missing_keys_and_clashing_columns(spark):
    rows = [(None, [0.1] * 8, "a", 1, "x"), (2, [0.2] * 8, None, 1, "x"), (2, [0.2] * 8, "a", 1, "x")]
    found = report(spark, rows, "vec_id long, embedding array<double>, label string, error int, code string").collect()
    assert sorted((r.vec_id or 0, r.error, r.label_error) for r in found) == [(0, 0, 0), (2, 0, 0), (2, 0, 0)]


def test_vectors_of_unequal_length_are_refused(spark):
    with pytest.raises(ValueError, match="multiple of 8"):
        report(spark, [(1, [0.5] * 9, 1)])


def test_hilbert_curve_visits_neighbours():
    grid = np.stack(np.meshgrid(*[np.arange(8)] * 3, indexing="ij"), axis=-1).reshape(-1, 3)
    places = vector_codes.hilbert_places(grid, 3)
    assert sorted(places.tolist()) == list(range(512))
    path = grid[np.argsort(places)]
    assert all(np.abs(a - b).sum() == 1 for a, b in pairwise(path))
