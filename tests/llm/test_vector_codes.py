"""Vector codes against plain k-means over whole numbers, on small made-up vectors with odd rows among them."""

from __future__ import annotations

import hashlib

import numpy as np
import pytest

from tripmart import session
from tripmart.llm import vector_codes

SCHEMA = "vec_id bigint, embedding array<float>, label int, code string"


def brute_force(rows: list[tuple], parts: int, entries: int, rounds: int) -> tuple[dict[int, tuple[bytes, int]], list[np.ndarray]]:
    """Codes and errors by id, comparing every part with every entry."""
    rows = sorted(rows, key=lambda r: r[0])
    whole = np.floor(4096 * np.array([r[1] for r in rows], dtype=np.float32).astype(float)).astype(int)
    split = np.split(whole, parts, axis=1)
    books = [part[:entries].copy() for part in split]
    for _ in range(rounds):
        for part, book in zip(split, books):
            nearest = ((part[:, None] - book) ** 2).sum(axis=2).argmin(axis=1)
            for k in set(nearest.tolist()):
                book[k] = part[nearest == k].sum(axis=0) // (nearest == k).sum()
    distances = [((part[:, None] - book) ** 2).sum(axis=2) for part, book in zip(split, books)]
    return {r[0]: (bytes(int(d[n].argmin()) for d in distances), int(sum(d[n].min() for d in distances))) for n, r in enumerate(rows)}, books


@pytest.mark.parametrize("n", [400, 9])
def test_codes_against_brute_force(spark, monkeypatch, n):
    session.prepare(spark)
    monkeypatch.setattr(vector_codes, "BLOCK", 64)
    rng = np.random.default_rng(4)
    # Ties and repeated vectors, then vectors that take no part.
    rows = [(i, np.round(rng.normal(size=16), 1).tolist(), None if i % 7 == 0 else i % 3, "x") for i in range(n)]
    rows += [(n + i, rows[0][1], 1, "x") for i in range(3)]
    odd = [(900, None, 1, "x"), (901, [None] * 16, 1, "x"), (902, [float("nan")] * 16, None, "x"), (903, [float("inf")] * 16, 2, "x"), (904, [1.0] * 8, 2, "x"), (905, [], 2, "x")]
    coded, codebooks = vector_codes.compress_vectors(spark.createDataFrame(rows + odd, SCHEMA), parts=4, entries=16, rounds=3)
    want, books = brute_force(rows, 4, 16, 3)
    found = vector_codes.with_group_error(coded).collect()
    assert {r.vec_id: (bytes(r.code), r.error) for r in found} == want and len(found) == len(want)
    by_label: dict[int | None, int] = {}
    for r in found:
        by_label[r.label] = by_label.get(r.label, 0) + r.error
    assert all(r.label_error == by_label[r.label] for r in found)
    digits = ",".join(str(x) for book in books for x in book.ravel())
    assert vector_codes.codebook_digest(codebooks, 4) == hashlib.sha256(digits.encode()).hexdigest()


def test_no_usable_vector_gives_no_codes(spark):
    session.prepare(spark)
    coded, _ = vector_codes.compress_vectors(spark.createDataFrame([(1, None, 1, "x")], SCHEMA))
    assert vector_codes.with_group_error(coded).columns == ["vec_id", "label", "code", "error", "label_error"] and coded.count() == 0
