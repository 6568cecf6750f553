import hashlib
import math
import random

from storemart.llm.jobs import compress_embeddings
from storemart.llm.vector_codes import compress_vectors


def by_hand(rows, parts, entries, rounds, scale):
    """Codes, errors and codebooks by comparing every part with every entry."""
    longest = max(len(v) for _, v in rows)
    width = -(-longest // parts)
    whole = [(i, [math.floor(scale * x) for x in v] + [0] * (parts * width - len(v))) for i, v in rows]
    cut = [(i, [v[p * width:(p + 1) * width] for p in range(parts)]) for i, v in whole]
    firsts = {}
    for i, v in sorted((row for row in cut if row[0] is not None), key=lambda row: row):
        firsts.setdefault(i, v)
    books = [[v[p] for _, v in sorted(firsts.items())[:entries]] for p in range(parts)]

    def nearest(part, book):
        return min((sum((a - b) ** 2 for a, b in zip(part, entry, strict=True)), code) for code, entry in enumerate(book))

    for _ in range(rounds):
        for p, book in enumerate(books):
            members = [[] for _ in book]
            for _, v in cut:
                members[nearest(v[p], book)[1]].append(v[p])
            books[p] = [[sum(column) // len(own) for column in zip(*own, strict=True)] if own else old for own, old in zip(members, book, strict=True)]
    found = [(i, [nearest(v[p], books[p]) for p in range(parts)]) for i, v in cut]
    return [(i, bytes(code for _, code in near), sum(error for error, _ in near)) for i, near in found], books


def test_codes_equal_brute_force_with_ties_and_broken_vectors(spark):
    rng = random.Random(3)
    good = [(i, [rng.choice([-0.5, 0.0, 0.25, 0.3, 1.0]) for _ in range(10)]) for i in range(400)]
    good += [(None, [0.3] * 10), (7, good[7][1]), (3, [-1.0] * 10), (900, [0.5]), (901, [])]
    broken = [(500, None), (501, [None] * 10), (502, [float("nan")] * 10), (503, [float("inf")] * 10)]
    table = spark.createDataFrame([(i, v, "x", 1) for i, v in good + broken], "vec_id long, embedding array<double>, label string, codes int").repartition(5)
    coded, books = compress_vectors(table, parts=4, entries=5, rounds=4, scale=8)
    expected, expected_books = by_hand(good, 4, 5, 4, 8)
    assert books.tolist() == expected_books
    assert sorted((r.vec_id or -1, bytes(r.codes), r.error) for r in coded.collect()) == sorted((i or -1, code, error) for i, code, error in expected)


def test_few_vectors_and_none(spark):
    table = spark.createDataFrame([(1, [1.0, 2.0], None), (2, [3.0, 4.0], None)], "vec_id long, embedding array<float>, label int")
    coded, books = compress_vectors(table, parts=2)
    assert {r.vec_id: (bytes(r.codes), r.error) for r in coded.collect()} == {1: (b"\0\0", 0), 2: (b"\1\1", 0)}
    assert books.shape == (2, 2, 1)
    assert compress_vectors(table.limit(0))[0].count() == 0


def test_the_job_equals_brute_force(spark, sf_small):
    rows = spark.read.parquet(f"{sf_small}/embeddings.parquet").collect()
    expected, books = by_hand([(r.vec_id, r.embedding) for r in rows], 8, 16, 6, 4096)
    digest = hashlib.sha256(",".join(str(x) for book in books for entry in book for x in entry).encode()).hexdigest()
    labels, totals = {r.vec_id: r.label for r in rows}, {}
    for i, _, error in expected:
        totals[labels[i]] = totals.get(labels[i], 0) + error
    got = sorted(map(tuple, compress_embeddings(spark, sf_small).collect()))
    assert got == sorted((i, code.hex(), error, totals[labels[i]], digest) for i, code, error in expected)
