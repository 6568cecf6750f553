import random

from storemart.llm.nearest import top_inner_products


def test_search_equals_brute_force_with_ties_and_broken_vectors(spark):
    rng = random.Random(2)
    rows = [(i, [rng.choice([-1.0, 0.25, 0.5]) for _ in range(20)], 0) for i in range(300)]
    rows += [(300, None, 0), (301, [None] * 20, 0), (302, [float("nan")] * 20, 0), (303, [float("inf")] * 20, 0), (304, [1.0], 0), (305, [], 0), (7, rows[7][1], 0)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, score int")
    got = top_inner_products(table, table.filter("vec_id % 50 = 0"), k=4, scale=4).collect()
    whole = {i: [int(x * 4) for x in v] for i, v, _ in rows if v is not None and all(x is not None and abs(x) < 9 for x in v)}
    expected = []
    for query in range(0, 300, 50):
        scores = sorted((-sum(a * b for a, b in zip(whole[query], v, strict=False)), i) for i, v in whole.items() if i != query)
        expected += [(query, rank + 1, i, -score) for rank, (score, i) in enumerate(scores[:4])]
    assert sorted(map(tuple, got)) == expected
    assert top_inner_products(table, table.limit(0)).count() == 0 and top_inner_products(table.limit(0), table.limit(0)).count() == 0
