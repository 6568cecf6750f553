import random

from storemart.llm import jaccard_join
from storemart.llm.jaccard_join import join_similar
from storemart.llm.jobs import join_similar_documents
from tests.llm.rows import documents


def by_hand(texts):
    """Set sizes and classes by comparing all pairs."""
    sets = {}
    for i, text in texts.items():
        words = (text or "").encode().lower().split()
        size = min(3, len(words))
        sets[i] = {tuple(words[k:k + size]) for k in range(len(words) - size + 1)} if words else set()
    root = {i: i for i in sets}

    def top(i):
        return i if root[i] == i else top(root[i])

    for a in sorted(sets):
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 90 * len(sets[a] | sets[b]):
                low, high = sorted((top(a), top(b)))
                root[high] = low
    return {i: (len(sets[i]), top(i)) for i in sets}


def altered_copies(rng, base, count, most):
    """Made-up near copies: up to `most` words of the base are replaced, dropped or added."""
    for _ in range(count):
        words = list(base)
        for _ in range(rng.randint(0, most)):
            place = rng.randrange(len(words))
            words[place:place + rng.randint(0, 1)] = [f"w{rng.randrange(10**6)}"] * rng.randint(0, 1)
        yield " ".join(words)


def test_no_link_is_missed_among_near_copies(spark, monkeypatch):
    rng = random.Random(8)
    passage = [f"p{i}" for i in range(40)]
    texts = [None, "", " \t", "one", "ONE", "one two", "One  two", "one two three", "one two three four", "É", "é"]
    for length, most in ((9, 1), (30, 2), (120, 7), (400, 20)):
        base = [f"b{length}x{rng.randrange(300)}" for _ in range(length)]
        texts += altered_copies(rng, base, 60, most)
        texts += altered_copies(rng, base + passage, 30, most)
    rng.shuffle(texts)
    texts = dict(enumerate(texts))
    expected = by_hand(texts)
    assert 40 < len({root for _, root in expected.values()}) < 250
    docs = documents(spark, [*texts.items(), (5, texts[5]), (5, None), (None, "one two three")])
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in join_similar(docs).collect()} == expected
    monkeypatch.setattr(jaccard_join, "BLOCK_DOCUMENTS", 7)
    monkeypatch.setattr(jaccard_join, "BLOCK_TOKENS", 900)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in join_similar(docs).collect()} == expected
    assert join_similar(docs.limit(0)).count() == 0


def test_the_job_equals_brute_force(spark, sf_small):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{sf_small}/documents.parquet").collect()}
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in join_similar_documents(spark, sf_small).collect()} == by_hand(texts)
