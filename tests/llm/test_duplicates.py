import random

import numpy as np
import pyarrow as pa
import pytest

from storemart.llm import near_duplicates as near_duplicates_module
from storemart.llm.near_duplicates import near_duplicates
from storemart.llm.repeats import covered, window_starts
from storemart.llm.suffix_repeats import permuted_common_prefixes, remove_repeated_bytes, suffix_array
from storemart.llm.word_repeats import remove_repeated_words
from tests.llm.rows import documents

_random = random.Random(4)


def prose(n):
    """Made-up words."""
    return " ".join("".join(_random.choices("abcdefgh", k=4)) for _ in range(n))


SHARED, LONG = prose(70), prose(200)
TEXTS = {
    1: prose(20) + " " + SHARED + " " + prose(20), 2: SHARED, 3: "é" + prose(3) + "\n" + SHARED.replace(" ", "\t", 9), 4: None, 5: "",
    6: "a " * 130, 7: "b " + "a " * 90 + "c", 8: LONG, 9: LONG, 10: LONG + " one more", 11: " ".join(SHARED.split()[:49]), 12: prose(60),
    13: LONG.upper(), 14: "three words only", 15: "Three  words only",
}


def by_hand(units, window=50):
    """Units kept of each text by comparing all windows."""
    first = {}
    for id_, own in sorted(units.items()):
        for i in range(len(own) - window + 1):
            first.setdefault(tuple(own[i:i + window]), id_)
    kept = {}
    for id_, own in units.items():
        gone = {i + j for i in range(len(own) - window + 1) if first[tuple(own[i:i + window])] < id_ for j in range(window)}
        kept[id_] = [unit for i, unit in enumerate(own) if i not in gone]
    return kept


def test_repeated_word_passages_go_from_later_documents(spark):
    docs = documents(spark, list(TEXTS.items()))
    got = {r.doc_id: r.kept.split() for r in remove_repeated_words(docs).collect()}
    assert got == by_hand({i: (text or "").split() for i, text in TEXTS.items()})
    assert remove_repeated_words(docs.limit(0)).count() == 0


def test_repeated_byte_strings_go_from_later_documents(spark):
    docs = documents(spark, list(TEXTS.items()))
    got = {r.doc_id: list(r.kept) for r in remove_repeated_bytes(docs).collect()}
    assert got == by_hand({i: list((text or "").encode()) for i, text in TEXTS.items()})
    crowded = {r.doc_id: list(r.kept) for r in remove_repeated_bytes(docs, crowd=1).collect()}
    assert crowded == got
    assert remove_repeated_bytes(docs.limit(0)).count() == 0


def test_byte_strings_that_overlap_in_part(spark):
    source = prose(60)
    cuts = [(_random.randrange(200), _random.randrange(40, 90)) for _ in range(60)]
    texts = {i: f"{prose(2)}{source[start:start + n]}{prose(2)}" for i, (start, n) in enumerate(cuts)}
    texts |= {100: "ab" * 70, 101: "xy" + "ab" * 40 + "yx", 102: "a" * 300, 103: "b" + "a" * 51}
    got = {r.doc_id: list(r.kept) for r in remove_repeated_bytes(documents(spark, list(texts.items()))).collect()}
    assert got == by_hand({i: list(text.encode()) for i, text in texts.items()})


def test_spans_are_read_without_a_python_object_for_each():
    kind = pa.list_(pa.struct([("start", pa.int32()), ("windows", pa.int64())]))
    spans = pa.array([[], [(9, 1)], None, [(3, 0b1011), (70, 1 << 62)], []], kind)
    for part, expected in ((spans, [[], [9], [], [3, 4, 6, 132], []]), (spans.slice(2, 2), [[], [3, 4, 6, 132]]), (spans.slice(0, 0), [])):
        assert [own.tolist() for own in window_starts(part)] == expected
    assert np.flatnonzero(covered(200, np.array([3, 4, 132]))).tolist() == [*range(3, 54), *range(132, 182)]


@pytest.mark.parametrize("letters", [1, 2, 5])
def test_suffix_array_and_common_prefixes(letters):
    for _ in range(200):
        text = [*_random.choices(range(1, letters + 1), k=_random.randint(1, 40)), 0]
        order = suffix_array(np.array(text, np.int16))
        assert order.tolist() == sorted(range(len(text)), key=lambda i: text[i:])
        common = permuted_common_prefixes(np.array(text, np.int16), order, np.array([0]))
        for left, right in zip(order[:-1], order[1:], strict=True):
            shared = next(n for n in range(41) if text[left + n:left + n + 1] != text[right + n:right + n + 1])
            assert common[right] == shared


def test_near_duplicates_are_linked_through_others(spark):
    chain = LONG.split()
    texts = TEXTS | {20: " ".join(chain[:170]), 21: " ".join(chain[:140]), 22: " ".join(chain[:60])}
    rows = {r.doc_id: r for r in near_duplicates(documents(spark, [*texts.items(), (9, LONG)])).collect()}
    assert len(rows) == len(texts)
    sets = {}
    for i, text in texts.items():
        words = (text or "").lower().split()
        sets[i] = {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    root = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                    root[a] = root[b] = min(root[a], root[b])
    assert {i: (r.n_shingles, r.component_id, r.kept) for i, r in rows.items()} == {i: (len(sets[i]), root[i], root[i] == i) for i in sets}
    assert near_duplicates(documents(spark, [(1, "a")]).limit(0)).count() == 0


def test_near_copies_that_no_first_copy_links(spark, monkeypatch):
    """Made-up copies that differ from their base about as much as a link allows, in blocks of a few documents."""
    rng = random.Random(6)
    texts = {}
    for group in range(3):
        base = prose(150).split()
        for _ in range(60):
            words = list(base)
            for _ in range(rng.randint(2, 6)):
                words[rng.randrange(len(words))] = f"x{rng.randrange(10**6)}"
            texts[len(texts)] = " ".join(words)
    sets = {i: {tuple(words[k:k + 5]) for k in range(len(words) - 4)} for i, words in ((i, text.split()) for i, text in texts.items())}
    root = {i: i for i in sets}
    for _ in range(5):
        for a in sets:
            for b in range(a):
                if root[a] != root[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                    root = {i: min(root[a], root[b]) if r in (root[a], root[b]) else r for i, r in root.items()}
    assert 3 < len(set(root.values())) < 170
    docs = documents(spark, [*texts.items(), (None, texts[0]), (7, None)])
    for block, size in ((4096, 2_000_000), (7, 900)):
        monkeypatch.setattr(near_duplicates_module, "BLOCK", block)
        monkeypatch.setattr(near_duplicates_module, "BLOCK_SHINGLES", size)
        assert {r.doc_id: r.component_id for r in near_duplicates(docs).collect()} == root
