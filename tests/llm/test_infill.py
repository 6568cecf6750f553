import hashlib

import pytest

from storemart.llm.infill import STRIDE, fill_in_middle
from storemart.llm.jobs import rearrange_documents_for_infilling
from tests.llm.rows import documents

# Made-up texts: markers, control characters, characters beyond the basic plane, and lengths around a stride.
TEXTS = [None, "", "x", "😀", "a\r\nb ", "has <P> inside", "<<S", r"$1 \2 $", "é" * STRIDE, "z" * (STRIDE + 1), "😀z" * 3000, "ab😀\n" * 100_000]


def by_hand(id_, text):
    digest = hashlib.sha256(f"1:{id_}".encode()).hexdigest()
    draws = [int(digest[i:i + 8], 16) for i in range(0, 32, 8)]
    first, last = sorted(draw % (len(text) + 1) for draw in draws[:2])
    if not text or "<P>" in text or draws[2] % 100 >= 90:
        return len(text), "plain", None, None, text
    prefix, middle, suffix = text[:first], text[first:last], text[last:]
    if draws[3] % 100 < 20:
        return len(text), "spm", first, last - first, f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(text), "psm", first, last - first, f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_every_text_is_cut_as_by_hand_and_rebuilt(spark):
    rows = [(i, TEXTS[i % len(TEXTS)]) for i in range(10 * len(TEXTS))]
    got = {r.doc_id: r for r in fill_in_middle(documents(spark, [*rows, rows[3]])).collect()}
    assert {r.form for r in got.values()} == {"plain", "psm", "spm"}
    for id_, text in rows:
        assert tuple(got[id_])[1:] == (*by_hand(id_, text or ""), text or "")
    assert fill_in_middle(documents(spark, rows).limit(0)).count() == 0
    assert [r.output for r in fill_in_middle(documents(spark, [(None, "ab")]), plain_percent=100).collect()] == ["ab"]


@pytest.mark.parametrize("markers", [("$0", "\\", "[m]"), ("<|fim_prefix|>", "<|fim_suffix|>", "<|fim_middle|>")])
def test_other_markers_and_whole_lines(spark, markers):
    lines = documents(spark, [(i, "one\n\ntwo\nthree" * i) for i in range(1, 30)])
    for row in fill_in_middle(lines, markers=markers, plain_percent=0, unit=r"(?:[^\n]*+\n|[^\n]++\z)").collect():
        text = "one\n\ntwo\nthree" * row.doc_id
        units = text.splitlines(keepends=True)
        cut = "".join(units[:row.prefix_units]), "".join(units[row.prefix_units:row.prefix_units + row.middle_units])
        assert row.restored == text and row.n == len(units)
        assert row.output.endswith(markers[2] + cut[1]) and markers[0] + cut[0] in row.output


def test_the_job_gives_digests_of_both_texts(spark, sf_small):
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{sf_small}/documents.parquet").collect()}
    for row in rearrange_documents_for_infilling(spark, sf_small).collect():
        n, form, prefix, middle, output = by_hand(row.doc_id, texts[row.doc_id])
        digests = [hashlib.sha256(text.encode()).hexdigest() for text in (output, texts[row.doc_id])]
        assert tuple(row) == (row.doc_id, n, form, prefix, middle, *digests)
