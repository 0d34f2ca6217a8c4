"""Fill-in-the-middle examples against a plain version that splits the whole text. All texts are made up for the tests."""

import hashlib
import re

import numpy as np
import pytest

from ticketlens.llm import infilling


def plain_version(doc_id, text):
    text = text or ""
    draw = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(draw[8 * i:8 * i + 8], 16) for i in range(4)]
    units = re.findall(r"[A-Za-z]+|[^A-Za-z]", text)
    a, b = sorted(x % (len(units) + 1) for x in h[:2])
    parts = ["".join(units[:a]), "".join(units[a:b]), "".join(units[b:])]
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 90:
        return len(units), "plain", None, None, text
    form = "spm" if h[3] % 100 < 20 else "psm"
    output = f"<S>{parts[2]}<P>{parts[0]}<M>{parts[1]}" if form == "spm" else f"<P>{parts[0]}<S>{parts[2]}<M>{parts[1]}"
    return len(units), form, len(parts[0]), len(parts[1]), output


@pytest.mark.parametrize("block", [1, 7, 4096])
def test_examples_equal_the_plain_version(spark, monkeypatch, block):
    monkeypatch.setattr(infilling, "BLOCK", block)
    rng = np.random.default_rng(5)
    texts = ["".join(rng.choice(["word", "B", " ", "\n", "é", "😀", "<", "P>", "S>", "7", "ſ", "["], rng.integers(0, 40))) for _ in range(400)]
    for i, text in enumerate([None, "", "a", "<P>", "a" * 300, *texts]):
        draw = hashlib.sha256(f"1:{i}".encode()).hexdigest()
        assert infilling.rearrange(text, draw, 10, 20) == plain_version(i, text)


def test_examples_of_a_table_can_be_undone(spark, work_dir):
    texts = [None, "", "one two <", "a <M> mark", "many words\nand lines, é 😀 " * 3_000, *[f"text {i} <P S> M>" for i in range(60)]]
    rows = [*enumerate(texts), (8, texts[8]), (None, "no id")]
    docs = spark.createDataFrame([(i, t, "kept") for i, t in rows], "doc_id long, text string, output string")
    got = sorted(map(tuple, infilling.fill_in_middle(docs).collect()), key=repr)
    assert got == sorted([(i, *plain_version(i, t)) for i, t in rows], key=repr)
    assert infilling.fill_in_middle(docs.limit(0)).count() == 0
    docs.write.parquet(f"{work_dir}/documents.parquet")
    digests = infilling.infilling_examples(spark, work_dir).collect()
    known = sorted((repr(i), hashlib.sha256((t or "").encode()).hexdigest()) for i, t in rows)
    assert sorted((repr(r.doc_id), r.restored_sha256) for r in digests) == known
    assert {r.form for r in digests} == {"plain", "psm", "spm"}
