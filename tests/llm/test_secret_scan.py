"""Secrets in texts. All secrets here are made up for the tests."""

import hashlib
import itertools
import re

import numpy as np
import pytest

from ticketlens.llm import secret_scan


@pytest.fixture(scope="module")
def field():
    return secret_scan.fit([example for text, places in secret_scan.made_up_lines(4_000, seed=1) for example in secret_scan.labelled(text, places)])


def test_known_formats_match_their_patterns_on_random_texts():
    rng = np.random.default_rng(3)
    parts = ["token", "TOKEN", "api_key", "apiKey", "passwd", "K", "toKen", " ", "=", ":", "'", '"', "abc", "0f" * 5, "9" * 7, "AKIA", "ZZ9", "x-.", "\n", "é", "deadbeef"]
    patterns = {"assign": r"(?ai:(password|passwd|secret|token|api_?key))[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)", "access": "AKIA[A-Z0-9]+", "hex": "[0-9a-f]+"}
    right = {"assign": lambda m: len(m[2]) >= 12, "access": lambda m: len(m[0]) >= 18, "hex": lambda m: len(m[0]) >= 16}
    for _ in range(5_000):
        text = "".join(rng.choice(parts, 14))
        expected = [(kind, *m.span()) for kind, pattern in patterns.items() for m in re.finditer(pattern, text) if right[kind](m)]
        assert secret_scan.base_spans(text) == sorted(expected, key=lambda s: (s[1], secret_scan.KINDS.index(s[0])))


def test_decoding_finds_the_best_of_all_tag_rows():
    rng = np.random.default_rng(4)
    turns = rng.normal(size=(3, 3))
    turns[secret_scan.OUTSIDE, secret_scan.INSIDE] = -1e9
    field = secret_scan.Field(rng.normal(size=(50, 3)), turns)
    for length in (1, 2, 5):
        rows = rng.integers(0, 50, (length, 3)).tolist()

        def score(tags, rows=rows):
            path = [0, *tags, 0]
            return sum(field.weights[r, t].sum() for r, t in zip(rows, tags)) + sum(turns[a, b] for a, b in itertools.pairwise(path))

        assert score(field.tags(rows)) == pytest.approx(max(map(score, itertools.product(range(3), repeat=length))))


def test_the_field_tells_secrets_from_look_alikes_in_new_lines(field):
    right = wrong = 0
    for text, places in secret_scan.made_up_lines(1_500, seed=77):
        for rows, tags in secret_scan.labelled(text, places):
            same = sum(a == b for a, b in zip(field.tags(rows), tags))
            right, wrong = right + same, wrong + len(tags) - same
    assert right > 1_400 and wrong / (right + wrong) < 0.02


def test_spans_of_each_text(spark):
    unknown = "auth: ghp_a8Kd03jfLq92mZx71Bv"
    rows = [(1, None), (2, ""), (3, "nothing here, see report-2024.pdf"), (4, 'é token = "0123456789abcdef0123"'), (5, unknown), (5, unknown), (None, "x" * 200_000 + " " + unknown)]
    docs = spark.createDataFrame([(i, t, "kept") for i, t in rows], "doc_id long, text string, spans string")
    got = {r.doc_id: [tuple(s) for s in r.spans] for r in secret_scan.find_secrets(docs).collect()}
    assert got == {1: [], 2: [], 3: [], 4: [("assign", 2, 31), ("hex", 11, 31)], 5: [("other", 6, 29)], None: [("other", 200_007, 200_030)]}
    assert secret_scan.find_secrets(docs.limit(0)).count() == 0


def test_digests_of_a_folder(spark, work_dir):
    spark.createDataFrame([(4, 'token = "0123456789abcdef0123"'), (5, "")], "doc_id long, text string").write.parquet(f"{work_dir}/documents.parquet")
    got = {r.doc_id: tuple(r)[1:] for r in secret_scan.scanned_documents(spark, work_dir).collect()}
    spans = "assign:0:29,hex:9:29"
    assert got == {4: (1, 0, 1, hashlib.sha256(spans.encode()).hexdigest(), spans), 5: (0, 0, 0, hashlib.sha256(b"").hexdigest(), "")}
