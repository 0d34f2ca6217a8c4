"""Corpus operators against plain versions of their rules, and on empty tables."""

import hashlib
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from ticketlens.llm import embeddings, fingerprints, mixing, pages, private_data, urls

PROSE = "The pilot boards each ship before it enters the river and leaves it again at the second lock. "


@pytest.fixture(scope="module")
def texts(spark, sample_dir):
    docs = spark.read.parquet(f"{sample_dir}/documents.parquet").select("doc_id", "text", "source")
    odd = [(-3, None, None), (-2, "", "é"), (-1, "one\ntwo 😀 three", None)]
    return docs.unionByName(spark.createDataFrame(odd, docs.schema)).persist()


def test_edited_texts_and_likenesses(spark, texts):
    rows = sorted((r.doc_id, r.text or "") for r in texts.collect())
    edited = {}
    for (i, text), (_, after) in zip(rows, rows[1:] + rows[:1], strict=True):
        half = len(text) // 2
        edited[i] = text[:len(text) - half] + after[:half]
    alone = lambda found, name: fingerprints.fingerprint(spark.createDataFrame(found, "doc_id long, text string")).withColumnRenamed("fp", name)
    follower = [(i, after) for (i, _), (_, after) in zip(rows, rows[1:] + rows[:1], strict=True)]
    plain = alone(rows, "a").join(alone(list(edited.items()), "b"), "doc_id").join(alone(follower, "c"), "doc_id").select(
        "doc_id", fingerprints.printed(F.col("a")), fingerprints.printed(F.col("b")), fingerprints.likeness(F.col("a"), F.col("b")),
        fingerprints.likeness(F.col("a"), F.col("c")))
    expected = {r[0]: tuple(r)[1:] for r in plain.collect()}
    got = {r.doc_id: r for r in fingerprints.compare_with_edits(texts).collect()}
    assert len(got) == len(rows)
    for i, text in rows:
        r = got[i]
        assert (r.n_chars, r.edited_sha256) == (len(text), hashlib.sha256(edited[i].encode()).hexdigest())
        assert (r.fingerprint, r.edited_fingerprint) == expected[i][:2]
        assert (r.near_edited, r.near_next) == pytest.approx(expected[i][2:])


def _plain_spans(text):
    luhn = lambda d: sum(int(x) if i % 2 == 0 else sum(divmod(2 * int(x), 10)) for i, x in enumerate(reversed(d))) % 10 == 0
    digits = lambda m: re.sub("[^0-9]", "", m[0])
    rules = [("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
             ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m[0].split("."))),
             ("card", r"[0-9]([\x20-]?[0-9])+", lambda m: 14 <= len(digits(m)) <= 19 and luhn(digits(m))),
             ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 10 <= len(digits(m)) <= 15)]
    found = [(m.start(), k, kind, m.end()) for k, (kind, pattern, good) in enumerate(rules) for m in re.finditer(pattern, text) if good(m)]
    return [(kind, start, end) for start, _, kind, end in sorted(found)]


def test_base_formats_of_personal_data(texts):
    draw = random.Random(5)
    pieces = ["4111 1111 1111 1111", "a.b@c-d.org", "@", ".", "10.0.0.255", "+49 (30) 123456-78", "+", " ", "-", "7", "256", "x", "é", "\n"]  # made up
    made = ["".join(draw.choices(pieces, k=12)) for _ in range(20_000)]
    found = 0
    for text in made + [r.text or "" for r in texts.collect()]:
        expected = _plain_spans(text)
        assert private_data.base_spans(text) == expected, text
        found += len(expected)
    assert found > 10_000


def test_targets_of_the_mix(texts):
    sizes = Counter()
    for r in texts.collect():
        sizes[r.source] += len(re.findall(r"[^\x20\x09-\x0D]+", r.text or ""))
    sources = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(sources)}
    left, open_, target = 1.5 * sum(sizes.values()), set(sources), {}
    while True:
        share = {s: left * weight[s] / sum(weight[t] for t in open_) for s in open_}
        full = {s for s in open_ if share[s] > 2 * sizes[s]}
        if not full:
            target |= share
            break
        target |= {s: 2.0 * sizes[s] for s in full}
        left, open_ = left - sum(target[s] for s in full), open_ - full
    got = {r.source: (r.source_size, r.target) for r in mixing.mix_sources(texts).collect()}
    assert got == {s: (sizes[s], pytest.approx(target[s])) for s in sources}


def test_a_template_is_judged_by_the_texts_of_its_pages(spark):
    junk = "| $$$ BUY || NOW !! |" * 40
    made = [(i, f"http://a.net/{part}/{i}", f"<article><p>{text}</p></article>")
            for i, (part, text) in enumerate([("stories", PROSE * 3), ("deals", junk), ("stories", PROSE * 4)] * 40)]
    rows = spark.createDataFrame([*made, (900, "http://a.net/deals/900", None), (901, "http://a.net/stories/901", "")], "page_id long, url string, html string")
    plain = {r.verdict for r in urls.judge_urls(rows).collect()}
    got = {(r.path.split("/")[1], r.verdict) for r in urls.judge_urls(rows, bad=urls.bad_text(rows)).collect()}
    assert plain == {"allow"} and got == {("stories", "allow"), ("deals", "block")}


def test_empty_tables_give_empty_results(spark):
    none = spark.createDataFrame([], "page_id long, url string, html string")
    assert pages.extract(none).count() == urls.judge_urls(none).count() == urls.judge_urls(none, bad=urls.bad_text(none)).count() == 0
    assert embeddings.link_embeddings(spark.createDataFrame([], "vec_id long, embedding array<double>")).count() == 0
