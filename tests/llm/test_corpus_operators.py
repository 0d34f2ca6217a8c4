"""Each corpus operator on odd rows and against a plain version of what it computes. All texts are made up for the tests."""

import hashlib
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from ticketlens.llm import embeddings, fingerprints, mixing, near_duplicates, packing, pages, passages, private_data, quality, urls
from ticketlens.llm.common import stored

LINE = "the quick brown fox jumps over the lazy dog while nobody looks and the sun goes down behind a hill "
SCHEMA = "doc_id long, text string, source string, size int, row string, part int"


@pytest.fixture(scope="module")
def docs(spark):
    words = LINE.split()
    rng = np.random.default_rng(1)
    texts = [None, "", "  \n ", "one", "one two three", "a b c d", "A B c D", LINE * 4, LINE * 4 + "end", "x" * 300, "é" * 150,
             *(" ".join(rng.choice(words, 60)) for _ in range(12)), LINE * 300, "mail a.b@c.de or +1 (555) 010-0199, 10.0.0.1"]
    rows = [(i, t, [None, "a", "b", "ä"][i % 4], 7, "r", 1) for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[7], rows[7], (None, "no id", "a", 7, "r", 1)], SCHEMA)


OPERATORS = [
    fingerprints.compare_with_edits, fingerprints.fingerprint, quality.judge, private_data.find_private_data, near_duplicates.near_duplicates,
    passages.remove_repeats, mixing.mix_sources, lambda d: packing.pack_documents(d, packing.read_vocabulary()),
]


@pytest.mark.parametrize("operator", OPERATORS)
def test_every_row_has_a_result_and_an_empty_table_none(docs, operator):
    assert operator(docs.limit(0)).count() == 0
    got = operator(docs).select("doc_id").distinct().count()
    assert got == docs.select("doc_id").distinct().count()


def test_near_duplicates_match_all_pairs(docs):
    def shingles(text):
        w = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        return {tuple(w[i:i + 4]) for i in range(max(1, len(w) - 3))} if w else set()

    rows = {r.doc_id: shingles(r.text) for r in docs.collect() if r.doc_id is not None}
    group = {i: i for i in rows}
    for _ in rows:
        for i, a in rows.items():
            for j, b in rows.items():
                if a and b and 100 * len(a & b) >= 85 * len(a | b):
                    group[i] = group[j] = min(group[i], group[j])
    got = near_duplicates.near_duplicates(docs, 4, 85).where("doc_id is not null").collect()
    assert all((r.n_shingles, r.component_id) == (len(rows[r.doc_id]), group[r.doc_id]) for r in got)


@pytest.mark.parametrize("crowd", [1, 1_000])
def test_repeated_bytes_match_a_scan_of_all_windows(docs, crowd):
    dashes = [(100 + i, f"{i} " * 60 + "-" * 150 + LINE[:60 + i] + f" {i}" * 60, "a", 7, "r", 1) for i in range(20 + crowd)]
    docs = docs.union(docs.sparkSession.createDataFrame(dashes, SCHEMA))
    texts = [(r.doc_id, (r.text or "").encode()) for r in docs.collect()]
    seen = {}
    for k, (_, data) in enumerate(texts):
        for p in range(len(data) - 199):
            seen.setdefault(data[p:p + 200], []).append((k, p))
    gone = [bytearray(len(d)) for _, d in texts]
    for places in seen.values():
        for k, p in places if len(places) > 1 else []:
            gone[k][p:p + 200] = b"\1" * 200
    expected = sorted((str(i), sum(g), hashlib.sha256(bytes(b for b, x in zip(d, g) if not x)).hexdigest()) for (i, d), g in zip(texts, gone))
    assert sorted((str(r.doc_id), r.n_removed, r.kept_sha256) for r in passages.remove_repeats(docs).collect()) == expected


def test_a_crowded_anchor_makes_no_row_per_window(spark, monkeypatch):
    """Made-up texts that share a passage and differ around it: neighbours settle it, so few windows are left to count."""
    kept = {}
    monkeypatch.setattr(passages, "stored", lambda df, label: kept.setdefault(label, stored(df, label)))
    shared = "".join(hashlib.sha256(bytes([i])).hexdigest() for i in range(4))
    texts = [(i, hashlib.sha512(b"a%d" % i).hexdigest() * 2 + shared + hashlib.sha512(b"z%d" % i).hexdigest() * 2) for i in range(1_500)]
    got = passages.remove_repeats(spark.createDataFrame(texts, "doc_id long, text string")).select("n_removed", "n_spans").distinct().collect()
    assert got and all(r.n_removed >= len(shared) and r.n_spans == 1 for r in got)
    rows = kept["compared-stretches"].select(F.explode("windows").alias("w")).where("w is not null")
    windows = len(texts) * (len(texts[0][1]) - 199)
    assert rows.count() < windows / 2


def test_mix_meets_its_targets_and_repeats_documents(docs):
    rows = mixing.mix_sources(docs).toPandas()
    by = rows.groupby("source", dropna=False).agg(size=("size", "sum"), target=("target", "first"), taken=("taken", "sum"))
    assert (by.taken - by.target).abs().max() <= 4 and (rows.taken <= 2 * rows["size"]).all()
    assert abs(by.target.sum() - 1.5 * by["size"].sum()) < 1e-6
    mixed = mixing.mixed_documents(docs)
    assert mixed.columns == docs.columns
    assert mixed.agg(F.sum(mixing.word_count(F.col("text")))).first()[0] == rows.taken.sum()


def test_fingerprints_ignore_the_order_of_paragraphs_and_add_up(spark):
    rows = spark.createDataFrame([(1, "a b\nc d e"), (2, "c d e\na b"), (3, "a b"), (4, "c d e"), (5, "a b\nc d f")], "doc_id long, text string")
    fp = {r.doc_id: r.fp for r in fingerprints.fingerprint(rows).collect()}
    assert fp[1] == fp[2] != fp[5]
    assert [a + b for a, b in zip(fp[3].lanes, fp[4].lanes)] == fp[1].lanes


def test_packing_cuts_only_long_documents_and_leaves_no_gaps(docs):
    rows = packing.pack_documents(docs, packing.read_vocabulary(), 64, with_ids=True).toPandas().sort_values(["sequence_id", "offset"])
    assert ((rows.groupby("sequence_id").length.cumsum() - rows.length) == rows.offset).all()
    assert rows.groupby("sequence_id").length.sum().max() <= 64
    assert (rows.ids.map(len) == 4 * rows.length).all()
    bins, _ = packing.best_fit(np.array([5, 5, 3, 3, 2, 2]), 10, 2, 60)
    assert np.bincount(bins).max() <= 2 and max(np.bincount(bins, np.array([5, 5, 3, 3, 2, 2]) ** 2)) <= 60


def test_identifiers_of_an_unknown_format_are_found_behind_a_learnt_pattern(spark):
    known = [(i, f"Contact: user{i}@example.com please") for i in range(30)]
    rows = spark.createDataFrame([*known, (99, "Contact: KD-778-X please, room 12")], "doc_id long, text string")
    got = {r.doc_id: r for r in private_data.find_private_data(rows).collect()}
    assert got[99].spans == "other:9:17" and got[99].n_email == 0
    assert private_data.without_private_data(rows.where("doc_id = 0")).first().text == "Contact: [email] please"


def test_quality_agrees_with_hand_labels(spark, sample_dir):
    folder = sample_dir.replace("sf0.001", "sf0.01")
    got = quality.judged_documents(spark, folder).join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id")
    rates = {r.quality: r.kept for r in got.groupBy("quality").agg(F.avg(F.col("keep").cast("int")).alias("kept")).collect()}
    assert rates[1] > 0.98 and rates[0] < 0.2


def test_embeddings_match_all_pairs(spark):
    rng = np.random.default_rng(2)
    base = rng.normal(size=(150, 16))
    vectors = np.concatenate([base, base[:60] + rng.normal(size=(60, 16)) * 0.2, base[:5]])
    odd = [None, [0.0] * 16, [float("nan")] * 16, [None] * 16, [1.0]]
    rows = spark.createDataFrame([(i, v.tolist(), 1) for i, v in enumerate(vectors)] + [(900 + i, v, 1) for i, v in enumerate(odd)],
                                 "vec_id long, embedding array<double>, id int")
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.95
    got = {r.vec_id: r for r in embeddings.link_embeddings(rows, list_size=40).collect()}
    found = sum(got[i].n_links for i in range(len(vectors)))
    assert 0.99 * (near.sum() - len(vectors)) <= found <= near.sum() - len(vectors)
    assert all(got[900 + i].n_links == 0 and got[900 + i].kept for i in range(len(odd)))


def test_main_text_leaves_out_what_surrounds_the_article(spark):
    page = ("<html><nav><ul><li><a href=x>Menu</a></ul></nav><article><h1>T &amp; t</h1><p>a<b>b</b>  c<p>d<aside>no</aside>"
            "<div class='comments'><p>hi</div></article><div class=sidebar><p>side</p></div><footer>f</footer></html>")
    rows = spark.createDataFrame([(1, "u", page), (2, None, None), (3, "u", "")], "page_id long, url string, html string")
    assert {r.page_id: r.text for r in pages.extract(rows).collect()} == {1: "T & t ab c d", 2: "", 3: ""}


def test_longest_url_rule_wins_and_templates_judge_the_rest(spark):
    made = ["http://A.example.org/es/1?x", "http://b.org/", "https://x.com/fr/", "x.com/de/", None, "http://com", *[f"http://shop.net/casino/{i}" for i in range(9)],
            *[f"http://news.net/{i}" for i in range(30)]]
    rows = spark.createDataFrame(list(enumerate(made)), "page_id long, url string")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in urls.judge_urls(rows).collect()}
    assert got[0] == ("a.example.org", "/es/1", "example.org/es/", "block") and got[1][2:] == ("org/", "allow")
    assert got[2][2] == "com/fr/" and got[3] == got[4] == ("", "", None, "allow") and got[9][2:] == (None, "block")


def test_url_branches_below_the_fourth_segment_are_told_apart(spark):
    made = [f"http://x.net/a/b/c/d/{word}/{i}" for word in ("casino", "news") for i in range(20)]
    got = urls.judge_urls(spark.createDataFrame(list(enumerate(made)), "page_id long, url string")).collect()
    assert {(r.path.split("/")[5], r.verdict) for r in got} == {("casino", "block"), ("news", "allow")}


def test_quality_sample_draws_copies_one_by_one(spark, monkeypatch):
    sizes, fit = [], quality.fit_scorer
    monkeypatch.setattr(quality, "fit_scorer", lambda x, good: sizes.append(len(x)) or fit(x, good, steps=1))
    for text in map(str, range(4)):
        quality.train(spark.range(2_000).select(F.col("id").alias("doc_id"), F.lit(LINE + text).alias("text")), sample=1_000)
    assert len(sizes) == 4 and all(800 < n < 1_200 for n in sizes)


@pytest.mark.parametrize("page", [
    "<body class='single has-sidebar'><div class=post><p>{0}</p><p>{0}</p></div><div class=sidebar><p>side</p></div></body>",
    "<body><article class='post comments-open'><p>{0}</p><p>{0}</p></article><div id=comments><div><p>side</p><p>side</p></div></div></body>",
    "<body><article class='post comments-open'><p>{0}</p><p>{0}</p><div class=share>x</div><div class=ad>x</div><div class=related><p>x</div></article>"
    "<div id=comments>" + "<div class=comment><p>{0}{0}{0}</p></div>" * 3 + "</div></body>",
    "<body><form id=page><div class='main search-enabled'><p>{0}</p><p>{0}</p></div><form class=search>find</form></form></body>",
])
def test_names_of_a_layout_do_not_hide_the_article(page):
    assert pages.main_text(page.format(LINE), pages.fit(pages.prior())) == f"{LINE}{LINE}".strip()


def test_many_learnt_patterns_find_what_few_do(spark, monkeypatch):
    known = [(i, f"{name}: user{i}@example.com please") for i, name in enumerate(["Contact", "Writer", "Owner"] * 15)]
    rows = spark.createDataFrame([*known, (98, None), (99, "Contact: KD-778-X, Owner: KD-9, room: 12")], "doc_id long, text string")
    few = sorted(map(tuple, private_data.find_private_data(rows).collect()))
    monkeypatch.setattr(private_data, "SENT", 1)
    assert sorted(map(tuple, private_data.find_private_data(rows).collect())) == few and few[-1][-1] == "other:9:17,other:26:30"
    assert private_data.without_private_data(rows.where("doc_id <> 98")).where("doc_id = 99").first().text == "Contact: [other], Owner: [other], room: 12"


def test_secrets_have_no_upper_length():
    secret = "a1B2" * 100  # made up for the test
    assert private_data.seed_spans(f"key {secret}.") == [("secret", 4, 404)]


def test_a_document_cut_by_the_mix_keeps_its_line_breaks(spark):
    text = "  one\ntwo\n\n three\tfour " * 10
    mixed = mixing.mixed_documents(spark.createDataFrame([(1, text, "a")], "doc_id long, text string, source string"), share=0.5)
    assert [r.text for r in mixed.collect()] == ["  one\ntwo\n\n three\tfour " * 4 + "  one\ntwo\n\n three\tfour"]
