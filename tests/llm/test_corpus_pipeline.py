"""A small corpus through all stages of the pipeline. All texts are made up for the test."""

import random

import corpus_pipeline
from ticketlens.llm.common import stored


def test_a_small_corpus_passes_all_stages(spark):
    draw = random.Random(9)
    words = "the river of small towns and open fields runs past old mills where people met to trade bread wool songs news".split()
    texts = [" ".join(draw.choices(words, k=120)) + "." for _ in range(40)]
    rows = [(i, t, "en", f"s{i % 3}", len(t)) for i, t in enumerate(texts)]
    mail = texts[5] + " Write to jo@example.com today."
    rows += [(50, texts[0], "en", "s0", len(texts[0])), (51, texts[1] + " more", "en", "s1", len(texts[1]) + 5), (52, mail, "en", "s2", len(mail)), (53, None, "en", "s0", 0),
             (54, "", None, None, None), (55, "#$%& ||| !!!! " * 60, "en", "s1", 840)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    columns, seen = docs.columns, {}
    for name, stage in corpus_pipeline.STAGES:
        docs = stored(stage(spark, docs, ""), "stage")
        seen[name] = docs
        assert name == "packing" or docs.columns == columns
    assert [name for name, _ in corpus_pipeline.STAGES] == ["quality", "near duplicates", "private data", "mixing", "packing"]
    good, single = [{r.doc_id for r in seen[name].collect()} for name in ("quality", "near duplicates")]
    assert set(range(40)) <= good and not good & {53, 54, 55}
    assert single == good - {50, 51, 52}
    assert seen["mixing"].count() > 0 and docs.count() >= seen["mixing"].count()
    assert {r.doc_id for r in docs.collect()} <= single
