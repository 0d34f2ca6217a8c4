"""The filter audit against a plain version that applies every order of the filters in turn. All texts are made up for the tests."""

import re
from collections import Counter
from itertools import permutations

from ticketlens.llm import filter_audit


def plain_version(docs, labels):
    first = {}
    for doc_id, text, _ in docs:
        if doc_id is not None:
            first[text or ""] = min(doc_id, first.get(text or "", doc_id))
    fails, parts = [], []
    for doc_id, text, lang in docs:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        tests = [len(words) < 100, 100 * len(set(words)) < 80 * len(words), 100 * len(re.findall("[A-Z]", text)) > 10 * len(text),
                 re.search(r"[#$%&*|]", text) is not None, doc_id is not None and first[text] < doc_id]
        fails.append({f for f, failed in zip("ABCDE", tests) if failed})
        parts.append(lang or "")
    rows, shapley = {}, Counter()
    for part in set(parts):
        mine = [i for i, p in enumerate(parts) if p == part]
        for order in map("".join, permutations("ABCDE")):
            left = set(mine)
            for step, f in enumerate(order, 1):
                gone = {i for i in left if f in fails[i]}
                marks = [labels.get(docs[i][0], (0, 0)) for i in gone]
                rows[part, order, step] = [len(left - gone), len(gone), sum(f in fails[i] for i in mine) - len(gone), sum(fails[i] == {f} for i in mine),
                                           sum(q == 1 for q, _ in marks), sum(t == 1 for _, t in marks)]
                shapley[part, f] += len(gone)
                left -= gone
    return {(*key, *values, shapley[key[0], key[1][key[2] - 1]]) for key, values in rows.items()}


def test_audit_equals_filtering_in_every_order(spark):
    long = " ".join(f"w{i}" for i in range(120))
    texts = [None, "", "short", long, long, long + " #", long.upper(), "SHOUT " * 150, long + "\x0b\x1f|", "  ", long + "\n", "short", "a $ b " * 60, long]
    docs = [(i, t, [None, "", "en", "de"][i % 4]) for i, t in enumerate(texts)]
    docs += [docs[4], (None, long, "en"), (40, "", "fr")]
    labels = {i: (i % 2, int(i % 3 == 0)) for i in range(0, 14, 2)} | {3: (1, None), 99: (1, 1)}
    frame = spark.createDataFrame([(*d, "kept") for d in docs], "doc_id long, text string, lang string, hash string")
    marks = spark.createDataFrame([(i, *m) for i, m in labels.items()], "doc_id long, quality int, toxic int")
    got = filter_audit.audit_filters(frame, marks)
    assert {tuple(r) for r in got.collect()} == plain_version(docs, labels)
    assert got.count() == 5 * 600 - 600
    assert filter_audit.audit_filters(frame.limit(0), marks).count() == 0
