"""Packed pieces against the plain tokenizer. All texts are made up for the tests."""

import os
import random
import zlib
from itertools import groupby

import numpy as np
from tokenizers import Tokenizer

from ticketlens.llm import packing


def test_pieces_hold_the_ids_of_the_plain_tokenizer(spark):
    draw = random.Random(8)
    parts = ["a", "Word", "é", "ß", "ñandú", " ", "\n", "'s", "'T", "1", "<|endoftext|>", "<|EndOfText|>", "|", "İ", "K", "“", "\x85", "\x1c", "東", "😀", "\xad", "\x7f", "\x00"]
    texts = [None, "", *("".join(draw.choices(parts, k=draw.randint(0, 40))) for _ in range(3_000)), "long words " * 700]
    plain = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    expected = set()
    for i, text in enumerate(texts):
        ids = [*plain.encode(text or "", add_special_tokens=False).ids, 0]
        for piece, at in enumerate(range(0, len(ids), 512)):
            part = ids[at:at + 512]
            expected.add((i, piece, at, len(part), zlib.crc32(np.array(part, "<u4").tobytes())))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = packing.pack_documents(docs, packing.read_vocabulary(), 512).collect()
    assert {tuple(r)[:5] for r in got} == expected and len(got) == len(expected)
    for _, rows in groupby(sorted(got, key=lambda r: (r.sequence_id, r.offset)), key=lambda r: r.sequence_id):
        end = 0
        for r in rows:
            assert r.offset == end
            end += r.length
        assert end <= 512


def test_words_pushed_out_of_the_table_keep_their_ids():
    small, large = [packing.WordEncoder(packing.read_vocabulary(), most) for most in (3, 10_000)]
    texts = [f"some word{i % 7} and other{i % 5} words é{i}" for i in range(200)]
    assert [small.encode(t) for t in texts] == [large.encode(t) for t in texts]
    assert len(small.young) + len(small.old) < 30
