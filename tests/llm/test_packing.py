"""Packing: the sequences give back exactly what the tokenizer says."""

import os
import random
from collections import defaultdict
from time import process_time

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from cohortlens.llm.packing import WordTokenizer, pack_documents, piece_lengths

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")

# Made-up texts: empty, null, special-token marks, control characters, scripts, one long text.
TEXTS = [
    "", None, "   ", "Hello, world. Don't stop!", "a <|endoftext|> b<|startoftext|>", "x\x1cy z", "naïve ÀÉ ﬁne ²³ 42nd",
    "中文 テスト 😀😀 étude", "same text", "same text", "word, " * 9000,
    " ".join(f"{chr(c)}a" for c in range(33, 0x260)), "".join(map(chr, range(33, 0x260))), "ΣΑΣ İx we'LL 'S's x_y 12.5%",
]


def test_round_trip(spark):
    docs = spark.createDataFrame(
        [(i, t, "made up", 0) for i, t in enumerate(TEXTS)], "doc_id long, text string, ids string, length int"
    )
    rows = pack_documents(docs, PATH).collect()
    tokenizer = Tokenizer.from_file(PATH)
    pieces = defaultdict(list)
    for r in rows:
        assert r.length == len(r.ids) // 4 <= 4096 and r.length & (r.length - 1) == 0
        pieces[r.doc_id].append(r)
    assert len({r.sequence_id for r in rows}) == len(rows)
    assert len({(r.batch_id, r.length) for r in rows}) == len({r.batch_id for r in rows})
    for i, text in enumerate(TEXTS):
        expected = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        own = sorted(pieces[i], key=lambda r: r.start)
        assert [r.start for r in own] == list(np.cumsum([0, *(r.length for r in own[:-1])]))
        assert np.frombuffer(b"".join(r.ids for r in own), "<u4").tolist() == expected
        assert {r.doc_tokens for r in own} == {len(expected)}


def test_no_rows(spark):
    assert pack_documents(spark.createDataFrame([], "doc_id long, text string"), PATH).count() == 0


@pytest.mark.parametrize("tokens", [1, 2, 4095, 4096, 4097, 12345])
def test_piece_lengths(tokens):
    lengths = piece_lengths(tokens)
    assert sum(lengths) == tokens and lengths == sorted(lengths, reverse=True)
    assert all(n & (n - 1) == 0 and n <= 4096 for n in lengths)
    assert len({n for n in lengths if n < 4096}) == len([n for n in lengths if n < 4096])


def test_new_words_are_merged_together():
    letters = random.Random(5)
    # Made-up words, each new, in texts that also hold marks and runs of white space.
    words = ["".join(letters.choices("aeionrstlhdéü", k=letters.randint(3, 20))) for _ in range(60_000)]
    texts = [" ".join(words[at : at + 300]) + ",  it's\n\tDONE 42! " for at in range(0, len(words), 300)]
    tokenizer, own_way, full_way = Tokenizer.from_file(PATH), [], []
    for _ in range(3):
        own = WordTokenizer(PATH)
        began = process_time()
        got = list(own.encode(pa.array(texts)))
        between = process_time()
        expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
        own_way.append(between - began)
        full_way.append(process_time() - between)
    assert [np.frombuffer(ids, "<u4").tolist() for ids in got] == expected
    assert min(own_way) < 1.1 * min(full_way)
