"""Best-fit packing: exact token ids, every limit kept, few sequences."""

import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from cohortlens.llm.best_fit_packing import best_fit_sequences, plan_sequences

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")

# Made-up texts: empty, null, special-token marks, control characters, scripts, long runs.
TEXTS = [
    "", None, "   ", "Hello, world. Don't stop!", "a <|endoftext|> b<|endoftext|>", "x\x1cy z\x00", "naïve ÀÉ ﬁne ²³ 42nd",
    "中文 テスト 😀😀 étude", "same text", "same text", "word, " * 9000, "x" * 30_000, " " * 5000 + "\n\n\t a",
    "".join(map(chr, range(1, 0x260))), " ".join(f"{chr(c)}a" for c in range(33, 0x260)), "ΣΑΣ İx we'LL 'S's x_y 12.5%\r\n",
]


@pytest.mark.parametrize("limits", [{}, {"documents": 3, "attention": 400_000, "tokens": 512}])
def test_pieces_give_back_the_texts_within_all_limits(spark, limits):
    rng = random.Random(8)
    texts = TEXTS + [" ".join(rng.choices(["one", "two", "seventeen"], k=rng.randrange(900))) for _ in range(150)]
    docs = spark.createDataFrame([(i, t, "made up", 0) for i, t in enumerate(texts)], "doc_id long, text string, ids string, part int")
    rows = best_fit_sequences(docs.repartition(5), PATH, **limits).collect()
    most, tokenizer = limits.get("tokens", 1024), Tokenizer.from_file(PATH)
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        assert r.length == len(r.ids) // 4
        pieces[r.doc_id].append(r)
        sequences[r.sequence_id].append(r)
    for i, text in enumerate(texts):
        own = sorted(pieces[i], key=lambda r: r.piece)
        assert [r.piece for r in own] == list(range(len(own)))
        assert [r.start for r in own] == list(np.cumsum([0, *(r.length for r in own[:-1])]))
        assert all(r.length == most for r in own[1:])
        ids = np.frombuffer(b"".join(r.ids for r in own), "<u4").tolist()
        assert ids == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], text
    for own in sequences.values():
        own.sort(key=lambda r: r.offset)
        assert [r.offset for r in own] == list(np.cumsum([0, *(r.length for r in own[:-1])]))
        assert sum(r.length for r in own) <= most and len(own) <= limits.get("documents", most)
        assert sum(r.length**2 for r in own) <= limits.get("attention", most**2)
    if not limits:
        assert len(sequences) <= 1.02 * sum(r.length for r in rows) / most + 1


def test_no_rows(spark):
    assert best_fit_sequences(spark.createDataFrame([], "doc_id long, text string"), PATH).count() == 0


def one_by_one(lengths, room):
    """Number of sequences when every piece is placed on its own, by tokens only."""
    left = []
    for length in sorted(lengths, reverse=True):
        fitting = [i for i, rest in enumerate(left) if rest >= length]
        if fitting:
            left[min(fitting, key=lambda i: left[i])] -= length
        else:
            left.append(room - length)
    return len(left)


def test_plan_needs_no_more_sequences_than_best_fit_piece_by_piece():
    rng = random.Random(9)
    lengths = [min(100, int(rng.expovariate(1 / 30)) + 1) for _ in range(3000)]
    runs = plan_sequences(Counter(lengths), (100, 100, 10_000), (1, 0, 0))
    used = Counter()
    for length, own in runs.items():
        assert [r[0] for r in own] == list(np.cumsum([0, *(r[1] for r in own[:-1])]))
        for _, n, first, offset in own:
            for sequence in range(first, first + n):
                assert used[sequence] == offset
                used[sequence] += length
    assert sum(used.values()) == sum(lengths) and max(used.values()) <= 100
    assert len(used) <= one_by_one(lengths, 100) + 1


def test_plan_of_a_corpus_of_any_size_stays_small():
    runs = plan_sequences({length: 10**12 + length for length in range(1, 1025)}, (1024, 1024, 1024**2))
    assert sum(map(len, runs.values())) < 20_000


def test_a_piece_that_no_sequence_holds_is_refused():
    with pytest.raises(ValueError):
        plan_sequences({10: 1}, (10, 10, 99))
