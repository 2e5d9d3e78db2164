"""Packing documents into training sequences by powers of two.

A document's token count is cut into pieces whose lengths are powers of two:
as many pieces of the full sequence length as fit, then the binary digits of
the rest.  Every piece is a training sequence of its own.  Pieces are gathered by
length, and a batch holds sequences of one length only, so no sequence holds two
documents and none is padded.

Tokenizing costs more than everything else here.  The tokenizer treats the text
between two white spaces on its own, so texts are cut into such strings by Arrow,
many texts at once, and only different strings are looked at.  Each task keeps the ids
of those it has met and tokenizes only new ones.  Of these, strings in Latin script are
cut into words and marks by the tokenizer's own pattern, and its merges are applied to
all of them together; all others take the tokenizer's full way.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cohortlens.sources.tables import read_table

SEQUENCE_TOKENS = 4096
END_ID = 2
#: Memory for strings kept with their ids in one Python worker; beyond that it starts anew.
#: Besides its letters and ids, each takes about so many bytes.
KEPT_BYTES, BYTES_EACH = 100_000_000, 250
#: Bytes of text, in whole texts, that are tokenized together.
TEXT_BYTES = 1 << 22
#: A batch of equal lengths leaves at so many tokens; that is looked at after so many texts.
TEXTS, BATCH_TOKENS = 200, 1 << 16
#: Texts with marks of special tokens are tokenized whole.
MARK = "<|"
SEPARATOR = "<|endoftext|>"
#: Strings of Latin letters, digits and marks, which have one lower-cased form only.
LATIN = re.compile("[!-~\u00a1-\u024f]+")
#: Byte-level vocabularies write bytes that can't be printed as the characters from 256 on.
UNPRINTED = [b for b in range(256) if b == ord(" ") or not chr(b).isprintable()]
AS_BYTES = {256 + i: b for i, b in enumerate(UNPRINTED)}

_known: dict[str, tuple] = {}


def word_merges(model: dict) -> tuple:
    """The merges of a tokenizer file, in the library that merges bytes fastest.

    Gives its encoding, for words that each end with a space, and the ids of that
    encoding's tokens.  The vocabulary has a second token for each byte, for the end of
    a word; no word holds white space, so byte and space stand for it."""
    import tiktoken

    end, vocab = model["end_of_word_suffix"], model["vocab"]
    # What merges first comes first: bytes, bytes at the end of a word, then the merges in their order.
    tokens = sorted((t for t in vocab if len(t) == 1 or len(t.removesuffix(end)) == 1), key=len)
    tokens += ["".join(pair) for pair in model["merges"]]
    as_bytes = [t.removesuffix(end).translate(AS_BYTES).encode("latin-1") + b" " * t.endswith(end) for t in tokens]
    ranks = {own: rank for rank, own in enumerate(as_bytes)}
    encoding = tiktoken.Encoding("words", pat_str="[^ ]+ ", mergeable_ranks=ranks, special_tokens={})
    return encoding, np.array([vocab[t] for t in tokens], "<u4")


class WordTokenizer:
    """Token ids of whole texts, as little-endian unsigned 32-bit numbers."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.separator = self.tokenizer.token_to_id(SEPARATOR)
        steps = json.loads(self.tokenizer.pre_tokenizer.__getstate__())["pretokenizers"]
        self.parts = regex.compile(steps[0]["pattern"]["Regex"] + "|\n").findall
        with open(path, encoding="utf-8") as file:
            self.merges, self.merged_ids = word_merges(json.load(file)["model"])
        self.line_end = self.merged_ids[self.merges.encode_single_token(b"\n ")]
        self.ids: dict[str, bytes] = {}
        self.held = 0

    def _keep(self, strings: list[str], ids: np.ndarray, separator: int) -> None:
        ends = np.flatnonzero(ids == separator)
        for string, begin, end in zip(strings, [0, *(ends + 1)], [*ends, len(ids)], strict=True):
            self.ids[string] = ids[begin:end].tobytes()

    def _learn(self, strings: list[str]) -> None:
        self.held += sum(BYTES_EACH + 6 * len(string) for string in strings)
        latin, others = [], []
        for string in strings:
            (latin if LATIN.fullmatch(string) else others).append(string)
        if latin:
            # No string holds a line's end, so one between two strings parts their ids.
            words = " ".join(self.parts("\n".join(latin).lower())) + " "
            self._keep(latin, self.merged_ids[self.merges.encode_to_numpy(words, disallowed_special=())], self.line_end)
        for start in range(0, len(others), 2000):
            some = others[start : start + 2000]
            joined = self.tokenizer.encode_batch_fast([f" {SEPARATOR} ".join(some)], add_special_tokens=False)[0]
            self._keep(some, np.array(joined.ids, "<u4"), self.separator)

    def _ids_of(self, strings: list[str]) -> list[bytes]:
        if self.held > KEPT_BYTES:
            self.ids.clear()
            self.held = 0
        self._learn([s for s in strings if s not in self.ids])
        return [self.ids[s] for s in strings]

    def encode(self, texts: pa.Array) -> Iterator[bytes]:
        group = np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64) // TEXT_BYTES
        starts = [0, *(np.flatnonzero(np.diff(group)) + 1)]
        for start, end in zip(starts, [*starts[1:], len(texts)], strict=True):
            yield from self._encode_together(texts.slice(start, end - start))

    def _encode_together(self, texts: pa.Array) -> Iterator[bytes]:
        whole = pc.match_substring(texts, MARK) if self.separator is not None else pa.repeat(True, len(texts))
        strings = pc.ascii_split_whitespace(pc.if_else(whole, "", texts))
        met = strings.flatten().dictionary_encode()
        known = self._ids_of(met.dictionary.to_pylist())
        ids, sizes = np.frombuffer(b"".join(known), "<u4"), np.array([len(k) // 4 for k in known], np.int64)
        # Each string's ids are copied to its place: token i of the texts is token i + shift of the known ids.
        which = met.indices.to_numpy()
        ends = np.cumsum(sizes[which])
        shift = np.repeat((np.cumsum(sizes) - sizes)[which] - ends + sizes[which], sizes[which])
        ids = ids[np.arange(len(shift)) + shift]
        bounds = np.append(0, ends)[strings.offsets.to_numpy()]
        for i, is_whole in enumerate(whole.to_pylist()):
            if is_whole:
                yield np.array(self.tokenizer.encode(texts[i].as_py(), add_special_tokens=False).ids, "<u4").tobytes()
            else:
                yield ids[bounds[i] : bounds[i + 1]].tobytes()


def tokenizer_for(path: str) -> WordTokenizer:
    """One tokenizer for each Python worker, kept between tasks."""
    if path not in _known:
        _known[path] = WordTokenizer(path)
    return _known[path]


def piece_lengths(tokens: int, longest: int = SEQUENCE_TOKENS) -> list[int]:
    """Powers of two, longest first, that add up to ``tokens``."""
    rest = tokens % longest
    return [longest] * (tokens // longest) + [1 << k for k in range(longest.bit_length() - 2, -1, -1) if rest >> k & 1]


def pack_documents(
    docs: DataFrame, tokenizer_path: str, longest: int = SEQUENCE_TOKENS, end_id: int = END_ID
) -> DataFrame:
    """One row for each sequence.

    Columns: ``doc_id``; ``start``, the document's ids before the piece;
    ``length``, a power of two up to ``longest``; ``ids`` (little-endian unsigned
    32-bit); ``doc_tokens``; ``batch_id``, the same for sequences of equal length that
    make up a batch of about ``BATCH_TOKENS`` ids; ``sequence_id``.

    A null text counts as empty: its only id is ``end_id``.  Repeated rows are
    packed once for each row.  No rows give no sequences.  Other columns,
    whatever their names, are not read."""
    if longest & (longest - 1) or longest < 1:
        raise ValueError("longest must be a power of two")
    end = np.array([end_id], "<u4").tobytes()

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = tokenizer_for(tokenizer_path)
        buckets: dict[int, list[tuple]] = {}
        batch_ids = count(TaskContext.get().partitionId() << 33)

        def full(least: int) -> Iterator[pa.RecordBatch]:
            for length in [n for n, own in buckets.items() if n * len(own) >= least]:
                own = buckets.pop(length)
                columns = [*zip(*own, strict=True), [next(batch_ids)] * len(own)]
                yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, schema.types, strict=True)], schema)

        for batch in batches:
            doc_ids, texts = batch.columns
            for number, (doc_id, ids) in enumerate(zip(doc_ids.to_pylist(), tokenizer.encode(texts), strict=True), 1):
                ids += end
                start = 0
                for length in piece_lengths(len(ids) // 4, longest):
                    own = ids[4 * start : 4 * (start + length)]
                    buckets.setdefault(length, []).append((doc_id, start, length, own, len(ids) // 4))
                    start += length
                if number % TEXTS == 0 or number == batch.num_rows:
                    yield from full(BATCH_TOKENS)
        yield from full(0)

    columns = "start long, length long, ids binary, doc_tokens long, batch_id long"
    out = StructType([docs.schema["doc_id"], *StructType.fromDDL(columns)])
    schema = to_arrow_schema(out)
    return (
        docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
        .mapInArrow(pieces, out)
        .withColumn("sequence_id", F.monotonically_increasing_id())
    )


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document of the corpus in power-of-two sequences, with a checksum of each one's ids."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack_documents(read_table(spark, folder, "documents"), path).select(
        "doc_id",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        F.lit(0).cast("long").alias("offset"),
        "batch_id",
    )
