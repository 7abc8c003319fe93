"""Token ids against the tokenizer itself, and packed sequences without gaps."""

import math
import os
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from quoteflow.llm import tokens
from quoteflow.llm.packing import OpenSequences, packed_sequences
from quoteflow.llm.tokenizing import WordTokenizer

from . import rows


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_ids_equal_the_tokenizers(path):
    plain, quick = Tokenizer.from_file(path), WordTokenizer(path)
    texts = ["", None, "it's 'twas", "Ünïcödé ÉCOLE × ÷ ß 12 345,6", "<|endoftext|> a", "日本語 text", "a\tb\r\nc d",
             "école", "don't--stop...", "ΣΑΣ", "x" * 3000, *(text for _, text in rows.regular_words()), "Plain words, again. Plain"]
    for row, data, offsets in tokens.slices(pa.array(texts * 2), 900):
        ids, counts = quick.encode(data, offsets)
        ends = np.cumsum(counts)
        for i, end in enumerate(ends):
            expected = plain.encode((texts * 2)[row + i] or "", add_special_tokens=False).ids
            assert ids[end - counts[i]:end].tolist() == expected


def test_sequences_have_no_gaps_and_hold_every_piece(spark, path):
    docs = rows.documents(spark, seed=6)
    placed = packed_sequences(docs, path, size=256).collect()
    plain = Tokenizer.from_file(path)
    for doc_id, text in rows.texts_of(docs).items():
        ids = np.array([*plain.encode(text, add_special_tokens=False).ids, 1], "<u4")
        own = sorted((r for r in placed if r.doc_id == doc_id), key=lambda r: r.piece)
        assert [r.piece for r in own] == list(range(math.ceil(len(ids) / 256)))
        assert [(r.start, r.length, r.ids_crc32) for r in own] == [
            (s, len(ids[s:s + 256]), zlib.crc32(ids[s:s + 256].tobytes())) for s in range(0, len(ids), 256)]
    for sequence in {r.sequence_id for r in placed}:
        at = 0
        for r in sorted((r for r in placed if r.sequence_id == sequence), key=lambda r: r.offset):
            assert r.offset == at
            at += r.length
        assert at <= 256
    least = math.ceil(sum(r.length for r in placed) / 256)
    assert len({r.sequence_id for r in placed}) <= 1.05 * least + 2
    assert packed_sequences(rows.empty(docs), path).count() == 0


def test_the_fullest_sequence_closes_first():
    bins = OpenSequences(10, most=2)
    assert [bins.place(n) for n in (7, 6, 4)] == [(0, 0), (1, 0), (1, 6)]
    assert [bins.place(n) for n in (8, 9)] == [(2, 0), (3, 0)]  # the second closes sequence 2
    assert bins.place(3) == (0, 7)
