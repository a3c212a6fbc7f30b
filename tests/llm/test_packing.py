"""Packed sequences against the tokenizers library and the least number of sequences."""

import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from brightwork.llm import packing, word_tokens
from brightwork.llm.packing import pack_documents, plan_sequences
from brightwork.llm.word_tokens import word_tokenizer_path
from brightwork.plans.tables import table


def check(documents, found, capacity):
    """Every document's ids, in order, and sequences without gaps or overlaps."""
    tokenizer = Tokenizer.from_file(word_tokenizer_path())
    tokenizer.no_truncation()
    tokenizer.no_padding()
    pieces, sequences = {}, {}
    for r in found:
        pieces.setdefault(r.doc_id, []).append(r)
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
        assert r.length == len(r.ids) and r.ids_crc32 == zlib.crc32(np.array(r.ids, "<u4").tobytes())
    assert pieces.keys() == documents.keys()
    for doc_id, text in documents.items():
        own = sorted(pieces[doc_id], key=lambda r: r.piece)
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        assert [x for r in own for x in r.ids] == ids and [r.piece for r in own] == list(range(len(own)))
        assert [r.start for r in own] == list(range(0, len(ids), capacity))
    for places in sequences.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= capacity
    return len(sequences)


@pytest.mark.parametrize("numbered, piece, known", [(100_000, 1 << 22, 200_000), (7, 5_000, 50)])
def test_whole_table_in_the_fewest_sequences(spark, mid_dir, monkeypatch, numbered, piece, known):
    monkeypatch.setattr(packing, "NUMBERED_PIECES", numbered)
    monkeypatch.setattr(word_tokens, "PIECE_BYTES", piece)
    monkeypatch.setattr(word_tokens, "KNOWN_WORDS", known)
    documents = table(spark, mid_dir, "documents")
    found = pack_documents(documents, word_tokenizer_path(), with_ids=True).collect()
    total = sum(r.length for r in found)
    assert check({r.doc_id: r.text for r in documents.collect()}, found, 4096) == -(-total // 4096)


def test_odd_texts(spark):
    texts = {1: None, 2: "", 3: " \t\n\x0b\x0c\r ", 4: "It's 12 3, É é ́x ΑΣ ΣΑΣ. İ", 5: "<|endoftext|> a<|startoftext|>b <|ENDOFTEXT|> H̱ H.̱ É.s don't. Don'T.'S",
             6: "x" * 3000, 7: "\x1c\x1d\x85 a\x00b", 8: "word " * 50_000, 9: "同じ文書 同じ文書"}
    documents = spark.createDataFrame([(i, x, 0) for i, x in texts.items()], "doc_id int, text string, length int")
    check(texts, pack_documents(documents, word_tokenizer_path(), capacity=64, with_ids=True).collect(), 64)
    assert pack_documents(documents.limit(0), word_tokenizer_path()).collect() == []
    # Rows that cannot be told apart are packed each for itself.
    same = spark.createDataFrame([(None, "a b")] * 3 + [(1, "a b")] * 2, "doc_id long, text string")
    found = pack_documents(same, word_tokenizer_path(), capacity=4).collect()
    assert len({(r.sequence_id, r.offset) for r in found}) == 5 and {r.length for r in found} == {3}


@settings(max_examples=200, deadline=None)
@given(st.lists(st.integers(1, 24), max_size=60))
def test_plan_has_one_place_for_every_piece(lengths):
    counts = np.bincount(lengths, minlength=25) if lengths else np.zeros(25, int)
    plan, taken = plan_sequences(counts), {}
    for length in np.flatnonzero(counts):
        for sequence, offset in zip(*plan.place(np.full(counts[length], length), np.arange(counts[length]))):
            taken.setdefault(int(sequence), []).extend(range(offset, offset + length))
    assert sorted(taken) == list(range(len(taken)))
    assert all(sorted(x) == list(range(len(x))) and len(x) <= 24 for x in taken.values())
    # Two sequences in one would have been filled better.
    assert sum(len(x) <= 12 for x in taken.values()) <= 1


def test_exact_sums_of_one_two_and_three():
    for lengths in ([70, 30], [70, 20, 10], [70, 15, 8, 7], [70, 10, 10, 10], [50, 50]):
        # A longer piece that fits the gap, but then leaves one, must not be taken instead.
        plan = plan_sequences(np.bincount([*lengths, 29], minlength=101))
        assert plan.sequence[plan.length == 29] == [1] and set(plan.sequence[plan.length != 29]) == {0}
        # Combinations are planned once, however many there are.
        many = plan_sequences(np.bincount(lengths, minlength=101) * 1000)
        assert len(many.length) <= 6
