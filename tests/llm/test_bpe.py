"""Encoding and decoding against the tokenizers library, and round trips."""

import gc
import random

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from brightwork.llm.bpe import WORD, Encoder, decode_ids, encode_and_decode, encode_texts, split_words, tokenizer_path

#: Made up to mix scripts, contractions, odd white space and the special token.
PARTS = [*"aab  \n\t\r'slé’漢字😀12²½٣\x1c\x1f\x85\xa0 　​<|>endoftext._-=́ǅ\x00",
         "<|endoftext|>", "'ll", "'re", " the", *".,;:!?"]


@pytest.fixture(scope="module")
def encoder():
    with open(tokenizer_path(), encoding="utf-8") as file:
        return Encoder(file.read())


def made_up(rng, size):
    return "".join(rng.choice(PARTS) for _ in range(size))


def test_same_ids_as_the_library(encoder):
    library, rng = Tokenizer.from_file(tokenizer_path()), random.Random(4)
    texts = [made_up(rng, rng.randint(0, 40)) for _ in range(20_000)]
    texts += ["a" * 3001, "ab" * 2000, "".join(rng.choice("abcdef0") for _ in range(5000)), " " * 3000 + "x", "é" * 900]
    together, bounds = encoder.encode(pa.array(texts))
    for text, begin, end in zip(texts, bounds, bounds[1:]):
        ids = library.encode(text, add_special_tokens=False).ids
        assert together[begin:end].tolist() == ids, repr(text[:60])
        assert encoder.decode(np.array(ids, np.int32)) == library.decode(ids, skip_special_tokens=False)


def test_long_texts_split_the_same_in_blocks():
    rng = random.Random(9)
    for text in ["".join(made_up(rng, 3) for _ in range(300)), "x" * 1000 + " y", " " * 1000 + "y"]:
        assert list(split_words(text, 50)) == WORD.findall(text)


def test_cut_characters_become_replacements(encoder):
    ids, _ = encoder.encode(pa.array(["漢"]))
    assert len(ids) > 1 and encoder.decode(ids[:-1]) == "�"


def test_round_trip_of_a_table(spark):
    rng = random.Random(2)
    rows = [(i, made_up(rng, 50), 7) for i in range(50)] + [(100, None, 7), (101, "", 7), (None, "a", 7), (1, "again", 7)]
    table = spark.createDataFrame(rows, "doc_id long, text string, ids int")
    back = decode_ids(encode_texts(table, tokenizer_path()), tokenizer_path()).collect()
    at_once = encode_and_decode(table, tokenizer_path()).collect()
    assert sorted(map(repr, at_once)) == sorted(map(repr, back))
    key = lambda x: (x[0] is None, x)
    assert sorted(((r.doc_id, r.text) for r in back), key=key) == sorted(((i, t or "") for i, t, _ in rows), key=key)
    assert encode_texts(table.limit(0), tokenizer_path()).count() == 0


def test_workers_give_up_the_tables_after_a_task(spark):
    table = spark.createDataFrame([(i, "some words") for i in range(20)], "doc_id long, text string")
    decode_ids(encode_and_decode(table, tokenizer_path()), tokenizer_path()).collect()

    def kept(batches):
        gc.unfreeze()
        found = sum(type(x).__name__ in ("Encoder", "Decoder") for x in gc.get_objects())
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([found] * len(batch), pa.int64())], ["n"])

    assert {row.n for row in table.select("doc_id").mapInArrow(kept, "n long").collect()} == {0}
