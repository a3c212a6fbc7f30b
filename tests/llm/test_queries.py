"""The corpus queries over a table of documents, digests included, against plain Python."""

import hashlib
import zlib

import pytest
from tokenizers import Tokenizer

from brightwork.llm import queries
from brightwork.llm.bpe import tokenizer_path
from brightwork.plans.tables import table
from tests.llm import test_byte_dedup, test_decontamination, test_similarity_join, test_substring_dedup

sha = lambda data: hashlib.sha256(data if isinstance(data, bytes) else data.encode()).hexdigest()


@pytest.fixture(scope="module", params=["small_dir", "odd_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def rows(spark, folder):
    return [(r.doc_id, r.text) for r in table(spark, folder, "documents").select("doc_id", "text").collect()]


def found(df):
    return {r[0]: tuple(r[1:]) for r in df.collect()}


def test_repeats(spark, folder, rows):
    expected = test_substring_dedup.brute_force(rows, 20)
    assert found(queries.repeated_passage_removal(spark, folder)) == {i: (n, gone, sha(text)) for i, (n, gone, text) in expected.items()}
    expected = test_byte_dedup.brute_force(rows, 100)
    assert found(queries.repeated_string_removal(spark, folder)) == {i: (*x[:3], sha(x[3])) for i, x in expected.items()}


def test_benchmark_items(spark, folder, rows):
    items = [(str(r.item_id), r.text) for r in table(spark, folder, "benchmark").collect()]
    expected = {i: (n, hit, len(own), sha(",".join(own)), hit > 0)
                for i, (n, hit, own) in test_decontamination.brute_force(rows, items, 10).items()}
    assert found(queries.benchmark_contamination(spark, folder)) == expected


def test_tokens(spark, folder, rows):
    library = Tokenizer.from_file(tokenizer_path())
    expected = {}
    for i, text in rows:
        ids = library.encode(text or "", add_special_tokens=False).ids
        expected[i] = (len(ids), sha(",".join(map(str, ids))), sha(library.decode(ids, skip_special_tokens=False)))
    assert found(queries.token_round_trip(spark, folder)) == expected


def test_groups(spark, folder, rows):
    some = rows[:250]
    got, expected = found(queries.near_copy_groups(spark, folder)), test_similarity_join.brute_force(some, 3, 90)
    if len(some) == len(rows):
        assert got == expected
    assert all(got[i][0] == n and got[i][1] <= group for i, (n, group) in expected.items())


def test_languages_and_shards(spark, folder, rows):
    languages = found(queries.language_predictions(spark, folder))
    assert {i: x[0] for i, x in languages.items()} == {i: zlib.crc32(str(i).encode()) % 4 == 2 for i, _ in rows}
    shards = found(queries.training_shards(spark, folder))
    assert {i: x[:3] for i, x in shards.items()} == {
        i: (len((t or "").encode()) + 1, zlib.crc32((t or "").encode()), "rows") for i, t in rows}
