"""The corpus pipeline on made-up documents and on a table."""

import random

import corpus_pipeline
from brightwork.plans.tables import table


def test_each_stage_does_its_part(spark, small_dir, scratch):
    item = table(spark, small_dir, "benchmark").first().text
    rng = random.Random(3)
    # Made-up sentences and an invented key.
    sentence = lambda: " ".join(rng.choice("the dog and a cat ran over old hills by night".split()) for _ in range(60))
    same = sentence()
    rows = [(1, same, "en"), (2, same + " today", "en"), (3, "123 !", "en"), (4, None, None), (5, "Before. " + item + " After", None),
            (6, sentence() + " token = abcdef0123456789abcd end", "en"), (7, sentence(), "en"), (8, item, "en")]
    docs = spark.createDataFrame([(i, t, lang, "web", len(t or "")) for i, t, lang in rows],
                                 "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{scratch}/documents.parquet")
    table(spark, small_dir, "benchmark").write.parquet(f"{scratch}/benchmark.parquet")
    for number, (name, stage) in enumerate(corpus_pipeline.STAGES[:-1]):
        docs = stage(spark, docs, scratch)
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"], name
        docs.write.parquet(f"{scratch}/{number}")
        docs = spark.read.parquet(f"{scratch}/{number}")
    left = {r.doc_id: r for r in docs.collect()}
    assert left.keys() == {1, 5, 6, 7}
    assert left[1].text == same and left[7].text == rows[6][1]
    assert left[5].text.split() == ["Before.", ".", "After"] and left[5].lang == "en"
    assert left[5].n_chars == len(left[5].text)
    assert left[6].text.endswith("[secret] end")
    tokens = {r.doc_id: r for r in corpus_pipeline.run(spark, scratch).collect()}
    assert {i: r.text for i, r in tokens.items()} == {i: r.text for i, r in left.items()}
    assert all(r.n_tokens == len(r.ids) > 0 for r in tokens.values())


def test_rows_without_languages_or_ids_stay(spark, small_dir, scratch):
    # Made-up texts.
    rows = [(1, "the dog ran over the hills"), (2, "12 !"), (3, "été"), (None, "a cat by night"), (None, "old hills"), (4, None)]
    docs = spark.createDataFrame([(i, t, None, "web", len(t or "")) for i, t in rows],
                                 "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{scratch}/documents.parquet")
    table(spark, small_dir, "benchmark").write.parquet(f"{scratch}/benchmark.parquet")
    found = [(r.doc_id, r.text) for r in corpus_pipeline.run(spark, scratch).collect()]
    assert sorted(found, key=str) == sorted([rows[0], rows[2], rows[3], rows[4]], key=str)


def test_columns_named_like_results_stay(spark, small_dir, scratch):
    rng = random.Random(4)
    # Made-up texts; the second id stands for two of them.
    text = lambda: " ".join(rng.choice("the dog and a cat ran over old hills by night".split()) for _ in range(40))
    rows = [(i, text(), "en", 0.123 + i, "own", [f"{i}"], {"a": i}) for i in (1, 2, 2, 3)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, score double, spans string, item_ids array<string>, "
                                       "secrets map<string, long>")
    table(spark, small_dir, "benchmark").write.parquet(f"{scratch}/benchmark.parquet")
    left = docs
    for number, (_, stage) in enumerate(corpus_pipeline.STAGES[:-1]):
        stage(spark, left, scratch).write.parquet(f"{scratch}/{number}")
        left = spark.read.parquet(f"{scratch}/{number}")
    assert left.schema == docs.schema
    expected = [rows[0], min(rows[1:3], key=lambda r: r[1]), rows[3]]
    assert sorted((tuple(r) for r in left.collect()), key=str) == sorted(expected, key=str)


def test_keeps_most_of_a_table(spark, small_dir):
    kept = corpus_pipeline.run(spark, small_dir)
    assert 150 < kept.count() <= 200
