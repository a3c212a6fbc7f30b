"""From raw documents to token ids for language-model training, in five stages.

Every stage takes the documents that the one before it left, as they were written, and
returns documents with the same columns; the last one returns their token ids.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from brightwork.llm.bpe import encode_and_decode, tokenizer_path
from brightwork.llm.decontamination import cut_spans, find_benchmark_passages
from brightwork.llm.language_id import UNKNOWN, fit_languages, identify_languages, vocabulary_path
from brightwork.llm.secret_scan import find_secrets, hide_secrets
from brightwork.llm.similarity_join import similar_documents
from brightwork.plans.tables import table
from brightwork.session import work_dir


def _apart(docs: DataFrame) -> DataFrame:
    """``doc_id, text`` and the whole row beside them, so that no column of it meets one that an operator adds."""
    return docs.select("doc_id", "text", F.struct("*").alias("document"))


def _with(found: DataFrame, docs: DataFrame, **changed: Column) -> DataFrame:
    """The columns of ``docs`` again, some of them changed."""
    return found.select(*(changed[name].cast(docs.schema[name].dataType).alias(name) if name in changed
                          else F.col("document")[name].alias(name) for name in docs.columns))


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without text in a language; fill in languages that are not given.

    Where no document has a language to learn from, all texts with letters stay, without one.
    """
    model = fit_languages(docs, vocabulary_path())
    if not model.languages:
        return docs.where(F.col("text").rlike(r"[A-Za-z]|[^\x00-\x7F]"))
    found = identify_languages(_apart(docs), model).where(F.col("lang_pred") != UNKNOWN)
    return _with(found, docs, lang=F.coalesce("document.lang", "lang_pred"))


def one_of_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group that shares 80% of its five-word shingles.

    Of rows that share an id, the first by text stays.  Rows without an id all stay: they cannot be
    told apart.
    """
    path = work_dir(spark, "similar")
    similar_documents(docs).write.parquet(path)
    groups = spark.read.parquet(path)
    repeated = groups.groupBy("doc_id").count().where("count > 1").select("doc_id")
    copies = groups.where("doc_id != component_id").select("doc_id").union(repeated).distinct()
    # Written, so that its size decides whether the texts have to move to it.
    copies.write.parquet(f"{path}-copies")
    kept = docs.join(spark.read.parquet(f"{path}-copies"), "doc_id", "left_anti")
    if repeated.isEmpty():
        return kept
    # The other columns only decide between equal texts.
    row = F.struct("*")
    firsts = docs.join(repeated.join(groups.where("doc_id = component_id"), "doc_id", "left_semi"), "doc_id", "left_semi")
    return kept.unionByName(firsts.groupBy("doc_id").agg(F.min_by(row, F.struct("text", F.to_json(row))).alias("first")).select("first.*"))


def without_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut every passage of ten words that a benchmark item has; drop documents that were nothing else."""
    found = find_benchmark_passages(_apart(docs), table(spark, sf_dir, "benchmark"))
    return _with_text(docs, found.where("n_words = 0 OR n_hit < n_words"), cut_spans("text", "spans"))


def without_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Put a mark in place of every credential."""
    return _with_text(docs, find_secrets(_apart(docs)), hide_secrets("text", "secrets"))


def token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, and the text that they decode to: ``doc_id, n_tokens, ids, text``."""
    return encode_and_decode(docs, tokenizer_path()).select("doc_id", F.size("ids").alias("n_tokens"), "ids", "text")


def _with_text(docs: DataFrame, found: DataFrame, text: Column) -> DataFrame:
    return _with(found.withColumn("text", text), docs, text=F.col("text"), n_chars=F.length("text"))


STAGES = [
    ("language ID", known_language),
    ("n-gram Jaccard join", one_of_similar),
    ("benchmark decontamination", without_benchmarks),
    ("secret scans", without_secrets),
    ("BPE encoding", token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; what each returns is written to the shared work folder."""
    docs, folder = table(spark, sf_dir, "documents"), work_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
