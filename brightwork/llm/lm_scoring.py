"""Fluency of documents under a trigram model of the corpus itself, by stupid backoff.

A word scores its share among the words that follow its two predecessors in other documents;
where it never follows them there, a discounted share of those that follow the last one, and where
it never follows that either, a twice discounted share of all words.  Every word of the corpus
counts as itself.  Documents are dealt into blocks; a block asks for the counts of its distinct
words and pairs, by fingerprint, where a hash of the fingerprint sends them, and the totals come
back in the order in which they were asked for.  A trigram can only be in another document if both
its pairs are, so the block then asks for the counts of those trigrams alone.  So an n-gram,
however frequent, is sent once for each block.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from brightwork.llm.blocks import exchange, join_arrays, mix, partition_count, same_as_last, spread
from brightwork.llm.ngrams import FOLDED_SYMBOLS, NOT_SPACE, texts, word_fingerprints, words

BACKOFF = 0.4
ASKED = "block int, size int, part int, keys binary, times binary"


def score_fluency(documents: DataFrame) -> DataFrame:
    """Score every document by the trigrams of all other text: ``doc_id, n_words, n_seen, log10_score, mean_log10``.

    The model that scores a document counts all others, as if it had been taken out, so that a
    document does not vouch for itself, but copies of it do.  A word that no other document has
    counts as if one had it once.  ``n_seen`` counts the words found after the same predecessor
    elsewhere.  Words lie between ASCII white space, A-Z count as a-z.  ``documents`` needs
    ``doc_id`` and ``text``; other columns are ignored.  A document without words has score 0 and a
    null mean; rows that share a ``doc_id`` are scored as one document; rows without a ``doc_id``
    are left out.
    """
    spark = documents.sparkSession
    n = partition_count(spark)
    documents = documents.select(F.col("doc_id").cast("bigint"), "text").where(F.col("doc_id").isNotNull())
    blocks = documents.withColumn("block", _block(spark, n)).repartition(n, "block")
    told_schema = "block int, size int, part int, times binary"
    asked = blocks.groupBy("block").applyInArrow(lambda key, rows: _ask(key, rows, n), ASKED)
    told = exchange(asked, n, _tell, told_schema)
    longer = blocks.groupBy("block").cogroup(told.groupBy("block")).applyInArrow(
        lambda key, rows, told: _ask_longer(key, rows, told, n), ASKED)
    told = told.union(exchange(longer, n, _tell, told_schema))
    scores = blocks.groupBy("block").cogroup(told.groupBy("block")).applyInArrow(
        _score, "doc_id bigint, n_words bigint, n_seen bigint, log10_score double")
    return scores.withColumn("mean_log10", F.when(F.col("n_words") > 0, F.col("log10_score") / F.col("n_words")))


def _block(spark: SparkSession, n: int) -> Column:
    """A document's block: one of up to ``n`` numbers that Spark's hash sends to different partitions."""
    numbers = spark.range(20 * n).select(F.col("id").cast("int").alias("block"))
    chosen = {part: block for block, part in numbers.select("block", F.pmod(F.hash("block"), F.lit(n))).collect()}
    blocks = F.array(*(F.lit(chosen[part]) for part in sorted(chosen)))
    return F.element_at(blocks, F.pmod(F.xxhash64("doc_id"), F.lit(len(chosen))).cast("int") + 1)


def _packed(x: np.ndarray) -> bytes:
    """64-bit integers, all first bytes before all second ones: small numbers compress to little."""
    return x.view(np.uint8).reshape(-1, 8).T.tobytes()


def _unpacked(data: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(8, -1).T).view(np.uint64).ravel()


class Grams(NamedTuple):
    """The n-grams of one length in a block's documents, one for each place where they end."""

    doc: np.ndarray
    #: Distinct fingerprints, ascending, and how often the block has each.
    keys: np.ndarray
    times: np.ndarray
    #: For each place, the n-gram's place among the keys, and how often its own document has it.
    number: np.ndarray
    own: np.ndarray

    def elsewhere(self, totals: np.ndarray) -> np.ndarray:
        """How often other documents have the n-gram of each place, given the totals of the keys."""
        return totals[self.number] - self.own


def _count(found: np.ndarray, doc: np.ndarray) -> Grams:
    """``doc`` ascends."""
    order = np.argsort(found, kind="stable")
    ordered, owner = found[order], doc[order]
    new = ~same_as_last(ordered)
    first = np.flatnonzero(new)
    runs = np.flatnonzero(new | ~same_as_last(owner))
    number, own = np.empty(len(found), np.int64), np.empty(len(found), np.int64)
    number[order] = np.cumsum(new) - 1
    size = np.diff(np.r_[runs, len(found)])
    own[order] = np.repeat(size, size)
    return Grams(doc, ordered[first], np.diff(np.r_[first, len(found)]), number, own)


class Block:
    """The words of some documents, in order of ``doc_id``; a place is a word's number."""

    def __init__(self, rows: pa.Table):
        rows = rows.select(["doc_id", "text"]).sort_by("doc_id")
        found, first_row = [], 0
        for batch in rows.to_batches():
            for some in texts(batch.column("text")):
                own = words(some, NOT_SPACE)
                found.append((word_fingerprints(some, own, FOLDED_SYMBOLS),
                              np.repeat(np.arange(len(own.rows) - 1), np.diff(own.rows)) + some.first_row + first_row))
            first_row += len(batch)
        self.word, self.row = join_arrays(found, "u8", "i8")
        self.ids, doc = np.unique(rows.column("doc_id").to_numpy(), return_inverse=True)
        self.doc = doc[self.row]
        # Where pairs and trigrams end.
        self.second = np.flatnonzero(same_as_last(self.row))
        self.third = self.second[1:][np.diff(self.second) == 1]
        self.pair = np.zeros_like(self.word)
        self.pair[self.second] = mix(mix(self.word[self.second - 1]) + self.word[self.second])

    def words(self) -> Grams:
        return _count(self.word, self.doc)

    def pairs(self) -> Grams:
        return _count(self.pair[self.second], self.doc[self.second])

    def trigrams(self, pair_elsewhere: np.ndarray) -> tuple[Grams, np.ndarray]:
        """Trigrams that another document may have, and where they end, given the pairs of others for each place."""
        at = self.third[(pair_elsewhere[self.third] > 0) & (pair_elsewhere[self.third - 1] > 0)]
        return _count(mix(mix(self.pair[at - 1]) + self.word[at]), self.doc[at]), at

    def at_second(self, found: np.ndarray) -> np.ndarray:
        """What is known of pairs, for each place; 0 where no pair ends."""
        out = np.zeros(len(self.word), np.int64)
        out[self.second] = found
        return out


def _rows(key, size: int, keys: np.ndarray, times: np.ndarray, n: int) -> pa.Table:
    """Packed questions for the counts of ascending fingerprints, one row for each partition."""
    part = spread(keys, n)
    first = np.flatnonzero(~same_as_last(part))
    cut = lambda x: pa.array([_packed(x[a:b]) for a, b in zip(first, np.r_[first[1:], len(keys)])], pa.binary())
    steps = np.diff(keys, prepend=np.uint64(0))
    steps[first] = keys[first]
    numbers = lambda x: pa.array(np.full(len(first), x), pa.int32())
    return pa.table({"block": numbers(key[0].as_py()), "size": numbers(size), "part": pa.array(part[first], pa.int32()),
                     "keys": cut(steps), "times": cut(times)})


def _ask(key, rows: pa.Table, n: int) -> pa.Table:
    """Ask for the block's words and pairs; 0 stands for any word."""
    block = Block(rows)
    words, pairs = block.words(), block.pairs()
    return pa.concat_tables([_rows(key, 1, np.r_[np.uint64(0), words.keys], np.r_[len(block.word), words.times], n),
                             _rows(key, 2, pairs.keys, pairs.times, n)])


def _ask_longer(key, rows: pa.Table, told: pa.Table, n: int) -> pa.Table:
    """Ask for the block's trigrams whose pairs other documents have."""
    block = Block(rows)
    found, _ = block.trigrams(block.at_second(block.pairs().elsewhere(_totals(told, 2))))
    return _rows(key, 3, found.keys, found.times, n)


def _totals(told: pa.Table, size: int) -> np.ndarray:
    told = told.filter(pc.equal(told.column("size"), size)).sort_by("part").column("times").to_pylist()
    return np.concatenate([np.empty(0, np.int64), *(_unpacked(x).astype(np.int64) for x in told)])


def _tell(batches):
    """Answer every block with the totals of what it asked for, in its order."""
    asked, found = [], []
    for batch in batches:
        for *question, keys, times in zip(*(column.to_pylist() for column in batch.columns)):
            asked.append((question, len(keys) // 8))
            found.append((np.cumsum(_unpacked(keys), dtype=np.uint64), _unpacked(times)))
    keys, times = join_arrays(found, "u8", "u8")
    del found
    keys, number = np.unique(keys, return_inverse=True)
    totals, begin = np.bincount(number, times, len(keys)).astype(np.int64), 0
    for question, size in asked:
        yield pa.RecordBatch.from_arrays(
            [*(pa.array([x], pa.int32()) for x in question), pa.array([_packed(totals[number[begin:begin + size]])], pa.binary())],
            ["block", "size", "part", "times"])
        begin += size


def _score(rows: pa.Table, told: pa.Table) -> pa.Table:
    block, totals = Block(rows), _totals(told, 1)
    words = block.words()
    size = np.bincount(block.doc, minlength=len(block.ids))
    word = words.elsewhere(totals[1:])
    share = np.maximum(word, 1) / np.maximum(totals[:1] - size[block.doc], 1)
    pair = block.at_second(block.pairs().elsewhere(_totals(told, 2)))
    triple, (found, at) = np.zeros(len(pair), np.int64), block.trigrams(pair)
    triple[at] = found.elsewhere(_totals(told, 3))
    for ends, count, before in ((block.second, pair, word), (block.third, triple, pair)):
        share[ends] = np.where(count[ends] > 0, count[ends] / np.maximum(before[ends - 1], 1), BACKOFF * share[ends])
    return pa.table({"doc_id": block.ids, "n_words": size, "n_seen": np.bincount(block.doc, pair > 0, len(block.ids)).astype(np.int64),
                     "log10_score": np.bincount(block.doc, np.log10(np.minimum(share, 1)), len(block.ids))})
