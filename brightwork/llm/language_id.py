"""Language identification by word pieces, summed over all ways to cut a word into pieces.

Each language has a probability for every piece of a fixed public vocabulary.  A word's
probability in a language is the sum over all its segmentations, which a forward pass
over the word finds; a text's is the product over its words.  Training weighs each piece
by its share in those segmentations (expectation-maximisation), so no segmentation has to
be chosen.  All distinct words of a batch are worked on at once.
"""

from __future__ import annotations

import base64
import os
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brightwork.llm.blocks import add_columns
from brightwork.llm.ngrams import (FOLDED_SYMBOLS, Texts, between, fingerprints, ranges, running_sums, texts,
                                   words)

#: ASCII letters and every byte of a character beyond ASCII.
LETTERS = np.zeros(256, bool)
LETTERS[[*range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True
#: Longer words are scored in pieces of so many bytes; longer vocabulary pieces are left out.
WORD_BYTES, PIECE_BYTES = 48, 12
#: Keeps the probability of a long word within the range of a double; every segmentation gets the same factor.
BYTE_FACTOR = 1000.0
#: Distinct words that are scored at once; each takes a few thousand bytes meanwhile.
WORDS_AT_ONCE = 4_096

UNKNOWN = "und"
#: Labelled rows that a model is fitted on, about; all of them where there are fewer.
TRAINING_ROWS = 8_000
VOCABULARY_FILE = "byte_bpe_multi_50k.tiktoken"


class Model(NamedTuple):
    pieces: np.ndarray  # fingerprints of all pieces and their beginnings, ascending
    whole: np.ndarray  # which of them are pieces
    languages: list[str]
    probabilities: np.ndarray  # by piece and language


def vocabulary_path(folder: str | None = None) -> str:
    """The many-language vocabulary in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)


def read_pieces(path: str) -> Model:
    """The vocabulary's pieces of letters, in lower case and without leading spaces, as a model of no language."""
    with open(path, "rb") as file:
        pieces = {base64.b64decode(line.split()[0]).strip(b" ").lower() for line in file}
    pieces |= {bytes([b]) for b in np.flatnonzero(LETTERS)}
    pieces = {x for x in pieces if 0 < len(x) <= PIECE_BYTES and LETTERS[list(x)].all()}
    texts_ = sorted({x[:i] for x in pieces for i in range(1, len(x) + 1)})
    ends = np.cumsum([len(x) for x in texts_])
    keys = fingerprints(FOLDED_SYMBOLS[np.frombuffer(b"".join(texts_), np.uint8)], np.r_[0, ends[:-1]], ends)
    order = np.argsort(keys)
    return Model(keys[order], np.array([x in pieces for x in texts_])[order], [], np.empty((len(keys), 0)))


def fit_languages(labelled: DataFrame, path: str, rounds: int = 2, rows: int = TRAINING_ROWS) -> Model:
    """Fit piece probabilities to ``text`` by ``lang`` with the vocabulary file at ``path``.

    Uses the rows of ``labelled(doc_id, text, lang)`` with both values, or about ``rows`` of
    them, picked by a hash of ``doc_id``.  Languages without letters in their texts, and an
    empty table, give a model without them.
    """
    labelled = labelled.select("doc_id", "text", F.col("lang").cast("string")).where("lang IS NOT NULL AND text IS NOT NULL")
    share = rows / max(labelled.count(), rows)
    chosen = labelled.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < int(share * (1 << 20)))
    spark, model = labelled.sparkSession, read_pieces(path)
    for _ in range(rounds):
        now = spark.sparkContext.broadcast(model)
        counts = (chosen.mapInArrow(lambda batches, now=now: _expected(batches, now.value), "lang string, piece int, n double")
                  .groupBy("lang", "piece").agg(F.sum("n").alias("n")).toArrow().combine_chunks())
        languages = sorted(set(counts.column("lang").to_pylist()))
        if not languages:
            return model
        column = np.searchsorted(languages, counts.column("lang").to_numpy(zero_copy_only=False).astype(str))
        table = np.where(model.whole[:, None], 0.1, np.zeros(len(languages)))
        table[counts.column("piece").to_numpy(), column] += counts.column("n").to_numpy()
        model = model._replace(languages=languages, probabilities=table / table.sum(axis=0))
    return model


def identify_languages(documents: DataFrame, model: Model) -> DataFrame:
    """Add the most probable language of each whole ``text``: ``lang_pred`` and ``score``.

    ``score`` is the language's share of the probabilities of all languages.  A text that is
    null or has no letter is ``und`` with score 0; so is every text if the model knows no
    language.  The two columns replace any of the same names.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)
    return add_columns(documents, lambda batch: _identify(batch, shared.value), "lang_pred string, score double")


class Distinct(NamedTuple):
    """The distinct words of some texts: each text's words as numbers, and the words' bytes."""

    rows: np.ndarray
    number: np.ndarray
    symbols: np.ndarray  # by word and byte, mixed; 0 after the end
    sizes: np.ndarray


def _distinct(some: Texts) -> Distinct:
    own = words(some, LETTERS)
    # Cut long words into pieces of at most WORD_BYTES.
    sizes = own.ends - own.starts
    cuts = -(-sizes // WORD_BYTES)
    starts = np.repeat(own.starts, cuts) + WORD_BYTES * ranges(np.zeros(len(cuts), np.int64), cuts)
    ends = np.minimum(starts + WORD_BYTES, np.repeat(own.ends, cuts))
    rows = np.r_[0, np.cumsum(cuts)][own.rows]
    symbols = FOLDED_SYMBOLS[some.data]
    _, first, number = np.unique(fingerprints(symbols, starts, ends), return_index=True, return_inverse=True)
    starts, sizes = starts[first], (ends - starts)[first]
    at = starts[:, None] + np.arange(max(sizes, default=0))
    inside = np.arange(at.shape[1]) < sizes[:, None]
    return Distinct(rows, number, np.where(inside, np.r_[symbols, [np.uint64(0)]][np.minimum(at, len(symbols))], np.uint64(0)), sizes)


def _piece_numbers(own: Distinct, pieces: np.ndarray) -> dict[tuple[int, int], tuple[np.ndarray, np.ndarray]]:
    """For each start and length, the words that have a piece or the beginning of one there, and its number."""
    found, width = {}, own.symbols.shape[1]
    sums = running_sums(own.symbols.ravel())
    for start in range(width):
        which = np.flatnonzero(own.sizes > start)
        for length in range(1, PIECE_BYTES + 1):
            which = which[own.sizes[which] >= start + length]
            begin = which * width + start
            keys = between(sums, begin, begin + length)
            place = np.minimum(np.searchsorted(pieces, keys), len(pieces) - 1)
            known = pieces[place] == keys
            # What no piece begins with, no longer one does.
            which = which[known]
            if not len(which):
                break
            found[start, length] = which, place[known]
    return found


def _forward(own: Distinct, found: dict, probabilities: np.ndarray) -> np.ndarray:
    """Probability of every prefix of every word, by length, word and language."""
    width = own.symbols.shape[1]
    sums = np.zeros((width + 1, len(own.sizes), probabilities.shape[1]))
    sums[0] = 1
    for (start, length), (which, piece) in found.items():
        sums[start + length, which] += sums[start, which] * probabilities[piece] * BYTE_FACTOR ** length
    return sums


def _expected(batches, model: Model):
    """How often each piece is expected in the texts of each language."""
    for batch in batches:
        langs = np.array(batch.column("lang").to_pylist(), dtype=object)
        for some in texts(batch.column("text")):
            own = _distinct(some)
            found = _piece_numbers(own, model.pieces)
            row = np.repeat(np.arange(len(own.rows) - 1), np.diff(own.rows))
            lang = langs[some.first_row:some.first_row + len(own.rows) - 1]
            for name in sorted(set(lang)):
                times = np.bincount(own.number[np.repeat(lang == name, np.diff(own.rows))], minlength=len(own.sizes))
                if name in model.languages:
                    probabilities = model.probabilities[:, [model.languages.index(name)]]
                else:
                    probabilities = (model.whole / model.whole.sum())[:, None]
                counts = _shares(own, found, probabilities, times, len(model.pieces))
                piece = np.flatnonzero(counts)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([name] * len(piece), pa.string()), pa.array(piece.astype(np.int32)), pa.array(counts[piece])],
                    ["lang", "piece", "n"])


def _shares(own: Distinct, found: dict, probabilities: np.ndarray, times: np.ndarray, size: int) -> np.ndarray:
    sums = _forward(own, found, probabilities)[:, :, 0]
    whole = sums[own.sizes, np.arange(len(own.sizes))]
    rest = np.zeros_like(sums)
    rest[own.sizes, np.arange(len(own.sizes))] = times / np.where(whole > 0, whole, 1)
    counts = np.zeros(size)
    for (start, length), (which, piece) in sorted(found.items(), reverse=True):
        share = probabilities[piece, 0] * BYTE_FACTOR ** length * rest[start + length, which]
        rest[start, which] += share
        counts += np.bincount(piece, share * sums[start, which], size)
    return counts


def _whole_words(own: Distinct, model: Model) -> np.ndarray:
    """Logarithm of each word's probability in each language."""
    sums = _forward(own, _piece_numbers(own, model.pieces), model.probabilities)
    return np.log(np.maximum(sums[own.sizes, np.arange(len(own.sizes))], 1e-300))


def _identify(batch: pa.RecordBatch, model: Model) -> list[pa.Array]:
    if not model.languages:
        return [pa.array([UNKNOWN] * len(batch), pa.string()), pa.array(np.zeros(len(batch)))]
    best, score = [np.empty(0, np.int64)], [np.empty(0)]
    for some in texts(batch.column("text")):
        own = _distinct(some)
        whole = np.concatenate([_whole_words(own._replace(symbols=own.symbols[at:at + WORDS_AT_ONCE], sizes=own.sizes[at:at + WORDS_AT_ONCE]), model)
                                for at in range(0, max(len(own.sizes), 1), WORDS_AT_ONCE)])
        sums = np.concatenate([np.zeros((1, len(model.languages))), np.cumsum(whole[own.number], axis=0)])
        total = sums[own.rows[1:]] - sums[own.rows[:-1]]
        best.append(total.argmax(axis=1))
        score.append(1 / np.exp(total - total.max(axis=1, keepdims=True)).sum(axis=1))
    known = np.array([any(map(str.isalpha, text.as_py() or "")) for text in batch.column("text")], bool)
    names = np.array([*model.languages, UNKNOWN], dtype=object)[np.where(known, np.concatenate(best), -1)]
    return [pa.array(names, pa.string()), pa.array(np.where(known, np.concatenate(score), 0.0))]
