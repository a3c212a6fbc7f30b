"""Byte-pair encoding as a stream: tokens leave as soon as no further text can change them.

Merging pairs in the order of their ranks needs a whole word at once.  The same tokens
follow from a local rule: a sequence is right when every two neighbours are, that is,
when no merge crosses the border between them before both are complete.  So the last
token of every prefix of a word can be found from those of shorter prefixes.  A token
that comes later starts at most one longest token back; what the last tokens of all
prefixes since then agree on is stable and is emitted.  The longest token of the merge
list is thus all the lookahead that a word of any length needs.
"""

from __future__ import annotations

import codecs
import gc
import json
import os
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from itertools import chain
from math import inf

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brightwork.llm.known_words import KnownWords

#: Contractions, then letters, digits or other signs with one leading space, then white space.
WORD = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: Characters of a text that are split into words at once.
BLOCK_CHARS = 1 << 20
#: Rows that are encoded or decoded at once.
BATCH_ROWS = 1_000
#: Encoded words, and pairs of tokens that can be neighbours, that a task remembers, twice as many at most.
KNOWN_WORDS = 100_000
#: Where a text can be cut into words without a look at the rest: before a space, and between a letter and a sentence mark.
CUT = "\0"
SPACE = r"\s\x0b\x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}"
#: Texts in which a space within white space belongs to what is before it, or that hold the sign for a cut.
UNCUT = rf"[{SPACE}] ([{SPACE}]|$)|\x00"
TOKENIZER_FILE = "byte_bpe_50k.json"


def tokenizer_path(folder: str | None = None) -> str:
    """The byte-level tokenizer's file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def byte_characters() -> dict[str, int]:
    """The characters that stand for bytes in byte-level vocabularies: visible Latin-1 for itself, the rest from U+0100."""
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in set(visible)]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}


class Decoder:
    """The bytes of each token of a byte-level tokenizer."""

    def __init__(self, tokenizer: str):
        described, as_byte = json.loads(tokenizer), byte_characters()
        self.special = {x["content"]: x["id"] for x in described["added_tokens"]}
        self.pieces = {i: bytes(as_byte[c] for c in piece) for piece, i in described["model"]["vocab"].items()
                       if piece not in self.special} | {i: x.encode() for x, i in self.special.items()}

    def decode(self, ids: np.ndarray) -> str:
        """The text of ``ids``; bytes that are no UTF-8 become U+FFFD."""
        decoder = codecs.getincrementaldecoder("utf-8")("replace")
        found = [decoder.decode(b"".join(map(self.pieces.__getitem__, ids[i:i + BLOCK_CHARS].tolist())))
                 for i in range(0, len(ids), BLOCK_CHARS)]
        return "".join([*found, decoder.decode(b"", True)])

    def texts(self, lists: pa.ListArray) -> pa.Array:
        """The text of each list of ids; null ids give an empty text."""
        none = np.empty(0, np.int32)
        return pa.array([self.decode(ids.values.to_numpy() if ids.is_valid else none) for ids in lists], pa.string())


class Encoder(Decoder):
    """A byte-level tokenizer, with the encoded words that were seen last."""

    def __init__(self, tokenizer: str):
        super().__init__(tokenizer)
        described = json.loads(tokenizer)
        vocabulary = described["model"]["vocab"]
        self.ids = {piece: i for i, piece in self.pieces.items() if i not in self.special.values()}
        self.split = regex.compile("|".join(map(regex.escape, sorted(self.special, key=len, reverse=True))))
        self.merges, self.made = {}, {}
        for rank, pair in enumerate(described["model"]["merges"]):
            left, right = pair if isinstance(pair, list) else pair.split(" ")
            left, right = vocabulary[left], vocabulary[right]
            self.merges[left << 32 | right] = rank
            self.made.setdefault(self.ids[self.pieces[left] + self.pieces[right]], (rank, left, right))
        self.lookahead = max(map(len, self.ids))
        self.sizes = {i: len(piece) for i, piece in self.pieces.items()}
        # Every end of a token, with the id if it is a token itself, or else -1.
        self.endings = {piece[i:]: -1 for piece in self.ids for i in range(1, len(piece))} | self.ids
        self.ending, self.opening = self._edges(2), self._edges(1)
        self.neighbours: dict[int, bool] = {}
        self.known = KnownWords(self._encode_words, KNOWN_WORDS)
        # The word in hand, the last token of its prefixes where known, and where what is left of it begins.
        self.word, self.last, self.floor = b"", {0: -1}, 0

    def _encode_words(self, texts: list[str]) -> list[np.ndarray]:
        """Ids of some short texts, or special tokens; in order, so that each word goes on from what it shares with the last."""
        if len(self.neighbours) > 10 * KNOWN_WORDS:
            self.neighbours.clear()
        own = [(text,) if text in self.special else split_words(text) for text in texts]
        found = {word: (self.special[word],) if word in self.special else tuple(self.stream(word.encode()))
                 for word in sorted(set(chain.from_iterable(own)))}
        return [np.fromiter(chain.from_iterable(map(found.__getitem__, words)), np.int32) for words in own]

    def stream(self, word: bytes) -> list[int]:
        """Tokens of one word; what is stable leaves, and only the rest is looked at again."""
        size, longest, found = len(word), self.lookahead, []
        same = _shared_length(self.word, word)
        self.last = {end: token for end, token in self.last.items() if end <= same}
        self.word, self.floor = word, 0
        for end in range(longest, size, longest):
            for near in range(end - longest + 1, end + 1):
                self._last_token(near)
            stable = self._stable(end)
            found += self._path(stable)
            # The token before the cut stays, as the neighbour of what follows.
            self.last = {at: token for at, token in self.last.items() if at >= stable}
            self.floor = stable
        self._last_token(size)
        found += self._path(size)
        if self.floor:
            self.word, self.last = b"", {0: -1}
        return found

    def _last_token(self, end: int) -> int:
        """The token that ends at ``end`` when the word up to there is encoded; kept in ``last``."""
        last = self.last
        if end in last:
            return last[end]
        word, endings, neighbours, options = self.word, self.endings, self.neighbours, []
        for begin in range(end - 1, self.floor - 1, -1):
            token = endings.get(word[begin:end])
            if token is None:
                break
            if token >= 0:
                options.append((begin, token))
        for begin, token in reversed(options):
            before = last[begin] if begin in last else self._last_token(begin)
            pair = before << 32 | token
            fits = neighbours.get(pair)
            if fits is None:
                fits = neighbours[pair] = self.fits(before, token)
            if fits:
                last[end] = token
                return token
        raise ValueError("the vocabulary has no token for a byte")

    def _path(self, end: int) -> list[int]:
        found, last, sizes = [], self.last, self.sizes
        while end > self.floor:
            found.append(last[end])
            end -= sizes[last[end]]
        return found[::-1]

    def _stable(self, end: int) -> int:
        """The furthest border that the tokens of all prefixes within the lookahead go through."""
        ends = set(range(end - self.lookahead + 1, end + 1))
        while len(ends) > 1:
            furthest = max(ends)
            ends.remove(furthest)
            ends.add(furthest - self.sizes[self.last[furthest]])
        return ends.pop()

    def fits(self, left: int, right: int) -> bool:
        """Whether ``right`` can follow ``left``: no merge crosses their border."""
        return left < 0 or self._apart(self.ending[left], self.opening[right])

    def _edges(self, side: int) -> dict[int, list[tuple[int, float]]]:
        """The tokens at one side of each token while it is built, each with the rank at which it is merged on."""
        found = {}
        for token in self.pieces:
            steps, until, at = [], inf, token
            while at in self.made:
                steps.append((at, until))
                until, at = self.made[at][0], self.made[at][side]
            found[token] = [(at, until), *reversed(steps)]
        return found

    def _apart(self, left: list[tuple[int, float]], right: list[tuple[int, float]]) -> bool:
        i = j = 0
        while True:
            (a, a_until), (b, b_until) = left[i], right[j]
            crossing = self.merges.get(a << 32 | b, inf)
            # Of equal merges the leftmost comes first.
            if crossing < a_until and crossing <= b_until:
                return False
            if a_until <= b_until:
                if a_until == inf:
                    return True
                i += 1
            else:
                j += 1

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all texts, joined, and where each text's begin; nulls are empty."""
        sizes = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False))
        found, at = [(np.empty(0, np.int32), np.zeros(1, np.int64))], 0
        while at < len(texts):
            end = max(at + 1, int(np.searchsorted(sizes, (sizes[at - 1] if at else 0) + 4 * BLOCK_CHARS, "right")))
            found.append(self.known.join(self._cut(texts.slice(at, end - at).fill_null(""))))
            at = end
        begins = np.cumsum([0, *(len(ids) for ids, _ in found)])
        return np.concatenate([ids for ids, _ in found]), np.concatenate(
            [found[0][1], *(bounds[1:] + begin for (_, bounds), begin in zip(found[1:], begins[1:]))])

    def _cut(self, texts: pa.Array) -> pa.ListArray:
        """Each text in short parts whose tokens do not depend on each other."""
        marked = pc.replace_substring_regex(pc.replace_substring(texts, " ", CUT + " "), r"(\pL)([.,;:!?])", rf"\1{CUT}\2")
        parts = pc.split_pattern(marked, CUT)
        whole = pc.match_substring_regex(texts, UNCUT)
        for special in self.special:
            whole = pc.or_(whole, pc.match_substring(texts, special))
        whole = np.flatnonzero(whole.to_numpy(zero_copy_only=False))
        if not len(whole):
            return parts
        words = pa.array([self._words(texts[int(i)].as_py()) for i in whole], parts.type)
        order = np.arange(len(texts))
        order[whole] = len(texts) + np.arange(len(whole))
        return pa.concat_arrays([parts, words]).take(pa.array(order))

    def _words(self, text: str) -> list[str]:
        if not any(special in text for special in self.special):
            return split_words(text)
        found, at = [], 0
        for special in self.split.finditer(text):
            found += [split_words(text[at:special.start()]), (special.group(),)]
            at = special.end()
        return list(chain(*found, split_words(text[at:])))


def _shared_length(a: bytes, b: bytes) -> int:
    for i, (x, y) in enumerate(zip(a, b)):
        if x != y:
            return i
    return min(len(a), len(b))


def split_words(text: str, block: int = BLOCK_CHARS) -> list[str]:
    """Words of a text, block by block; those near a block's end are read again with what follows."""
    words, at, size = [], 0, block
    while at + size < len(text):
        found, end = WORD.findall(text, at, at + size), at + size
        while found and end > at + size - 4:
            end -= len(found.pop())
        words += found
        # A word longer than the block needs a longer one.
        at, size = end, block if found else 2 * size
    return words + WORD.findall(text, at)


@contextmanager
def _loaded(kind: type, tokenizer: str) -> Iterator[Decoder]:
    """An encoder or decoder for one task.

    A worker process lives on for tasks of any kind, so its tables and known words are given up at the end.
    """
    decoder = kind(tokenizer)
    # The garbage collector need not go through the tables again and again.
    gc.freeze()
    try:
        yield decoder
    finally:
        gc.unfreeze()
        vars(decoder).clear()


def _slices(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Smaller batches, as texts and their ids take much room beside each other."""
    return (batch.slice(at, BATCH_ROWS) for batch in batches for at in range(0, len(batch), BATCH_ROWS))


def _shared(spark: SparkSession, path: str):
    with open(path, encoding="utf-8") as file:
        return spark.sparkContext.broadcast(file.read())


def encode_texts(documents: DataFrame, path: str) -> DataFrame:
    """Token ids of each text by the byte-level tokenizer file at ``path``: ``doc_id, ids array<int>``.

    Special tokens of the file are recognised in the texts and never added.  ``documents``
    needs ``doc_id`` and ``text``; other columns are ignored.  A null or empty text has no ids.
    """
    return _encoded(documents, path, False)


def encode_and_decode(documents: DataFrame, path: str) -> DataFrame:
    """:func:`encode_texts` with the text that the ids decode to: ``doc_id, ids, text``.

    One Python worker does both, so an executor holds the tokenizer's tables once for each of its
    tasks, not twice as with :func:`decode_ids` after :func:`encode_texts`.
    """
    return _encoded(documents, path, True)


def _encoded(documents: DataFrame, path: str, back: bool) -> DataFrame:
    tokenizer = _shared(documents.sparkSession, path)
    kind = documents.schema["doc_id"].dataType.simpleString()
    names = ["doc_id", "ids", "text"] if back else ["doc_id", "ids"]

    def encode(batches):
        with _loaded(Encoder, tokenizer.value) as encoder:
            for batch in _slices(batches):
                ids, bounds = encoder.encode(batch.column("text"))
                lists = pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(ids))
                columns = [batch.column("doc_id"), lists]
                yield pa.RecordBatch.from_arrays([*columns, encoder.texts(lists)] if back else columns, names)

    schema = f"doc_id {kind}, ids array<int>" + (", text string" if back else "")
    return documents.select("doc_id", "text").mapInArrow(encode, schema)


def decode_ids(encoded: DataFrame, path: str) -> DataFrame:
    """Texts of ``ids``, special tokens included: ``doc_id, ids, text``; null ids give an empty text."""
    tokenizer = _shared(encoded.sparkSession, path)
    kind = encoded.schema["doc_id"].dataType.simpleString()

    def decode(batches):
        with _loaded(Decoder, tokenizer.value) as decoder:
            for batch in _slices(batches):
                yield pa.RecordBatch.from_arrays([*batch.columns, decoder.texts(batch.column("ids"))], ["doc_id", "ids", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(decode, f"doc_id {kind}, ids array<int>, text string")


def ids_digest(ids: str):
    """SHA-256 of the decimal ids joined by commas."""
    return F.sha2(F.array_join(F.col(ids).cast("array<string>"), ","), 256)
