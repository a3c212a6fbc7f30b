"""Credentials in texts: known forms, and values that would take long to guess.

Keys of known forms are found by patterns.  A value that stands where a password would
is judged by the cheapest way to guess it: the least costly division into common words,
dates, repeats, keyboard walks and stretches that must be tried character by character.
How common a word is comes from the corpus itself.  A placeholder is guessed at once; a value
that is not is a secret, however short.
"""

from __future__ import annotations

import re
from math import inf, log10

import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from brightwork.llm.blocks import add_columns
from brightwork.session import cut_lineage

#: Kinds in the order in which spans with one start are listed.
KINDS = ("assign", "access", "hex", "guess")
ASSIGN = re.compile(r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
HEX = re.compile(r"[0-9a-f]{16,}")
#: Where a credential may be given: a name for it, a sign, and a value without white space.
CONTEXT_FORM = (r"""(?:passw(?:or)?d|passphrase|passcode|pwd|secret|token|api[_-]?key|credentials?)["']?"""
                r"""\x20*[:=]\x20*["']?([^\s"'<>,;]+)""")
CONTEXT = re.compile("(?ai)" + CONTEXT_FORM)
#: What a text must hold for each pattern to be tried; found much faster.
HINTS = {"assign": r"(?i)(passw|secret|token|api_?key)[a-z]*[\"']?\x20*[:=]", "access": "AKIA", "hex": "[0-9a-f]{16}",
         "guess": r"(?i)(passw|passphrase|passcode|pwd|secret|token|api[_-]?key|credential)[a-z]*[\"']?\x20*[:=]"}
#: A guess counts as hard from ten to this power on.
HARD = 10.0

#: The least share of all words that a word of the guessing list has, so there are at most a million.
LEAST_SHARE = 1e-6
#: Words that guessing starts with, the most common first, and the power of ten of the guesses up to each.
COMMON = {word: log10(rank + 1) for rank, word in enumerate(
    "password admin letmein welcome monkey dragon master login hello qwerty secret test example sample changeme "
    "change default guest user root public private token key value your my the this here none null true false "
    "string placeholder dummy temp demo access api pass word iloveyou sunshine princess football baseball shadow "
    "michael superman batman trustno ninja azerty starwars freedom whatever summer winter spring autumn monday "
    "friday january october december love money server database service account system manager office company "
    "internet computer network security redacted removed hidden insert enter".split(), 1)}
#: Characters often put for letters.
LOOKALIKES = str.maketrans("@48301!$57", "aabeoiisst")
KEYBOARD = ("`1234567890-=", "qwertyuiop[]", "asdfghjkl;'", "zxcvbnm,./", "abcdefghijklmnopqrstuvwxyz")
WALKS = tuple(row[::step] for row in KEYBOARD for step in (1, -1))
#: Characters of the longest word, date or walk; only repeats may be longer parts of a value.
LONGEST = max(map(len, KEYBOARD))
DATE = re.compile(r"(?:(?:19|20)\d\d[-./]?(?:0?[1-9]|1[0-2])[-./]?(?:0?[1-9]|[12]\d|3[01])"
                  r"|(?:0?[1-9]|[12]\d|3[01])[-./]?(?:0?[1-9]|1[0-2])[-./]?(?:19|20)?\d\d|(?:19|20)\d\d)")


def word_costs(documents: DataFrame) -> dict[str, float]:
    """The words of all texts with the power of ten of the guesses that each takes: one over its share of all words.

    Values given as credentials are not counted, so that a leaked password does not vouch for itself.
    """
    text = F.regexp_replace("text", f"(?i){CONTEXT_FORM}", " ")
    counts = cut_lineage(documents.select(F.explode(F.regexp_extract_all(text, F.lit(r"\p{L}{3,}"), F.lit(0))).alias("word"))
                         .groupBy(F.lower("word").alias("word")).agg(F.count(F.lit(1)).alias("n")))
    total = counts.agg(F.sum("n")).first()[0] or 0
    listed = counts.where((F.length("word") <= LONGEST) & (F.col("n") >= total * LEAST_SHARE))
    found = listed.select("word", F.log10(total / F.col("n")).alias("cost")).toArrow()
    return dict(zip(found["word"].to_pylist(), found["cost"].to_pylist()))


def guess_cost(value: str, enough: float = inf, words: dict[str, float] = COMMON) -> float:
    """Power of ten of the guesses that the cheapest division of ``value`` takes, or some number from ``enough`` on.

    ``words`` are tried beside the passwords that are common everywhere.
    """
    lower = value.lower()
    plain = lower.translate(LOOKALIKES)
    least, repeat = [0.0], 0
    for end in range(1, len(value) + 1):
        if lower[end - 1:end] != lower[repeat:repeat + 1]:
            repeat = end - 1
        first = max(0, end - LONGEST)
        costs = []
        for start in range(first, end):
            cost = part_cost(value[start:end], lower[start:end], plain[start:end], words)
            # Every further part doubles the ways to put them together.
            costs.append(least[start] + cost + (log10(2) if start else 0))
        if repeat < first:
            costs.append(least[repeat] + log10(40 * (end - repeat)) + (log10(2) if repeat else 0))
        least.append(min(costs))
        # Every division of the whole value has a bound among the last ones, unless a repeat spans them.
        if repeat >= first and min(least[first:]) >= enough:
            return least[-1]
    return least[-1]


def _choices(part: str) -> int:
    """Characters to try for each place of ``part``, by the classes in use."""
    if part.isdigit() or len(part) == 1 and not part.isalnum():
        return 10  # a lone sign is mostly one of a few separators
    if part.isalpha() and (part.islower() or part.isupper()):
        return 26
    return 62 if part.isalnum() else 94


def part_cost(part: str, lower: str, plain: str, words: dict[str, float]) -> float:
    """Power of ten of the guesses for ``part`` as one piece; ``plain`` has letters for their lookalikes."""
    size = len(part)
    cost = size * log10(_choices(part)) + log10(2)
    for word, changes in ((lower, 0), (plain, size)):
        known = min(COMMON.get(word, inf), words.get(word, inf))
        cost = min(cost, known + (part != lower) * log10(size + 1) + log10(changes + 1))
    if size > 2:
        if lower == lower[0] * size:
            cost = min(cost, log10(40 * size))
        if any(lower in walk for walk in WALKS):
            cost = min(cost, log10(90 * size))
    if 4 <= size <= 10 and DATE.fullmatch(part):
        cost = min(cost, log10(120 if size == 4 else 365 * 120))
    return cost


class HardValues:
    """Tells whether a value is hard to guess, and remembers the short ones."""

    def __init__(self, words: dict[str, float], size: int = 100_000):
        self.words, self.size, self.known = words, size, {}

    def __contains__(self, value: str) -> bool:
        hard = self.known.get(value)
        if hard is None:
            hard = guess_cost(value, HARD, self.words) >= HARD
            # Long values are not worth the memory.
            if len(value) <= 64:
                if len(self.known) >= self.size:
                    self.known = {}
                self.known[value] = hard
        return hard


def secret_spans(text: str, hard: HardValues, tried: tuple[bool, ...] = (True,) * 4) -> list[tuple[int, int, int]]:
    """Start, kind (by its place in KINDS) and end of each secret, in characters."""
    found = []
    if tried[0]:
        found += [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 12]
    if tried[1]:
        found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text)]
    if tried[2]:
        found += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    if tried[3]:
        found += [(m.start(1), 3, m.end(1)) for m in CONTEXT.finditer(text) if m[1] in hard]
    return sorted(found)


def find_secrets(documents: DataFrame, words: dict[str, float] | None = None) -> DataFrame:
    """Add ``secrets`` to the documents: an array of ``kind, start, end`` for each span in ``text``.

    Spans count characters, without the one at ``end``.  Those of one kind do not overlap.
    A null text has none.  The column replaces any of the same name.  ``words`` are those of
    :func:`word_costs`, by default of ``documents`` themselves.
    """
    shared = documents.sparkSession.sparkContext.broadcast(word_costs(documents) if words is None else words)
    task = {}

    def scan(batch: pa.RecordBatch) -> list[pa.Array]:
        hard = task.setdefault("hard", HardValues(shared.value))
        text = batch.column("text").fill_null("")
        hints = [pc.match_substring_regex(text, HINTS[kind]).to_numpy(zero_copy_only=False) for kind in KINDS]
        found = [[{"kind": KINDS[kind], "start": start, "end": end} for start, kind, end in secret_spans(own.as_py(), hard, tried)]
                 if any(tried) else [] for own, tried in zip(text, zip(*hints))]
        return [pa.array(found, pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])))]

    return add_columns(documents, scan, "secrets array<struct<kind: string, start: int, end: int>>")


def hide_secrets(text: str, secrets: str, instead: str = "[secret]") -> Column:
    """The text column with ``instead`` in place of every stretch of secrets."""

    @F.pandas_udf("string")
    def hide(own: pd.Series, spans: pd.Series) -> pd.Series:
        return pd.Series([_hidden(a, b, instead) if b is not None and len(b) else a for a, b in zip(own, spans)], dtype=object)

    return hide(text, secrets)


def _hidden(text: str, spans, instead: str) -> str:
    parts, at = [], 0
    for span in sorted(spans, key=lambda x: x["start"]):
        if span["start"] >= at:
            parts += [text[at:span["start"]], instead]
        at = max(at, span["end"])
    return "".join([*parts, text[at:]])


def span_list(secrets: Column) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    return F.array_join(F.transform(secrets, lambda x: F.concat_ws(":", x.kind, x.start, x.end)), ",")
