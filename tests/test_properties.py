"""Property tests: generated inputs against plain-Python brute force."""

from __future__ import annotations

import re
from collections import Counter

from hypothesis import given, settings
from hypothesis import strategies as st

from brightwork.functions.scalars import format_java_double
from brightwork.operators import climate, wordcount

SEPARATORS = " \t\n\r\f"
ALPHABET = st.sampled_from(list("aAb.,!") + list(SEPARATORS) + ["\u00e9", "\u0301", "\u00a0", "\u2003"])


@settings(max_examples=200, deadline=None)
@given(st.floats(allow_nan=False, allow_infinity=False))
def test_java_double_text_round_trips_with_shortest_digits(x):
    text = format_java_double(x)
    assert float(text) == x
    mantissa = text.split("E")[0].lstrip("-").replace(".", "").strip("0") or "0"
    shortest = repr(abs(x)).split("e")[0].replace(".", "").strip("0") or "0"
    assert len(mantissa) == len(shortest)
    exponent = int(text.split("E")[1]) if "E" in text else None
    if x != 0 and (abs(x) < 1e-3 or abs(x) >= 1e7):
        assert exponent is not None
    else:
        assert exponent is None and "." in text


@settings(max_examples=15, deadline=None)
@given(st.lists(st.text(ALPHABET, max_size=40), max_size=30))
def test_word_count_matches_python(spark, lines):
    df = spark.createDataFrame([(i, line) for i, line in enumerate(lines)], "line_id bigint, line string")
    want = Counter(t for line in lines for t in re.split("[ \t\n\r\f]+", line) if t)
    got = {r.word: r.n for r in wordcount.word_count(df).collect()}
    assert got == dict(want)
    totals = wordcount.corpus_totals(df).collect()[0]
    assert tuple(totals) == (len(lines), sum(want.values()), len(want))


def test_repartitioning_changes_nothing(spark, mid_dir):
    obs = spark.read.parquet(f"{mid_dir}/weather_obs.parquet")
    base = sorted(tuple(r) for r in climate.station_means(obs).collect())
    shuffled = sorted(tuple(r) for r in climate.station_means(obs.repartition(13)).collect())
    assert base == shuffled
    series = sorted((r.station_id, [tuple(e) for e in r.series])
                    for r in climate.station_series(climate.yearly_means(obs.repartition(5))).collect())
    again = sorted((r.station_id, [tuple(e) for e in r.series])
                   for r in climate.station_series(climate.yearly_means(obs)).collect())
    assert series == again


def _form_decode_or_raw(text: str) -> str:
    """Form decoding; the raw text if any escape is no number or a negative one."""
    def decoded(run: re.Match) -> str:
        return bytes(int(pair, 16) for pair in run.group()[1:].replace("%", " ").split(" ")).decode("utf-8", "replace")

    escape = "%(?:[0-9A-Fa-f]{2}|[+][0-9A-Fa-f]|-0)"
    if "%" in re.sub(escape, "", text):
        return text
    return re.sub(f"(?:{escape})+|[+]", lambda run: " " if run.group() == "+" else decoded(run), text)


HREF_PIECES = st.sampled_from(["a", "B", "+", "%", "%2", "%41", "%2F", "%C2%B2", "%FF", "%e2%82%ac",
                               "%E2%82", "%+a", "%-1", "%-0", "~", "/", ".", "\u00e9"])


@settings(max_examples=25, deadline=None)
@given(st.lists(st.lists(HREF_PIECES, max_size=8).map("".join), min_size=1, max_size=40))
def test_form_decoding_matches_python(spark, hrefs):
    from brightwork.functions import decode_form_or_raw

    df = spark.createDataFrame([(h,) for h in hrefs], "h string")
    got = [r[0] for r in df.select(decode_form_or_raw("h")).collect()]
    assert got == [_form_decode_or_raw(h) for h in hrefs]


PATH_PIECES = st.sampled_from([".", "./", "../", "/", "a", "~", ".html", "html", "#x", "\n", "\r\n", "\u2028", " ", "%"])


@settings(max_examples=10, deadline=None)
@given(st.lists(st.lists(PATH_PIECES, max_size=8).map("".join), min_size=1, max_size=40))
def test_link_pattern_matches_python(spark, paths):
    from pyspark.sql import functions as F

    from brightwork.operators.links import LINK_PATTERN

    df = spark.createDataFrame([(p,) for p in paths], "p string")
    got = [r[0] for r in df.select(F.regexp_extract("p", LINK_PATTERN, 1)).collect()]
    want = []
    for p in paths:
        m = re.fullmatch(r"\.[^\n\r\x85\u2028\u2029]*/([^~]+)\.html(\r\n|[\n\r\x85\u2028\u2029])?", p)
        want.append(m.group(1) if m else "")
    assert got == want
