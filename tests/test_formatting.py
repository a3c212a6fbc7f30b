"""Java-style double text and form decoding."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from brightwork.functions import decode_form_or_raw, java_double_string
from brightwork.functions.scalars import format_java_double
from brightwork.operators.links import resolve_link


@pytest.mark.parametrize("value,text", [
    (70.0, "70.0"), (-12.75, "-12.75"), (0.000982, "9.82E-4"), (1e7, "1.0E7"),
    (9999999.0, "9999999.0"), (0.001, "0.001"), (1e23, "1.0E23"), (-0.0005, "-5.0E-4"),
    (123456.78901234567, "123456.78901234567"), (0.0, "0.0"), (1e-5, "1.0E-5"),
    (2.82879384806159e17, "2.82879384806159E17"),
])
def test_java_notation(value, text):
    assert format_java_double(value) == text
    assert float(text) == value


def test_java_notation_in_spark(spark):
    df = spark.createDataFrame([(70.0,), (None,), (0.000982,)], "v double")
    assert [r[0] for r in df.select(java_double_string("v")).collect()] == ["70.0", None, "9.82E-4"]


@pytest.mark.parametrize("href, decoded, name", [
    ("./Km%C2%B2.html", "./Km².html", "Km²"), ("./a+b.html", "./a b.html", "a b"), ("./a%2Fb.html", "./a/b.html", "b"),
    ("./a+100%.html", "./a+100%.html", "a+100%"), ("./a%E9.html", "./a\ufffd.html", "a\ufffd"),
    ("./%EF%BF%BD.html", "./\ufffd.html", "\ufffd"), ("./a%+ab.html", "./a\nb.html", "a\nb"), ("./%-1+.html", "./%-1+.html", "%-1+"),
    ("./x/a.html%0A", "./x/a.html\n", "a"), ("./x%0Ay/a.html", "./x\ny/a.html", "x\ny/a"), ("./x/a.html%0A%0A", "./x/a.html\n\n", ""),
    ("./a.html#b", "./a.html#b", ""), ("http://x/a.html", "http://x/a.html", ""), ("./a~b.html", "./a~b.html", ""),
    ("./~a/b.html", "./~a/b.html", "b"),
])
def test_links_are_decoded_and_reduced_to_a_name(spark, href, decoded, name):
    row = spark.createDataFrame([(href,)], "h string").select(decode_form_or_raw("h"), resolve_link(F.col("h"))).first()
    assert tuple(row) == (decoded, name)
