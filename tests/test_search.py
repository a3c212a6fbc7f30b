"""The search index, against plain counting and pages written for the test."""

from __future__ import annotations

from collections import Counter, defaultdict
from math import isclose, log
from unicodedata import category

import pytest

from brightwork.operators.xhtml import container_hrefs
from brightwork.plans import link_jobs
from brightwork.plans import link_queries as lq

# Invented pages: text outside the container, nested containers, entities that are declared or not,
# words cut by tags and not by comments, marks and digits of other scripts, and a repeated line.
DUMP = [
    'A:<html>out<div id="bodyContent">Sea<b>side</b> sea<!-- x -->bed &#83;EA<div id="BODYCONTENT">in sea</div></div>out</html>',
    'A:<html>out<div id="bodyContent">Sea<b>side</b> sea<!-- x -->bed &#83;EA<div id="BODYCONTENT">in sea</div></div>out</html>',
    'A:<html><div id="bodyContent">sea, \u0967\u0968 cafe\u0301 x_y<a href="./B.html"/></div></html>',
    'B:<!DOCTYPE html SYSTEM "x.dtd"><html><div id="bodyContent">sea&nbsp;bed<![CDATA[s]]></div><div id="bodyContent">x</div></html>',
    'C:<html><p>sea</p></html>',
    'D:<html><div id="bodyContent">sea<br></div></html>',
    'E~F:<html><div id="bodyContent">sea</div></html>',
]
COUNTS = {("sea", "A"): 4, ("side", "A"): 1, ("seabed", "A"): 1, ("in", "A"): 1, ("\u0967\u0968", "A"): 1,
          ("cafe\u0301", "A"): 1, ("x", "A"): 1, ("y", "A"): 1, ("sea", "B"): 1, ("beds", "B"): 1, ("x", "B"): 1}


def test_index_of_a_small_dump(spark, scratch):
    with open(f"{scratch}/dump.txt", "w", encoding="utf-8") as file:
        file.write("\n".join(DUMP) + "\n")
    rows = link_jobs.search_index_job(spark, f"{scratch}/dump.txt", f"{scratch}/out").collect()
    assert {(r.word, r.page): r.n for r in rows} == COUNTS
    pages = Counter(word for word, _ in COUNTS)
    assert all(isclose(r.weight, r.n * log(3 / pages[r.word])) for r in rows)
    ranks = {r.page: r["rank"] for r in spark.read.parquet(f"{scratch}/out/ranks/snapshot").collect()}
    assert all(r["rank"] == ranks[r.page] for r in rows)


def test_a_word_on_every_page_has_no_weight(spark, scratch):
    with open(f"{scratch}/dump.txt", "w") as file:
        file.writelines(f'P{i}:<html><div id="bodyContent">{word} own{i}</div></html>\n' for i, word in enumerate(["The", "the", "THE"]))
    rows = link_jobs.search_index_job(spark, f"{scratch}/dump.txt", f"{scratch}/out").where("word = 'the'").collect()
    assert [(r.n, r.weight) for r in rows] == [(1, 0.0)] * 3


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_matches_plain_counting(spark, folder, request):
    data_dir = request.getfixturevalue(folder)
    lines = {r.line for r in spark.read.parquet(f"{data_dir}/page_dump.parquet").collect() if ":" in (r.line or "")}
    pages, counts = set(), defaultdict(Counter)
    for page, html in (line.split(":", 1) for line in lines):
        pieces = []
        if page and "~" not in page and container_hrefs(html, pieces=pieces) is not None:
            pages.add(page)
            text = "".join(c if category(c)[0] in "LM" or category(c) == "Nd" else " " for c in "".join(pieces))
            counts[page].update(word.lower() for word in text.split())
    on = Counter(word for found in counts.values() for word in found)
    found = {(r.word, r.page): (r.n, r.weight) for r in lq.page_search_index(spark, data_dir).collect()}
    assert {key: n for key, (n, _) in found.items()} == {(w, p): n for p, own in counts.items() for w, n in own.items()} != {}
    assert all(isclose(weight, n * log(len(pages) / on[word]), abs_tol=1e-12) for (word, _), (n, weight) in found.items())
