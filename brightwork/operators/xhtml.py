"""Strict XHTML link extraction, run on executors over Arrow batches.

This is the one place where rows pass through Python: Spark has no lenient,
non-failing strict-XML parser (``xpath`` raises on the first malformed page
and aborts the job), and a malformed page must drop only itself.  The parser
is the standard library's expat with no external-entity loading, which
tolerates undeclared entities such as ``&nbsp;`` exactly when the document
names an external DTD, and rejects them otherwise.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import md5
import xml.parsers.expat

import pyarrow as pa

DEFAULT_CONTAINER_ID = "bodycontent"

#: Pages that a task turns into Python objects at once; a batch of Arrow can hold many more.
PAGES_AT_ONCE = 100

PARSED_SCHEMA = "line_id bigint, page string, well_formed boolean, hrefs array<string>, html string"

#: Columns that follow where the pages' text is wanted too.
TEXT_SCHEMA = "text string, html_key string"

_ARROW_SCHEMA = pa.schema([
    pa.field("line_id", pa.int64()),
    pa.field("page", pa.string()),
    pa.field("well_formed", pa.bool_()),
    pa.field("hrefs", pa.list_(pa.string())),
    pa.field("html", pa.string()),
])
_ARROW_TEXT_FIELDS = [pa.field("text", pa.string()), pa.field("html_key", pa.string())]


def container_hrefs(html: str, container_id: str = DEFAULT_CONTAINER_ID,
                    pieces: list[str] | None = None) -> list[str] | None:
    """Hrefs of ``<a>`` elements inside the content container, or None if malformed.

    Before parsing, every ``' & '`` becomes ``'&amp;'``.  A container is a
    ``div`` (any case) whose attribute named exactly ``id`` equals
    ``container_id`` ignoring case; links are ``a`` elements (any case) with
    an attribute named exactly ``href``, at any depth inside a container, in
    document order.  A page without a container yields an empty list.

    The text inside containers is added to ``pieces`` where that list is given, with a space
    for every tag and every entity that is not declared; comments leave no trace.
    """
    text = html.replace(" & ", "&amp;")
    wanted = container_id.lower()
    hrefs: list[str] = []
    opened: list[bool] = []
    depth = 0

    def start(name: str, attrs: dict[str, str]) -> None:
        nonlocal depth
        lowered = name.lower()
        is_container = lowered == "div" and attrs.get("id", "").lower() == wanted and "id" in attrs
        opened.append(is_container)
        if is_container:
            depth += 1
        elif depth and lowered == "a" and "href" in attrs:
            hrefs.append(attrs["href"])
        add_text(" ")

    def end(_name: str) -> None:
        nonlocal depth
        add_text(" ")
        if opened.pop():
            depth -= 1

    def add_text(piece: str) -> None:
        if depth and pieces is not None:
            pieces.append(piece)

    parser = xml.parsers.expat.ParserCreate()
    parser.StartElementHandler = start
    parser.EndElementHandler = end
    if pieces is not None:
        parser.CharacterDataHandler = add_text
        parser.SkippedEntityHandler = lambda _name, _is_parameter: add_text(" ")
    try:
        parser.Parse(text, True)
    except (xml.parsers.expat.ExpatError, ValueError):
        return None
    return hrefs


def parse_batches(batches: Iterator[pa.RecordBatch],
                  container_id: str = DEFAULT_CONTAINER_ID, with_text: bool = False) -> Iterator[pa.RecordBatch]:
    """``mapInArrow`` body: (line_id, page, html) -> (line_id, page, well_formed, hrefs, html).

    ``with_text`` adds the containers' text and a hash of the page's source.  Pages leave a few at
    a time, so a task's memory does not grow with the number of pages in a batch.
    """
    schema = pa.schema([*_ARROW_SCHEMA, *_ARROW_TEXT_FIELDS]) if with_text else _ARROW_SCHEMA
    for page_batch in (batch.slice(at, PAGES_AT_ONCE) for batch in batches for at in range(0, len(batch), PAGES_AT_ONCE)):
        htmls = page_batch.column("html").to_pylist()
        texts = [[] if with_text else None for _ in htmls]
        found = [container_hrefs(h, container_id, text) if h is not None else None for h, text in zip(htmls, texts)]
        more = [pa.array([None if f is None else "".join(text) for f, text in zip(found, texts)], pa.string()),
                pa.array([None if h is None else md5(h.encode()).hexdigest() for h in htmls], pa.string())] if with_text else []
        yield pa.RecordBatch.from_arrays(
            [page_batch.column("line_id"), page_batch.column("page"),
             pa.array([f is not None for f in found], pa.bool_()),
             pa.array([f if f is not None else [] for f in found], pa.list_(pa.string())),
             pa.array([h if f is None else None for h, f in zip(htmls, found)], pa.string()), *more],
            schema=schema)
