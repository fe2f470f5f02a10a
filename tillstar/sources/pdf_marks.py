"""Extract text runs and horizontal rules, with their page coordinates, from a PDF.

This is the only step of table extraction that Spark's built-ins can't do. It supports upright text
in single-byte fonts, in plain or deflated content streams, and assumes pages are stored in order.
"""

import codecs
import re
import sys
import zlib
from collections.abc import Iterator
from typing import NamedTuple

from pyspark import cloudpickle

# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_OBJECT_PATTERN = re.compile(
    rb"(\d+)\s+\d+\s+obj\b(.*?)(?:stream\r?\n(.*?)endstream\s*)?endobj"
    rb"(?=\s+(?:\d+\s+\d+\s+obj|xref|trailer|startxref|%))",
    re.S,
)
_TOKEN_PATTERN = re.compile(
    rb"\((?P<literal>(?:\\.|[^\\()]|\([^()]*\))*)\)|<(?P<hex>[\dA-Fa-f\s]*)>|(?P<name>/[\w+.-]*)"
    rb"|(?P<number>[-+]?[\d.]+)|(?P<operator>[A-Za-z*'\"]+)",
    re.S,
)
_ESCAPE_PATTERN = re.compile(rb"\\(?:([0-7]{1,3}|[nrtbf])|\r?\n|(.))", re.S)

# A text array adjustment below this value, in thousandths of the font size, counts as a space.
_WORD_GAP_THRESHOLD = -200


class PageElement(NamedTuple):
    """A text run starting at ``(x, y)``, or a horizontal rule at ``y`` if ``text`` is None."""

    page_number: int
    x: float
    y: float
    size: float
    text: str | None


def _iter_page_contents(body: bytes) -> Iterator[bytes]:
    objects = {
        object_id: (entries, stream)
        for object_id, entries, stream in _OBJECT_PATTERN.findall(body)
    }
    pages = [
        entries
        for entries, _ in objects.values()
        if re.search(rb"/Type\s*/Page\b", entries)
    ]
    if not pages and b"/ObjStm" in body:
        raise ValueError("The pages are packed into object streams.")
    for page in pages:
        contents_match = re.search(rb"/Contents\s*(\[.*?\]|\d+\s+\d+\s+R)", page, re.S)
        streams = [
            objects[ref]
            for ref in re.findall(
                rb"(\d+)\s+\d+\s+R", contents_match[1] if contents_match else b""
            )
        ]
        yield b"\n".join(
            zlib.decompress(data) if b"/Filter" in entries else data
            for entries, data in streams
        )


def _decode_escape(escape: re.Match) -> bytes:
    return codecs.escape_decode(escape[0])[0] if escape[1] else escape[2] or b""


def _parse_instructions(content: bytes) -> Iterator[tuple[str, list]]:
    operands: list = []
    for token in _TOKEN_PATTERN.finditer(content):
        value = token[token.lastgroup]
        if token.lastgroup == "operator":
            yield value.decode(), operands
            operands = []
        elif token.lastgroup == "number":
            operands.append(float(value))
        elif token.lastgroup == "literal":
            operands.append(
                _ESCAPE_PATTERN.sub(_decode_escape, value).decode("latin-1")
            )
        elif token.lastgroup == "hex":
            operands.append(bytes.fromhex(value.decode()).decode("latin-1"))


class _Placement(NamedTuple):
    """A transform with per-axis scale and translation, which is sufficient for upright content."""

    width: float = 1.0
    height: float = 1.0
    x: float = 0.0
    y: float = 0.0

    def point(self, x: float, y: float) -> tuple[float, float]:
        return self.x + x * self.width, self.y + y * self.height

    def inner(self, width: float, height: float, x: float, y: float) -> "_Placement":
        return _Placement(self.width * width, self.height * height, *self.point(x, y))


def _parse_page_elements(page_number: int, content: bytes) -> Iterator[PageElement]:
    page_matrix = _Placement()
    line_matrix = _Placement()
    matrix_stack = []
    font_size, leading, current_y = 1.0, 0.0, None
    for operator, operands in _parse_instructions(content):
        if operator in ("T*", "'", '"'):
            line_matrix = line_matrix.inner(1, 1, 0, -leading)
        match operator, operands:
            case "q", _:
                matrix_stack.append(page_matrix)
            case "Q", _:
                page_matrix = matrix_stack.pop()
            case "cm", [scale_x, _, _, scale_y, x, y]:
                page_matrix = page_matrix.inner(scale_x, scale_y, x, y)
            case "BT", _:
                line_matrix = _Placement()
            case "Tm", [scale_x, _, _, scale_y, x, y]:
                line_matrix = _Placement(scale_x, scale_y, x, y)
            case "Td" | "TD", [dx, dy]:
                line_matrix = line_matrix.inner(1, 1, dx, dy)
                leading = -dy if operator == "TD" else leading
            case "TL", [new_leading]:
                leading = new_leading
            case "Tf", [new_font_size]:
                font_size = new_font_size
            case "Tj" | "TJ" | "'" | '"', _:
                fragments = [
                    arg if isinstance(arg, str) else " " * (arg < _WORD_GAP_THRESHOLD)
                    for arg in operands
                ]
                transform = page_matrix.inner(*line_matrix)
                yield PageElement(
                    page_number,
                    transform.x,
                    transform.y,
                    abs(font_size * transform.height),
                    "".join(fragments),
                )
            case "m" | "l", [x, y]:
                if operator == "l" and y == current_y:
                    yield PageElement(page_number, *page_matrix.point(x, y), 0.0, None)
                current_y = y
            case "re", [x, y, _, height]:
                for edge_y in (y, y + height):
                    yield PageElement(
                        page_number, *page_matrix.point(x, edge_y), 0.0, None
                    )


def parse_pdf_elements(body: bytes) -> list[PageElement] | None:
    """Return the elements of all pages, or None if the file uses an unsupported feature."""
    try:
        pages = enumerate(_iter_page_contents(body), 1)
        return [
            element
            for page_number, content in pages
            for element in _parse_page_elements(page_number, content)
        ]
    except (ValueError, LookupError, TypeError, zlib.error):
        return None
