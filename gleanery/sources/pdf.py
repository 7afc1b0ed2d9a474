"""Fallback PDF text extractor, used when the caller does not supply a PDF library.

Supports only simple PDFs: literal strings in a Latin font, in uncompressed or deflated streams.
Anything else raises, so that the file is reported as failed instead of being treated as blank.
"""

import re
import zlib

LITERAL_PATTERN = rb"\((?:[^()\\]|\\.|\((?:[^()\\]|\\.)*+\))*+\)"
STREAM_PATTERN = re.compile(
    rb"\bobj\b((?:(?!endobj).)*?)stream\r?\n(.*?)endstream", re.DOTALL
)
# Group 1 captures the operand of a text-showing operator; a match without it starts a new line.
TEXT_OPERATOR_PATTERN = re.compile(
    rb"""(%b(?=\s*(?:Tj|'|"))|\[(?:%b|[^]()])*+](?=\s*TJ))|\bT[*dDm]|\bET\b"""
    % (LITERAL_PATTERN, LITERAL_PATTERN),
    re.DOTALL,
)
ESCAPE_PATTERN = re.compile(rb"\\([0-7]{1,3})|\\\r?\n|\\(.)", re.DOTALL)
# Single-letter escape sequences in PDF string literals.
ESCAPE_SEQUENCES = {b"n": b"\n", b"r": b"\r", b"t": b"\t", b"b": b"\b", b"f": b"\f"}


def _unescape(found: re.Match) -> bytes:
    return (
        bytes([int(found[1], 8) & 0xFF])
        if found[1]
        else ESCAPE_SEQUENCES.get(found[2], found[2] or b"")
    )


def simple_pdf_text(document: bytes) -> str:
    """Extract the lines of text from a simple PDF in content stream order."""
    if not document.startswith(b"%PDF-"):
        raise ValueError("not a PDF")
    if b"%%EOF" not in document:
        raise ValueError("the PDF is cut off")
    fragments = []
    for stream_header, stream in STREAM_PATTERN.findall(document):
        content = (
            zlib.decompress(stream) if b"/FlateDecode" in stream_header else stream
        )
        for operation in TEXT_OPERATOR_PATTERN.finditer(content):
            literals = re.findall(LITERAL_PATTERN, operation[1] or b"(\n)", re.DOTALL)
            fragments += [
                ESCAPE_PATTERN.sub(_unescape, literal[1:-1]) for literal in literals
            ]
    lines = [
        line
        for line in b"".join(fragments).decode("cp1252", "replace").split("\n")
        if line
    ]
    if not lines:
        raise ValueError("no plain text in the PDF")
    return "\n".join(lines)
