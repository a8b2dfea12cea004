"""Reading whole CSV records from a byte range of a file, inside a task.

A range owns the lines that start in it. A line starts either between records or inside a quoted cell, and that
one fact is all that a range needs to know of what comes before it.
"""

import re
from collections.abc import Iterator
from typing import BinaryIO

from shelfledger.models.shipping import register_pickle_by_value

register_pickle_by_value(__name__)

_BYTE_ORDER_MARK = "\ufeff".encode()
_ENDS_IN_QUOTES_PATTERN = re.compile(
    rb'(?:(?:"(?:[^"]++|"")*+"|(?!"))[^,]*+,)*+"(?:[^"]++|"")*+'
)


def get_end_quote_states(file: BinaryIO, start: int, end: int) -> list[bool]:
    """Whether a range's lines end inside quotes: if they begin outside quotes, and if they begin inside."""
    states = [False, True]
    for offset, line in _iter_lines(file, start):
        if offset >= end:
            break
        states = [_ends_in_quotes(line, state) for state in states]
    return states


def read_range(file: BinaryIO, start: int, end: int, is_quoted: bool) -> str:
    """The file's header followed by the records that start in the range: a small CSV file of its own."""
    filled = (
        found
        for found in _iter_records(file, 0, False)
        if found[1] not in (b"\n", b"\r\n")
    )
    header_offset, header = next(filled, (0, b""))
    records = [header]
    for offset, record in _iter_records(file, start, is_quoted):
        if offset >= end:
            break
        if offset > header_offset:
            records.append(record)
    return b"".join(records).decode("utf-8", "replace")


def _ends_in_quotes(line: bytes, is_quoted: bool) -> bool:
    return (
        bool(_ENDS_IN_QUOTES_PATTERN.fullmatch(b'"' * is_quoted + line))
        if b'"' in line
        else is_quoted
    )


def _iter_lines(file: BinaryIO, start: int) -> Iterator[tuple[int, bytes]]:
    file.seek(max(start - 1, 0))
    offset = start and start - 1 + len(file.readline())
    while line := file.readline():
        yield offset, line if offset else line.removeprefix(_BYTE_ORDER_MARK)
        offset += len(line)


def _iter_records(
    file: BinaryIO, start: int, is_quoted: bool
) -> Iterator[tuple[int, bytes]]:
    """The records that start at or after ``start``, with their offsets."""
    first, lines = None, []
    for offset, line in _iter_lines(file, start):
        if not is_quoted:
            first, lines = offset, []
        lines.append(line)
        is_quoted = _ends_in_quotes(line, is_quoted)
        if first is not None and not is_quoted:
            yield first, b"".join(lines)
    if first is not None and is_quoted:
        yield first, b"".join(lines)
