"""Executor-side streaming parser that splits a JSON array from a response or file into its elements."""

import codecs
import json
import re
import sys
from collections.abc import Iterable, Iterator
from itertools import islice
from typing import NamedTuple

from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

BYTES_PER_READ = 2**20
_ELEMENTS_PER_CHUNK = 5_000
_DELIMITER_PATTERN = re.compile(r"[ \t\r\n]*+([\[\],]?)[ \t\r\n]*+")
# A truncated value fails to parse either in an unterminated string or within its last literal or surrogate pair.
_MAX_PARTIAL_TOKEN_LENGTH = 12


class MalformedArray(ValueError):
    """The input is not a single, complete, UTF-8 encoded JSON array."""


class Element(NamedTuple):
    """An element's raw `text`, with the delimiters and whitespace `before` it and, for the last one, `after` it."""

    before: str
    text: str
    after: str


def iter_array_elements(body: Iterable[bytes]) -> Iterator[Element]:
    """Yield array elements as they arrive. Concatenating them reproduces the original body.

    Memory use is bounded by the largest element. `MalformedArray` is raised at the first invalid
    input, possibly after some elements have already been yielded.
    """
    reader = _BufferedJsonReader(body)
    byte_order_mark = reader.take_prefix("\ufeff")
    delimiter, before = reader.take_gap()
    if delimiter != "[":
        raise MalformedArray("it does not begin with [")
    before = byte_order_mark + before
    if reader.take_prefix("]"):
        delimiter = reader.take_gap()[0] + "]"
    else:
        delimiter = ","
        while delimiter == ",":
            text = reader.take_value()
            delimiter, raw_delimiter = reader.take_gap()
            yield Element(before, text, "" if delimiter == "," else raw_delimiter)
            before = raw_delimiter
    if delimiter != "]" or not reader.is_exhausted():
        raise MalformedArray("it does not end with its closing ]")


def chunk_elements(elements: Iterator[Element]) -> Iterator[list[Element]]:
    """Group elements into chunks small enough to pass to Spark."""
    while chunk := list(islice(elements, _ELEMENTS_PER_CHUNK)):
        yield chunk


def _reject_json_constant(constant: str) -> None:
    raise MalformedArray(f"{constant} is no JSON value")


class _BufferedJsonReader:
    """Incremental JSON reader that buffers only the text it has not yet consumed."""

    def __init__(self, body: Iterable[bytes]):
        self._pieces = codecs.iterdecode(body, "utf-8")
        self._decoder = json.JSONDecoder(
            parse_int=str, parse_constant=_reject_json_constant
        )
        self._text, self._taken = "", 0

    def is_exhausted(self) -> bool:
        return self._taken == len(self._text) and not self._read_on()

    def take_prefix(self, char: str) -> str:
        found = not self.is_exhausted() and self._text[self._taken] == char
        return self._take(self._taken + found)

    def take_gap(self) -> tuple[str, str]:
        """Consume an optional bracket or comma. Return it both without and with its surrounding whitespace."""
        match = _DELIMITER_PATTERN.match(self._text, self._taken)
        while match.end() == len(self._text) and self._read_on():
            match = _DELIMITER_PATTERN.match(self._text, self._taken)
        return match[1], self._take(match.end())

    def take_value(self) -> str:
        while True:
            try:
                _, end = self._decoder.raw_decode(self._text, self._taken)
            except RecursionError as error:
                raise MalformedArray("an element is nested too deeply") from error
            except json.JSONDecodeError as error:
                may_be_truncated = error.msg.startswith(
                    "Unterminated"
                ) or self._is_near_the_end(error.pos)
                if not (may_be_truncated and self._read_on()):
                    raise MalformedArray(error.msg) from None
            else:
                # A number near the end of the buffer may continue in the next chunk.
                if not (self._is_near_the_end(end) and self._read_on()):
                    return self._take(end)

    def _is_near_the_end(self, position: int) -> bool:
        return position >= len(self._text) - _MAX_PARTIAL_TOKEN_LENGTH

    def _take(self, end: int) -> str:
        start, self._taken = self._taken, end
        return self._text[start:end]

    def _read_on(self) -> bool:
        """Refill the buffer, at least doubling the unconsumed text so a large element is parsed only a few times."""
        chunks = []
        chars_needed = len(self._text) - self._taken
        try:
            while chars_needed >= 0 and (chunk := next(self._pieces, None)):
                chunks.append(chunk)
                chars_needed -= len(chunk)
        except UnicodeDecodeError as error:
            raise MalformedArray(f"it is not UTF-8: {error.reason}") from None
        if chunks:
            self._text, self._taken = "".join([self._text[self._taken :], *chunks]), 0
        return bool(chunks)
