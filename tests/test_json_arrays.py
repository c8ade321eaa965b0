"""Tests comparing the streaming JSON array parser with a full parse. Malformed inputs are synthetic."""

import json
import tracemalloc
from itertools import chain, repeat
from random import Random

import pytest

from daybook.sources.json_arrays import MalformedArray, iter_array_elements

VALUES = [
    {},
    {"a": 'x"},{ é😀\\'},
    {"b": [{"c": -1.5e-30}, None, True]},
    12345678901234567890,
    "]",
    [],
    False,
]


def split_into_chunks(body, size):
    return [body[start : start + size] for start in range(0, len(body), size)]


@pytest.mark.parametrize("chunk_size", [1, 7, 1000])
@pytest.mark.parametrize("ascii_only", [False, True])
def test_parses_elements_across_chunk_boundaries(chunk_size, ascii_only):
    body = f"\ufeff {json.dumps(VALUES, ensure_ascii=ascii_only, indent=1)}\n"
    elements = list(iter_array_elements(split_into_chunks(body.encode(), chunk_size)))
    assert [json.loads(element.text) for element in elements] == VALUES
    assert "".join(chain.from_iterable(elements)) == body


def test_matches_json_loads_on_fuzzed_arrays():
    rng = Random(1)
    for _ in range(20_000):
        chars = list(json.dumps(rng.choices(VALUES, k=rng.randrange(3))))
        for _ in range(rng.randrange(3)):
            index = rng.randrange(len(chars) + 1)
            chars[index : index + rng.randint(0, 1)] = rng.choices(
                '[]{}, "\n1\xa0', k=rng.randint(0, 1)
            )
        body = "".join(chars).encode()
        try:
            expected = json.loads(body)
        except ValueError:
            expected = None
        try:
            actual = [
                json.loads(element.text)
                for element in iter_array_elements(
                    split_into_chunks(body, rng.choice([1, 5, 99]))
                )
            ]
        except MalformedArray:
            actual = None
        assert actual == (expected if isinstance(expected, list) else None), body


@pytest.mark.parametrize(
    "body", [b"[NaN]", b'[{"a": "\xff"}]', b"[{}]\xc3", b"[" * 100_000], ids=range(4)
)
def test_rejects_invalid_json(body):
    with pytest.raises(MalformedArray):
        list(iter_array_elements([body]))


@pytest.mark.parametrize(
    "start", [b'[{"a": oops},', b'[{"a": "no end},', b'[{"a": 1,', b"[{},"]
)
def test_memory_usage_is_bounded_on_large_malformed_input(start):
    chunk = (json.dumps({"id": "x" * 1000}) + ",").encode() * 100
    tracemalloc.start()
    with pytest.raises(MalformedArray):
        for _ in iter_array_elements(chain([start], repeat(chunk, 300))):
            pass
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak_bytes < 10 * len(chunk)
