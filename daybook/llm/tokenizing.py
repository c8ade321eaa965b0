"""Tokenize texts with a `tokenizers` file, caching the token ids of each distinct word."""

import json
import os
from collections.abc import Callable, Iterator
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from daybook.llm.arrays import lengths_to_offsets
from daybook.llm.texts import iter_chunk_slices, to_utf8_buffers

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
_CHUNK_BYTES = 4 * 2**20
_BYTES_PER_CALL = 2**17
_WORDS_PER_STRING = 200
_REMEMBERED_WORDS = 1_000_000


def read_tokenizer_definition(path: str | None = None) -> str:
    """Read a tokenizer file, defaulting to `DEFAULT_TOKENIZER` in the TOKENIZER_DIR directory."""
    if path is None and "TOKENIZER_DIR" not in os.environ:
        raise ValueError("name a tokenizer file, or set TOKENIZER_DIR")
    return Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)).read_text(
        encoding="utf-8"
    )


def map_token_ids(
    documents: DataFrame,
    transform_batch: Callable[[pa.RecordBatch, np.ndarray, np.ndarray], pa.RecordBatch],
    schema: str,
    tokenizer_path: str | None = None,
    special_as_text: bool = False,
) -> DataFrame:
    """Tokenize the `text` column and apply `transform_batch` to each batch, its token ids and its per-text offsets.

    The tokenizer file is read on the driver and broadcast, so executors do not need a local copy.
    """
    definition = documents.sparkSession.sparkContext.broadcast(
        read_tokenizer_definition(tokenizer_path)
    )

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Disable tokenizer parallelism by default, since each task has one core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        encoder = Encoder(definition.value, special_as_text)
        for batch in batches:
            for row_slice in iter_chunk_slices(batch["text"], _CHUNK_BYTES):
                yield transform_batch(
                    batch[row_slice], *encoder.encode(batch["text"][row_slice])
                )
                # Workers are reused across tasks, and Arrow would otherwise hold hash table memory until they exit.
                pa.default_memory_pool().release_unused()

    return documents.mapInArrow(encode_batches, schema)


def serialize_token_ids(
    ids: np.ndarray, offsets: np.ndarray, id_bytes: int
) -> pa.Array:
    """Serialize each list of ids as one binary value of little-endian unsigned integers."""
    if ids.max(initial=0) >= 256**id_bytes:
        raise ValueError(f"token id {ids.max()} does not fit in {id_bytes} bytes")
    return _to_binary_array(ids.astype(f"<u{id_bytes}"), offsets * id_bytes).cast(
        pa.binary()
    )


class Encoder:
    """Caching encoder that exactly matches `Tokenizer.encode(text, add_special_tokens=False)`, without truncation.

    A byte-level BPE never merges a word with the whitespace after it, so texts can be encoded word
    by word, and most words in a corpus are cache hits. Other tokenizers encode full texts.
    A special token that appears literally in a text maps to its id unless `special_as_text` is set.
    """

    def __init__(self, definition: str, special_as_text: bool = False):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.encode_special_tokens = special_as_text
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._token_bytes = _token_bytes(json.loads(definition))
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and each text's offset into them."""
        if self._token_bytes is None:
            return self._encode_whole(texts.fill_null(""))
        data, text_starts = to_utf8_buffers(texts)
        boundary_mask = _word_end_mask(data)
        boundary_mask[text_starts] = True
        word_starts = np.flatnonzero(boundary_mask)
        words = _to_binary_array(data, word_starts).dictionary_encode()
        ids = self._recall(words.dictionary).take(words.indices)
        return (
            ids.values.to_numpy(),
            ids.offsets.to_numpy()[word_starts.searchsorted(text_starts)],
        )

    def _forget(self) -> None:
        self._words = pa.array([], pa.large_binary())
        self._ids = pa.array([], pa.large_list(pa.uint32()))

    def _recall(self, words: pa.Array) -> pa.Array:
        """Look up the token ids of distinct words, encoding and caching any misses."""
        if len(self._words) > _REMEMBERED_WORDS:
            self._forget()
        cache_indices = (
            pc.index_in(words, value_set=self._words).fill_null(-1).to_numpy().copy()
        )
        misses = np.flatnonzero(cache_indices < 0)
        if len(misses):
            cache_indices[misses] = len(self._words) + np.arange(len(misses))
            self._ids = pa.concat_arrays(
                [self._ids, self._encode_words(words.take(misses))]
            )
            self._words = pa.concat_arrays([self._words, words.take(misses)])
        return self._ids.take(cache_indices)

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Concatenate words that BPE cannot merge, encode them together, and split the ids by byte offset."""
        data, word_starts = to_utf8_buffers(words)
        split_mask = ~_word_end_mask(data)[word_starts]
        split_mask[::_WORDS_PER_STRING] = True
        ids, _ = self._encode_whole(
            _to_binary_array(data, word_starts[split_mask]).cast(pa.large_string())
        )
        return pa.LargeListArray.from_arrays(
            lengths_to_offsets(self._token_bytes[ids]).searchsorted(word_starts), ids
        )

    def _encode_whole(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        ids, lengths = [], []
        for row_slice in iter_chunk_slices(texts, _BYTES_PER_CALL):
            encodings = self._tokenizer.encode_batch_fast(
                texts[row_slice].to_pylist(), add_special_tokens=False
            )
            ids.append(
                np.fromiter(
                    chain.from_iterable(encoding.ids for encoding in encodings),
                    np.uint32,
                )
            )
            lengths += map(len, encodings)
        return np.concatenate(ids), lengths_to_offsets(lengths)


def _to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.Array.from_buffers(
        pa.large_binary(),
        len(offsets) - 1,
        [None, pa.py_buffer(offsets), pa.py_buffer(data)],
    )


def _word_end_mask(data: np.ndarray) -> np.ndarray:
    """Return a mask of the byte offsets where a space or line feed follows a known non-whitespace character.

    Only visible ASCII characters and two-byte characters from U+00C0 onward count as known non-whitespace.
    """
    follows_visible = (data[1:-1] > 0x20) & (data[1:-1] < 0x7F) | (
        data[:-2] >= 0xC3
    ) & (data[:-2] <= 0xDF)
    mask = np.zeros(len(data) + 1, bool)
    mask[2:-1] = follows_visible & ((data[2:] == 0x20) | (data[2:] == 0x0A))
    return mask


def _token_bytes(definition: dict) -> np.ndarray | None:
    """Return each token's byte length, indexed by id, or None if the tokenizer is not a plain byte-level BPE."""
    model = definition["model"]
    pre_tokenizer = definition["pre_tokenizer"] or {}
    added_tokens = definition["added_tokens"]
    is_plain_byte_bpe = (
        definition["normalizer"] is None
        and (model.get("type"), pre_tokenizer.get("type")) == ("BPE", "ByteLevel")
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(
            model.get(option)
            for option in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
        )
        and sum(len(token) == 1 for token in model["vocab"]) >= 256
        and not any(
            token[option]
            for token in added_tokens
            for option in ("single_word", "lstrip", "rstrip")
        )
        and all(
            token["content"].split() == [token["content"]] for token in added_tokens
        )
    )
    if not is_plain_byte_bpe:
        return None
    lengths = {token_id: len(token) for token, token_id in model["vocab"].items()}
    lengths |= {token["id"]: len(token["content"].encode()) for token in added_tokens}
    return np.array([lengths.get(token_id, 0) for token_id in range(max(lengths) + 1)])
