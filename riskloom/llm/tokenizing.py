"""Encode texts with a ``tokenizers`` tokenizer, caching the token ids of each distinct word."""

import json
import os
import string
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from riskloom.llm.batches import list_array, text_slices

MAX_MEMO_BYTES = 48 << 20
# Keep batches small: the tokenizer holds over 100 bytes per token until its output is consumed.
_REQUEST_BYTES = 1 << 16
# The only UTF-8 lead bytes that can start a non-ASCII whitespace character.
_MULTIBYTE_SPACE_LEAD_BYTES = (0xC2, 0xE1, 0xE2, 0xE3)


def build_split_table(tokenizer: Tokenizer) -> tuple[np.ndarray, np.ndarray] | None:
    """Return byte lookup tables of split points that preserve token ids, or None if unsupported.

    A byte-level tokenizer pre-tokenizes its input with a fixed regex, and no token crosses those
    boundaries. There is always a boundary before a space followed by a visible character (first
    table), and between an ASCII letter or digit and punctuation or a line break (second table).
    """
    config = json.loads(tokenizer.to_str())
    pre_tokenizer = config["pre_tokenizer"] or {}
    added_tokens = config["added_tokens"]
    is_splittable = (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer["use_regex"]
        and not pre_tokenizer["add_prefix_space"]
        and not config["normalizer"]
        and not config["model"].get("dropout")
        and not any(
            token["lstrip"] or token["rstrip"] or token["single_word"]
            for token in added_tokens
        )
        and all(
            token["content"].split() == [token["content"]] for token in added_tokens
        )
    )
    if not is_splittable:
        return None
    is_visible, is_delimiter = np.zeros((2, 256), bool)
    is_visible[0x21:0x7F] = is_visible[0xC3:] = True
    is_visible[
        [
            *_MULTIBYTE_SPACE_LEAD_BYTES,
            *(token["content"].encode()[0] for token in added_tokens),
        ]
    ] = False
    is_delimiter[list(f"{string.punctuation}\r\n".encode())] = True
    is_delimiter[list("".join(token["content"] for token in added_tokens).encode())] = (
        False
    )
    return is_visible, is_delimiter


class CachingEncoder:
    """Encoder with a bounded cache. Ids match the tokenizer's, with no special tokens added."""

    def __init__(
        self, tokenizer: Tokenizer, split_table: tuple[np.ndarray, np.ndarray] | None
    ):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = tokenizer
        self._cuts = split_table
        self._words = pa.array([], pa.string())
        self._word_ids = pa.array([], pa.list_(pa.uint32()))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the token count of each text."""
        if self._cuts is None:
            id_lists = self._ask(texts)
            text_offsets = np.arange(len(texts) + 1)
        else:
            words, text_offsets = _split_texts(texts.cast(pa.string()), *self._cuts)
            dict_encoded = words.dictionary_encode()
            id_lists = self._recall(dict_encoded.dictionary).take(dict_encoded.indices)
        return id_lists.flatten().to_numpy(), np.diff(
            id_lists.offsets.to_numpy()[text_offsets]
        )

    def _recall(self, words: pa.Array) -> pa.ListArray:
        if self._words.nbytes + self._word_ids.nbytes > MAX_MEMO_BYTES:
            # Evict the newer half of the cache: the words seen first tend to be the most frequent.
            half = len(self._words) // 2
            self._words, self._word_ids = self._words[:half], self._word_ids[:half]
        input_idx = pc.index_in(self._words, words).fill_null(len(words)).to_numpy()
        cache_idx = np.full(len(words) + 1, -1)
        cache_idx[input_idx] = np.arange(len(self._words))
        misses = np.flatnonzero(cache_idx[:-1] < 0)
        cache_idx[misses] = len(self._words) + np.arange(len(misses))
        self._words, self._word_ids = (
            pa.concat_arrays([self._words, words.take(misses)]),
            pa.concat_arrays([self._word_ids, self._ask(words.take(misses))]),
        )
        return self._word_ids.take(cache_idx[:-1])

    def _ask(self, texts: pa.Array) -> pa.ListArray:
        results = [self._word_ids[:0]]
        for row_slice in text_slices(texts, _REQUEST_BYTES):
            strings = texts[row_slice].to_pylist()
            encodings = self._tokenizer.encode_batch_fast(
                strings, add_special_tokens=False
            )
            ids = [encoding.ids for encoding in encodings]
            flat_ids = np.fromiter(chain.from_iterable(ids), np.uint32)
            results.append(list_array(flat_ids, np.fromiter(map(len, ids), np.int64)))
        return pa.concat_arrays(results)


def _split_texts(
    texts: pa.Array, is_visible: np.ndarray, is_delimiter: np.ndarray
) -> tuple[pa.Array, np.ndarray]:
    """Split texts at safe boundaries and return the segments and each text's offset into them."""
    _, offset_buffer, byte_buffer = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int32, len(texts) + 1, 4 * texts.offset)
    data = np.frombuffer(byte_buffer or b"", np.uint8)[offsets[0] : offsets[-1]]
    text_bounds = offsets - offsets[0]

    is_split = np.zeros(len(data) + 1, bool)
    space_idx = np.flatnonzero(data[:-1] == ord(" "))
    is_split[space_idx] = is_visible[data[space_idx + 1]]
    is_split[text_bounds[1:] - 1] = False
    delimiter_idx = np.flatnonzero(is_delimiter[data[1:]]) + 1
    is_split[delimiter_idx] = np.strings.isalnum(data[delimiter_idx - 1].view("S1"))
    is_split[text_bounds] = True

    split_points = np.flatnonzero(is_split).astype(np.int32)
    segments = pa.StringArray.from_buffers(
        len(split_points) - 1, pa.py_buffer(split_points), pa.py_buffer(data)
    )
    return segments, np.searchsorted(split_points, text_bounds)
