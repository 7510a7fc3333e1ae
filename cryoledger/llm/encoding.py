"""Encode batches of text as token ids, using a vocabulary file from the ``tokenizers`` library."""

import json
import os
import re
from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from cryoledger.llm.batches import iter_batch_slices

DEFAULT_VOCABULARY = "byte_bpe_50k.json"

_BYTES_PER_SLICE = 2**22
_WORDS_PER_CALL, _WORDS_PER_STRING = 10_000, 100

# Limits on each encoder's token id cache: maximum number of words and maximum bytes per word.
_REMEMBERED_WORDS = 1_000_000
_REMEMBERED_LENGTH = 40

# Possible leading bytes of a UTF-8 whitespace character.
_WHITESPACE_LEAD_BYTES = bytes([*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3])


class Encoder:
    """Produces the ids of ``Tokenizer.encode(text, add_special_tokens=False)``, without truncation.

    A byte-level BPE tokenizer always splits at a space followed by a non-whitespace character.
    For such vocabularies, texts are split at these points and each distinct word is encoded once.
    """

    def __init__(self, vocabulary: str, special_as_text: bool = False):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(vocabulary)
        self._tokenizer.encode_special_tokens = special_as_text
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        token_to_id = self._tokenizer.get_vocab()
        self.largest_id = max(token_to_id.values())
        self._token_bytes = np.zeros(self.largest_id + 1, np.int64)
        self._token_bytes[list(token_to_id.values())] = [
            len(token) for token in token_to_id
        ]
        self._by_words = _is_plain_byte_level_bpe(json.loads(vocabulary))
        self._known: dict[bytes, bytes] = {}

    def encode(self, texts: pa.Array) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
        """Yield (row slice, concatenated token ids, token count per row) for each slice of ``texts``."""
        for row_slice in iter_batch_slices(texts, _BYTES_PER_SLICE):
            if self._by_words:
                yield row_slice, *self._encode_by_words(
                    texts[row_slice].cast(pa.large_binary())
                )
            else:
                yield row_slice, *self._encode_whole(texts[row_slice].to_pylist())

    def _encode_whole(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        encodings = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        ids = np.fromiter(
            chain.from_iterable(encoding.ids for encoding in encodings), np.uint32
        )
        return ids, np.fromiter(map(len, encodings), np.int64)

    def _encode_by_words(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words, text_offsets = _split_into_words(texts)
        dict_encoded = words.dictionary_encode()
        unique_words = dict_encoded.dictionary.to_numpy(zero_copy_only=False).tolist()
        packed_ids = list(map(self._known.get, unique_words))
        cache_misses = [i for i, packed in enumerate(packed_ids) if packed is None]
        for batch_start in range(0, len(cache_misses), _WORDS_PER_CALL):
            indices = cache_misses[batch_start : batch_start + _WORDS_PER_CALL]
            for i, packed in zip(
                indices, self._encode_words([unique_words[i] for i in indices])
            ):
                packed_ids[i] = packed
                if (
                    len(self._known) < _REMEMBERED_WORDS
                    and len(unique_words[i]) <= _REMEMBERED_LENGTH
                ):
                    self._known[unique_words[i]] = packed
        byte_offsets, data = _get_offsets_and_data(
            pa.array(packed_ids, pa.large_binary()).take(dict_encoded.indices)
        )
        return data.view(np.uint32), np.diff(byte_offsets[text_offsets]) // 4

    def _encode_words(self, words: list[bytes]) -> list[bytes]:
        """Return each word's packed token ids. Concatenating words doubles tokenizer throughput."""
        word_groups: list[list[bytes]] = []
        for i, word in enumerate(words):
            if (
                i % _WORDS_PER_STRING == 0
                or word[:1] != b" "
                or word[1:2] in _WHITESPACE_LEAD_BYTES
            ):
                word_groups.append([])
            word_groups[-1].append(word)
        ids, _ = self._encode_whole([b"".join(group).decode() for group in word_groups])
        word_ends = np.cumsum([len(word) for word in words])
        packed_ends = (
            4 * np.searchsorted(np.cumsum(self._token_bytes[ids]), word_ends, "right")
        ).tolist()
        packed = ids.tobytes()
        return [packed[start:end] for start, end in zip([0, *packed_ends], packed_ends)]


def distribute_encoder(
    spark: SparkSession, path: str | None, special_as_text: bool
) -> Callable[[], Encoder]:
    """Broadcast a vocabulary file, defaulting to ``DEFAULT_VOCABULARY`` in ``TOKENIZER_DIR``.

    Tasks call the returned function to get an encoder. The encoder is cached in the worker's copy
    of the broadcast variable, so later tasks in the job reuse the word cache of earlier ones.
    """
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
    with open(path, encoding="utf-8") as file:
        broadcast = spark.sparkContext.broadcast({"vocabulary": file.read()})

    def get_worker_encoder() -> Encoder:
        if "encoder" not in broadcast.value:
            broadcast.value["encoder"] = Encoder(
                broadcast.value["vocabulary"], special_as_text
            )
        return broadcast.value["encoder"]

    return get_worker_encoder


def _is_plain_byte_level_bpe(config: dict) -> bool:
    """Return whether the tokenizer is plain byte-level BPE, with one token character per byte."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    unsupported_options = (
        "dropout",
        "unk_token",
        "continuing_subword_prefix",
        "end_of_word_suffix",
    )
    return (
        config["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and model.get("type") == "BPE"
        and not any(model.get(option) for option in unsupported_options)
        and sum(len(token) == 1 for token in model["vocab"]) == 256
        and not any(
            token["lstrip"]
            or token["rstrip"]
            or not re.fullmatch("[!-~]+", token["content"])
            for token in config["added_tokens"]
        )
    )


def _get_offsets_and_data(values: pa.LargeBinaryArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the array's value offsets, rebased to 0, and its concatenated bytes."""
    _, offsets_buffer, data_buffer = values.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(values) + 1, 8 * values.offset
    )
    return (
        offsets - offsets[0],
        np.frombuffer(data_buffer, np.uint8)[offsets[0] : offsets[-1]],
    )


def _split_into_words(
    texts: pa.LargeBinaryArray,
) -> tuple[pa.LargeBinaryArray, np.ndarray]:
    """Return all words, including their leading spaces, and each text's offset into the words."""
    offsets, data = _get_offsets_and_data(texts)
    spaces = np.flatnonzero(data[:-1] == ord(" "))
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[offsets] = True
    starts_word = (
        ~np.isin(data[spaces + 1], list(_WHITESPACE_LEAD_BYTES))
        & ~is_boundary[spaces + 1]
    )
    is_boundary[spaces[starts_word]] = True
    boundaries = np.flatnonzero(is_boundary)
    buffers = [None, pa.py_buffer(boundaries), pa.py_buffer(data)]
    words = pa.Array.from_buffers(pa.large_binary(), len(boundaries) - 1, buffers)
    return words, np.searchsorted(boundaries, offsets)
