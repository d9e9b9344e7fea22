"""Tokenize Arrow arrays with a byte-level BPE tokenizer in the ``tokenizers`` JSON format.

These tokenizers never merge a word's leading space with the preceding text, so each batch is split
at those spaces and each distinct word is encoded only once. BPE merging is delegated to ``tiktoken``,
which produces the same ids as ``tokenizers`` for these vocabularies but is many times faster.
"""

from __future__ import annotations

import json
import os
from dataclasses import dataclass
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken

from snapstrata.llm.batches import get_data_and_offsets

DEFAULT_FILE = "byte_bpe_50k.json"
TOKEN_ID = np.dtype("<u4")
# Pre-tokenization pattern that byte-level BPE applies before merging.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Possible first bytes of a UTF-8 whitespace character.
_WHITESPACE_LEAD_BYTES = b"\t\n\x0b\x0c\r \xc2\xe1\xe2\xe3"
# Bytes that map to themselves in a vocabulary file; the rest map to code points starting at 256.
_PRINTABLE_BYTES = (*range(33, 127), *range(161, 173), *range(174, 256))


@dataclass(frozen=True)
class BytePairTokenizer:
    """Byte-level BPE tokenizer whose vocabulary is loaded once and serialized with the tasks."""

    ids: dict[bytes, int]
    special_ids: dict[str, int]

    @classmethod
    def load(cls, path: str | None = None) -> BytePairTokenizer:
        """Load a tokenizer file (default: ``$TOKENIZER_DIR/byte_bpe_50k.json``), rejecting unsupported types."""
        spec = json.loads(
            Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)).read_bytes()
        )
        vocabulary = spec["model"]["vocab"]
        pre_tokenizer = spec["pre_tokenizer"] or {}
        if (
            spec["normalizer"]
            or pre_tokenizer.get("type") != "ByteLevel"
            or pre_tokenizer["add_prefix_space"]
        ):
            raise ValueError("only plain byte-level BPE tokenizers are supported")
        merge_ids = [
            vocabulary["".join(merge).replace(" ", "")]
            for merge in spec["model"]["merges"]
        ]
        if merge_ids != sorted(merge_ids):
            raise ValueError(
                "the tokenizer's ids do not follow the order of its merges"
            )
        non_printable_bytes = sorted(set(range(256)).difference(_PRINTABLE_BYTES))
        byte_decoder = dict(enumerate(non_printable_bytes, start=256))
        special = {token["content"]: token["id"] for token in spec["added_tokens"]}
        ordinary = (item for item in vocabulary.items() if item[0] not in special)
        return cls(
            {
                token.translate(byte_decoder).encode("latin-1"): token_id
                for token, token_id in ordinary
            },
            special,
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of token ids and the offsets of each text within it, treating nulls as empty."""
        data, offsets = get_data_and_offsets(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[self._word_starts(data)] = is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        words = _to_binary_array(data, boundaries).dictionary_encode()
        id_bytes, word_offsets = get_data_and_offsets(
            self._encode_words(words.dictionary).take(words.indices)
        )
        return (
            id_bytes.view(TOKEN_ID),
            word_offsets[np.searchsorted(boundaries, offsets)] // TOKEN_ID.itemsize,
        )

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Return each word's token ids as bytes.

        Words are encoded in concatenated runs, since a leading space prevents merges across words.
        """
        data, offsets = get_data_and_offsets(words)
        continues_run = np.isin(offsets, self._word_starts(data)) & (
            np.diff(offsets, append=0) > 1
        )
        continues_run[0] = False
        runs = (
            _to_binary_array(data, offsets[~continues_run])
            .cast(pa.large_string())
            .to_pylist()
        )
        encoded = (
            self._encoding.encode_to_numpy(
                run, allowed_special="all", disallowed_special=()
            )
            for run in runs
        )
        ids = np.concatenate([np.empty(0, TOKEN_ID), *encoded])
        id_offsets = np.searchsorted(
            np.cumsum(self._token_lengths[ids]), offsets, side="right"
        )
        return _to_binary_array(ids, id_offsets * TOKEN_ID.itemsize)

    def _word_starts(self, data: np.ndarray) -> np.ndarray:
        """Return the positions of spaces whose next byte cannot start whitespace or a special token."""
        starts_word = np.ones(256, bool)
        starts_word[
            [
                *_WHITESPACE_LEAD_BYTES,
                *(token.encode()[0] for token in self.special_ids),
            ]
        ] = False
        space_positions = np.flatnonzero(data[:-1] == ord(" "))
        return space_positions[starts_word[data[space_positions + 1]]]

    @cached_property
    def _encoding(self) -> tiktoken.Encoding:
        return tiktoken.Encoding(
            "",
            pat_str=SPLIT_PATTERN,
            mergeable_ranks=self.ids,
            special_tokens=self.special_ids,
        )

    @cached_property
    def _token_lengths(self) -> np.ndarray:
        tokens = {
            **self.ids,
            **{
                token.encode(): token_id for token, token_id in self.special_ids.items()
            },
        }
        lengths = np.zeros(max(tokens.values()) + 1, np.int64)
        lengths[list(tokens.values())] = list(map(len, tokens))
        return lengths


def _to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.Array.from_buffers(
        pa.large_binary(),
        len(offsets) - 1,
        [None, pa.py_buffer(offsets), pa.py_buffer(data)],
    )
