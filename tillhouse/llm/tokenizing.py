"""Encode batches of text as token ids using a ``tokenizers`` definition."""

import json
import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, pre_tokenizers

from tillhouse.llm.arrays import binary_from_offsets, flatten_bytes, lengths_to_offsets

_SPACE = ord(" ")
# UTF-8 lead bytes of the non-ASCII whitespace characters.
_MULTIBYTE_SPACE_LEAD_BYTES = (0xC2, 0xE1, 0xE2, 0xE3)
_PUNCTUATION = b".,;:!?"
_WORD_BATCH_SIZE = 200
_WORD_CACHE_SIZE = 1 << 18


class TextEncoder:
    """Encoder equivalent to ``Tokenizer.encode(text, add_special_tokens=False)``, without truncation or padding.

    A plain byte-level tokenizer never merges across the space before a word or the punctuation after it. For
    these tokenizers, ids are cached per word and only cache misses are encoded, which is several times faster.
    """

    def __init__(self, definition: str) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_word = _splits_at_word_boundaries(self._tokenizer)
        added_tokens = {
            token_id: token.content.encode()
            for token_id, token in self._tokenizer.get_added_tokens_decoder().items()
        }
        self._word_leads = np.arange(256) > _SPACE
        self._word_leads[
            [
                *_MULTIBYTE_SPACE_LEAD_BYTES,
                *(token[0] for token in added_tokens.values()),
            ]
        ] = False
        self._letters = np.isin(np.arange(256), list(string.ascii_letters.encode()))
        self._stops = np.isin(
            np.arange(256), list(set(_PUNCTUATION).difference(*added_tokens.values()))
        )
        id_to_token = {
            token_id: token for token, token_id in self._tokenizer.get_vocab().items()
        } | added_tokens
        self._token_bytes = np.bincount(
            list(id_to_token), list(map(len, id_to_token.values()))
        ).astype(np.int64)
        self._words = pa.array([], pa.binary())
        self._word_ids = pa.array([], pa.list_(pa.uint32()))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and the offsets of each text's start, plus the final end offset."""
        if not self._by_word:
            return self._encode_each(texts)
        data, text_offsets = flatten_bytes(texts)
        is_boundary = self._word_starts(data)
        is_boundary[1:-1] |= self._letters.take(data[:-1]) & self._stops.take(data[1:])
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        ids = self._remembered_ids(binary_from_offsets(data, boundaries))
        offsets = lengths_to_offsets(pc.list_value_length(ids).to_numpy())
        return (
            ids.flatten().to_numpy(),
            offsets[np.searchsorted(boundaries, text_offsets)],
        )

    def _word_starts(self, data: np.ndarray) -> np.ndarray:
        """Return a mask over byte offsets, including the end, marking spaces guaranteed to start a token."""
        starts = np.zeros(len(data) + 1, bool)
        starts[:-2] = (data[:-1] == _SPACE) & self._word_leads.take(data[1:])
        return starts

    def _remembered_ids(self, words: pa.Array) -> pa.ListArray:
        # Dictionary encoding assigns indices in order of first appearance, so cached words keep their indices.
        n_cached = len(self._words)
        dict_encoded = pa.concat_arrays([self._words, words]).dictionary_encode()
        ids = pa.concat_arrays(
            [self._word_ids, self._encode_words(dict_encoded.dictionary[n_cached:])]
        )
        self._words, self._word_ids = (
            dict_encoded.dictionary[:_WORD_CACHE_SIZE],
            ids[:_WORD_CACHE_SIZE],
        )
        return ids.take(dict_encoded.indices[n_cached:])

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        """Encode words in concatenated batches, then split the ids by word using each token's byte length."""
        data, offsets = flatten_bytes(words)
        is_boundary = ~self._word_starts(data)[offsets]
        is_boundary[:-1] |= np.diff(offsets) < 2
        is_boundary[::_WORD_BATCH_SIZE] = True
        ids, _ = self._encode_each(
            binary_from_offsets(data, offsets[is_boundary]).cast(pa.string())
        )
        token_offsets = np.searchsorted(
            lengths_to_offsets(self._token_bytes[ids]), offsets
        )
        return pa.ListArray.from_arrays(token_offsets.astype(np.int32), ids)

    def _encode_each(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        encodings = (
            self._tokenizer.encode_batch_fast([text], add_special_tokens=False)
            for text in texts.to_pylist()
        )
        ids = [np.array(encoding.ids, np.uint32) for (encoding,) in encodings]
        return np.concatenate([np.empty(0, np.uint32), *ids]), lengths_to_offsets(
            np.fromiter(map(len, ids), np.int64)
        )


def _splits_at_word_boundaries(tokenizer: Tokenizer) -> bool:
    """Return whether tokens cover the input bytes exactly and a space before a word always starts a new token."""
    config = (
        json.loads(tokenizer.pre_tokenizer.__getstate__())
        if tokenizer.pre_tokenizer
        else {}
    )
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    return (
        config.get("type") == "ByteLevel"
        and config["use_regex"]
        and not config["add_prefix_space"]
        and tokenizer.normalizer is None
        and all(
            tokenizer.token_to_id(byte) is not None
            for byte in pre_tokenizers.ByteLevel.alphabet()
        )
        and not any(
            token.lstrip or token.rstrip or " " in token.content
            for token in added_tokens
        )
    )
