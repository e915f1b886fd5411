"""Tokenize documents and split them into pieces that fit a model's context window."""

import os
from functools import lru_cache
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from tillwise.llm.arrays import (
    to_binary_array,
    get_string_buffers,
    lengths_to_offsets,
    positions_in_sequences,
    from_binary_array,
)
from tillwise.llm.batches import map_text_chunks

TOKEN_TYPE = np.dtype("<u4")
# Each worker caches token ids by word and clears the cache once it exceeds this size.
CACHE_BYTES = 32 * 1024 * 1024

_PUNCTUATION = ".,;:!?"
_PIECES_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids binary"


def default_tokenizer_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def tokenize_into_pieces(
    docs: DataFrame,
    max_length: int,
    tokenizer_path: str | None = None,
    eos_token_id: int = 0,
) -> DataFrame:
    """Tokenize each text, append ``eos_token_id``, and split it into pieces of at most ``max_length`` tokens.

    Returns ``doc_id``, ``piece`` (zero-based), ``start`` (token offset in the document), ``length`` and
    ``ids`` (little-endian uint32). Only a document's first piece can be shorter than ``max_length``.
    Null or empty text produces one piece containing only ``eos_token_id``. Every row is tokenized,
    even if its id is null or duplicated. The tokenizer file only needs to exist on the driver.
    """
    definition = Path(tokenizer_path or default_tokenizer_path()).read_text(
        encoding="utf-8"
    )
    broadcast_definition = docs.sparkSession.sparkContext.broadcast(definition)

    def tokenize_chunk(doc_ids: pa.Array, texts: pa.Array) -> pa.RecordBatch:
        token_ids, offsets = _load_encoder(broadcast_definition.value).encode(texts)
        token_ids = np.insert(token_ids, offsets[1:], eos_token_id)
        n_tokens = np.diff(offsets) + 1
        n_pieces = -(-n_tokens // max_length)
        rows = np.repeat(np.arange(len(texts)), n_pieces)
        piece_indices = positions_in_sequences(n_pieces)
        ends = n_tokens[rows] - (n_pieces[rows] - 1 - piece_indices) * max_length
        lengths = np.minimum(ends, max_length)
        return pa.record_batch(
            {
                "doc_id": doc_ids.take(rows),
                "piece": piece_indices.astype(np.int32),
                "start": ends - lengths,
                "length": lengths,
                "ids": to_binary_array(token_ids, lengths_to_offsets(lengths)),
            }
        )

    return map_text_chunks(docs, tokenize_chunk, _PIECES_SCHEMA)


class Encoder:
    """Caching tokenizer wrapper that produces the same ids, much faster when tokens cannot span words.

    A byte-level tokenizer pre-tokenizes text into words. Each distinct word is therefore encoded
    only once, and a text's token ids are the concatenation of its words' ids.
    """

    def __init__(self, tokenizer: Tokenizer):
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._tokenizer = tokenizer
        self._words = self._ids = pa.array([], pa.binary())
        self._splits_words = _splits_words(tokenizer)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and each text's offset into them."""
        data, text_offsets = get_string_buffers(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[text_offsets] = True
        if self._splits_words:
            is_boundary[:-1] |= _word_start_mask(data)
        boundaries = np.flatnonzero(is_boundary)
        words = pc.dictionary_encode(to_binary_array(data, boundaries))
        token_ids, word_offsets = from_binary_array(
            self._encode_words(words.dictionary).take(words.indices), TOKEN_TYPE
        )
        return token_ids, word_offsets[np.searchsorted(boundaries, text_offsets)]

    def _encode_words(self, distinct_words: pa.Array) -> pa.Array:
        if self._words.nbytes + self._ids.nbytes > CACHE_BYTES:
            self._words = self._ids = pa.array([], pa.binary())
        # Look up the cached words in the smaller input to avoid building a hash table of the whole cache.
        input_indices = pc.index_in(self._words, distinct_words)
        cache_indices = np.full(len(distinct_words), -1)
        cache_indices[input_indices.drop_null()] = pc.indices_nonzero(
            input_indices.is_valid()
        )

        new_words = distinct_words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(new_words))
        token_ids = [
            self._tokenizer.encode(word, add_special_tokens=False).ids
            for word in new_words.cast(pa.string()).to_pylist()
        ]
        new_ids = to_binary_array(
            np.fromiter(chain.from_iterable(token_ids), TOKEN_TYPE),
            lengths_to_offsets(list(map(len, token_ids))),
        )
        self._words, self._ids = pa.concat_arrays(
            [self._words, new_words]
        ), pa.concat_arrays([self._ids, new_ids])
        pa.default_memory_pool().release_unused()
        return self._ids.take(cache_indices)


@lru_cache(maxsize=1)
def _load_encoder(definition: str) -> Encoder:
    return Encoder(Tokenizer.from_str(definition))


def _splits_words(tokenizer: Tokenizer) -> bool:
    """Check whether text can be split at ``_word_start_mask`` boundaries without changing its token ids."""
    pre_tokenizer = tokenizer.pre_tokenizer
    may_cross_boundaries = any(
        token.lstrip
        or token.rstrip
        or token.single_word
        or set(token.content) & set(f" \n{_PUNCTUATION}")
        for token in tokenizer.get_added_tokens_decoder().values()
    )
    is_plain_byte_level = (
        isinstance(pre_tokenizer, ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
    )
    return (
        is_plain_byte_level
        and tokenizer.normalizer is None
        and not may_cross_boundaries
    )


def _word_start_mask(data: np.ndarray) -> np.ndarray:
    """Return a mask of the UTF-8 bytes that are guaranteed to start a word.

    Marks a space or line feed after non-whitespace, non-whitespace after such a line feed, and punctuation after a letter.
    """

    def lag(values: np.ndarray, offset: int = 1) -> np.ndarray:
        return np.concatenate([np.zeros(offset, values.dtype), values])[: len(values)]

    # Non-ASCII whitespace is either two bytes with lead byte C2, or three bytes with lead byte E1 to E3.
    is_two_byte_lead = data == 0xC2
    is_three_byte_lead = data - 0xE1 <= 2
    is_non_space = (data > ord(" ")) & ~is_two_byte_lead & ~is_three_byte_lead
    after_non_space = (
        lag(is_non_space) & ~lag(is_two_byte_lead, 2) & ~lag(is_three_byte_lead, 3)
    )
    is_line_end = after_non_space & (data == ord("\n"))
    is_punctuation = np.any([data == mark for mark in _PUNCTUATION.encode()], axis=0)
    after_letter = lag((data | 0x20) - ord("a") < 26)
    return (
        after_non_space & (data == ord(" "))
        | is_line_end
        | lag(is_line_end) & is_non_space
        | after_letter & is_punctuation
    )
