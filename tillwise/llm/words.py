"""Array-based word tokenization for a batch of texts."""

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words in text order. String operations run once per ``vocabulary`` entry."""

    vocabulary: pa.Array
    entries: np.ndarray
    rows: np.ndarray
    n_texts: int

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Tokenize on ASCII whitespace (space and the control characters from tab to carriage return)."""
        tokens = pc.ascii_split_whitespace(texts)
        encoded = tokens.flatten().dictionary_encode()
        rows = pc.list_parent_indices(tokens).to_numpy()
        return cls(
            encoded.dictionary, encoded.indices.to_numpy(), rows, len(texts)
        ).respelled(encoded.dictionary)

    def respelled(self, vocabulary: pa.Array) -> "Words":
        """Return a copy that uses ``vocabulary``, dropping words that map to an empty string."""
        is_nonempty = (pc.binary_length(vocabulary).to_numpy() > 0)[self.entries]
        return Words(
            vocabulary, self.entries[is_nonempty], self.rows[is_nonempty], self.n_texts
        )

    @cached_property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.bincount(self.rows, minlength=self.n_texts)

    def hashes(self) -> np.ndarray:
        return hash_strings(self.vocabulary)[self.entries]


def hash_strings(strings: pa.Array) -> np.ndarray:
    byte_strings = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, byte_strings), np.uint64, len(byte_strings)
    )
