"""Sentence segmentation and word feature hashing for a batch of texts."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from holdfast.llm.batches import lengths_to_offsets, lengths_to_parent_indices
from holdfast.llm.words import (
    get_bytes_and_offsets,
    to_binary_array,
    hash_values,
    sorted_distinct,
)

# Prefixes of these lengths approximate stems, so that inflected forms share features.
STEM_LENGTHS = (3, 4, 5, 6, 7)
_IS_WORD_BYTE = np.array([byte >= 0x80 or chr(byte).isalnum() for byte in range(256)])
_MULTIBYTE_PUNCTUATION = "¡¿«»‘’‚“”„…–—\u00a0"


class Sentences:
    """Texts split into sentences at each newline, and at any of ``.!?`` that is not inside a word.

    ``features`` has one row of hashes per distinct word: the lowercased word and its stems.
    ``word_rows`` maps each word occurrence to its feature row, and ``word_sentences`` maps it to
    its sentence. ``texts`` maps each sentence to the index of its source text.
    """

    def __init__(self, texts: pa.Array) -> None:
        data, self._offsets = get_bytes_and_offsets(texts)
        in_word = np.concatenate([[False], _IS_WORD_BYTE.take(data), [False]])
        is_terminator = (
            (data == ord(".")) | (data == ord("!")) | (data == ord("?"))
        ) & ~in_word[2:]
        sentence_ends = np.flatnonzero(is_terminator | (data == ord("\n"))) + 1
        self._data, self._bounds = data, sorted_distinct(
            np.concatenate([sentence_ends, self._offsets])
        )
        self.texts = lengths_to_parent_indices(
            np.diff(np.searchsorted(self._bounds, self._offsets))
        )

        word_starts, word_ends = (
            np.flatnonzero(in_word[1:] != in_word[:-1]).reshape(-1, 2).T
        )
        word_bytes = data[in_word[1:-1]]
        words = to_binary_array(
            word_bytes, lengths_to_offsets(word_ends - word_starts)
        ).dictionary_encode()
        self.word_rows = words.indices.to_numpy()
        self.word_sentences = lengths_to_parent_indices(
            np.diff(np.searchsorted(word_starts, self._bounds))
        )
        normalized = pc.utf8_trim(
            pc.utf8_lower(words.dictionary.cast(pa.string())), _MULTIBYTE_PUNCTUATION
        )
        feature_columns = [hash_values(normalized)]
        word_lengths = pc.utf8_length(normalized).to_numpy()
        for length in STEM_LENGTHS:
            stems = pc.utf8_slice_codeunits(normalized, 0, length).dictionary_encode()
            # Salt the hash to distinguish a short word from longer words that have it as a prefix.
            salt = (2 * length + (word_lengths > length)).astype(np.uint64)
            feature_columns.append(
                hash_values(stems.dictionary)[stems.indices.to_numpy()] + salt
            )
        self.features = np.stack(feature_columns, axis=1).view(np.int64)

    def spans(self, sentence_indices: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each given sentence's start and end in its text, as zero-based code point offsets."""
        continuation_offsets = np.flatnonzero(self._data & 0xC0 == 0x80)
        starts = self._bounds[sentence_indices]
        ends = self._bounds[sentence_indices + 1]
        starts = starts + (self._data[starts] == ord(" "))
        byte_offsets = np.stack(
            [self._offsets[self.texts[sentence_indices]], starts, ends]
        )
        text_starts, starts, ends = byte_offsets - np.searchsorted(
            continuation_offsets, byte_offsets
        )
        return starts - text_starts, ends - text_starts
