"""Load tokenizer files and cache token ids per word to avoid re-encoding every occurrence."""

import os
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

from holdfast.llm.batches import build_list_array
from holdfast.sources import files


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return f"{directory or os.environ['TOKENIZER_DIR']}/{name}"


def read_tokenizer(spark: SparkSession, path: str) -> str:
    """Read tokenizer JSON from a URL or local path. Executors do not need access to the file."""
    return (
        files.read_text(spark, path) if "://" in path else Path(path).read_text("utf-8")
    )


class WordCache:
    """Per-worker cache of token ids by word, filled up to ``max_bytes`` with no eviction.

    Frequent words tend to appear early, so they get cached. Uncached words are re-encoded in each
    batch that contains them.
    """

    def __init__(self, max_bytes: int = 24 * 2**20) -> None:
        self._max_bytes = max_bytes
        self._words = pa.array([], pa.large_string())
        self._ids = pa.array([], pa.list_(pa.int32()))

    def encode(
        self,
        words: pa.Array,
        offsets: np.ndarray,
        encode_words: Callable[[list[str]], pa.ListArray],
    ) -> pa.ListArray:
        """Return the token ids of each text. Consecutive ``offsets`` delimit each text's words."""
        dict_encoded = words.cast(pa.large_string()).dictionary_encode()
        cache_indices = self._places(dict_encoded.dictionary)
        cache_misses = np.flatnonzero(cache_indices < 0)
        cache_indices[cache_misses] = len(self._words) + np.arange(len(cache_misses))
        ids = self._ids
        if len(cache_misses):
            new_words = dict_encoded.dictionary.take(cache_misses)
            new_ids = encode_words(new_words.to_numpy(zero_copy_only=False).tolist())
            ids = pa.concat_arrays([ids, new_ids])
            if self._words.nbytes + new_words.nbytes + ids.nbytes <= self._max_bytes:
                self._words, self._ids = pa.concat_arrays([self._words, new_words]), ids
        return concat_lists(ids.take(cache_indices).take(dict_encoded.indices), offsets)

    def _places(self, words: pa.Array) -> np.ndarray:
        """Return each distinct word's cache index, or -1 on a miss. Hashes the smaller side."""
        query_indices = (
            pc.index_in(self._words, value_set=words).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(words), -1)
        cache_indices[query_indices[query_indices >= 0]] = np.flatnonzero(
            query_indices >= 0
        )
        return cache_indices


def concat_lists(lists: pa.ListArray, offsets: np.ndarray) -> pa.ListArray:
    """Concatenate the lists that lie between consecutive offsets."""
    return build_list_array(lists.offsets.to_numpy()[offsets], lists.values)
