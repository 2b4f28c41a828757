"""Byte-level BPE encoding and decoding of a corpus, with ids matching the ``tokenizers`` library.

Both are narrow transformations: nothing is shuffled, and only the vocabulary is broadcast.
"""

import json
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers.pre_tokenizers import ByteLevel

from holdfast.llm import batches
from holdfast.llm.documents import doc_id, select_texts
from holdfast.llm.merge_trees import MergeRules
from holdfast.llm.vocabulary import WordCache, concat_lists, read_tokenizer
from holdfast.llm.words import get_bytes_and_offsets, to_binary_array, sorted_distinct

# Byte-level pre-tokenization pattern. Merges never cross pre-token boundaries.
_PRETOKENIZE_PATTERN = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
_FIRST_NON_LATIN_CHAR = "\u0250"
# Possible UTF-8 lead bytes of a whitespace character.
_WHITESPACE_LEAD_BYTES = list(b"\t\n\v\f\r \xc2\xe1\xe2\xe3")


def _pretokenize(word: str) -> list[str]:
    """Split a word into pre-tokens.

    Falls back to ``tokenizers`` outside the Latin blocks, where the set of letters depends on the
    library's Unicode version.
    """
    if word.isascii() or max(word) < _FIRST_NON_LATIN_CHAR:
        return _PRETOKENIZE_PATTERN.findall(word)
    pretokens_with_offsets = ByteLevel(add_prefix_space=False).pre_tokenize_str(word)
    return [word[start:end] for _, (start, end) in pretokens_with_offsets]


def _build_byte_decoder() -> dict[str, int]:
    """Map each vocabulary character to its byte value. Printable bytes map to themselves."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    non_printable = sorted(set(range(256)) - set(printable))
    return {chr(b): b for b in printable} | {
        chr(256 + i): b for i, b in enumerate(non_printable)
    }


def _require_plain_byte_level(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    if (
        (model["type"], pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
        or config["normalizer"]
        or any(model.get(option) for option in options)
        or any(
            " " in token["content"]
            or token["lstrip"]
            or token["rstrip"]
            or token["single_word"]
            for token in config["added_tokens"]
        )
    ):
        raise ValueError("only plain byte-level BPE tokenizers are supported")


class ByteBpe:
    """A byte-level BPE tokenizer, built from the JSON of a ``tokenizers`` file."""

    def __init__(self, tokenizer_json: str) -> None:
        config = json.loads(tokenizer_json)
        _require_plain_byte_level(config)
        vocab = config["model"]["vocab"]
        alphabet = _build_byte_decoder()
        pairs = (
            m.split(" ") if isinstance(m, str) else m for m in config["model"]["merges"]
        )
        merges = [
            (vocab[left], vocab[right], vocab[left + right]) for left, right in pairs
        ]
        self._rules = MergeRules(np.array(merges, np.int64).reshape(-1, 3))
        self._byte_ids = np.array(
            [vocab[char] for char in sorted(alphabet, key=alphabet.get)]
        )
        self._added = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        longest_first = sorted(self._added, key=len, reverse=True)
        self._added_pattern = (
            f"({'|'.join(map(regex.escape, longest_first)) or '(?!)'})"
        )
        id_to_bytes = {
            token_id: (
                token.encode()
                if token in self._added
                else bytes(map(alphabet.get, token))
            )
            for token, token_id in (vocab | self._added).items()
        }
        self._spellings = pa.array(
            [id_to_bytes.get(i, b"") for i in range(max(id_to_bytes) + 2)]
        )
        self._cache = WordCache()

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode texts as token ids. A space before non-whitespace always starts a pre-token."""
        data, offsets = get_bytes_and_offsets(texts)
        spaces = np.flatnonzero(data[:-1] == ord(" "))
        starts = spaces[~np.isin(data[spaces + 1], _WHITESPACE_LEAD_BYTES)]
        boundaries = sorted_distinct(np.concatenate([starts, offsets]))
        words = to_binary_array(data, boundaries)
        return self._cache.encode(
            words, np.searchsorted(boundaries, offsets), self._encode_words
        )

    def decode(self, ids: pa.ListArray) -> list[str]:
        """Decode each list of token ids to text."""
        unknown_id = len(self._spellings) - 1
        flat_ids = ids.flatten().fill_null(unknown_id).to_numpy().view(np.uint32)
        data, offsets = get_bytes_and_offsets(
            self._spellings.take(np.minimum(flat_ids, unknown_id))
        )
        texts = to_binary_array(
            data, offsets[batches.lengths_to_offsets(ids.value_lengths().to_numpy())]
        )
        return [text.decode(errors="replace") for text in texts.to_pylist()]

    def _split_around_added(self, word: str) -> list[str]:
        parts = regex.split(self._added_pattern, word)
        return [
            p
            for part in parts
            for p in ([part] if part in self._added else _pretokenize(part))
        ]

    def _encode_words(self, words: list[str]) -> pa.ListArray:
        has_added_tokens = regex.search(self._added_pattern, " ".join(words))
        word_splits = list(
            map(self._split_around_added if has_added_tokens else _pretokenize, words)
        )
        pretokens = pa.array(
            list(chain.from_iterable(word_splits)), pa.string()
        ).dictionary_encode()
        data, offsets = get_bytes_and_offsets(pretokens.dictionary)
        ids = self._rules.apply(self._byte_ids[data], offsets)
        if has_added_tokens:
            added_indices = pc.index_in(
                pretokens.dictionary, value_set=pa.array(list(self._added))
            )
            added_ids = pa.array(
                [[token_id] for token_id in self._added.values()], ids.type
            )
            ids = pc.coalesce(added_ids.take(added_indices), ids)
        return concat_lists(
            ids.take(pretokens.indices),
            batches.lengths_to_offsets(list(map(len, word_splits))),
        )


def load_bpe(spark: SparkSession, path: str) -> ByteBpe:
    """Load a tokenizer file, ignoring its truncation, padding and post-processing settings."""
    return ByteBpe(read_tokenizer(spark, path))


def encode_documents(docs: DataFrame, bpe: ByteBpe) -> DataFrame:
    """Return ``doc_id`` and token ``ids`` for every row, including duplicates and null doc ids.

    Texts are never truncated, and a null or empty text produces no tokens. Special tokens are not
    added, but any that appear in the text are encoded with their own id. Other columns are ignored.
    """
    broadcast_bpe = batches.share(docs.sparkSession, bpe)

    def encode_batch(batch: pa.RecordBatch) -> batches.Columns:
        return {
            "doc_id": batch["doc_id"],
            "ids": broadcast_bpe.value.encode(batch["text"]),
        }

    return batches.map_text_batches(
        select_texts(docs), encode_batch, "doc_id long, ids array<int>"
    )


def decode_documents(encoded_df: DataFrame, bpe: ByteBpe) -> DataFrame:
    """Return ``doc_id``, ``ids`` and the decoded ``text``, including special tokens.

    Null or unknown token ids are skipped, and invalid UTF-8 bytes are replaced with U+FFFD.
    """
    broadcast_bpe = batches.share(encoded_df.sparkSession, bpe)

    def decode_partition(
        partition: Iterator[pa.RecordBatch],
    ) -> Iterator[batches.Columns]:
        for batch in partition:
            for row_slice in batches.slice_by_size(
                4 * batch["ids"].value_lengths().to_numpy()
            ):
                ids = batch["ids"][row_slice]
                yield {
                    "doc_id": batch["doc_id"][row_slice],
                    "ids": ids,
                    "text": broadcast_bpe.value.decode(ids),
                }

    ids = F.coalesce(F.col("ids").cast("array<int>"), F.array()).alias("ids")
    schema = "doc_id long, ids array<int>, text string"
    return batches.map_partitions(
        encoded_df.select(doc_id(), ids), decode_partition, schema
    )
