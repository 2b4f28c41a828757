"""Byte-pair encoding (BPE) merges using segment trees over the ranks of adjacent pairs."""

import numpy as np
import pandas as pd
import pyarrow as pa

from holdfast.llm.batches import build_list_array, lengths_to_offsets, concat_ranges

_NO_SYMBOL = -1
_NO_MERGE = np.iinfo(np.int64).max
_LOW_BITS_MASK = 2**32 - 1
_LEAVES_PER_BATCH = 2**17


class MergeRules:
    """The merges of a BPE model: rows of left id, right id and merged id, lowest rank first."""

    def __init__(self, merges: np.ndarray) -> None:
        pairs = pd.Index(merges[:, 0] << 32 | merges[:, 1])
        keep_mask = ~pairs.duplicated(keep="last")
        self._pairs = pairs[keep_mask]
        self._merged = merges[keep_mask, 2]

    def apply(self, symbols: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
        """Merge the symbols of each piece, delimited by ``offsets``, and return its token ids.

        Each piece has its own segment tree. Trees of equal height are batched as rows of a matrix.
        """
        lengths = np.diff(offsets)
        heights = np.frexp(lengths)[1]
        merged = []
        for height in np.unique(heights).tolist():
            pieces = np.flatnonzero(heights == height)
            width = 2**height
            batch_size = max(1, _LEAVES_PER_BATCH // width)
            for batch in np.split(pieces, range(batch_size, len(pieces), batch_size)):
                grid = np.full((len(batch), width), _NO_SYMBOL)
                input_mask = np.arange(width) < lengths[batch, None]
                grid[input_mask] = symbols[
                    concat_ranges(offsets[batch], lengths[batch])
                ]
                self._merge_rows(grid)
                output_mask = grid != _NO_SYMBOL
                merged.append(
                    build_list_array(
                        lengths_to_offsets(output_mask.sum(1)),
                        grid[output_mask].astype(np.int32),
                    )
                )
        return pa.concat_arrays(merged).take(
            np.argsort(np.argsort(heights, kind="stable"))
        )

    def _leaves(
        self, left: np.ndarray, right: np.ndarray, positions: np.ndarray
    ) -> np.ndarray:
        """Pack each pair's rank and position so the minimum is the leftmost lowest-rank pair."""
        ranks = self._pairs.get_indexer(left << 32 | right)
        return np.where(ranks < 0, _NO_MERGE, ranks << 32 | positions)

    def _merge_rows(self, grid: np.ndarray) -> None:
        """Merge each row in place. Rows must end with at least one ``_NO_SYMBOL`` as a separator.

        The root of a row's tree identifies its next merge. Each merge updates three leaves: the
        merged pair, the preceding pair and the pair starting at the removed right symbol.
        """
        row_count, width = grid.shape
        symbols = grid.ravel()
        positions = np.arange(grid.size)
        next_pos = np.roll(positions.reshape(grid.shape), -1, axis=1).ravel()
        prev_pos = np.roll(positions.reshape(grid.shape), 1, axis=1).ravel()
        levels = [self._leaves(symbols, symbols[next_pos], positions)]
        while len(levels[-1]) > row_count:
            levels.append(np.minimum(levels[-1][::2], levels[-1][1::2]))
        leaves, roots = levels[0], levels[-1]

        while len(best := roots[roots != _NO_MERGE]):
            left = best & _LOW_BITS_MASK
            right = next_pos[left]
            successor = next_pos[right]
            symbols[left], symbols[right] = self._merged[best >> 32], _NO_SYMBOL
            next_pos[left], prev_pos[successor] = successor, left
            nodes = np.concatenate([prev_pos[left], left, right])
            leaves[nodes] = self._leaves(
                symbols[nodes], symbols[next_pos[nodes]], nodes
            )
            for child_level, parent_level in zip(levels, levels[1:]):
                minima = np.minimum(child_level[nodes], child_level[nodes ^ 1])
                nodes >>= 1
                parent_level[nodes] = minima
