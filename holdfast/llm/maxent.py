"""Weights, scoring and training for a hashed maximum-entropy language model.

A token is predicted with a class-based hierarchical softmax (Goodman, 2001): its class, its slot in
that class, and then its leaf in a Huffman tree below that slot. At each step, the logits are a sum
of rows from a single weight table, selected by hashing the token's n-gram and skip-gram contexts
(Mikolov et al., 2011).
"""

import numpy as np

from holdfast.llm.words import splitmix64

# Branching factor: the number of classes, slots per class and children per Huffman node.
WIDTH = 32
SLOTS = WIDTH * WIDTH
# Context token lags for each feature template: a bigram, a trigram and a skip bigram.
TEMPLATES = ((1,), (1, 2), (2,))
_BATCH_TOKENS = 1024
_LEARNING_RATE = 4.0
_DAMPING_VISITS = 100
_MAX_BATCH_STEP = 3.0
# Most word contexts occur only once, so they use a lower learning rate than slot contexts.
_FEATURE_RATES = [_LEARNING_RATE / 4] * len(TEMPLATES) + [_LEARNING_RATE] * len(
    TEMPLATES
)
_SLOT_HASH_BITS = 16
# Keeps exp(logit) within the float32 range.
_MAX_LOGIT = 40
_ONES = np.ones(WIDTH, np.float32)
# Views a weight row as a single element so that NumPy copies it in one operation.
_ROW_DTYPE = np.dtype((np.void, _ONES.nbytes))


def context_hashes(
    words: np.ndarray, slots: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Return a hash per feature and token, applying each template to word hashes, then to slots.

    Slot contexts remain informative for unseen words. They are only used to predict the class and
    slot. Contexts do not cross text boundaries.
    """
    starts, lengths = offsets[:-1], np.diff(offsets)

    def lag_values(values: np.ndarray, lag: int) -> np.ndarray:
        """Shift values by ``lag`` within each text, padding with the sentinel ``values[-1]``."""
        shifted = np.roll(values[:-1], lag)
        for position in range(lag):
            shifted[starts[lengths > position] + position] = values[-1]
        return shifted

    contexts = []
    for values in (words, slots):
        values = np.append(values, -1).astype(np.uint64)
        unigram_hashes = splitmix64(values ^ np.uint64(1))
        for first_lag, *other_lags in TEMPLATES:
            hashes = lag_values(unigram_hashes, first_lag)
            for lag in other_lags:
                hashes = splitmix64(hashes ^ lag_values(values, lag))
            contexts.append(hashes.astype(np.uint32))
    return np.stack(contexts)


def _allocate_aligned_rows(count: int) -> np.ndarray:
    """Allocate zeroed, cache-aligned rows so that each row read touches fewer cache lines."""
    buffer = np.zeros((count + 1) * WIDTH, np.float32)
    start = -buffer.ctypes.data % _ROW_DTYPE.itemsize // buffer.itemsize
    return buffer[start : start + count * WIDTH].reshape(count, WIDTH)


def _scale_rows(rows: np.ndarray, factors: np.ndarray) -> np.ndarray:
    """Multiply each row by its factor. Broadcasting is slower for rows this short."""
    result = factors.repeat(WIDTH).reshape(-1, WIDTH)
    return np.multiply(result, rows, out=result)


def _build_tree(masses: np.ndarray, slots: np.ndarray) -> tuple[np.ndarray, ...]:
    """Build the softmax tree and return leaf positions, node positions and child masses per node.

    A position is ``parent * WIDTH + child``. Node 0 is the root, followed by the class nodes.
    """
    max_nodes = 1 + WIDTH + SLOTS + len(masses) // (WIDTH - 1)
    child_masses = np.zeros(max_nodes * WIDTH)
    # Layout: leaves, then internal nodes, then one dummy entry shared by all padding children.
    positions = np.zeros(len(masses) + max_nodes + 1, np.int32)
    node_count = 1 + WIDTH
    ends = np.cumsum(np.bincount(slots, minlength=SLOTS))
    for slot, pending in enumerate(
        np.split(np.argsort(slots, kind="stable"), ends[:-1])
    ):
        padding = (1 - len(pending)) % (WIDTH - 1)
        pending_masses = np.pad(masses[pending], (0, padding))
        pending = np.pad(pending, (0, padding), constant_values=-1)
        while len(pending) > 1:
            order = np.argsort(pending_masses, kind="stable")
            pending = pending[order]
            pending_masses = pending_masses[order]
            # Subtrees whose mass is at most that of the first new node can be merged in one pass.
            new_count = (
                np.searchsorted(pending_masses, pending_masses[:WIDTH].sum(), "right")
                // WIDTH
            )
            targets = node_count * WIDTH + np.arange(new_count * WIDTH)
            positions[pending[: len(targets)]], child_masses[targets] = (
                targets,
                pending_masses[: len(targets)],
            )
            pending = np.append(
                pending[len(targets) :], len(masses) + node_count + np.arange(new_count)
            )
            pending_masses = np.append(
                pending_masses[len(targets) :],
                child_masses[targets].reshape(new_count, WIDTH).sum(axis=1),
            )
            node_count += new_count
        positions[pending[0]], child_masses[WIDTH + slot] = (
            WIDTH + slot,
            pending_masses[0],
        )
    node_positions = positions[len(masses) :][:node_count]
    child_masses = child_masses.reshape(-1, WIDTH)[:node_count]
    node_positions[1 : 1 + WIDTH], child_masses[0] = np.arange(WIDTH), child_masses[
        1 : 1 + WIDTH
    ].sum(axis=1)
    return positions[: len(masses)], node_positions, child_masses


class MaxEnt:
    """A maximum-entropy model, initialized as a unigram model from leaf masses and their slots.

    Each feature has ``2 ** hash_bits`` rows. By default, word features scale with the vocabulary
    to provide at least two weights per leaf.
    """

    def __init__(
        self, masses: np.ndarray, slots: np.ndarray, hash_bits: int | None = None
    ) -> None:
        self._leaf_places, self._node_places, child_masses = _build_tree(masses, slots)
        child_masses += 1e-12
        self._biases = np.log(
            child_masses / child_masses.sum(axis=1, keepdims=True)
        ).astype(np.float32)
        word_bits = max(_SLOT_HASH_BITS, (2 * len(masses) // WIDTH).bit_length())
        self._bits = [
            hash_bits or bits
            for bits in (word_bits, _SLOT_HASH_BITS)
            for _ in TEMPLATES
        ]
        self.weights = _allocate_aligned_rows(sum(1 << bits for bits in self._bits))
        self.visits = np.zeros(len(self.weights))

    def __setstate__(self, state: dict) -> None:
        """Restore state, giving even a shallow copy its own visit counts and aligned weights."""
        vars(self).update(state)
        self.weights, self.visits = (
            _allocate_aligned_rows(len(self.weights)),
            self.visits.copy(),
        )
        self.weights[:] = state["weights"]

    def _paths(self, leaves: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each step's token index and tree position: classes, slots, then Huffman steps."""
        current = self._leaf_places.take(leaves)
        token_indices = []
        positions = []
        while len(below_slot := np.flatnonzero(current >= WIDTH + SLOTS)):
            token_indices.append(below_slot)
            positions.append(current.take(below_slot))
            current[below_slot] = self._node_places.take(positions[-1] // WIDTH)
        tokens = np.arange(len(leaves))
        classes = self._node_places.take(current // WIDTH)
        token_indices = [tokens, tokens, *token_indices]
        positions = [classes, current, *positions]
        return np.concatenate(token_indices), np.concatenate(positions)

    def _forward(
        self, contexts: np.ndarray, leaves: np.ndarray, cache: list | None = None
    ) -> tuple:
        """Return each step's token index, exponentiated logits and flat target index.

        If ``cache`` is given, each feature's row indices and weights are appended to it.
        """
        token_indices, positions = self._paths(leaves)
        nodes = positions // WIDTH
        keys = (
            contexts.take(token_indices, axis=1) + nodes.astype(np.uint32)
        ) * np.uint32(0x9E3779B1)
        logits = self._biases.take(nodes, axis=0)
        first_row = 0
        for feature, bits in enumerate(self._bits):
            active_steps = slice(None if feature < len(TEMPLATES) else 2 * len(leaves))
            rows = ((keys[feature, active_steps] >> 32 - bits) + first_row).astype(
                np.int64
            )
            weights = self.weights.take(rows, axis=0)
            logits[active_steps] += weights
            first_row += 1 << bits
            if cache is not None:
                cache.append((rows, weights))
        if logits.min() < -_MAX_LOGIT or logits.max() > _MAX_LOGIT:
            logits.clip(-_MAX_LOGIT, _MAX_LOGIT, out=logits)
        return (
            token_indices,
            np.exp(logits, out=logits),
            (np.arange(len(nodes)) - nodes) * WIDTH + positions,
        )

    def log10_probabilities(
        self, contexts: np.ndarray, leaves: np.ndarray
    ) -> np.ndarray:
        """Return the log10 probability of each token's leaf, given its ``context_hashes``."""
        result = np.empty(len(leaves))
        for start in range(0, len(leaves), _BATCH_TOKENS):
            batch = slice(start, start + _BATCH_TOKENS)
            token_indices, exp_logits, targets = self._forward(
                contexts[:, batch], leaves[batch]
            )
            result[batch] = np.bincount(
                token_indices, np.log10(exp_logits.take(targets) / (exp_logits @ _ONES))
            )
        return result

    def learn(self, contexts: np.ndarray, leaves: np.ndarray) -> None:
        """Run one epoch of mini-batch gradient descent. A row's learning rate decays with visits.

        Most rows occur once per batch and are updated by direct assignment. Only repeated rows need
        ``np.add.at``, which is several times slower.
        """
        batch_count = -(-len(leaves) // _BATCH_TOKENS)
        # Two weights are added at once by viewing them as one complex number.
        weight_pairs = self.weights.view(np.complex64).ravel()
        columns = np.arange(WIDTH // 2)
        packed_rows = self.weights.view(_ROW_DTYPE).ravel()
        for batch_index in range(batch_count):
            batch = slice(batch_index, None, batch_count)
            cache = []
            _, exp_logits, targets = self._forward(
                contexts[:, batch], leaves[batch], cache
            )
            gradient = _scale_rows(exp_logits, -1 / (exp_logits @ _ONES))
            gradient.ravel()[targets] += 1
            for base_rate in reversed(_FEATURE_RATES):
                rows, weights = cache.pop()
                previous_visits = self.visits.take(rows)
                np.add.at(self.visits, rows, 1.0)
                visits = self.visits.take(rows)
                batch_visits = visits - previous_visits
                rate = np.minimum(
                    base_rate / np.sqrt(visits + _DAMPING_VISITS),
                    _MAX_BATCH_STEP / batch_visits,
                ).astype(np.float32)
                repeated = np.flatnonzero(batch_visits > 1)
                updates = _scale_rows(gradient[: len(rows)], rate)
                deferred_updates = updates.take(repeated, axis=0)
                updates[repeated] = 0
                updates += weights
                packed_rows[rows] = updates.view(_ROW_DTYPE).ravel()
                pair_indices = (rows.take(repeated) * len(columns))[:, None] + columns
                np.add.at(
                    weight_pairs,
                    pair_indices.ravel(),
                    deferred_updates.view(np.complex64).ravel(),
                )
