"""Deficit round-robin over queues of tokens (Shreedhar and Varghese, 1995)."""

from collections.abc import Iterator, Sequence
from itertools import accumulate


class WeightedRoundRobin:
    """Allocates consecutive windows of ``window`` tokens across queues by integer weight.

    Each window serves the queues in order. A queue is credited its share of the remaining capacity,
    emits as many whole tokens as its credit allows, and carries the rest to the next window as its
    deficit. Capacity unused by an empty queue goes to later queues, so queues must be listed in the
    order they are exhausted: by ascending ``size / weight``. Every window but the last is then full.
    """

    def __init__(
        self, sizes: Sequence[int], weights: Sequence[int], window: int
    ) -> None:
        self.window = window
        self.window_count = -(-sum(sizes) // window)
        suffix_weights = list(accumulate(reversed(weights)))[::-1]
        self._queues = list(zip(sizes, weights, suffix_weights, strict=True))

    def state_before(self, window_id: int) -> tuple[list[int], list[int]]:
        """Return each queue's emitted token count and deficit at the start of a window.

        Credits are additive, so earlier windows need not be replayed. This lets a task resume
        exactly where the previous task ends.
        """
        capacity = window_id * self.window
        emitted = []
        deficits = []
        for size, weight, suffix_weight in self._queues:
            quota, deficit = divmod(capacity * weight, suffix_weight)
            emitted.append(min(quota, size))
            deficits.append(deficit)
            capacity -= emitted[-1]
        return emitted, deficits

    def turns(self, window_ids: range) -> Iterator[tuple[int, int, int, int, int]]:
        """Yield the window id, window offset, queue, queue offset and length of each allocation."""
        emitted, deficits = self.state_before(window_ids.start)
        for window_id in window_ids:
            capacity = self.window
            for queue, (size, weight, suffix_weight) in enumerate(self._queues):
                quota, deficits[queue] = divmod(
                    deficits[queue] + capacity * weight, suffix_weight
                )
                if length := min(quota, size - emitted[queue]):
                    yield window_id, self.window - capacity, queue, emitted[
                        queue
                    ], length
                    emitted[queue] += length
                    capacity -= length

    def window_of(self, queue: int, position: int) -> int:
        """Return the id of the window containing the token at ``position`` in ``queue``."""
        _, weight, suffix_weight = self._queues[queue]
        capacity = -(-(position + 1) * suffix_weight // weight)
        # Add the tokens each earlier queue consumes before leaving this much capacity to later ones.
        for size, weight, suffix_weight in reversed(self._queues[:queue]):
            capacity += min(size, (capacity - 1) * weight // (suffix_weight - weight))
        return (capacity - 1) // self.window
