"""Double-array trie for byte strings (Aoe, 1989)."""

from collections import deque
from collections.abc import Iterator, Mapping
from itertools import groupby

_ALPHABET_SIZE = 256
_SENTINEL = -1


class DoubleArrayTrie:
    """Trie in which byte b transitions from state s to t = base[s] + b if check[t] = s. State 0 is the root."""

    def __init__(self, entries: Mapping[bytes, int]):
        self.base, self.check, self.values = [], [], []
        self._taken = bytearray()
        self._reserve(1 + _ALPHABET_SIZE)
        self._taken[0], self._search_from = 1, _ALPHABET_SIZE
        queue = deque([(0, 0, sorted(entries))])
        while queue:
            state, depth, keys = queue.popleft()
            if keys and len(keys[0]) == depth:
                self.values[state] = entries[keys.pop(0)]
            children = {
                byte: list(child_keys)
                for byte, child_keys in groupby(keys, lambda key: key[depth])
            }
            if children:
                base = self.base[state] = self._free_base(list(children))
                for byte, child_keys in children.items():
                    self._taken[base + byte], self.check[base + byte] = 1, state
                    queue.append((base + byte, depth + 1, child_keys))

    def prefixes(self, data: bytes, start: int) -> Iterator[tuple[int, int]]:
        """Yield the end offset and value of every key that is a prefix of `data[start:]`, shortest first."""
        base = self.base
        check = self.check
        values = self.values
        state = 0
        for pos in range(start, len(data)):
            next_state = base[state] + data[pos]
            if check[next_state] != state:
                return
            state = next_state
            if values[state] != _SENTINEL:
                yield pos + 1, values[state]

    def _free_base(self, labels: list[int]) -> int:
        """Find a base with a free slot for each sorted label. Gaps far behind the latest allocation are skipped."""
        slot = self._search_from
        while True:
            slot = self._taken.index(0, slot)
            self._reserve(slot + 2 * _ALPHABET_SIZE)
            base = slot - labels[0]
            if not any(self._taken[base + label] for label in labels):
                self._search_from = max(self._search_from, slot - _ALPHABET_SIZE)
                return base
            slot += 1

    def _reserve(self, capacity: int) -> None:
        if capacity > len(self._taken):
            for array, fill in (
                (self.base, 0),
                (self.check, _SENTINEL),
                (self.values, _SENTINEL),
                (self._taken, 0),
            ):
                array.extend([fill] * (capacity + _ALPHABET_SIZE - len(array)))
