"""A double-array trie (Aoe, 1989) with vectorized prefix search over many start offsets."""

from collections import deque
from collections.abc import Mapping
from itertools import groupby

import numpy as np

_ROOT = 0
_NONE = -1


class DoubleArrayTrie:
    """A trie that maps byte strings to integer values.

    State s has a transition on byte b to state ``t = base[s] + b`` if ``check[t] == s``.
    """

    def __init__(self, entries: Mapping[bytes, int]) -> None:
        bases, checks, values = {}, {}, {}
        used, search_start = bytearray(b"\x01"), 0
        queue = deque([(_ROOT, 0, sorted(entries))])
        while queue:
            state, depth, keys = queue.popleft()
            if keys and len(keys[0]) == depth:
                values[state] = entries[keys.pop(0)]
            branches = {
                byte: list(group)
                for byte, group in groupby(keys, lambda key: key[depth])
            }
            if not branches:
                continue
            bases[state] = base = self._free_base(used, list(branches), search_start)
            search_start = max(search_start, base - 256)
            for byte, group in branches.items():
                used[base + byte], checks[base + byte] = True, state
                queue.append((base + byte, depth + 1, group))

        self.base, self.check, self.value = np.full(
            (3, len(used) + 256), _NONE, np.int32
        )
        self.base[:] = 0
        for array, cells in (
            (self.base, bases),
            (self.check, checks),
            (self.value, values),
        ):
            array[list(cells)] = list(cells.values())

    @staticmethod
    def _free_base(used: bytearray, branches: list[int], base: int) -> int:
        """Return the first offset at or after ``base`` where every branch maps to a free cell."""
        while True:
            used.extend(bytes(max(0, base + 1024 - len(used))))
            base = used.index(0, base + branches[0]) - branches[0]
            if not any(used[base + byte] for byte in branches):
                return base
            base += 1

    def matches(self, data: np.ndarray, limits: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return the start, end and value of every key match in ``data``, shortest keys first.

        A match that starts at offset i must end at or before ``limits[i]``.
        """
        starts = np.arange(len(data), dtype=np.int32)
        states = np.full(len(data), _ROOT, np.int32)
        results = [(starts[:0],) * 3]
        depth = 0
        while len(starts):
            next_states = self.base.take(states) + data.take(starts + depth)
            active = np.flatnonzero(self.check.take(next_states) == states)
            starts = starts[active]
            states = next_states[active]
            depth = depth + 1
            values = self.value.take(states)
            terminal = np.flatnonzero(values != _NONE)
            results.append(
                (starts[terminal], starts[terminal] + depth, values[terminal])
            )
            active = np.flatnonzero(starts + depth < limits.take(starts))
            starts, states = starts[active], states[active]
        return tuple(map(np.concatenate, zip(*results)))
