"""Log-frequency Bloom filter (Talbot and Osborne, 2007).

A count `c` is quantized to the level `1 + floor(log2 c)`, and the events `(key, 1)` to
`(key, level)` are inserted. A lookup recovers the level by probing them in order until the first
miss. It never underestimates, and the probability of overestimating by `d` decays exponentially in
`d`. All bits of an event are in one 64-bit cell, so each probe needs a single memory access.

False positives on unseen keys are by far the most harmful error, because unseen keys are so common.
To reduce them, each key's events can be preceded by guard events, which carry no count information.
The number of guard events is stored in the filter's first cell.
"""

import math

import numpy as np

from clusterframe.llm.support.words import combine_hashes, assign_shards

# Bits allocated and bits set per event, and the resulting maximum false positive rate per probe.
_BITS_PER_EVENT = 12
_BITS_SET = 5
PROBE_ERROR = 0.012

_MAX_LEVEL = 63


def build_filter(
    keys: np.ndarray, counts: np.ndarray, error_rate: float = PROBE_ERROR
) -> np.ndarray:
    """Build a filter from distinct `keys` and their positive `counts`.

    `error_rate` is the target false positive rate for unseen keys.
    """
    num_guards = _num_guard_probes(error_rate)
    num_events = np.frexp(counts)[1] + num_guards
    cells = np.zeros(int(num_events.sum()) * _BITS_PER_EVENT // 64 + 2, np.uint64)
    cells[0] = num_guards
    for step in range(1, num_events.max(initial=0) + 1):
        events = combine_hashes(keys, np.uint64(step))
        np.bitwise_or.at(
            cells, 1 + assign_shards(events, len(cells) - 1), _event_bitmasks(events)
        )
        keys = keys[num_events > step]
        num_events = num_events[num_events > step]
    return cells


def probe_levels(cells: np.ndarray, bounds: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Return each key's level, or 0 if absent. `bounds` splits `cells` into a filter per key range."""
    shard_ids = assign_shards(keys, len(bounds) - 1)
    num_guards = cells[bounds[:-1]].astype(np.int64)
    starts = bounds[shard_ids] + 1
    sizes = np.diff(bounds)[shard_ids] - 1
    num_hits = np.zeros(len(keys), np.int16)
    active = np.arange(len(keys))
    for step in range(1, num_guards.max() + _MAX_LEVEL + 1):
        events = combine_hashes(keys[active], np.uint64(step))
        masks = _event_bitmasks(events)
        active = active[
            cells[starts[active] + assign_shards(events, sizes[active])] & masks
            == masks
        ]
        if not len(active):
            break
        num_hits[active] = step
    return np.clip(num_hits - num_guards[shard_ids], 0, _MAX_LEVEL).astype(np.int8)


def expected_counts(levels: np.ndarray) -> np.ndarray:
    """Return the midpoint of each level's count range: 0, 1, 2.5, 5.5 and so on."""
    midpoints = 0.75 * 2.0 ** np.arange(_MAX_LEVEL + 1) - 0.5
    midpoints[0] = 0
    return midpoints[levels]


def false_positive_rates(levels: np.ndarray, error_rate: float) -> np.ndarray:
    """Return an upper bound on the probability that an unseen key reaches each positive level."""
    return (PROBE_ERROR ** (_num_guard_probes(error_rate) + np.arange(_MAX_LEVEL + 1)))[
        levels
    ]


def _num_guard_probes(error_rate: float) -> int:
    return max(math.ceil(math.log(error_rate, PROBE_ERROR)) - 1, 0)


def _event_bitmasks(events: np.ndarray) -> np.ndarray:
    """Derive each event's bitmask from the lower half of its hash; the upper half selects the cell."""
    masks = np.zeros(len(events), np.uint64)
    for i in range(_BITS_SET):
        masks |= np.uint64(1) << ((events >> 6 * i) & 63)
    return masks
