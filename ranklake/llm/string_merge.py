"""Front-coded runs of sorted strings, merged with a loser tree that tracks longest common prefixes (LCPs).

Based on Ng and Kakehi, "Merging String Sequences by Longest Common Prefixes" (2008), and Bingmann, Sanders and
Schimek, "Communication-Efficient String Sorting" (2020). All strings have the same width, of at most 255 bytes.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

from ranklake.llm.arrays import Ragged, lengths_to_offsets

# Sentinel LCP for an exhausted run, so that it loses at every node without a string comparison.
_EXHAUSTED = -1


class Run(NamedTuple):
    """A front-coded run of sorted strings.

    ``shared`` holds one byte per string, its LCP with the previous string. ``tails`` holds the remaining bytes.
    """

    shared: bytes
    tails: bytes

    def decode(self, width: int) -> Iterator[tuple[bytes, int]]:
        string, end = b"", 0
        for lcp in self.shared:
            start, end = end, end + width - lcp
            string = string[:lcp] + self.tails[start:end]
            yield string, lcp


def common_prefix_lengths(strings: np.ndarray) -> np.ndarray:
    """Return the LCP length of each row of a byte matrix with the previous row, or 0 for the first row."""
    differs = np.ones((len(strings), strings.shape[1] + 1), bool)
    differs[1:, :-1] = strings[1:] != strings[:-1]
    return differs.argmax(axis=1).astype(np.uint8)


def front_code(strings: np.ndarray, run_lengths: np.ndarray) -> tuple[Ragged, Ragged]:
    """Return each run's ``shared`` and ``tails``, given a byte matrix whose rows form non-empty sorted runs."""
    width = strings.shape[1]
    offsets = lengths_to_offsets(run_lengths)
    lcps = common_prefix_lengths(strings)
    lcps[offsets[:-1]] = 0
    tails = strings[np.arange(width) >= lcps[:, None]]
    return Ragged(lcps, offsets), Ragged(
        tails, lengths_to_offsets(width - lcps)[offsets]
    )


def merge_runs(runs: Sequence[Run], width: int) -> tuple[np.ndarray, np.ndarray]:
    """Merge sorted runs and return the sort order, as indices into the concatenated runs, and the LCP array.

    Each tree node stores the run that lost there and the LCP of its string with the winner. That winner is the last
    string emitted, and front coding gives its LCP with its successor. Of two strings, the one with the longer LCP
    with the winner is smaller, so bytes are compared only when the LCPs tie, and only after the common prefix.
    """
    num_runs = len(runs)
    readers = [run.decode(width) for run in runs]
    next_indices = lengths_to_offsets([len(run.shared) for run in runs]).tolist()
    heads: list[bytes] = [b""] * num_runs
    losers: list[int | None] = [None] * num_runs
    loser_lcps = [0] * num_runs

    def advance(run: int) -> tuple[int, int]:
        """Sift a run's next string up from its leaf. During initialisation, stop at the first empty node."""
        heads[run], lcp = next(readers[run], (b"", _EXHAUSTED))
        node = num_runs + run
        while node := node // 2:
            other_run = losers[node]
            other_lcp = loser_lcps[node]
            if other_run is None:
                losers[node], loser_lcps[node] = run, lcp
                break
            if other_lcp > lcp:
                losers[node], loser_lcps[node], run, lcp = (
                    run,
                    lcp,
                    other_run,
                    other_lcp,
                )
            elif other_lcp == lcp != _EXHAUSTED:
                head = heads[run]
                other_head = heads[other_run]
                pair_lcp = lcp
                while pair_lcp < width and head[pair_lcp] == other_head[pair_lcp]:
                    pair_lcp += 1
                loser_lcps[node] = pair_lcp
                if pair_lcp < width and other_head[pair_lcp] < head[pair_lcp]:
                    losers[node], run = run, other_run
        return run, lcp

    winner, lcp = 0, _EXHAUSTED
    for run in range(num_runs):
        winner, lcp = advance(run)
    order, lcps = [], bytearray()
    while lcp != _EXHAUSTED:
        order.append(next_indices[winner])
        lcps.append(lcp)
        next_indices[winner] += 1
        winner, lcp = advance(winner)
    return np.array(order, np.int64), np.frombuffer(lcps, np.uint8)
