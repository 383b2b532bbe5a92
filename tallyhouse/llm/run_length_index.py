"""A run-length compressed Burrows-Wheeler index for about a megabyte of byte strings.

The Burrows-Wheeler transform (BWT) lists the symbol preceding each suffix, in sorted suffix order.
Repetitive text produces long runs of the same symbol. The index stores only a few values per run,
based on suffix array samples at its first and last rows (Gagie et al., "Optimal-Time Text Indexing
in BWT-runs Bounded Space", 2018).
"""

from collections.abc import Iterator

import numpy as np

from tallyhouse.llm.core.ragged import (
    group_hashes,
    lengths_to_offsets,
    find_run_starts,
    expand_group_values,
)


def _build_suffix_array(text: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling, stopping once all ranks are distinct."""
    ranks, prefix_length = text.astype(np.uint64), 1
    while True:
        bits = np.uint64(int(ranks.max()).bit_length())
        keys = ranks << bits
        keys[: max(len(text) - prefix_length, 0)] |= ranks[prefix_length:]
        order, group_starts = group_hashes(np.left_shift(keys, 64 - 2 * bits, out=keys))
        if len(group_starts) == len(text):
            return order
        ranks = expand_group_values(
            order, group_starts, np.arange(len(group_starts), dtype=np.uint64)
        )
        prefix_length = 2 * prefix_length


def _common_prefix_lengths(
    text: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the longest common prefix (LCP) length of the suffixes at each pair of distinct positions."""
    lengths = np.zeros(len(left), np.int64)
    active_pairs = np.arange(len(left))
    offset = 0
    while len(active_pairs):
        lengths[active_pairs] = offset
        is_match = text[left + offset] == text[right + offset]
        active_pairs = active_pairs[is_match]
        left = left[is_match]
        right = right[is_match]
        offset += 1
    return lengths


class RunLengthIndex:
    """An index of the strings in ``data`` delimited by ``offsets``. Requires at least one string."""

    def __init__(self, data: bytes, offsets: np.ndarray):
        self.lengths = np.diff(offsets)
        # String i ends with the unique sentinel i. No match crosses it, and its suffix is row i.
        sentinels = np.arange(len(self.lengths), dtype=np.int32)
        text = np.insert(
            np.frombuffer(data, np.uint8) + np.int32(len(sentinels)),
            offsets[1:],
            sentinels,
        )
        bwt_positions = (_build_suffix_array(text) - 1) % len(text)
        self.first_rows = find_run_starts(text[bwt_positions])
        self.last_rows = np.append(self.first_rows[1:], len(text)) - 1
        first_samples = bwt_positions[self.first_rows]
        last_samples = bwt_positions[self.last_rows]

        # The LF mapping moves each run as a unit, next to the other runs of the same symbol.
        lf_order = np.argsort(text[first_samples], kind="stable")
        run_lengths = self.last_rows - self.first_rows + 1
        self.shifts, self.match_above, self.match_below = np.zeros(
            (3, len(lf_order)), np.int64
        )
        self.shifts[lf_order] = (
            lengths_to_offsets(run_lengths[lf_order])[:-1] - self.first_rows[lf_order]
        )
        boundary_lcps = _common_prefix_lengths(
            text, last_samples[lf_order[:-1]], first_samples[lf_order[1:]]
        )
        self.match_below[lf_order[:-1]] = self.match_above[lf_order[1:]] = boundary_lcps

    def matching_statistics(
        self,
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Stream all strings backwards through the index, one byte of each per step.

        Yields the string indices, a position in each string, and the length of the longest match
        that starts there and also occurs elsewhere. That match is with the row above or below.
        Within a run, both neighbours stay adjacent under the LF mapping and the match grows by one.
        At a run boundary, the match length with the new neighbour is precomputed from the samples.
        """
        string_ids = rows = np.arange(len(self.lengths))
        lcp_above = lcp_below = np.zeros(len(string_ids), np.int64)
        for step in range(1, self.lengths.max() + 1):
            is_active = self.lengths[string_ids] >= step
            string_ids, rows, lcp_above, lcp_below = (
                arr[is_active] for arr in (string_ids, rows, lcp_above, lcp_below)
            )
            run = np.searchsorted(self.last_rows, rows)
            lcp_above = np.where(
                rows == self.first_rows[run], self.match_above[run], lcp_above + 1
            )
            lcp_below = np.where(
                rows == self.last_rows[run], self.match_below[run], lcp_below + 1
            )
            rows = rows + self.shifts[run]
            yield string_ids, self.lengths[string_ids] - step, np.maximum(
                lcp_above, lcp_below
            )
