"""Approximate substring matching with a pigeonhole filter and Myers' bit-parallel edit distance.

An item allowed k edits is split into k + 1 pieces, so at least one must match exactly. Short pieces also
match by chance, so they are grouped into blocks that fit in a machine word. Some block of g pieces must
match with fewer than g edits (Navarro and Baeza-Yates, 1999), and this check is vectorized across hits.
The full item is verified only around the remaining candidates. Neither filter produces false negatives.
"""

from collections import defaultdict
from itertools import batched, chain, pairwise

import ahocorasick
import numpy as np

from searoom.llm.arrays import concat_ranges

_WORD_BITS = 64
# The block filter compares characters by their low seven bits, which can only add false positives.
_ALPHABET_SIZE = 128
_HIT_BATCH_SIZE = 8192


class EditDistanceIndex:
    """A fuzzy search index over non-empty items, allowing `floor(len(item) * error_rate)` edits per item."""

    def __init__(self, items: list[str], error_rate: float) -> None:
        self._items = items
        self._budgets = [int(len(item) * error_rate) for item in items]
        postings, blocks = defaultdict(list), []
        for idx, (item, max_edits) in enumerate(zip(items, self._budgets)):
            pieces = list(
                pairwise(len(item) * i // (max_edits + 1) for i in range(max_edits + 2))
            )
            for group in batched(
                pieces, max(1, _WORD_BITS // max(end - start for start, end in pieces))
            ):
                block_start = group[0][0]
                for start, end in group:
                    postings[item[start:end]].append((len(blocks), end - block_start))
                blocks.append(
                    (
                        idx,
                        block_start,
                        min(group[-1][1] - block_start, _WORD_BITS),
                        len(group) - 1,
                    )
                )

        self._pieces = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for idx, piece in enumerate(postings):
            self._pieces.add_word(piece, idx)
        self._pieces.make_automaton()
        self._n_uses = np.array([len(entries) for entries in postings.values()])
        self._first_use = np.cumsum(self._n_uses) - self._n_uses
        self._use_block, self._use_end = np.array(
            list(chain.from_iterable(postings.values()))
        ).T
        self._block_item, self._block_start, self._block_size, self._block_budget = (
            np.array(blocks).T
        )
        self._masks = np.zeros((len(blocks), _ALPHABET_SIZE), np.uint64)
        for masks, (idx, start, size, _) in zip(self._masks, blocks):
            np.bitwise_or.at(
                masks,
                _encode_symbols(items[idx][start : start + size]),
                1 << np.arange(size, dtype="u8"),
            )

    def find(self, texts: list[str]) -> list[dict[int, int]]:
        """For each text, map the index of every matching item to its minimum edit distance to any substring."""
        joined = "\n".join(texts)
        symbols = _encode_symbols(joined)
        offsets = np.cumsum([0, *(len(text) + 1 for text in texts)])
        candidate_starts = defaultdict(set)
        for hits in batched(
            self._pieces.iter(joined),
            max(1, _HIT_BATCH_SIZE * 8 // max(8, self._n_uses.max())),
        ):
            hit_ends, piece_ids = (
                np.fromiter(chain.from_iterable(hits), int).reshape(-1, 2).T
            )
            posting_ids = concat_ranges(
                self._first_use[piece_ids], self._n_uses[piece_ids]
            )
            hit_ends = np.repeat(hit_ends, self._n_uses[piece_ids])
            block_ids = self._use_block[posting_ids]
            positions = hit_ends + 1 - self._use_end[posting_ids]
            is_match = self._blocks_match(symbols, block_ids, positions)
            text_indices = np.searchsorted(offsets, hit_ends[is_match], "right") - 1
            item_starts = (
                positions[is_match]
                - self._block_start[block_ids[is_match]]
                - offsets[text_indices]
            )
            for text_idx, item, start in np.column_stack(
                [text_indices, self._block_item[block_ids[is_match]], item_starts]
            ).tolist():
                candidate_starts[text_idx, item].add(start)

        matches: list[dict[int, int]] = [{} for _ in texts]
        for (text_idx, item_idx), positions in candidate_starts.items():
            item, max_edits = self._items[item_idx], self._budgets[item_idx]
            regions = _merge_search_regions(
                sorted(positions), before=max_edits, after=len(item) + max_edits
            )
            if (
                distance := min(
                    myers_distance(item, texts[text_idx][start:end])
                    for start, end in regions
                )
            ) <= max_edits:
                matches[text_idx][item_idx] = distance
        return matches

    def _blocks_match(
        self, symbols: np.ndarray, block_ids: np.ndarray, positions: np.ndarray
    ) -> np.ndarray:
        """Check whether each block matches near its position within its edit limit (vectorized `myers_distance`)."""
        sizes = self._block_size[block_ids]
        max_edits = self._block_budget[block_ids]
        high_bit = (sizes - 1).astype(np.uint64)
        mask_offsets = block_ids * _ALPHABET_SIZE
        search_starts = positions - max_edits
        v_neg = np.zeros(len(block_ids), np.uint64)
        v_pos = ~v_neg
        min_distance = distance = sizes.astype(np.uint64)
        for step in range((sizes + 2 * max_edits).max()):
            match_mask = self._masks.take(
                mask_offsets + symbols.take(search_starts + step, mode="clip")
            )
            v_pos, v_neg, h_pos, h_neg = _myers_step(match_mask, v_pos, v_neg)
            distance = distance + ((h_pos >> high_bit) & 1) - ((h_neg >> high_bit) & 1)
            min_distance = np.minimum(min_distance, distance)
        return min_distance <= max_edits


def myers_distance(item: str, text: str) -> int:
    """Return the minimum edit distance between a non-empty item and any substring of the text (Myers, 1999)."""
    if item in text:
        return 0
    masks: dict[str, int] = defaultdict(int)
    for position, char in enumerate(item):
        masks[char] |= 1 << position
    all_ones = (1 << len(item)) - 1
    high_bit = len(item) - 1
    v_pos, v_neg = all_ones, 0
    min_distance = distance = len(item)
    for char in text:
        v_pos, v_neg, h_pos, h_neg = _myers_step(masks[char], v_pos & all_ones, v_neg)
        distance += ((h_pos >> high_bit) & 1) - ((h_neg >> high_bit) & 1)
        min_distance = min(min_distance, distance)
    return min_distance


def _myers_step(match_mask, v_pos, v_neg):
    """Advance the edit distance matrix by one column, encoded as bit vectors of its +1 and -1 vertical deltas.

    Returns the new positive and negative vertical deltas, followed by the positive and negative horizontal deltas.
    """
    diag_zero = (((match_mask & v_pos) + v_pos) ^ v_pos) | match_mask | v_neg
    h_pos = v_neg | ~(diag_zero | v_pos)
    h_neg = v_pos & diag_zero
    return (
        (h_neg << 1) | ~(diag_zero | (h_pos << 1)),
        (h_pos << 1) & diag_zero,
        h_pos,
        h_neg,
    )


def _merge_search_regions(
    positions: list[int], before: int, after: int
) -> list[list[int]]:
    """Build an interval around each of the sorted positions and merge those that overlap."""
    regions: list[list[int]] = []
    for position in positions:
        if regions and position - before <= regions[-1][1]:
            regions[-1][1] = position + after
        else:
            regions.append([max(position - before, 0), position + after])
    return regions


def _encode_symbols(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.uint8)[::4] % _ALPHABET_SIZE
