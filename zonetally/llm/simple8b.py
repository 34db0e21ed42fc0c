"""Simple-8b word-aligned encoding of token ids (Anh and Moffat, "Index compression using 64-bit words", 2010).

Each 64-bit word starts with a 4-bit selector that sets how many equal-width codes its 60-bit payload holds. An id is
encoded as ``id + 1``. Code 0 is an escape: the id is read from a separate list, so a rare large id does not increase
the bit width of its neighbours. Each block of ``IDS_PER_BLOCK`` ids starts on a word boundary and its offsets are
stored, so blocks can be encoded in parallel and decoded independently.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from zonetally.llm.arrays import offsets

# Codes per word and bits per code, indexed by selector.
COUNTS_BY_SELECTOR = (240, 120, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1)
SELECTOR_BIT_WIDTHS = (0, 0, 1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60)

IDS_PER_BLOCK = 1024
# Ids at or above this value would pack fewer than four to a word, which costs more than escaping them.
FIRST_ESCAPED_ID = 2**15 - 1

_PAYLOAD_BITS = 60
_NO_FIT_SENTINEL = 255


class EncodedIds(NamedTuple):
    """Simple-8b encoded ids. Both offset arrays have one entry per block plus a final end offset."""

    word_offsets: np.ndarray
    escape_offsets: np.ndarray
    words: np.ndarray
    escapes: np.ndarray


def encode(ids: np.ndarray) -> EncodedIds:
    """Encode unsigned 32-bit ids, greedily packing as many as fit into each word."""
    escape_indices = np.flatnonzero(ids >= FIRST_ESCAPED_ID)
    codes = (ids + 1).astype(np.uint16)
    codes[escape_indices] = 0
    best_selectors = _choose_selectors(codes)
    starts = _find_word_starts(best_selectors)

    selectors = best_selectors[starts]
    words = selectors.astype(np.uint64) << _PAYLOAD_BITS
    for selector in np.flatnonzero(np.bincount(selectors)).tolist():
        word_indices = np.flatnonzero(selectors == selector)
        code_offsets = starts[word_indices]
        payload = words[word_indices]
        for slot in range(COUNTS_BY_SELECTOR[selector]):
            payload |= codes[slot:][code_offsets].astype(np.uint64) << (
                slot * SELECTOR_BIT_WIDTHS[selector]
            )
        words[word_indices] = payload

    block_bounds = np.append(np.arange(0, len(ids), IDS_PER_BLOCK), len(ids))
    escapes = ids[escape_indices].astype(
        np.uint16 if ids.max(initial=0) < 2**16 else np.uint32
    )
    return EncodedIds(
        np.searchsorted(starts, block_bounds),
        np.searchsorted(escape_indices, block_bounds),
        words,
        escapes,
    )


def decode(encoded: EncodedIds, start: int, stop: int) -> np.ndarray:
    """Decode the ids at positions ``[start, stop)``, unpacking only the blocks that contain them."""
    first_block = start // IDS_PER_BLOCK
    end_block = -(-stop // IDS_PER_BLOCK)
    words = encoded.words[
        encoded.word_offsets[first_block] : encoded.word_offsets[end_block]
    ]
    selectors = (words >> _PAYLOAD_BITS).astype(np.uint8)
    starts = offsets(np.array(COUNTS_BY_SELECTOR, np.uint8)[selectors])

    codes = np.empty(starts[-1], np.uint32)
    for selector in np.flatnonzero(np.bincount(selectors)).tolist():
        word_indices = np.flatnonzero(selectors == selector)
        code_offsets = starts[word_indices]
        payload = words[word_indices]
        width = SELECTOR_BIT_WIDTHS[selector]
        for slot in range(COUNTS_BY_SELECTOR[selector]):
            codes[slot:][code_offsets] = (payload >> (slot * width)).astype(
                np.uint32
            ) & (2 ** min(width, 32) - 1)

    ids = codes - 1
    ids[codes == 0] = encoded.escapes[
        encoded.escape_offsets[first_block] : encoded.escape_offsets[end_block]
    ]
    base_offset = first_block * IDS_PER_BLOCK
    return ids[start - base_offset : stop - base_offset]


def _choose_selectors(codes: np.ndarray) -> np.ndarray:
    """For each start position, return the selector that packs the most codes without crossing a block boundary."""
    n_blocks = -(-len(codes) // IDS_PER_BLOCK)
    max_widths = np.full((n_blocks, IDS_PER_BLOCK), _NO_FIT_SENTINEL, np.uint8)
    max_widths.ravel()[: len(codes)] = np.frexp(np.arange(FIRST_ESCAPED_ID + 1))[
        1
    ].astype(np.uint8)[codes]
    best_selectors = np.full(max_widths.shape, len(COUNTS_BY_SELECTOR) - 1, np.uint8)
    # Each count is at most twice the next, so two overlapping windows of the smaller size cover the larger window.
    for selector in reversed(range(len(COUNTS_BY_SELECTOR) - 1)):
        shift = COUNTS_BY_SELECTOR[selector] - COUNTS_BY_SELECTOR[selector + 1]
        max_widths = np.maximum(max_widths[:, :-shift], max_widths[:, shift:])
        fits = max_widths <= SELECTOR_BIT_WIDTHS[selector]
        if not fits.any():
            break
        best_selectors[:, : fits.shape[1]] -= fits.view(np.uint8)
    return best_selectors.ravel()[: len(codes)]


def _find_word_starts(best_selectors: np.ndarray) -> np.ndarray:
    """Return the position of each word's first code, vectorizing the scan across blocks."""
    counts = np.array(COUNTS_BY_SELECTOR)
    is_start = np.zeros(len(best_selectors), bool)
    positions = np.arange(0, len(best_selectors), IDS_PER_BLOCK)
    while len(positions):
        is_start[positions] = True
        positions = positions + counts[best_selectors[positions]]
        positions = positions[
            (positions % IDS_PER_BLOCK > 0) & (positions < len(best_selectors))
        ]
    return np.flatnonzero(is_start)
