"""Train a Zstandard dictionary for each of two text classes and compress windows with them.

Zstandard's built-in trainer picks the passages whose short byte strings, *d-mers*, are most frequent (Liao, Petri,
Moffat and Wirth, WWW 2016). Two classes in the same language share their frequent d-mers, so their dictionaries would
differ mostly by chance. This module instead scores d-mers by how well they discriminate between the classes, and
fills each dictionary with the passages from its own class that cover the most discriminative ones.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard

from zonetally.llm.arrays import as_bytes, run_starts

MATCH_BYTES = 6
# Below 64 bytes Zstandard does not entropy-code literals, so the compressed size depends only on matches.
WINDOW_BYTES = 60

# Zstandard stores a window uncompressed unless it saves about ten bytes, which would hide a single match.
_PADDING = bytes(32)
# The faster strategies miss some matches or choose a short match over a longer one.
_SEARCH_PARAMS = dict(
    strategy=zstandard.STRATEGY_LAZY2,
    window_log=18,
    hash_log=16,
    chain_log=16,
    search_log=3,
)
_PUNCTUATION_AS_SPACES = bytes(
    byte if byte > 127 or chr(byte).isalnum() else 32 for byte in range(256)
)

# A d-mer is discriminative if its class odds are at least _MIN_ODDS_RATIO times those of all d-mers, and only about
# _CHANCE_DMERS d-mers would reach its likelihood ratio by chance. These false positives are rare and do little harm.
_MIN_ODDS_RATIO = 5.0
_CHANCE_DMERS = 10
# Count d-mers in multiple passes to bound memory usage.
_PASSES = 8
_SLOTS = 1_000_003


def normalize_texts(texts: pa.Array) -> list[bytes]:
    """Prepare texts for compression: lowercase, replace ASCII punctuation with spaces and space-pad both ends."""
    cleaned = (
        text.translate(_PUNCTUATION_AS_SPACES).strip()
        for text in as_bytes(pc.utf8_lower(texts.fill_null("")))
    )
    return [text and b" %b " % text for text in cleaned]


def sliding_windows(text: bytes) -> list[bytes]:
    """Split a text into padded windows with just enough overlap that every possible match starts in one."""
    starts = range(
        0,
        len(text) and max(len(text) - MATCH_BYTES + 1, 1),
        WINDOW_BYTES - MATCH_BYTES + 1,
    )
    return [text[start : start + WINDOW_BYTES] + _PADDING for start in starts]


def build_compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    return zstandard.ZstdCompressor(
        dict_data=zstandard.ZstdCompressionDict(
            b"\n" * 8 + dictionary + b"\n" * 8, zstandard.DICT_TYPE_RAWCONTENT
        ),
        compression_params=zstandard.ZstdCompressionParameters(
            min_match=MATCH_BYTES, **_SEARCH_PARAMS
        ),
    )


def train_dictionaries(
    first_texts: Sequence[bytes], second_texts: Sequence[bytes], max_bytes: int
) -> list[bytes]:
    """Train a dictionary of at most ``max_bytes`` for each class of ``normalize_texts`` output.

    Each dictionary has one passage per line, with the best last. Both target the same number of d-mers: the larger
    of the two classes' discriminative d-mer counts.
    """
    corpora = _ClassCorpus(first_texts), _ClassCorpus(second_texts)
    pass_results = [[], []]
    for partition in range(_PASSES):
        supports = [corpus.support(partition) for corpus in corpora]
        for label in (0, 1):
            pass_results[label].append(
                _find_overrepresented_dmers(*supports[label], *supports[1 - label])
            )
    candidates = [tuple(map(np.concatenate, zip(*parts))) for parts in pass_results]
    top_k = max(np.count_nonzero(discriminative) for *_, discriminative in candidates)
    top_dmers = (
        dmers[np.lexsort([dmers, -llr, ~discriminative])[:top_k]]
        for dmers, llr, discriminative in candidates
    )
    return [corpus.cover(dmers, max_bytes) for corpus, dmers in zip(corpora, top_dmers)]


def confirmed(dictionary: bytes, *others: bytes) -> bytes:
    """Keep the passages of ``dictionary`` that share a d-mer with a majority of ``others``."""

    def extract_dmers(text: bytes) -> set[bytes]:
        return {
            text[start : start + MATCH_BYTES]
            for start in range(len(text) - MATCH_BYTES + 1)
        }

    dmer_sets = list(map(extract_dmers, others))
    votes = {
        passage: sum(
            not extract_dmers(passage).isdisjoint(dmers) for dmers in dmer_sets
        )
        for passage in dictionary.split(b"\n")
    }
    return b"\n".join(
        passage for passage, n_votes in votes.items() if 2 * n_votes > len(others)
    )


class _ClassCorpus:
    """The concatenated texts of one class. Each d-mer is encoded in the upper six bytes of a uint64."""

    def __init__(self, texts: Sequence[bytes]):
        self._bytes = b"\n".join([*texts, b"\n" * 24])
        self._text_no = (
            np.arange(len(texts))
            .astype(np.uint16)
            .repeat([len(text) + 1 for text in texts])
        )
        self._eight_at = np.ndarray(len(self._bytes) - 7, "<u8", self._bytes, strides=1)
        third_byte, fourth_byte = (
            np.frombuffer(self._bytes, np.uint8, len(self._text_no), offset)
            for offset in (2, 3)
        )
        self._part = (third_byte * 3 + fourth_byte) % _PASSES

    def support(self, partition: int) -> tuple[np.ndarray, np.ndarray]:
        """Return a partition's sorted d-mers and their support: min(document frequency, distinct context count).

        This prevents a word repeated within one text, or many copies of one passage, from inflating the support.
        """
        positions = np.flatnonzero(self._part == partition)
        dmers = self._eight_at[positions] << 16
        context_hashes = (
            self._eight_at[positions - 8] * 3 + self._eight_at[positions + MATCH_BYTES]
        ) % 65_521
        counts = []
        for tag in (self._text_no[positions], context_hashes):
            (pairs := dmers | tag).sort()
            distinct = pairs[run_starts(pairs)] >> 16 << 16
            counts.append(np.diff(run_starts(distinct), append=len(distinct)))
        return distinct[run_starts(distinct)], np.minimum(*counts)

    def cover(self, dmers: np.ndarray, max_bytes: int) -> bytes:
        """Greedily cover ``dmers`` in order, adding each uncovered one's longest passage made up only of ``dmers``."""
        is_target = np.zeros(len(self._eight_at), bool)
        hash_filter = np.zeros(_SLOTS, bool)
        hash_filter[dmers % _SLOTS] = True
        for start in range(0, len(is_target), _SLOTS):
            chunk_dmers = self._eight_at[start : start + _SLOTS] << 16
            candidates = np.flatnonzero(hash_filter[chunk_dmers % _SLOTS])
            is_target[start + candidates] = np.isin(chunk_dmers[candidates], dmers)
        runs = (
            np.flatnonzero(np.diff(is_target, prepend=False, append=False))
            .reshape(-1, 2)
            .tolist()
        )
        passages = {
            self._bytes[start : stop + MATCH_BYTES - 1]: slice(start, stop)
            for start, stop in runs
        }
        passage_dmers = {
            passage: (self._eight_at[span] << 16).tolist()
            for passage, span in passages.items()
        }
        longest_by_dmer = {
            dmer: passage
            for passage in sorted(passage_dmers, key=len)
            for dmer in passage_dmers[passage]
        }

        selected, covered = [], set()
        for passage in (
            longest_by_dmer[dmer] for dmer in dmers.tolist() if dmer not in covered
        ):
            if (max_bytes := max_bytes - len(passage) - 1) < 0:
                break
            selected.append(passage)
            covered.update(passage_dmers[passage])
        return b"\n".join(reversed(selected))


def _find_overrepresented_dmers(
    dmers: np.ndarray, counts: np.ndarray, others: np.ndarray, other_counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return recurring d-mers with high class odds, their log-likelihood ratios and whether each is discriminative."""
    if not (len(dmers) and len(others)):
        return dmers[:0], np.empty(0), np.empty(0, bool)
    other_idx = np.searchsorted(others, dmers).clip(max=len(others) - 1)
    counts_in_other = np.where(others[other_idx] == dmers, other_counts[other_idx], 0)
    expected = counts.sum() / (counts.sum() + other_counts.sum())
    observed = counts / (counts + counts_in_other)
    llr = counts * np.log(observed / expected) + counts_in_other * np.log(
        np.maximum(1 - observed, 1e-12) / (1 - expected)
    )
    overrepresented = (
        counts * (1 - expected) >= _MIN_ODDS_RATIO * counts_in_other * expected
    )
    discriminative = overrepresented & (
        llr >= np.log(_PASSES * len(dmers) / _CHANCE_DMERS)
    )
    is_candidate = overrepresented & (counts > 1)
    return dmers[is_candidate], llr[is_candidate], discriminative[is_candidate]
