"""Tokenize text inside Spark tasks using the ``tokenizers`` library."""

from __future__ import annotations

import os
import re
import string
from itertools import batched, chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer, models, pre_tokenizers

from zonetally.llm.arrays import as_bytes, offsets, pack, unpack

ID_TYPE = "<u4"

_CACHE_BYTES = 64 << 20
_PIECES_PER_TEXT = 100
_TEXTS_PER_CALL = 50


def default_tokenizer_file() -> str:
    """Return the path of the byte-level BPE tokenizer, using the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


class BroadcastTokenizer:
    """Broadcasts a tokenizer definition so that executors do not need a local copy of the file."""

    def __init__(self, spark: SparkSession, tokenizer_file: str):
        self._shared = spark.sparkContext.broadcast(
            {"definition": Path(tokenizer_file).read_text("utf-8")}
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Delegate to ``CachingEncoder.encode``, reusing one encoder per worker across the job's tasks."""
        state = self._shared.value
        if "encoder" not in state:
            os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
            state["encoder"] = CachingEncoder(Tokenizer.from_str(state["definition"]))
        return state["encoder"].encode(texts)


class CachingEncoder:
    """Produces the same ids as tokenizing full texts, but caches the result for each distinct word.

    Byte-level BPE never merges across word boundaries, so texts are split there and the ids of each piece are
    stored in a size-limited cache. Other tokenizers fall back to encoding full texts.
    """

    def __init__(self, tokenizer: Tokenizer):
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._tokenizer = tokenizer
        self._splitter = (
            _WordSplitter(tokenizer) if _splits_at_words(tokenizer) else None
        )
        self._known_pieces = self._known_ids = pa.array([], pa.binary())

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return concatenated token ids and per-text offsets. Adds no special tokens and treats nulls as empty."""
        texts = _sanitize_utf8(texts.fill_null(""))
        if self._splitter is None:
            return self._encode_whole(texts)
        data, text_bounds = unpack(texts, np.uint8)
        is_boundary = self._splitter.cuts(data)
        is_boundary[text_bounds] = True
        piece_bounds = np.flatnonzero(is_boundary)
        pieces = pack(data, piece_bounds).dictionary_encode()
        ids, id_bounds = unpack(
            self._ids_of(pieces.dictionary).take(pieces.indices), ID_TYPE
        )
        return ids, id_bounds[np.searchsorted(piece_bounds, text_bounds)]

    def _encode_whole(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        batches = batched(texts.to_numpy(zero_copy_only=False), _TEXTS_PER_CALL)
        ids = [
            encoding.ids
            for batch in batches
            for encoding in self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            )
        ]
        return np.fromiter(chain.from_iterable(ids), ID_TYPE), offsets(
            list(map(len, ids))
        )

    def _ids_of(self, pieces: pa.Array) -> pa.Array:
        if self._known_pieces.nbytes + self._known_ids.nbytes > _CACHE_BYTES:
            # Evict the newer half of the cache, since the pieces seen first are likely to be the most frequent.
            older_half = slice(len(self._known_pieces) // 2)
            self._known_pieces, self._known_ids = (
                self._known_pieces[older_half],
                self._known_ids[older_half],
            )
        piece_indices = pc.index_in(self._known_pieces, value_set=pieces)
        cache_indices = np.full(len(pieces), -1)
        cache_indices[piece_indices.drop_null().to_numpy()] = pc.indices_nonzero(
            piece_indices.is_valid()
        ).to_numpy()

        cache_misses = np.flatnonzero(cache_indices < 0)
        cache_indices[cache_misses] = len(self._known_pieces) + np.arange(
            len(cache_misses)
        )
        new_pieces = pieces.take(cache_misses)
        self._known_ids, self._known_pieces = (
            pa.concat_arrays([self._known_ids, self._encode_pieces(new_pieces)]),
            pa.concat_arrays([self._known_pieces, new_pieces]),
        )
        return self._known_ids.take(cache_indices)

    def _encode_pieces(self, pieces: pa.Array) -> pa.Array:
        """Concatenate pieces where their tokens cannot merge, encode them, and split the ids back by byte offset."""
        data, bounds = unpack(pieces, np.uint8)
        is_text_boundary = ~self._splitter.cuts(data)[bounds]
        is_text_boundary[::_PIECES_PER_TEXT] = True
        ids, _ = self._encode_whole(
            pack(data, bounds[is_text_boundary]).cast(pa.string())
        )
        return pack(
            ids, np.searchsorted(offsets(self._splitter.token_bytes[ids]), bounds)
        )


class _WordSplitter:
    """Finds guaranteed token boundaries for a byte-level tokenizer and stores the byte length of each token."""

    def __init__(self, tokenizer: Tokenizer):
        vocabulary = tokenizer.get_vocab()
        self.token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int32)
        self.token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))

        alphanumeric = list((string.ascii_letters + string.digits).encode())
        punctuation = list(string.punctuation.encode())
        self._between = np.zeros((256, 256), bool)
        self._between[np.ix_(alphanumeric + punctuation, list(b" \n"))] = True
        self._between[np.ix_(alphanumeric, punctuation)] = True
        for token_id, token in tokenizer.get_added_tokens_decoder().items():
            content = list(token.content.encode())
            self._between[content[:-1], content[1:]] = False
            self.token_bytes[token_id] = len(content)

    def cuts(self, data: np.ndarray) -> np.ndarray:
        """Return a mask of the UTF-8 byte offsets where it is safe to split. The first and last entries are false."""
        candidates = np.flatnonzero(data[1:] < ord("A")) + 1
        prev_byte = data[candidates - 1]
        lead_byte = data[np.maximum(candidates - 2, 0)]
        # U+00C0 to U+027F and U+0400 to U+047F are two-byte letters, except for the symbols U+00D7 and U+00F7.
        is_letter = (
            (lead_byte >= 0xC3) & (lead_byte <= 0xC9) | (lead_byte >> 1 == 0xD0 >> 1)
        ) & (prev_byte & 0xDF != 0x97)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[candidates] = self._between[
            np.where(is_letter, ord("a"), prev_byte), data[candidates]
        ]
        # A single newline between two words is a separate piece.
        newline_offsets = np.flatnonzero(is_boundary[:-2] & (data[:-1] == ord("\n")))
        is_boundary[newline_offsets + 1] = self._between[
            data[newline_offsets + 1], ord(" ")
        ]
        return is_boundary


def _splits_at_words(tokenizer: Tokenizer) -> bool:
    model = tokenizer.model
    pre_tokenizer = tokenizer.pre_tokenizer
    return (
        tokenizer.normalizer is None
        and isinstance(model, models.BPE)
        and not (
            model.dropout or model.continuing_subword_prefix or model.end_of_word_suffix
        )
        and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and None not in map(tokenizer.token_to_id, pre_tokenizer.alphabet())
        and all(
            re.fullmatch("[!-~]+", token.content)
            and not (token.lstrip or token.rstrip or token.single_word)
            for token in tokenizer.get_added_tokens_decoder().values()
        )
    )


def _sanitize_utf8(texts: pa.Array) -> pa.Array:
    """Replace invalid UTF-8 sequences with U+FFFD, since Spark passes them through unchanged."""
    try:
        texts.validate(full=True)
    except pa.ArrowInvalid:
        return pa.array([text.decode(errors="replace") for text in as_bytes(texts)])
    return texts
