"""Read and write token ids as Simple-8b encoded binary files on any file system that Spark supports.

An output directory holds the token files in ``ids/`` and a ``parts/`` table, written last, with the number of
ids produced by each write task. Files are little-endian and aligned to 64-bit words:

    header           ``_HEADER_DTYPE``
    doc ids          int64 per document; the first ``n_unnamed`` represent nulls
    document bounds  int64 per document, plus an end offset
    word offsets     int64 per block, plus an end offset
    escape offsets   int64 per block, plus an end offset
    words            uint64
    escapes          ``escape_bytes`` each, padded to a word boundary
    trailer          ``_TRAILER``
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonetally.llm import simple8b
from zonetally.llm.arrays import BYTES_PER_SLICE, split_batches, pack
from zonetally.llm.documents import salt_sort_key, select_with_key
from zonetally.llm.tokenizer import ID_TYPE, BroadcastTokenizer

_MAGIC = b"S8BIDS01"
_TRAILER = "S8B-END\n"
_HEADER_COUNT_FIELDS = (
    "part",
    "start_in_part",
    "n_ids",
    "n_documents",
    "n_unnamed",
    "n_blocks",
    "n_words",
    "n_escapes",
)
_HEADER_DTYPE = np.dtype(
    [
        ("magic", "S8"),
        *((name, "<i8") for name in (*_HEADER_COUNT_FIELDS, "escape_bytes")),
    ]
)


@dataclass(frozen=True)
class TokenFile:
    """Consecutive documents from one partition (``part``). Readable without Spark, for example by training code."""

    part: int
    start_in_part: int
    doc_ids: pa.Array
    bounds: np.ndarray
    coded: simple8b.EncodedIds

    def ids(self, doc_index: int | None = None) -> np.ndarray:
        """Decode the token ids of the whole file, or only those of the document at ``doc_index``."""
        start, stop = self.bounds[
            [0, -1] if doc_index is None else [doc_index, doc_index + 1]
        ].tolist()
        return simple8b.decode(self.coded, start, stop).astype(ID_TYPE, copy=False)

    def body(self) -> bytes:
        """Serialize the file, excluding the trailer."""
        word_offsets, escape_offsets, words, escapes = self.coded
        doc_fields = (self.bounds[-1], len(self.doc_ids), self.doc_ids.null_count)
        block_fields = (
            len(word_offsets) - 1,
            len(words),
            len(escapes),
            escapes.itemsize,
        )
        header = np.array(
            (_MAGIC, self.part, self.start_in_part, *doc_fields, *block_fields),
            _HEADER_DTYPE,
        )
        tables = np.concatenate(
            [
                self.doc_ids.fill_null(0).to_numpy(),
                self.bounds,
                word_offsets,
                escape_offsets,
            ]
        )
        sections = (
            header,
            tables.astype("<i8"),
            words.astype("<u8"),
            escapes.astype(f"<u{escapes.itemsize}"),
        )
        return b"".join(section.tobytes() for section in sections) + bytes(
            -escapes.nbytes % 8
        )

    @classmethod
    def parse(cls, content: bytes) -> TokenFile:
        """Deserialize a token file. Raises ``ValueError`` if the content is truncated or in another format."""
        if not (content.startswith(_MAGIC) and content.endswith(_TRAILER.encode())):
            raise ValueError("not a complete token file")
        header = np.frombuffer(content, _HEADER_DTYPE, 1)[0]
        layout = [
            ("doc_ids", "<i8", (header["n_documents"],)),
            ("bounds", "<i8", (header["n_documents"] + 1,)),
            ("word_offsets", "<i8", (header["n_blocks"] + 1,)),
            ("escape_offsets", "<i8", (header["n_blocks"] + 1,)),
            ("words", "<u8", (header["n_words"],)),
            ("escapes", f"<u{header['escape_bytes']}", (header["n_escapes"],)),
        ]
        sections = np.frombuffer(content, np.dtype(layout), 1, _HEADER_DTYPE.itemsize)[
            0
        ]
        doc_ids = pa.array(
            sections["doc_ids"],
            mask=np.arange(header["n_documents"]) < header["n_unnamed"],
        )
        encoded = simple8b.EncodedIds(
            *(sections[name] for name in simple8b.EncodedIds._fields)
        )
        return cls(
            int(header["part"]),
            int(header["start_in_part"]),
            doc_ids,
            sections["bounds"],
            encoded,
        )


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer_file: str,
    eos_id: int,
    text_bytes_per_file: int = BYTES_PER_SLICE,
) -> None:
    """Tokenize each full text, append ``eos_id`` and write the ids to a new directory in ascending ``doc_id`` order.

    A null or empty text produces only ``eos_id``, and a text larger than ``text_bytes_per_file`` gets its own
    file. Null document ids sort first, ties are broken by a hash of the text, and duplicate rows are preserved.
    Empty input produces a directory that reads back as an empty DataFrame. Other columns are ignored.
    """
    spark = docs.sparkSession
    tokenizer = BroadcastTokenizer(spark, tokenizer_file)

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_id = TaskContext.get().partitionId()
        start = 0
        for batch in split_batches(batches, text_bytes_per_file):
            ids, bounds = tokenizer.encode(batch["text"])
            ids_with_eos = np.insert(ids, bounds[1:], eos_id)
            file = TokenFile(
                partition_id,
                start,
                batch["doc_id"],
                bounds + np.arange(len(bounds)),
                simple8b.encode(ids_with_eos),
            )
            start += len(ids_with_eos)
            yield pa.record_batch({"body": [file.body()]})

    texts, sort_keys = salt_sort_key(select_with_key(docs, "text"))
    sorted_texts = texts.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    bodies = sorted_texts.mapInArrow(encode_partition, "body binary").select(
        F.col("body").cast("string")
    )
    # The text sink writes bytes unchanged, and using it lets Spark's committer handle failed and retried task attempts.
    bodies.write.option("maxRecordsPerFile", 1).text(
        f"{path}/ids", compression="none", lineSep=_TRAILER
    )

    headers = _read_file_contents(spark, path).select(
        F.substring("content", 1, _HEADER_DTYPE.itemsize).alias("header")
    )
    sizes = headers.mapInArrow(_parse_part_sizes, "part bigint, n_ids bigint")
    sizes.groupBy("part").agg(F.sum("n_ids").alias("n_ids")).write.parquet(
        f"{path}/parts"
    )


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read token files into a DataFrame with one row per document.

    Returns ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``ids`` (packed little-endian uint32).
    """
    partition_sizes = dict(sorted(spark.read.parquet(f"{path}/parts").collect()))
    partition_offsets = dict(
        zip(partition_sizes, accumulate(partition_sizes.values(), initial=0))
    )

    def decode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file in (
            TokenFile.parse(content.as_py())
            for batch in batches
            for content in batch["content"]
        ):
            yield pa.record_batch(
                {
                    "doc_id": file.doc_ids,
                    "start": partition_offsets[file.part]
                    + file.start_in_part
                    + file.bounds[:-1],
                    "n_tokens": np.diff(file.bounds),
                    "ids": pack(file.ids(), file.bounds),
                }
            )

    return _read_file_contents(spark, path).mapInArrow(
        decode_partition, "doc_id bigint, start bigint, n_tokens bigint, ids binary"
    )


def _read_file_contents(spark: SparkSession, path: str) -> DataFrame:
    return (
        spark.read.format("binaryFile")
        .load(f"{path}/ids")
        .filter("length > 0")
        .select("content")
    )


def _parse_part_sizes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        headers = np.frombuffer(b"".join(batch["header"].to_pylist()), _HEADER_DTYPE)
        yield pa.record_batch(
            {name: headers[name].copy() for name in ("part", "n_ids")}
        )
