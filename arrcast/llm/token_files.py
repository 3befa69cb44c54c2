"""Read and write token ids as Huffman-coded binary files.

All numbers are little-endian. A file is a header followed by blocks:

    header   "TOKHUFF1", uint32 vocabulary size, one code length byte per id
    block    uint32 CRC-32 of the rest of the block, uint32 document count, uint64 body length in bytes;
             per document: int64 doc_id, one-byte null flag (1 if doc_id is null), uint32 id count;
             per checkpoint: uint16 gap in bits to the next one, whose cumulative sum gives the bit offsets;
             the codes, most significant bit first, with each document padded to a byte boundary

A block contains whole documents and needs only the file header to be decoded. The folder's manifest has
one row per block, with its location, its doc_id range and the number of ids that precede it.
"""

import struct
import zlib
from collections.abc import Iterator
from contextlib import ExitStack
from itertools import chain, groupby
from math import ceil
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from arrcast.llm.batches import (
    to_binary_array,
    lengths_to_offsets,
    get_bytes_and_offsets,
    slice_by_bytes,
)
from arrcast.llm.huffman import HuffmanCode, count_checkpoints, compute_code_lengths
from arrcast.llm.shared_files import (
    new_attempt_file_name,
    create_file,
    resolve_folder_url,
    create_empty_folder,
    open_file,
    read_manifest,
    write_manifest,
)
from arrcast.llm.tokenizing import Vocabulary, tokenize_documents
from arrcast.operators.running import with_running_totals
from arrcast.sources.scratch import materialized

MAGIC = b"TOKHUFF1"
FILE_HEADER = "<8sI"
BLOCK_HEADER = "<IQ"
DOCUMENT_DTYPE = np.dtype([("doc_id", "<i8"), ("unnamed", "?"), ("n_ids", "<u4")])

# With codes of up to 18 bits, the decoding table takes 1 MB and fits in the CPU cache.
MAX_CODE_BITS = 18
BLOCK_BYTES = 2**19
FILE_BYTES = 256 * 2**20

BLOCK_INDEX_SCHEMA = pa.schema(
    [("file", pa.string())]
    + [
        (name, pa.int64())
        for name in ("offset", "length", "min_doc_id", "max_doc_id", "n_ids")
    ]
)


def write_token_files(
    docs: DataFrame,
    folder: str,
    vocabulary: Vocabulary,
    max_code_bits: int = MAX_CODE_BITS,
    block_bytes: int = BLOCK_BYTES,
    file_bytes: int = FILE_BYTES,
) -> None:
    """Tokenize (doc_id, text) and write the ids to a new folder, in ascending order of doc_id.

    A single Huffman code is built from corpus-wide id counts. Texts are tokenized once, and only the
    encoded documents are shuffled. Every row is written: a null or empty text is stored as just the end
    id, rows with the same doc_id are ordered deterministically by content, and null doc_ids sort last.
    Other columns are ignored. Empty input produces an empty manifest and no files.
    """
    url = create_empty_folder(docs.sparkSession, folder)
    with ExitStack() as stack:
        with materialized(tokenize_documents(docs, vocabulary)) as tokenized:
            counts = _count_token_ids(tokenized, vocabulary)
            code_lengths = compute_code_lengths(counts, max_code_bits)
            encoded = stack.enter_context(
                materialized(
                    _encode_documents(tokenized, vocabulary.id_type, code_lengths)
                )
            )

        sort_keys = [F.asc_nulls_last("doc_id"), "content", "serial"]
        num_partitions = _task_count(
            docs.sparkSession, int(counts @ code_lengths) // 8, file_bytes
        )
        sorted_docs = encoded.repartitionByRange(
            num_partitions, *sort_keys
        ).sortWithinPartitions(*sort_keys)
        blocks = sorted_docs.mapInArrow(
            lambda batches: _write_file(batches, url, code_lengths, block_bytes),
            from_arrow_schema(BLOCK_INDEX_SCHEMA),
        )
        totals = with_running_totals(
            blocks.withColumn("corpus", F.lit(0)),
            ["corpus"],
            ["file", "offset"],
            end="n_ids",
        )
        write_manifest(
            totals.select(*BLOCK_INDEX_SCHEMA.names, F.expr("`end` - n_ids AS start")),
            folder,
        )


def read_token_files(
    spark: SparkSession,
    folder: str,
    doc_ids: tuple[int, int] | None = None,
    as_bytes: bool = False,
) -> DataFrame:
    """Return doc_id, `start` (the number of preceding ids in the corpus) and `ids` for each stored document.

    If `doc_ids`, an inclusive range, is given, only blocks that overlap it are read. `ids` is an
    integer array, or packed little-endian uint32 bytes if `as_bytes` is set. A corrupt block fails
    the read.
    """
    url = resolve_folder_url(spark, folder)
    blocks = read_manifest(spark, folder)
    if doc_ids:
        blocks = blocks.where(
            (F.col("max_doc_id") >= doc_ids[0]) & (F.col("min_doc_id") <= doc_ids[1])
        )
    num_partitions = _task_count(
        spark, blocks.agg(F.sum("length")).first()[0] or 0, FILE_BYTES
    )
    documents = (
        blocks.repartitionByRange(num_partitions, "start")
        .sortWithinPartitions("start")
        .mapInArrow(
            lambda batches: _read_blocks(batches, url, as_bytes),
            f"doc_id long, start long, ids {'binary' if as_bytes else 'array<int>'}",
        )
    )
    return documents.where(F.col("doc_id").between(*doc_ids)) if doc_ids else documents


def _task_count(spark: SparkSession, total_bytes: int, bytes_per_task: int) -> int:
    return max(
        ceil(total_bytes / bytes_per_task), spark.sparkContext.defaultParallelism
    )


def _count_token_ids(tokenized: DataFrame, vocabulary: Vocabulary) -> np.ndarray:
    """Sum the per-task counts into the corpus-wide frequency of each id."""
    partial_counts = (
        tokenized.where("counts IS NOT NULL")
        .selectExpr("posexplode(counts) AS (id, n)")
        .where("n > 0")
    )
    totals = partial_counts.groupBy("id").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(vocabulary.size, np.int64)
    counts[totals["id"].to_numpy()] = totals["n"].to_numpy()
    return counts


def _encode_documents(
    tokenized: DataFrame, id_type: np.dtype, code_lengths: np.ndarray
) -> DataFrame:
    """Return each document's codes and checkpoints, plus tiebreakers that sort and distribute duplicate doc_ids."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = HuffmanCode(code_lengths)
        for batch in batches:
            for rows in slice_by_bytes(batch["ids"], BLOCK_BYTES // 4):
                data, offsets = get_bytes_and_offsets(batch["ids"][rows])
                offsets //= id_type.itemsize
                encoded = codec.encode(data.view(id_type), offsets)
                gaps = np.diff(
                    encoded.checkpoint_bits, append=8 * len(encoded.payload)
                ).astype("<u2")
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"][rows],
                        "n_ids": np.diff(offsets),
                        "checkpoints": to_binary_array(
                            gaps,
                            lengths_to_offsets(count_checkpoints(np.diff(offsets))),
                        ),
                        "codes": to_binary_array(encoded.payload, encoded.byte_offsets),
                    }
                )

    documents = tokenized.where("ids IS NOT NULL").select("doc_id", "ids")
    encoded = documents.mapInArrow(
        encode, "doc_id long, n_ids long, checkpoints binary, codes binary"
    )
    return encoded.withColumns(
        {"content": F.xxhash64("codes"), "serial": F.monotonically_increasing_id()}
    )


def _write_file(
    batches: Iterator[pa.RecordBatch],
    url: str,
    code_lengths: np.ndarray,
    block_bytes: int,
) -> Iterator[pa.RecordBatch]:
    first_batch = next(batches, None)
    if first_batch is None:
        return
    file_name = new_attempt_file_name(".tokens")
    blocks = []
    with create_file(url, file_name) as file:
        offset = file.write(
            struct.pack(FILE_HEADER, MAGIC, len(code_lengths)) + code_lengths.tobytes()
        )
        for batch in chain([first_batch], batches):
            for rows in slice_by_bytes(batch["codes"], block_bytes):
                length, bounds = (
                    file.write(_serialize_block(batch[rows])),
                    pc.min_max(batch["doc_id"][rows]).as_py(),
                )
                blocks.append(
                    (
                        file_name,
                        offset,
                        length,
                        bounds["min"],
                        bounds["max"],
                        pc.sum(batch["n_ids"][rows]).as_py(),
                    )
                )
                offset += length
    yield pa.record_batch(list(map(list, zip(*blocks))), BLOCK_INDEX_SCHEMA)


def _serialize_block(batch: pa.RecordBatch) -> bytes:
    documents = np.empty(batch.num_rows, DOCUMENT_DTYPE)
    documents["doc_id"] = batch["doc_id"].fill_null(0)
    documents["unnamed"] = batch["doc_id"].is_null()
    documents["n_ids"] = batch["n_ids"]
    body = b"".join(
        [
            documents.tobytes(),
            get_bytes_and_offsets(batch["checkpoints"])[0],
            get_bytes_and_offsets(batch["codes"])[0],
        ]
    )
    block = struct.pack(BLOCK_HEADER, batch.num_rows, len(body)) + body
    return zlib.crc32(block).to_bytes(4, "little") + block


def _read_blocks(
    batches: Iterator[pa.RecordBatch], url: str, as_bytes: bool
) -> Iterator[pa.RecordBatch]:
    manifest_rows = chain.from_iterable(batch.to_pylist() for batch in batches)
    for file_name, blocks in groupby(manifest_rows, itemgetter("file")):
        with open_file(url, file_name) as file:
            magic, vocab_size = struct.unpack(
                FILE_HEADER, file.read(struct.calcsize(FILE_HEADER))
            )
            if magic != MAGIC:
                raise ValueError(f"{file_name} is not a token file.")
            codec = HuffmanCode(np.frombuffer(file.read(vocab_size), np.uint8))
            for block in blocks:
                data = file.read_at(block["length"], block["offset"])
                if len(data) < block["length"] or zlib.crc32(
                    data[4:]
                ) != int.from_bytes(data[:4], "little"):
                    raise ValueError(
                        f"The block at byte {block['offset']} of {file_name} is damaged."
                    )
                yield _decode_block(data[4:], codec, block["start"], as_bytes)


def _decode_block(
    block: bytes, codec: HuffmanCode, start: int, as_bytes: bool
) -> pa.RecordBatch:
    header_size = struct.calcsize(BLOCK_HEADER)
    documents = np.frombuffer(
        block, DOCUMENT_DTYPE, struct.unpack_from(BLOCK_HEADER, block)[0], header_size
    )
    id_counts = documents["n_ids"].astype(np.int64)
    gaps = np.frombuffer(
        block, "<u2", count_checkpoints(id_counts).sum(), header_size + documents.nbytes
    )
    payload = np.frombuffer(
        block, np.uint8, offset=header_size + documents.nbytes + gaps.nbytes
    )

    ids = codec.decode(payload, lengths_to_offsets(gaps)[:-1], id_counts).view("<i4")
    offsets = lengths_to_offsets(id_counts)
    return pa.record_batch(
        {
            "doc_id": pa.array(
                documents["doc_id"].copy(), mask=documents["unnamed"].copy()
            ),
            "start": start + offsets[:-1],
            "ids": (
                to_binary_array(ids, offsets)
                if as_bytes
                else pa.ListArray.from_arrays(offsets, ids)
            ),
        }
    )
