"""Store token ids as length-delimited binary records, with an offset index for random access.

A folder contains ``shards/shard-NNNNNN.rec`` files and the Parquet table ``index``. Documents are
sorted by id across shards, in shard number order. All numbers are little-endian::

    record   length: u64 | masked CRC of length: u32 | payload | masked CRC of payload: u32
    payload  doc_id: i64 | has an id: u8 | bytes per token, 2 or 4: u8 | token ids

Records use TFRecord framing, with zlib's CRC-32 instead of CRC-32C. Shard writes are atomic and
idempotent: a shard appears at its final path only once complete, and a retried task writes the same
bytes. The index is committed last, so its presence marks the folder as complete. Tasks access the
shards through PyArrow file systems.
"""

from __future__ import annotations

import functools
import itertools
import json
import os
import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, lit, xxhash64
from tokenizers import Tokenizer

from windrow.llm.arrays import (
    run_start_mask,
    lengths_to_offsets,
    to_binary_array,
    to_list_array,
)
from windrow.llm.runtime import Columns, map_arrow_partitions
from windrow.llm.tokenizing import (
    TOKEN_LISTS,
    WordTokenCache,
    read_tokenizer,
    is_word_splittable,
)
from windrow.llm.words import sanitized_text
from windrow.storage.files import qualified, read_files
from windrow.storage.task_files import SharedFolder

_LENGTH_STRUCT = struct.Struct("<Q")
_CHECKSUM_STRUCT = struct.Struct("<I")
_HEADER_STRUCT = struct.Struct("<q?B")
# Added to the rotated CRC so the checksum stays reliable for data that itself contains CRCs.
_CRC_MASK_DELTA = 0xA282EAD8

_SHARD_PATH_TEMPLATE = "shards/shard-{:06d}.rec"
_INDEX_SCHEMA = "doc_id long, shard int, offset long, length long, n_tokens long, start_in_shard long"
_BYTES_PER_READ = 2 << 20


class CorruptRecord(ValueError):
    """Raised when a record fails length or checksum validation."""


def write_token_records(
    docs: DataFrame, folder: str, tokenizer_path: str, end_id: int | None = None
) -> None:
    """Tokenize each ``text`` in full with ``tokenizers`` and write the records to a new folder.

    No special tokens are added, except ``end_id`` after each document. Null texts are treated as
    empty. Each row produces one record, sorted by id (nulls last) and then by text hash. Other
    columns are ignored, and empty input produces an empty index and no shards.
    """
    spark = docs.sparkSession
    folder = qualified(spark, folder)
    encoder = spark.sparkContext.broadcast(
        _Encoder(read_tokenizer(spark, tokenizer_path), end_id)
    )
    sort_keys = asc_nulls_last("doc_id"), xxhash64("text")
    texts = docs.select(col("doc_id").cast("long"), sanitized_text())
    sorted_texts = texts.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    index = map_arrow_partitions(
        sorted_texts,
        lambda batches: _write_shard(folder, encoder.value, batches),
        _INDEX_SCHEMA,
    )
    index.write.parquet(f"{folder}/index")


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read each record's ``doc_id``, ``shard``, byte ``offset`` and ``length``, and ``n_tokens``.

    Also adds ``start``, the record's global token offset across all shards.
    """
    index = read_files(spark, f"{folder}/index", _INDEX_SCHEMA)
    shard_totals = index.groupBy("shard").agg(F.sum("n_tokens").alias("total"))
    shard_totals_window = Window.partitionBy(lit(0)).orderBy("shard")
    tokens_before = (F.sum("total").over(shard_totals_window) - col("total")).alias(
        "before"
    )
    start = (col("before") + col("start_in_shard")).alias("start")
    with_offsets = index.join(shard_totals.select("shard", tokens_before), "shard")
    return with_offsets.select("doc_id", "shard", "offset", "length", "n_tokens", start)


def read_token_records(
    spark: SparkSession,
    folder: str,
    shuffle_seed: int | None = None,
    packed: bool = False,
) -> DataFrame:
    """Read each record's ``doc_id``, ``start``, ``n_tokens`` and ``token_ids``, verifying CRCs.

    Args:
        shuffle_seed: If set, read in a deterministic random order instead of write order.
            Only the index is shuffled; records are fetched by offset.
        packed: Return the ids as one binary value of little-endian unsigned 32-bit integers.
    """
    sort_keys = [col("shard"), col("offset")]
    if shuffle_seed is not None:
        sort_keys.insert(0, xxhash64(lit(shuffle_seed), *sort_keys))
    # Index entries are far smaller than their records. Fix the partition count to avoid coalescing.
    n_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    entries = read_index(spark, folder).repartitionByRange(n_partitions, *sort_keys)
    return map_arrow_partitions(
        entries.sortWithinPartitions(*sort_keys),
        functools.partial(_read_records, qualified(spark, folder), packed),
        f"doc_id long, start long, n_tokens long, token_ids {'binary' if packed else 'array<int>'}",
    )


def serialize_record(doc_id: int | None, tokens: np.ndarray) -> bytes:
    """Serialize a document id and its little-endian unsigned token ids into one record."""
    payload = (
        _HEADER_STRUCT.pack(doc_id or 0, doc_id is not None, tokens.itemsize)
        + tokens.tobytes()
    )
    length = _LENGTH_STRUCT.pack(len(payload))
    return b"".join((length, _masked_crc(length), payload, _masked_crc(payload)))


def parse_record(record: bytes) -> tuple[int | None, np.ndarray]:
    """Validate a record and return its document id and token ids."""
    payload_start = _LENGTH_STRUCT.size + _CHECKSUM_STRUCT.size
    length = record[: _LENGTH_STRUCT.size]
    payload = record[payload_start : -_CHECKSUM_STRUCT.size]
    if record[_LENGTH_STRUCT.size : payload_start] != _masked_crc(
        length
    ) or length != _LENGTH_STRUCT.pack(len(payload)):
        raise CorruptRecord("a record's length is damaged, or the record is cut off")
    if record[-_CHECKSUM_STRUCT.size :] != _masked_crc(payload):
        raise CorruptRecord("a record's payload doesn't match its checksum")
    doc_id, has_id, width = _HEADER_STRUCT.unpack_from(payload)
    return doc_id if has_id else None, np.frombuffer(
        payload, f"<u{width}", offset=_HEADER_STRUCT.size
    )


def _masked_crc(data: bytes) -> bytes:
    crc = zlib.crc32(data)
    return _CHECKSUM_STRUCT.pack(
        ((crc >> 15 | crc << 17) + _CRC_MASK_DELTA) & 0xFFFFFFFF
    )


class _Encoder:
    """Tokenizer wrapper that loads once per Python worker and caches word encodings when safe."""

    def __init__(self, definition: str, end_id: int | None) -> None:
        self._definition = definition
        self._wordwise = is_word_splittable(json.loads(definition))
        end_ids = [] if end_id is None else [end_id]
        max_id = max([*Tokenizer.from_str(definition).get_vocab().values(), *end_ids])
        self._end = np.array(end_ids, "<u2" if max_id < 1 << 16 else "<u4")

    def encode(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Yield each text's token ids plus any end id, in the narrowest dtype that fits all ids."""
        id_lists = (
            self._cache.encode(texts)
            if self._wordwise
            else self._encode(texts.to_pylist())
        )
        ids = id_lists.values.to_numpy().astype(self._end.dtype)
        offsets = id_lists.offsets.to_pylist()
        return (
            np.concatenate([ids[start:stop], self._end])
            for start, stop in zip(offsets, offsets[1:])
        )

    @functools.cached_property
    def _cache(self) -> WordTokenCache:
        return WordTokenCache(self._encode)

    @functools.cached_property
    def _tokenizer(self) -> Tokenizer:
        # A task has one core, but by default the library starts a thread per core on the machine.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def _encode(self, texts: list[str]) -> pa.ListArray:
        encodings = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return pa.array([encoding.ids for encoding in encodings], TOKEN_LISTS)


def _write_shard(
    folder: str, encoder: _Encoder, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    """Write a partition as one shard and yield its index entries."""
    first_batch = next(batches, None)
    if first_batch is None:
        return
    shard_id = TaskContext.get().partitionId()
    bytes_written = tokens_written = 0
    with SharedFolder(folder).create(_SHARD_PATH_TEMPLATE.format(shard_id)) as stream:
        for batch in itertools.chain([first_batch], batches):
            tokens = list(encoder.encode(batch["text"]))
            records = list(map(serialize_record, batch["doc_id"].to_pylist(), tokens))
            stream.write(b"".join(records))
            lengths, token_counts = list(map(len, records)), list(map(len, tokens))
            *offsets, bytes_written = (
                bytes_written + lengths_to_offsets(lengths)
            ).tolist()
            *starts, tokens_written = (
                tokens_written + lengths_to_offsets(token_counts)
            ).tolist()
            yield batch["doc_id"], [shard_id] * len(
                batch
            ), offsets, lengths, token_counts, starts


def _read_records(
    folder: str, packed: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    shared_folder = SharedFolder(folder)
    for batch in batches:
        chunk_ids = (
            lengths_to_offsets(batch["length"].to_numpy())[:-1] // _BYTES_PER_READ
        )
        for rows in np.split(
            np.arange(len(batch)), np.flatnonzero(run_start_mask(chunk_ids))[1:]
        ):
            entries = batch.take(rows)
            doc_ids, tokens = zip(*map(parse_record, _fetch(shared_folder, entries)))
            token_counts = list(map(len, tokens))
            token_ids = np.concatenate(tokens).astype(np.int32)
            token_column = (to_binary_array if packed else to_list_array)(
                token_ids, lengths_to_offsets(token_counts)
            )
            yield list(doc_ids), entries["start"], token_counts, token_column


def _fetch(folder: SharedFolder, entries: pa.RecordBatch) -> Iterator[bytes]:
    """Yield the raw record for each index entry, coalescing contiguous records into one read."""
    shards, offsets, lengths = (
        entries[name].to_numpy() for name in ("shard", "offset", "length")
    )
    ends = offsets + lengths
    is_run_start = run_start_mask(shards) | (offsets != np.roll(ends, 1))
    for run in np.split(np.arange(len(entries)), np.flatnonzero(is_run_start)[1:]):
        base_offset = offsets[run[0]]
        with folder.open(_SHARD_PATH_TEMPLATE.format(shards[run[0]])) as shard_file:
            content = shard_file.read_at(ends[run[-1]] - base_offset, base_offset)
        yield from (
            content[offsets[row] - base_offset : ends[row] - base_offset] for row in run
        )
