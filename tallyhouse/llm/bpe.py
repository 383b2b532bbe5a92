"""Byte-level byte-pair encoding (BPE) that encodes each distinct word in the corpus only once.

Texts are split into pre-tokens, called words here. Each block of documents is dictionary-encoded
into its distinct words and a word index per position. The words are shuffled by hash, so all
requests for a word reach the same task, which encodes it. The token ids are sent back to the blocks
and assembled by position. Even the most frequent word therefore costs only one entry per block.

Decoding looks up the ids in a table of token bytes, which is small enough to broadcast.
"""

import base64
import heapq
import os
import zlib
from array import array
from collections.abc import Iterator, Mapping
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, sha2
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType, StructType

from tallyhouse.llm.core.blocks import (
    get_block_bytes,
    build_block_batch,
    split_batches_by_size,
    limit_arrow_batch_size,
    serialize_batch,
    deserialize_batch,
    rename_columns_by_position,
)
from tallyhouse.llm.core.exchange import assign_buckets
from tallyhouse.llm.core.hashing import sliding_uint64_view, hash_byte_ranges
from tallyhouse.llm.core.ragged import (
    to_binary_array,
    flatten_lists,
    group_hashes,
    concat_text_bytes,
    to_list_array,
    lengths_to_offsets,
    find_run_starts,
)
from tallyhouse.llm.corpus import read_documents

# The pre-tokenization pattern used by the public byte-level BPE vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
DEFAULT_VOCABULARY = "byte_bpe_50k.tiktoken"

# The vocabulary is broadcast, so anything larger is rejected.
MAX_VOCABULARY_BYTES = 64 << 20

# Words need less memory than shingles, and deduplicate better in larger blocks.
_BLOCK_SIZE_FACTOR = 2
_BUCKETS_PER_PARTITION = 2
# The last UTF-8 byte of each whitespace character; there are none above U+3000.
_WHITESPACE_LAST_BYTES = {
    c.encode()[-1] for c in regex.findall(r"\s", "".join(map(chr, range(0x3001))))
}
_REPLACEMENT_CHAR_BYTES = "\N{REPLACEMENT CHARACTER}".encode()
# Terminates each word in a request. This byte never occurs in valid UTF-8.
_END_OF_WORD = b"\xff"

Ranks = Mapping[bytes, int]


def load_ranks(path: str | None = None) -> dict[bytes, int]:
    """Load a rank file. Each line has a Base64-encoded token and its rank, which is also its id.

    Defaults to ``DEFAULT_VOCABULARY`` in the directory set by ``TOKENIZER_DIR``.
    """
    file = Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
    lines = (line.split() for line in file.read_bytes().splitlines() if line.strip())
    return {base64.b64decode(token): int(rank) for token, rank in lines}


def _validate_ranks(ranks: Ranks) -> None:
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise ValueError("A byte-level vocabulary needs a token for every single byte")
    if sum(map(len, ranks)) + 8 * max(ranks.values()) > MAX_VOCABULARY_BYTES:
        raise ValueError("The vocabulary is too large to broadcast")


def encode_word(word: bytes, ranks: Ranks) -> list[int]:
    """Encode a word by repeatedly merging the lowest-ranked adjacent pair, leftmost on ties."""
    if word in ranks:
        return [ranks[word]]
    size, get_rank = len(word), ranks.get
    # Both lists are indexed by a part's start offset. A part merged into its predecessor has end 0.
    ends = [*range(1, size + 1), 0]
    prev_starts = list(range(-1, size))
    merge_heap = [
        (rank, start, start + 2)
        for start in range(size - 1)
        if (rank := get_rank(word[start : start + 2])) is not None
    ]
    heapq.heapify(merge_heap)
    while merge_heap:
        _, start, end = heapq.heappop(merge_heap)
        middle = ends[start]
        if not middle or ends[middle] != end:
            continue
        ends[start], ends[middle], prev_starts[end] = end, 0, start
        if start and (rank := get_rank(word[prev_starts[start] : end])) is not None:
            heapq.heappush(merge_heap, (rank, prev_starts[start], end))
        if end < size and (rank := get_rank(word[start : ends[end]])) is not None:
            heapq.heappush(merge_heap, (rank, start, ends[end]))
    return [ranks[word[start:end]] for start, end in enumerate(ends) if end]


def _split_byte_planes(values: np.ndarray) -> dict[str, np.ndarray]:
    """Split 32-bit integers into one array per byte position, which compresses better."""
    return {str(plane): (values >> 8 * plane).astype(np.uint8) for plane in range(4)}


def _encode_int_lists(offsets: np.ndarray, values: np.ndarray) -> pa.ListArray:
    return to_list_array(
        offsets, pa.record_batch(_split_byte_planes(values)).to_struct_array()
    )


def _decode_int_lists(column: pa.ListArray) -> np.ndarray:
    planes = [plane.to_numpy() for plane in column.flatten().flatten()]
    return np.column_stack(planes).view("<u4").ravel()


def _pre_tokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the distinct words, the word index at each position, and each text's position offsets.

    A word never spans a non-whitespace character followed by a space. Texts are split at those
    boundaries first, so the regex only has to run on the distinct segments.
    """
    data, offsets = concat_text_bytes(texts)
    is_non_whitespace = data.translate(
        bytes(byte not in _WHITESPACE_LAST_BYTES for byte in range(256))
    )
    is_boundary = np.append(np.frombuffer(data, np.uint8) == ord(" "), True)
    is_boundary[1:] &= np.frombuffer(is_non_whitespace, bool)
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    segments = to_binary_array(boundaries, data).dictionary_encode()
    find_words = regex.compile(SPLIT_PATTERN).findall
    distinct_segments = segments.dictionary.to_numpy(zero_copy_only=False)
    matches = (
        find_words(segment.decode(errors="replace")) for segment in distinct_segments
    )
    word_lists = pa.array(matches, pa.list_(pa.binary()))
    words = word_lists.values.dictionary_encode()
    indices_by_segment = pa.ListArray.from_arrays(
        word_lists.offsets, words.indices
    ).take(segments.indices)
    text_offsets = indices_by_segment.offsets.to_numpy()[
        np.searchsorted(boundaries, offsets)
    ]
    return words.dictionary, indices_by_segment.values.to_numpy(), text_offsets


def _build_shuffle_rows(
    block_index: int, batch: pa.RecordBatch, num_buckets: int
) -> pa.RecordBatch:
    """Build a block's shuffle rows: one request of words per bucket, plus the layout of its texts.

    A request's ``route`` is the bitwise complement of its bucket id, so it is always negative. The
    layout's ``route`` is the block id.
    """
    words, word_indices, text_offsets = _pre_tokenize(batch["text"])
    data, word_offsets = concat_text_bytes(words)
    hashes = hash_byte_ranges(
        sliding_uint64_view(data), word_offsets[:-1], np.diff(word_offsets)
    )
    hash_order = group_hashes(hashes)[0]
    # Reindex the words by frequency class so that most positions store small integers.
    rarity = (32 - np.log2(np.bincount(word_indices)[hash_order])).astype(np.uint8)
    index_map = np.empty(len(words), np.uint32)
    index_map[hash_order[np.argsort(rarity, kind="stable")]] = np.arange(len(words))
    columns = {
        "doc_id": batch["doc_id"],
        "positions": _encode_int_lists(text_offsets, index_map[word_indices]),
        "rarity": to_list_array(np.append(0, np.full(len(batch), len(words))), rarity),
    }
    layout = serialize_batch(pa.record_batch(columns))
    # The block id includes a checksum so that a block cannot receive token ids for other texts.
    block_id = (
        block_index << 24 | zlib.crc32(data, zlib.crc32(layout[0].as_buffer())) >> 8
    )

    data, word_offsets = concat_text_bytes(
        pc.binary_join_element_wise(words.take(hash_order), _END_OF_WORD, b"")
    )
    bucket_ids = assign_buckets(hashes[hash_order], num_buckets)
    bucket_starts = find_run_starts(bucket_ids)
    requests = to_binary_array(np.append(word_offsets[bucket_starts], len(data)), data)
    routes = np.append(~bucket_ids[bucket_starts], block_id)
    return build_block_batch(
        block_id, route=routes, content=pa.concat_arrays([requests, layout])
    )


class _WordEncodingCache(dict):
    """Lazy cache of each word's packed token ids, terminated by the id type's maximum value."""

    def __init__(self, ranks: Ranks, id_type: np.dtype):
        self.ranks = ranks
        self.code = id_type.char
        self.end_mark = np.iinfo(id_type).max

    def __missing__(self, word: bytes) -> bytes:
        self[word] = array(
            self.code, [*encode_word(word, self.ranks), self.end_mark]
        ).tobytes()
        return self[word]

    def answer(self, request: bytes) -> bytes:
        return b"".join(map(self.__getitem__, request.split(_END_OF_WORD)[:-1]))


def _assemble_token_ids(
    layout: pa.RecordBatch, responses: pa.Table, id_type: np.dtype
) -> pa.Table:
    sorted_content = responses.sort_by([("route", "descending")])["content"]
    flat_ids = np.frombuffer(concat_text_bytes(sorted_content)[0], id_type)
    is_terminator = flat_ids == np.iinfo(id_type).max
    lengths = np.diff(np.flatnonzero(is_terminator), prepend=-1) - 1
    ids_in_hash_order = to_list_array(
        lengths_to_offsets(lengths), flat_ids[~is_terminator].astype("<i4")
    )
    ids_by_word_index = ids_in_hash_order.take(
        np.argsort(flatten_lists(layout["rarity"]), kind="stable")
    )
    ids_by_position = ids_by_word_index.take(_decode_int_lists(layout["positions"]))
    offsets = ids_by_position.offsets.to_numpy()[layout["positions"].offsets.to_numpy()]
    columns = {
        "doc_id": layout["doc_id"],
        "token_ids": to_list_array(offsets, ids_by_position.values),
        "packed_ids": to_binary_array(4 * offsets, ids_by_position.values.to_numpy()),
    }
    return pa.table(columns)


def encode(docs: DataFrame, ranks: Ranks, packed: bool = False) -> DataFrame:
    """Tokenize each row's full ``text`` and return its ``doc_id`` and ``token_ids``.

    With ``packed``, also return ``packed_ids``: the ids as little-endian 32-bit integers, the
    format that training jobs memory-map. No special tokens are added. A null or empty text has no
    ids, and invalid UTF-8 is treated as U+FFFD. Null document ids and duplicate rows are preserved,
    and other columns are ignored.
    """
    _validate_ranks(ranks)
    spark = docs.sparkSession
    limit_arrow_batch_size(spark)
    block_bytes = _BLOCK_SIZE_FACTOR * get_block_bytes(spark)
    num_buckets = _BUCKETS_PER_PARTITION * int(
        spark.conf.get("spark.sql.shuffle.partitions")
    )
    id_type = np.min_scalar_type(max(ranks.values()) + 1)
    broadcast_ranks = spark.sparkContext.broadcast(dict(ranks))
    schema = DataType.fromDDL(
        "doc_id long, token_ids array<int>" + packed * ", packed_ids binary"
    )
    empty_table = to_arrow_schema(schema).empty_table()

    def split_into_blocks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        start_index = TaskContext.get().partitionId() << 16
        for block_index, batch in enumerate(
            split_batches_by_size(batches, block_bytes), start_index
        ):
            yield _build_shuffle_rows(block_index, batch, num_buckets)

    def encode_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cache = _WordEncodingCache(broadcast_ranks.value, id_type)
        for batch in batches:
            requests = batch.filter(pc.less(batch["route"], 0))
            ids = pa.array(
                map(cache.answer, requests["content"].to_pylist()), pa.binary()
            )
            yield requests.drop_columns("content").append_column("content", ids)

    def assemble_block(route_rows: pa.Table, responses: pa.Table) -> pa.Table:
        if route_rows["route"][0].as_py() < 0:
            return empty_table
        return _assemble_token_ids(
            deserialize_batch(route_rows["content"][0]), responses, id_type
        ).select(schema.names)

    # Sort so that a task retried after executor loss produces the same blocks.
    texts_df = docs.select(col("doc_id").cast("long"), "text").sortWithinPartitions(
        "doc_id", "text"
    )
    shuffle_schema = "block long, route long, content binary"
    # Both steps reuse this shuffle, so the positions are written to disk only once.
    grouped_by_route = texts_df.mapInArrow(split_into_blocks, shuffle_schema).groupBy(
        "route"
    )
    responses_df = grouped_by_route.applyInArrow(encode_bucket, shuffle_schema)
    return grouped_by_route.cogroup(responses_df.groupBy("block")).applyInArrow(
        assemble_block, schema
    )


def decode(encoded_df: DataFrame, ranks: Ranks) -> DataFrame:
    """Replace ``token_ids`` with a ``decoded`` column containing the corresponding bytes.

    The token table is broadcast and indexed directly with whole lists of ids, so no shuffle is
    needed. All rows and other columns are preserved. A null or empty list decodes to empty bytes,
    and a null or unknown id decodes to U+FFFD.
    """
    _validate_ranks(ranks)
    tokens_by_id = {rank: token for token, rank in ranks.items()}
    unknown_id = max(ranks.values()) + 1
    token_table = pa.array(
        [
            tokens_by_id.get(rank, _REPLACEMENT_CHAR_BYTES)
            for rank in range(unknown_id + 1)
        ]
    )
    limit_arrow_batch_size(encoded_df.sparkSession)
    broadcast_tokens = encoded_df.sparkSession.sparkContext.broadcast(token_table)

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch["token_ids"].flatten().fill_null(unknown_id).to_numpy()
            tokens = broadcast_tokens.value.take(
                np.minimum(ids.view(f"u{ids.itemsize}"), unknown_id)
            )
            _, byte_offsets, data = tokens.buffers()
            row_offsets = lengths_to_offsets(
                batch["token_ids"].value_lengths().fill_null(0).to_numpy()
            )
            decoded = to_binary_array(
                np.frombuffer(byte_offsets, np.int32)[row_offsets], data
            )
            yield batch.drop_columns("token_ids").append_column("decoded", decoded)

    encoded_df = encoded_df.drop("decoded")
    renamed_df = rename_columns_by_position(encoded_df, "token_ids")
    schema = StructType([*renamed_df.drop("token_ids").schema]).add("decoded", "binary")
    decoded_df = renamed_df.mapInArrow(decode_batches, schema)
    return decoded_df.toDF(*encoded_df.drop("token_ids").columns, "decoded")


def bpe_round_trip(
    spark: SparkSession, folder: str, *, vocabulary: str | None = None
) -> DataFrame:
    """Encode and decode every document, returning SHA-256 digests of its ids and decoded bytes."""
    ranks = load_ranks(vocabulary)
    encoded_df = encode(read_documents(spark, folder), ranks, packed=True).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        sha2("packed_ids", 256).alias("ids_sha256"),
        "token_ids",
    )
    digest = sha2("decoded", 256).alias("decoded_sha256")
    return decode(encoded_df, ranks).select("doc_id", "n_tokens", "ids_sha256", digest)
