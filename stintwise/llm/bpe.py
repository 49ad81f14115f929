"""Byte-level BPE encoding over deduplicated words, and decoding via a vocabulary join.

Spark splits the texts into words. Each block of documents is dictionary-encoded into its distinct
words and a word index for every position. The words are shuffled into buckets, where each distinct
word in the corpus is encoded once. The token ids are then joined back to the block and expanded by
position. Each word is shuffled at most once per block, so frequent words never become hot keys.
"""

import hashlib
import heapq
import json
import re
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import cache, partial
from itertools import groupby
from operator import itemgetter
from pathlib import Path
from typing import Self
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    concat,
    explode,
    flatten,
    get,
    greatest,
    lit,
    regexp_extract_all,
    sequence,
    split,
    struct,
    transform,
    when,
)
from pyspark.sql.types import StringType, StructField, StructType
from tokenizers import pre_tokenizers

from stintwise.llm.batches import (
    release_memory,
    releasing_memory,
    run_starts,
    runs,
    slice_by_size,
    iter_rows,
)
from stintwise.llm.documents import (
    restore_passthrough_columns,
    alias_passthrough_columns,
    text_or_empty,
)
from stintwise.llm.stages import limit_arrow_batches, get_shuffle_partitions

BLOCK_WORDS = 1_500_000
# Decode several tokens per row, because per-row overhead far exceeds the cost of a lookup.
_TOKENS_PER_ROW = 8
_ROWS_PER_BATCH = 256

# Byte-level BPE pre-tokenization pattern. Code points unassigned in the JVM's Unicode version
# (\p{Cn}) stay attached to their neighbours; such words are split further during encoding.
_WORD_PATTERN = (
    r"(?U)'(?:[stmd]|re|ve|ll)"
    r"| ?(?:\p{L}+|\p{N}+|[^\s\p{L}\p{N}\p{Cn}]+|(?=\p{Cn}))(?:\p{Cn}\S*)?"
    r"|\s+(?!\S)|\s+"
)
# This byte never occurs in valid UTF-8.
_WORD_SEPARATOR = b"\xff"

_BLOCK_SCHEMA = (
    "block binary, doc_ids array<long>, lengths binary, words binary, positions binary"
)


@dataclass(frozen=True)
class Vocabulary:
    """The token ids, merge ranks and special token ids of a BPE model."""

    ids: Mapping[str, int]
    ranks: Mapping[tuple[str, str], int]
    special: Mapping[str, int]

    @classmethod
    def from_file(cls, path: str | Path) -> Self:
        """Load a byte-level BPE model in the JSON format of the ``tokenizers`` library."""
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        model = config["model"]
        pre_tokenizer = config["pre_tokenizer"] or {}
        preserves_text = not (
            config["normalizer"] or pre_tokenizer.get("add_prefix_space")
        )
        if not preserves_text or (model["type"], pre_tokenizer.get("type")) != (
            "BPE",
            "ByteLevel",
        ):
            raise ValueError(f"{path} is not a plain byte-level BPE model.")
        merges = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        return cls(
            model["vocab"],
            {tuple(pair): rank for rank, pair in enumerate(merges)},
            {token["content"]: token["id"] for token in config["added_tokens"]},
        )

    def pieces(self) -> dict[int, bytes]:
        """Return a mapping from token id to raw bytes."""
        # Printable bytes represent themselves; the rest, including space, use code points from 256.
        printable = [
            byte for byte in range(256) if chr(byte).isprintable() and byte != 0x20
        ]
        non_printable = [byte for byte in range(256) if byte not in printable]
        byte_decoder = dict(enumerate(non_printable, 256))
        special_pieces = {
            token_id: token.encode() for token, token_id in self.special.items()
        }
        return special_pieces | {
            token_id: piece.translate(byte_decoder).encode("latin-1")
            for piece, token_id in self.ids.items()
            if token_id not in special_pieces
        }


def encode(
    documents_df: DataFrame, vocabulary: Vocabulary, block_words: int = BLOCK_WORDS
) -> DataFrame:
    """Tokenize each row into ``doc_id``, ``ids`` and ``id_bytes`` (the ids as little-endian int32).

    Special tokens in the text map to their ids; none are added and no text is truncated. Null and
    empty texts produce no tokens. Null document ids and duplicate rows are preserved, other columns
    are ignored, and empty input returns no rows.
    """
    spark = documents_df.sparkSession
    limit_arrow_batches(spark)
    buckets = 4 * get_shuffle_partitions(spark)
    model = spark.sparkContext.broadcast(
        (vocabulary.ids, vocabulary.ranks, vocabulary.special)
    )
    # Both sides of the final join reuse this shuffle, so the texts are split only once.
    blocks_df = (
        documents_df.select(
            col("doc_id").cast("long"), split_words(text_or_empty(), vocabulary)
        )
        .toDF("doc_id", "words")
        .mapInArrow(partial(_pack_blocks, block_words), _BLOCK_SCHEMA)
        .repartition("block")
    )
    encoded_df = (
        blocks_df.mapInArrow(
            partial(_partition_words, buckets),
            "bucket long, asker binary, words binary",
        )
        .repartition("bucket")
        .sortWithinPartitions("bucket")
        .mapInArrow(
            partial(_encode_words, model), "bucket long, asker binary, ids binary"
        )
    )

    def assemble_documents(block: pa.Table, encoded_words: pa.Table) -> pa.Table:
        tokenized = _scatter_token_ids(buckets, block, encoded_words)
        release_memory()
        return pa.Table.from_batches(tokenized.to_batches(_ROWS_PER_BATCH))

    cogrouped = blocks_df.groupBy("block").cogroup(encoded_df.groupBy("asker"))
    return cogrouped.applyInArrow(
        assemble_documents, "doc_id long, ids array<int>, id_bytes binary"
    )


def decode(df: DataFrame, vocabulary: Vocabulary, keep_ids: bool = False) -> DataFrame:
    """Decode ``ids`` into ``text``, replacing any column of that name. Other columns are preserved.

    Null or empty arrays decode to an empty string, null and unknown ids are skipped, and invalid
    UTF-8 is replaced with U+FFFD. Each row is decoded independently, regardless of its length.
    """
    pieces_by_id = vocabulary.pieces()
    table = pa.table(
        {
            "id": pa.array(pieces_by_id.keys(), pa.int32()),
            "piece": list(pieces_by_id.values()),
        }
    )
    pieces_df = df.sparkSession.createDataFrame(table)
    passthrough = struct(
        lit(True), *alias_passthrough_columns(df if keep_ids else df.drop("ids"))
    )
    starts = sequence(lit(0), greatest(F.size("ids") - 1, lit(0)), lit(_TOKENS_PER_ROW))
    tokens_df = df.select(passthrough.alias("document"), "ids").withColumn(
        "start", explode(starts)
    )
    # Broadcast size is bounded by the vocabulary. The joins do not shuffle, so token order holds.
    for slot in range(_TOKENS_PER_ROW):
        join_condition = get("ids", col("start") + slot) == col(f"id{slot}")
        tokens_df = tokens_df.join(
            broadcast(pieces_df.toDF(f"id{slot}", f"piece{slot}")),
            join_condition,
            "left",
        )
    piece_columns = (
        coalesce(f"piece{slot}", lit(b"")) for slot in range(_TOKENS_PER_ROW)
    )
    tokens_df = tokens_df.select(
        when(col("start") == 0, col("document")).alias("document"),
        concat(*piece_columns).alias("piece"),
    )
    schema = StructType(
        [tokens_df.schema["document"], StructField("text", StringType())]
    )
    return restore_passthrough_columns(
        tokens_df.mapInArrow(_concat_pieces, schema).select("document.*", "text"),
        "text",
    )


def split_words(text: Column, vocabulary: Vocabulary) -> Column:
    """Pre-tokenize text into words. Tokens never span words, and each special token is one word."""

    def extract_words(segment: Column) -> Column:
        return regexp_extract_all(segment, lit(_WORD_PATTERN), 0)

    if not vocabulary.special:
        return extract_words(text)
    special_pattern = "|".join(map(re.escape, vocabulary.special))
    words_by_segment = transform(
        split(text, f"(?={special_pattern})|(?<={special_pattern})"),
        lambda segment: when(
            segment.isin(*vocabulary.special), array(segment)
        ).otherwise(extract_words(segment)),
    )
    return when(text.rlike(special_pattern), flatten(words_by_segment)).otherwise(
        extract_words(text)
    )


def merge_symbols(word: str, ranks: Mapping[tuple[str, str], int]) -> list[str]:
    """Apply BPE merges to a word in O(n log n), lowest rank first and leftmost on ties."""
    symbols = [*word, ""]
    prev_indices = list(range(-1, len(word)))
    pairs = enumerate(zip(word, word[1:]))
    heap = sorted((ranks[pair], left) for left, pair in pairs if pair in ranks)
    while heap:
        rank, left = heapq.heappop(heap)
        right = left + len(symbols[left])
        if ranks.get((symbols[left], symbols[right])) != rank:
            continue
        symbols[left], symbols[right] = symbols[left] + symbols[right], ""
        next_index = left + len(symbols[left])
        prev_indices[next_index] = left
        for first, second in ((prev_indices[left], left), (left, next_index)):
            if (rank := ranks.get((symbols[first], symbols[second]))) is not None:
                heapq.heappush(heap, (rank, first))
    return [symbol for symbol in symbols if symbol]


def _iter_blocks(
    block_words: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.Table]:
    """Rebatch documents into blocks of about ``block_words`` words. The last may be smaller."""
    pending, size = [], 0
    for batch in batches:
        lengths = batch["words"].value_lengths().to_numpy()
        for chunk in slice_by_size(lengths, block_words // 8 + 1):
            pending.append(batch[chunk])
            size += lengths[chunk].sum() + len(pending[-1])
            if size >= block_words:
                yield pa.Table.from_batches(pending)
                pending, size = [], 0
    if pending:
        yield pa.Table.from_batches(pending)


@releasing_memory
def _pack_blocks(
    block_words: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    sequence_start = TaskContext.get().partitionId() << 32
    for sequence_number, block in enumerate(
        _iter_blocks(block_words, batches), sequence_start
    ):
        flat_words = pc.list_flatten(block["words"]).cast(pa.binary())
        dict_encoded = flat_words.dictionary_encode().combine_chunks()
        words = _WORD_SEPARATOR.join(
            dict_encoded.dictionary.to_numpy(zero_copy_only=False)
        )
        # A retried task may produce different blocks. Include a content hash in the id so a block
        # is never joined to the token ids of another block's words.
        block_id = sequence_number.to_bytes(8) + hashlib.sha256(words).digest()[:8]
        yield pa.record_batch(
            {
                "block": [block_id],
                "doc_ids": pa.array(
                    [block["doc_id"].to_pylist()], pa.list_(pa.int64())
                ),
                "lengths": [
                    _pack_numbers(pc.list_value_length(block["words"]).to_numpy())
                ],
                "words": [_compress(words)],
                "positions": [_pack_numbers(dict_encoded.indices.to_numpy())],
            }
        )


def _sort_by_bucket(words: list[bytes], buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the word indices sorted by hash bucket, and the corresponding bucket ids."""
    bucket_ids = np.fromiter(map(crc32, words), np.int64, len(words)) % buckets
    order = bucket_ids.argsort(kind="stable")
    return order, bucket_ids[order]


@releasing_memory
def _partition_words(
    buckets: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for block_id, compressed_words in iter_rows(
        batch.select(["block", "words"]) for batch in batches
    ):
        words = _decompress(compressed_words).split(_WORD_SEPARATOR)
        order, bucket_ids = _sort_by_bucket(words, buckets)
        bucket_starts, _ = runs(run_starts(bucket_ids))
        word_groups = np.split(np.array(words, object)[order], bucket_starts[1:])
        yield pa.record_batch(
            {
                "bucket": bucket_ids[bucket_starts],
                "asker": [block_id] * len(bucket_starts),
                "words": [
                    _compress(_WORD_SEPARATOR.join(group)) for group in word_groups
                ],
            }
        )


@releasing_memory
def _encode_words(
    model: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Encode each list of words as per-word token counts followed by the token ids."""
    ids, ranks, special_ids = model.value
    pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False)

    def encode_word(data: bytes) -> bytes:
        word = data.decode()
        if word in special_ids:
            return special_ids[word].to_bytes(4, "little")
        parts = (
            merge_symbols(part, ranks)
            for part, _ in pre_tokenizer.pre_tokenize_str(word)
        )
        return b"".join(
            [ids[piece].to_bytes(4, "little") for part in parts for piece in part]
        )

    for bucket, rows in groupby(iter_rows(batches), itemgetter(0)):
        encode_cached = cache(encode_word)
        for _, block_id, words in rows:
            encoded = list(
                map(encode_cached, _decompress(words).split(_WORD_SEPARATOR))
            )
            token_counts = np.fromiter(map(len, encoded), np.uint32) // 4
            payload = np.concatenate(
                [token_counts, np.frombuffer(b"".join(encoded), "<u4")]
            )
            yield pa.record_batch(
                {
                    "bucket": [bucket],
                    "asker": [block_id],
                    "ids": [_pack_numbers(payload)],
                }
            )


def _scatter_token_ids(
    buckets: int, block: pa.Table, encoded_words: pa.Table
) -> pa.Table:
    """Build each document's token ids by copying a word's ids to every position where it occurs."""
    ((_, doc_ids, lengths, words, positions),) = iter_rows(block.to_batches())
    order, bucket_ids = _sort_by_bucket(
        _decompress(words).split(_WORD_SEPARATOR), buckets
    )
    _, bucket_sizes = runs(run_starts(bucket_ids))
    payloads = map(_unpack_numbers, encoded_words.sort_by("bucket")["ids"].to_pylist())
    counts, ids = zip(
        *(
            np.split(payload, [n])
            for payload, n in zip(payloads, bucket_sizes, strict=True)
        )
    )
    ids_by_word = pa.ListArray.from_arrays(
        _lengths_to_offsets(np.concatenate(counts)), np.concatenate(ids)
    )
    ids_by_position = ids_by_word.take(order.argsort()).take(_unpack_numbers(positions))
    doc_offsets = ids_by_position.offsets.to_numpy()[
        _lengths_to_offsets(_unpack_numbers(lengths))
    ]
    buffers = [None, pa.py_buffer(4 * doc_offsets), ids_by_position.values.buffers()[1]]
    return pa.table(
        {
            "doc_id": pa.array(doc_ids, pa.int64()),
            "ids": pa.ListArray.from_arrays(doc_offsets, ids_by_position.values),
            "id_bytes": pa.Array.from_buffers(pa.binary(), len(doc_ids), buffers),
        }
    )


@releasing_memory
def _concat_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Concatenate token bytes. A non-null ``document`` starts a new text that may span batches."""

    def build_batch(documents: pa.Array, texts: list[bytearray]) -> pa.RecordBatch:
        decoded = pa.array(
            [text.decode(errors="replace") for text in texts], pa.string()
        )
        return pa.record_batch({"document": documents, "text": decoded})

    documents, texts = [], []
    for batch in batches:
        pieces = batch["piece"].cast(pa.binary())
        _, offsets, data = pieces.buffers()
        doc_starts = (
            batch["document"].is_valid().to_numpy(zero_copy_only=False).nonzero()[0]
        )
        bounds = np.frombuffer(offsets, np.int32)[pieces.offset :][
            [0, *doc_starts, len(pieces)]
        ].tolist()
        continuation, *new_texts = (
            bytearray(data[start:end]) for start, end in zip(bounds, bounds[1:])
        )
        if texts:
            texts[-1] += continuation
        if new_texts:
            pending_docs = pa.concat_arrays(
                [*documents, batch["document"].take(doc_starts)]
            )
            yield build_batch(pending_docs[:-1], [*texts, *new_texts[:-1]])
            documents, texts = [pending_docs[-1:]], new_texts[-1:]
    if texts:
        yield build_batch(documents[0], texts)


def _lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], lengths.cumsum()]).astype(np.int32)


def _pack_numbers(values: np.ndarray) -> bytes:
    """Byte-shuffle and compress 32-bit integers, exploiting their mostly zero high bytes."""
    return _compress(values.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes())


def _unpack_numbers(data: bytes) -> np.ndarray:
    byte_planes = np.frombuffer(_decompress(data), np.uint8).reshape(4, -1)
    return np.frombuffer(byte_planes.T.tobytes(), "<i4")


def _compress(data: bytes) -> bytes:
    return len(data).to_bytes(4) + pa.compress(data, "zstd", asbytes=True)


def _decompress(data: bytes) -> bytes:
    return pa.decompress(data[4:], int.from_bytes(data[:4]), "zstd", asbytes=True)
