"""Write token sequences to binary shards in training order.

Documents are tokenised, joined with an end-of-text id and split into fixed-length sequences. A keyed permutation
assigns each sequence a *slot*, its position in the training order, and each range of slots is written to one file.
Sequences have a fixed stride, so a trainer reads sequentially and needs only the consumed sequence count to resume.

    manifest.json       the dataset layout; written last as a completion marker
    shard-000000.bin    raw little-endian token ids
    sequences/          Parquet: slot, sequence, shard, byte_offset, n_tokens, crc32
    documents/          Parquet: doc_id, first_token, n_tokens, with offsets into the unshuffled token stream
"""

from __future__ import annotations

import json
import os
import uuid
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import asdict, dataclass
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import zstandard
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.llm.feistel import Permutation
from reelhouse.llm.texts import lengths_to_offsets, chunks
from reelhouse.llm.tokens import Tokeniser, Vocabulary
from reelhouse.storage import Location, stage, temporary_staging

MANIFEST_FILE = "manifest.json"

_BLOCK_SCHEMA = "part int, position bigint, n_tokens bigint, ids binary, doc_ids array<bigint>, doc_tokens array<bigint>"
_SEQUENCE_SCHEMA = "slot bigint, sequence bigint, shard bigint, byte_offset bigint, n_tokens bigint, crc32 bigint"


@dataclass(frozen=True)
class DatasetLayout:
    """The metadata a reader needs to locate a slot. ``tokens`` excludes the padding in the last sequence."""

    tokens: int
    sequence_length: int
    shard_sequences: int
    dtype: str
    end_of_text: int
    key: str

    @property
    def sequences(self) -> int:
        return -(-self.tokens // self.sequence_length)

    @property
    def token_bytes(self) -> int:
        return np.dtype(self.dtype).itemsize

    @property
    def stride(self) -> int:
        return self.sequence_length * self.token_bytes

    def permutation(self) -> Permutation:
        """Return the permutation that maps a sequence's original index to its slot."""
        return Permutation(self.sequences, self.key)


def _resolve_filesystem(folder: str) -> tuple[FileSystem, str]:
    """Return the Arrow filesystem and path for ``folder``, handling Hadoop's unescaped local paths and s3a scheme."""
    if folder.startswith("file:") or "://" not in folder:
        return FileSystem.from_uri(
            "/" + os.path.abspath(folder.removeprefix("file:")).lstrip("/")
        )
    return FileSystem.from_uri(folder.replace("s3a://", "s3://", 1))


def _shard_path(root: str, shard: int) -> str:
    return f"{root}/shard-{shard:06d}.bin"


def _tokenise(
    batches: Iterator[pa.RecordBatch], vocabulary: Vocabulary
) -> Iterator[pa.RecordBatch]:
    """Yield one ``_BLOCK_SCHEMA`` row per megabyte of text. ``position`` is its token offset within the partition."""
    tokeniser, position = None, 0
    for batch in batches:
        tokeniser = tokeniser or Tokeniser(vocabulary)
        for chunk in chunks(batch["text"]):
            ids, offsets = tokeniser.encode(batch["text"][chunk])
            yield pa.record_batch(
                {
                    "part": pa.array([TaskContext.get().partitionId()], pa.int32()),
                    "position": [position],
                    "n_tokens": [len(ids)],
                    "ids": [zstandard.compress(ids.tobytes(), 6)],
                    "doc_ids": pa.array(
                        [batch["doc_id"][chunk].to_pylist()], pa.list_(pa.int64())
                    ),
                    "doc_tokens": [np.diff(offsets)],
                }
            )
            position += len(ids)


def _iter_blocks_with_offsets(
    batches: Iterator[pa.RecordBatch], starts: dict[int, int]
) -> Iterator[tuple[int, dict]]:
    """Yield each block with the global offset of its first token."""
    for batch in batches:
        for row_idx in range(len(batch)):
            (block,) = batch.slice(row_idx, 1).to_pylist()
            yield starts[block["part"]] + block["position"], block


def _locate_documents(
    batches: Iterator[pa.RecordBatch], starts: dict[int, int]
) -> Iterator[pa.RecordBatch]:
    for start, block in _iter_blocks_with_offsets(batches, starts):
        yield pa.record_batch(
            {
                "doc_id": pa.array(block["doc_ids"], pa.int64()),
                "first_token": start + lengths_to_offsets(block["doc_tokens"])[:-1],
                "n_tokens": block["doc_tokens"],
            }
        )


def _split_into_sequences(
    batches: Iterator[pa.RecordBatch], starts: dict[int, int], layout: DatasetLayout
) -> Iterator[pa.RecordBatch]:
    """Split blocks at sequence boundaries. A sequence spanning blocks yields several fragments, ordered by ``start``."""
    length = layout.sequence_length
    permutation = layout.permutation()
    compressor = zstandard.ZstdCompressor()
    for start, block in _iter_blocks_with_offsets(batches, starts):
        ids = np.frombuffer(zstandard.decompress(block["ids"]), layout.dtype)
        sequence_idx = np.arange(start // length, (start + len(ids) - 1) // length + 1)
        fragment_starts, slots = np.maximum(
            sequence_idx * length, start
        ), permutation.forward(sequence_idx)
        fragments = [
            compressor.compress(fragment.tobytes())
            for fragment in np.split(ids, fragment_starts[1:] - start)
        ]
        yield pa.record_batch(
            {"slot": slots, "start": fragment_starts, "ids": fragments}
        )


def _write_shard(
    folder: str, layout: DatasetLayout, shard: int, fragments: Iterable[tuple]
) -> pa.RecordBatch:
    """Write one shard to a unique temporary file and rename it, so task retries produce the same complete file."""
    filesystem, root = _resolve_filesystem(folder)
    temp_path = f"{root}/.pending-{uuid.uuid4().hex}"
    padding = np.full(
        layout.sequence_length, layout.end_of_text, layout.dtype
    ).tobytes()
    decompressor = zstandard.ZstdDecompressor()
    index_rows = []
    with filesystem.open_output_stream(temp_path) as stream:
        for slot, slot_fragments in groupby(fragments, itemgetter(0)):
            ids = b"".join(
                decompressor.decompress(fragment) for _, fragment in slot_fragments
            )
            sequence = ids + padding[len(ids) :]
            stream.write(sequence)
            index_rows.append(
                (slot, len(ids) // layout.token_bytes, zlib.crc32(sequence))
            )
    filesystem.move(temp_path, _shard_path(root, shard))
    slot, n_tokens, checksum = np.array(index_rows, np.int64).T
    return pa.record_batch(
        {
            "slot": slot,
            "sequence": layout.permutation().backward(slot),
            "shard": slot // layout.shard_sequences,
            "byte_offset": np.arange(len(slot)) * layout.stride,
            "n_tokens": n_tokens,
            "crc32": checksum,
        }
    )


def _write_shards(
    batches: Iterator[pa.RecordBatch], folder: str, layout: DatasetLayout
) -> Iterator[pa.RecordBatch]:
    fragments = (
        (slot.as_py(), ids.as_py())
        for batch in batches
        for slot, ids in zip(batch["slot"], batch["ids"])
    )
    for shard, shard_fragments in groupby(
        fragments, lambda fragment: fragment[0] // layout.shard_sequences
    ):
        yield _write_shard(folder, layout, shard, shard_fragments)


def materialise(
    docs: DataFrame,
    folder: str,
    vocabulary: Vocabulary,
    key: str,
    sequence_length: int = 4096,
    shard_sequences: int = 8192,
) -> DataFrame:
    """Write ``docs`` to a new ``folder`` in the training order seeded by ``key``, and return the ``sequences`` table.

    Documents are concatenated in the row order of ``docs``, regardless of partitioning; sort it first if that order
    is not deterministic. All rows are included, even duplicates and those with a null id. Null or empty text yields
    only an end-of-text id, which also pads the last sequence. Executors must be able to access ``folder`` through an
    Arrow filesystem: a shared mount, HDFS, S3 or GCS.
    """
    if sequence_length < 1 or shard_sequences < 1:
        raise ValueError("sequence_length and shard_sequences must be positive")
    spark = docs.sparkSession
    folder = Location(spark, folder).absolute()
    with temporary_staging(spark):
        corpus = docs.select(F.col("doc_id").cast("bigint"), "text")
        blocks = stage(
            corpus.mapInArrow(partial(_tokenise, vocabulary=vocabulary), _BLOCK_SCHEMA),
            "tokens",
            huge_rows=True,
        )
        # Global offsets require collecting only one row per input partition.
        tokens_by_partition = dict(
            sorted(blocks.groupBy("part").agg(F.sum("n_tokens")).collect())
        )
        *partition_offsets, total_tokens = lengths_to_offsets(
            list(tokens_by_partition.values())
        ).tolist()
        starts = dict(zip(tokens_by_partition, partition_offsets))
        layout = DatasetLayout(
            total_tokens,
            sequence_length,
            shard_sequences,
            vocabulary.dtype().str,
            vocabulary.end_of_text(),
            key,
        )

        blocks.drop("ids").mapInArrow(
            partial(_locate_documents, starts=starts),
            "doc_id bigint, first_token bigint, n_tokens bigint",
        ).write.parquet(f"{folder}/documents")
        fragments = blocks.select("part", "position", "ids").mapInArrow(
            partial(_split_into_sequences, starts=starts, layout=layout),
            "slot bigint, start bigint, ids binary",
        )
        n_shards = max(-(-layout.sequences // shard_sequences), 1)
        partitioned = fragments.repartitionById(
            n_shards, F.expr(f"int(slot DIV {shard_sequences})")
        )
        partitioned.sortWithinPartitions("slot", "start").mapInArrow(
            partial(_write_shards, folder=folder, layout=layout), _SEQUENCE_SCHEMA
        ).write.parquet(f"{folder}/sequences")
    Location(spark, f"{folder}/{MANIFEST_FILE}").create_text(json.dumps(asdict(layout)))
    return spark.read.schema(_SEQUENCE_SCHEMA).parquet(f"{folder}/sequences")


def read_layout(folder: str) -> DatasetLayout:
    """Read the layout of a complete dataset from its manifest."""
    filesystem, root = _resolve_filesystem(folder)
    with filesystem.open_input_stream(f"{root}/{MANIFEST_FILE}") as stream:
        return DatasetLayout(**json.loads(stream.read()))


def read_sequences(folder: str, first_slot: int = 0) -> Iterator[np.ndarray]:
    """Yield sequences in training order, seeking directly to ``first_slot``. Does not require Spark."""
    (filesystem, root), layout = _resolve_filesystem(folder), read_layout(folder)
    for shard, slots in groupby(
        range(first_slot, layout.sequences), lambda slot: slot // layout.shard_sequences
    ):
        with filesystem.open_input_file(_shard_path(root, shard)) as stream:
            stream.seek(
                max(first_slot - shard * layout.shard_sequences, 0) * layout.stride
            )
            for _ in slots:
                yield np.frombuffer(stream.read(layout.stride), layout.dtype)
