"""On-disk token ids, compressed per document with a shared zstandard dictionary.

Short documents compress poorly on their own, while block compression prevents random access. The
dictionary captures content common to documents, so each can be fetched with one seek and one small
read.

    manifest.json      id width, tokenizer and dictionary hashes, token offset of each shard
    dictionary.zstd    the trained dictionary; empty if there was too little training data
    shards/*.bin       one zstandard frame per document, in ascending ``doc_id`` order
    index/             Parquet: each document's shard file, byte offset, byte length and token range

Each task attempt writes a uniquely named shard file, and only files referenced by the committed
index are valid. The manifest is written last, so an incomplete store cannot be opened.
"""

import hashlib
import json
import math
from collections.abc import Callable
from functools import partial
from itertools import accumulate, groupby
from pathlib import Path
from uuid import uuid4

import numpy as np
import pyarrow as pa
import zstandard
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, pmod, xxhash64
from tokenizers import Tokenizer

from shiftbook.functions.values import literal_array
from shiftbook.llm.batches import (
    Batches,
    map_text_batches,
    lengths_to_offsets,
    runs,
    to_list_array,
)
from shiftbook.llm.tokenizer import Encoder, broadcast_encoder
from shiftbook.operators.frames import shuffle_partitions
from shiftbook.sources.locations import Location

_FRAME_SCHEMA = "doc_id long, shard int, n_tokens long, frame binary"
_INDEX_SCHEMA = (
    "doc_id long, shard int, file string, byte_offset long, byte_length long, "
    "shard_start long, n_tokens long"
)
_SAMPLED_IDS_PER_SHARD = 32
_SLICE_BYTES = 2048
_MIN_SAMPLES = 8
_TOKENS_PER_READ = 1 << 20


def write_token_store(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    *,
    dictionary_bytes: int = 112_640,
    training_bytes: int = 12 << 20,
    docs_per_shard: int = 200_000,
    level: int = 3,
) -> "TokenStore":
    """Tokenize each ``doc_id``'s ``text`` and write it to a new folder all executors can access.

    The dictionary is trained on at most ``training_bytes`` of token ids, taken as evenly spaced
    slices of sampled documents of any length; every document is stored in full. Null or empty text
    is stored as just ``end_id``. Duplicate rows are preserved, rows with the same id are ordered by
    frame bytes, and null ids sort first. Empty input produces an empty store, and other columns
    are ignored.
    """
    spark = docs.sparkSession
    if Location(spark, folder).names():
        raise FileExistsError(folder)
    root = Location(spark, folder).uri()
    # PyArrow does not inherit the session's credentials, so fail fast if it lacks access.
    fs, shard_folder = _resolve_shard_folder(root)
    fs.create_dir(shard_folder)
    docs = docs.select(col("doc_id").cast("long"), "text")
    encoder = broadcast_encoder(spark, tokenizer_path, end_id)
    max_token_id = max(
        end_id, *Tokenizer.from_file(tokenizer_path).get_vocab().values()
    )
    id_type = "<u2" if max_token_id < 2**16 else "<u4"

    n_docs = docs.count()
    n_shards = max(shuffle_partitions(docs), math.ceil(n_docs / docs_per_shard))
    bounds = _shard_bounds(
        _sample_documents(docs, n_docs, _SAMPLED_IDS_PER_SHARD * n_shards), n_shards
    )
    n_slices = max(training_bytes // _SLICE_BYTES, 1)
    sample = _sample_documents(docs, n_docs, n_slices).limit(n_slices)
    slices_per_doc = max(n_slices // (n_docs or 1), 1)
    dictionary = _train_dictionary(
        sample, slices_per_doc, encoder, id_type, dictionary_bytes, level
    )

    compress = partial(_compress, encoder, id_type, dictionary, level, bounds)
    (
        map_text_batches(docs, compress, _FRAME_SCHEMA)
        .repartitionById(n_shards, "shard")
        .sortWithinPartitions("doc_id", "frame")
        .mapInArrow(partial(_write_shard, root), _INDEX_SCHEMA)
        .write.parquet(f"{folder}/index")
    )
    index = spark.read.schema(_INDEX_SCHEMA).parquet(f"{folder}/index")
    token_counts = dict(index.groupBy("shard").sum("n_tokens").collect())
    manifest = {
        "id_type": id_type,
        "end_id": end_id,
        "tokenizer_sha256": hashlib.sha256(
            Path(tokenizer_path).read_bytes()
        ).hexdigest(),
        "dictionary_sha256": hashlib.sha256(dictionary).hexdigest(),
        "shard_starts": list(
            accumulate((token_counts.get(i, 0) for i in range(n_shards)), initial=0)
        ),
    }
    Location(spark, f"{folder}/dictionary.zstd").create_bytes(dictionary)
    Location(spark, f"{folder}/manifest.json").create_text(json.dumps(manifest))
    return TokenStore(spark, folder)


class TokenStore:
    """Reader for a token store. Validates the dictionary against the manifest hash on open."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder
        self.manifest = json.loads(
            Location(spark, f"{folder}/manifest.json").read_text()
        )
        self.dictionary = Location(spark, f"{folder}/dictionary.zstd").read_bytes()
        if (
            hashlib.sha256(self.dictionary).hexdigest()
            != self.manifest["dictionary_sha256"]
        ):
            raise ValueError(
                f"{folder} holds another dictionary than its shards were made with."
            )

    def index(self) -> DataFrame:
        """Return each document's storage location. ``start`` is its global token offset."""
        shard_starts = literal_array(self.manifest["shard_starts"], "bigint")
        index = self.spark.read.schema(_INDEX_SCHEMA).parquet(f"{self.folder}/index")
        start = shard_starts[col("shard")] + col("shard_start")
        return index.withColumn("start", start).drop("shard_start")

    def read(
        self, index: DataFrame | None = None, *, as_bytes: bool = False
    ) -> DataFrame:
        """Add an ``ids`` column to the given index rows (default: all), reading only their frames.

        The column is an array, or packed little-endian uint32 values if ``as_bytes`` is set.
        """
        index = self.index() if index is None else index
        root = Location(self.spark, self.folder).uri()
        read = partial(
            _read_frames, root, self.manifest["id_type"], self.dictionary, as_bytes
        )
        ids = lit(None).cast("binary" if as_bytes else "array<int>")
        return index.mapInArrow(read, index.withColumn("ids", ids).schema)

    def ids_of(self, doc_id: int) -> list[int]:
        """Return the token ids of a single document."""
        row = self.read(self.index().filter(col("doc_id") == doc_id)).first()
        if row is None:
            raise KeyError(doc_id)
        return row.ids


def _sample_documents(docs: DataFrame, n_docs: int, sample_size: int) -> DataFrame:
    return docs.filter(pmod(xxhash64("doc_id"), lit(n_docs // sample_size + 1)) == 0)


def _shard_bounds(sample: DataFrame, n_shards: int) -> np.ndarray:
    """Return ``doc_id`` boundaries that split the sample into equal-sized ranges.

    Spark's own range-partition sampling would encode every text twice.
    """
    ids = (
        sample.select(col("doc_id").cast("double"))
        .dropna()
        .distinct()
        .toArrow()[0]
        .to_numpy()
    )
    return (
        np.sort(ids)[np.arange(1, n_shards) * len(ids) // n_shards] if len(ids) else ids
    )


def _resolve_shard_folder(root: str) -> tuple[FileSystem, str]:
    """Return the shards' PyArrow filesystem and path, mapping Hadoop's ``s3a`` scheme to ``s3``."""
    return FileSystem.from_uri(f"{root}/shards".replace("s3a://", "s3://", 1))


def _serialize(encoder: Encoder, texts: pa.Array, id_type: str) -> list[np.ndarray]:
    ids, offsets = encoder.encode(texts)
    return np.split(ids.astype(id_type), offsets[1:-1])


def _train_dictionary(
    sample: DataFrame,
    slices_per_doc: int,
    encoder: Callable[[], Encoder],
    id_type: str,
    dict_size: int,
    level: int,
) -> bytes:
    def sample_slices(ids: bytes) -> list[bytes]:
        step = _SLICE_BYTES * math.ceil(len(ids) / _SLICE_BYTES / slices_per_doc)
        return [ids[start : start + _SLICE_BYTES] for start in range(0, len(ids), step)]

    def serialize_slices(chunks: Batches) -> Batches:
        for chunk in chunks:
            arrays = _serialize(encoder(), chunk["text"], id_type)
            yield pa.record_batch(
                {
                    "ids": [
                        id_slice
                        for ids in arrays
                        for id_slice in sample_slices(bytes(ids))
                    ]
                }
            )

    rows = map_text_batches(sample, serialize_slices, "ids binary").collect()
    slices = sorted({bytes(row.ids) for row in rows})
    # The training data must be several times larger than the dictionary.
    dict_size = min(dict_size, sum(map(len, slices)) // 8)
    if len(slices) < _MIN_SAMPLES or dict_size < 1024:
        return b""
    return zstandard.train_dictionary(
        dict_size, slices, k=64, d=6, level=level
    ).as_bytes()


def _codec_options(dictionary: bytes) -> dict:
    return (
        {"dict_data": zstandard.ZstdCompressionDict(dictionary)} if dictionary else {}
    )


def _compress(
    encoder: Callable[[], Encoder],
    id_type: str,
    dictionary: bytes,
    level: int,
    bounds: np.ndarray,
    chunks: Batches,
) -> Batches:
    codec = zstandard.ZstdCompressor(
        level, write_checksum=True, **_codec_options(dictionary)
    )
    for chunk in chunks:
        arrays = _serialize(encoder(), chunk["text"], id_type)
        shard_keys = (
            chunk["doc_id"]
            .cast(pa.float64(), safe=False)
            .fill_null(-math.inf)
            .to_numpy()
        )
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "shard": np.searchsorted(bounds, shard_keys).astype(np.int32),
                "n_tokens": [len(array) for array in arrays],
                "frame": [codec.compress(array) for array in arrays],
            }
        )


def _write_shard(root: str, batches: Batches) -> Batches:
    """Write a task's frames sequentially and yield their index entries."""
    fs, path = _resolve_shard_folder(root)
    for shard, shard_batches in groupby(
        batches, key=lambda batch: batch["shard"][0].as_py()
    ):
        file_name = f"{shard:06d}-{uuid4().hex}.bin"
        token_offset = 0
        with fs.open_output_stream(f"{path}/{file_name}") as file:
            for batch in shard_batches:
                frames = batch["frame"].to_pylist()
                byte_offsets = file.tell() + lengths_to_offsets(
                    [len(frame) for frame in frames]
                )
                token_starts = token_offset + lengths_to_offsets(
                    batch["n_tokens"].to_numpy()
                )
                file.write(b"".join(frames))
                token_offset = token_starts[-1]
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"],
                        "shard": batch["shard"],
                        "file": pa.repeat(file_name, len(batch)),
                        "byte_offset": byte_offsets[:-1],
                        "byte_length": np.diff(byte_offsets),
                        "shard_start": token_starts[:-1],
                        "n_tokens": batch["n_tokens"],
                    }
                )


def _read_frames(
    root: str, id_type: str, dictionary: bytes, as_bytes: bool, batches: Batches
) -> Batches:
    fs, path = _resolve_shard_folder(root)
    codec = zstandard.ZstdDecompressor(**_codec_options(dictionary))
    for entries in _group_adjacent_entries(batches):
        bounds = lengths_to_offsets(entries["byte_length"].to_numpy()).tolist()
        with fs.open_input_file(f"{path}/{entries['file'][0].as_py()}") as file:
            compressed = memoryview(
                file.read_at(bounds[-1], entries["byte_offset"][0].as_py())
            )
        id_bytes = b"".join(
            codec.decompress(compressed[a:b]) for a, b in zip(bounds, bounds[1:])
        )
        ids, offsets = np.frombuffer(id_bytes, id_type), lengths_to_offsets(
            entries["n_tokens"].to_numpy()
        )
        if as_bytes:
            column = pa.array(
                [
                    array.tobytes()
                    for array in np.split(ids.astype("<u4"), offsets[1:-1])
                ]
            )
        else:
            column = to_list_array(ids.astype(np.int32), offsets)
        yield entries.append_column("ids", column)


def _group_adjacent_entries(batches: Batches) -> Batches:
    """Yield index slices whose frames can be fetched in a single read of bounded size."""
    for batch in batches:
        file_ids = batch["file"].dictionary_encode().indices.to_numpy()
        gaps = (
            batch["byte_offset"].to_numpy()
            - lengths_to_offsets(batch["byte_length"].to_numpy())[:-1]
        )
        read_buckets = (
            lengths_to_offsets(batch["n_tokens"].to_numpy())[:-1] // _TOKENS_PER_READ
        )
        is_group_start = np.diff([file_ids, gaps, read_buckets], prepend=-1).any(axis=0)
        for start, end in runs(is_group_start.cumsum()):
            yield batch.slice(start, end - start)
