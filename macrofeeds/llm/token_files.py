"""Store a tokenized corpus as flat binary files that a trainer can memory-map.

Documents are stored in ascending `doc_id` order, in shards of three files each:

- `<shard>.tokens`: token ids as little-endian uint16 if the vocabulary fits, otherwise uint32;
- `<shard>.offsets`: each document's uint64 token offset in the shard, followed by the token total;
- `<shard>.documents`: the `doc_id` of each document, as an Arrow file.

The Parquet table `manifest` lists the shards with their base offsets: the cumulative token and
document counts of all preceding shards. Each task attempt writes under a unique name and a shard
is only committed through the manifest, so orphaned files from a lost executor are never read.
"""

import uuid
from collections.abc import Iterator
from functools import partial
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import crc32, zeroifnull

from macrofeeds.llm import ragged
from macrofeeds.llm.tables import read_corpus_table
from macrofeeds.llm.texts import select_id_and_text, slice_batches
from macrofeeds.llm.tokenizing import (
    ENCODING_SLICE_BYTES,
    ID_DTYPE,
    Encoder,
    resolve_tokenizer_path,
)
from macrofeeds.session import (
    broadcast_object,
    literal_glob,
    glob_paths,
    materialize,
    qualify_path,
    new_scratch_dir,
    get_task_file_system,
)

OFFSET_DTYPE = np.dtype("<u8")

_MANIFEST_SCHEMA = (
    "position int, shard string, id_type string, n_documents long, n_tokens long"
)
_DOC_IDS_SCHEMA = pa.schema([("doc_id", pa.int64())])
_TOKENS_PER_BATCH = 1 << 21


class ShardReader:
    """Random-access reader for one shard. Memory-maps mounted files, otherwise uses range reads."""

    def __init__(self, folder: str, shard_name: str, id_type: str) -> None:
        fs, path = get_task_file_system(folder)
        with fs.open_input_file(f"{path}/{shard_name}.documents") as documents_file:
            self.doc_ids = (
                pa.ipc.open_file(documents_file).read_all()["doc_id"].combine_chunks()
            )
        with fs.open_input_file(f"{path}/{shard_name}.offsets") as offsets_file:
            self.offsets = np.frombuffer(offsets_file.read_buffer(), OFFSET_DTYPE).view(
                "<i8"
            )
        self._tokens = fs.open_input_file(f"{path}/{shard_name}.tokens")
        self._id_type = np.dtype(id_type)

    def ids(self, start_doc: int, end_doc: int) -> np.ndarray:
        """Read the token ids of the shard's documents with indices in [start_doc, end_doc)."""
        start, stop = (
            int(self.offsets[i]) * self._id_type.itemsize for i in (start_doc, end_doc)
        )
        self._tokens.seek(start)
        return np.frombuffer(self._tokens.read_buffer(stop - start), self._id_type)


def _write_shard(
    encoder: Broadcast, folder: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Stream a partition into a shard and yield its manifest row. Empty partitions are skipped."""
    slices = slice_batches(batches, ENCODING_SLICE_BYTES)
    if (first_slice := next(slices, None)) is None:
        return
    partition_id = TaskContext.get().partitionId()
    shard_name = f"shard-{partition_id:06}-{uuid.uuid4().hex}"
    id_type = "<u2" if encoder.value.max_id < 1 << 16 else "<u4"
    fs, path = get_task_file_system(folder)
    fs.create_dir(path)
    n_documents = n_tokens = 0
    with (
        fs.open_output_stream(f"{path}/{shard_name}.tokens") as tokens_file,
        fs.open_output_stream(f"{path}/{shard_name}.offsets") as offsets_file,
        fs.open_output_stream(f"{path}/{shard_name}.documents") as documents_file,
        pa.ipc.new_file(documents_file, _DOC_IDS_SCHEMA) as documents_writer,
    ):
        offsets_file.write(np.zeros(1, OFFSET_DTYPE))
        for batch in chain([first_slice], slices):
            ids, bounds = encoder.value.encode(batch["text"])
            tokens_file.write(ids.astype(id_type))
            offsets_file.write((n_tokens + bounds[1:]).astype(OFFSET_DTYPE))
            documents_writer.write(pa.record_batch([batch["doc_id"]], _DOC_IDS_SCHEMA))
            n_documents, n_tokens = n_documents + len(batch), n_tokens + len(ids)
    yield pa.record_batch(
        {
            "position": pa.array([partition_id], pa.int32()),
            "shard": [shard_name],
            "id_type": [id_type],
            "n_documents": [n_documents],
            "n_tokens": [n_tokens],
        }
    )


def write_token_files(
    docs: DataFrame, folder: str, tokenizer_path: str, end_id: int
) -> None:
    """Tokenize each text in full, append `end_id`, and write the corpus to a new shared `folder`.

    Rows are not deduplicated. A null or empty text is encoded as just `end_id`. Null ids sort
    first, and ties on `doc_id` are broken by text. Empty input produces an empty manifest.
    The texts are shuffled once to range-partition them by `doc_id`; each partition becomes a shard.
    """
    spark = docs.sparkSession
    if glob_paths(spark, literal_glob(f"{folder}/manifest")):
        raise FileExistsError(f"{folder} already holds a tokenized corpus.")
    encoder = broadcast_object(spark, Encoder(tokenizer_path, end_id))
    shards = materialize(
        select_id_and_text(docs)
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id", "text")
        .mapInArrow(
            partial(_write_shard, encoder, qualify_path(spark, folder)),
            _MANIFEST_SCHEMA,
        )
    )
    # An unpartitioned window is safe here because there is only one row per shard.
    preceding_shards = Window.orderBy("position").rowsBetween(
        Window.unboundedPreceding, -1
    )
    base_offsets = {
        "document_base": zeroifnull(F.sum("n_documents").over(preceding_shards)),
        "token_base": zeroifnull(F.sum("n_tokens").over(preceding_shards)),
    }
    shards.withColumns(base_offsets).write.parquet(f"{folder}/manifest")


def _read_shards(
    folder: str, manifest: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for entry in chain.from_iterable(batch.to_pylist() for batch in manifest):
        reader = ShardReader(folder, entry["shard"], entry["id_type"])
        batch_starts = np.flatnonzero(
            np.diff(reader.offsets[:-1] // _TOKENS_PER_BATCH, prepend=-1)
        )
        for start_doc, end_doc in pairwise(
            [*batch_starts.tolist(), len(reader.doc_ids)]
        ):
            offsets = reader.offsets[start_doc : end_doc + 1]
            ids = reader.ids(start_doc, end_doc).astype(ID_DTYPE)
            yield pa.record_batch(
                {
                    "doc_id": reader.doc_ids[start_doc:end_doc],
                    "start": entry["token_base"] + offsets[:-1],
                    "n_tokens": np.diff(offsets),
                    "ids": ragged.to_binary(ids, offsets - offsets[0]),
                }
            )


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read each stored document's `doc_id`, corpus-wide `start` offset, `n_tokens` and `ids`.

    `ids` is a binary column of little-endian uint32 values, regardless of their width on disk.
    """
    manifest = spark.read.parquet(literal_glob(f"{folder}/manifest"))
    return manifest.repartitionByRange(max(manifest.count(), 1), "position").mapInArrow(
        partial(_read_shards, qualify_path(spark, folder)),
        "doc_id long, start long, n_tokens long, ids binary",
    )


def token_file_digests(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all documents as token files, then read back each one's offset, length and checksum."""
    folder = f"{out_dir or new_scratch_dir(spark)}/token_files"
    docs = read_corpus_table(spark, data_dir, "documents")
    write_token_files(
        docs,
        folder,
        resolve_tokenizer_path("word_bpe_49k.json", tokenizer_dir),
        end_id=2,
    )
    stored_docs = read_token_files(spark, folder)
    return stored_docs.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )
