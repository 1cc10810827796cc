"""Read and write a tokenized corpus as compressed shards in the ``plane_files`` format.

    folder/shards/*.ids     written in parallel, each by a single task
    folder/manifest/        a Parquet table listing the shards in order; written last

Each task attempt writes to unique file names, and only files reported by a successful attempt are
added to the manifest. A lost executor can therefore leave orphaned files but cannot corrupt data.
"""

import uuid
from itertools import chain, count

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from footreach.llm.plane_files import ShardLayout, ShardReader, ShardWriter
from footreach.llm.tasks import Batches, sort_by_doc_id
from footreach.llm.tokens import make_document_encoder
from footreach.operators.frames import with_running_offset
from footreach.sources.folders import Folder
from footreach.sources.scratch import stage
from footreach.sources.task_files import open_file_system, resolve_task_path

BYTE_PLANE_LAYOUT = ShardLayout()

_SHARD_SCHEMA = (
    "file string, first_doc_id long, last_doc_id long, n_docs long, n_tokens long"
)
_MAX_DOCS_PER_SHARD = 1_000_000


def write_token_shards(
    docs: DataFrame,
    folder: str,
    tokenizer_file: str,
    end_id: int = 0,
    layout: ShardLayout = BYTE_PLANE_LAYOUT,
    shard_ids: int = 1 << 27,
) -> DataFrame:
    """Tokenize each ``text``, append ``end_id`` and write the ids in ascending ``doc_id`` order.

    Returns the manifest. A shard is closed at a document boundary soon after it reaches
    ``shard_ids`` tokens. Null text is treated as empty and yields only ``end_id``. Rows with a null
    ``doc_id`` come first, and duplicate rows are preserved. Empty input produces an empty manifest.
    Fails before any work starts if the folder already has a manifest or tasks cannot access it.
    """
    spark = docs.sparkSession
    target = Folder(spark, folder)
    shard_folder = f"{resolve_task_path(spark, folder)}/shards"
    if "manifest" in target.names():
        raise FileExistsError(f"{folder} already holds token shards")
    encode = make_document_encoder(spark, tokenizer_file, end_id)

    def write_partition(batches: Batches) -> Batches:
        fs, path = open_file_system(shard_folder)
        encoded, shard_counter = encode(batches), count()
        for first_batch in encoded:
            file_name = f"{TaskContext.get().partitionId():08}-{next(shard_counter):06}-{uuid.uuid4().hex}.ids"
            fs.create_dir(path)
            with fs.open_output_stream(f"{path}/{file_name}") as stream:
                writer = ShardWriter(stream, layout)
                for doc_ids, token_ids in chain([first_batch], encoded):
                    writer.add(doc_ids, token_ids)
                    if (
                        writer.n_tokens >= shard_ids
                        or len(writer.doc_ids) >= _MAX_DOCS_PER_SHARD
                    ):
                        break
                writer.finish()
            yield _build_manifest_row(file_name, writer)

    shards = stage(
        sort_by_doc_id(docs).mapInArrow(write_partition, _SHARD_SCHEMA), "shards"
    )
    manifest = with_running_offset(shards, [], ["file"], "n_tokens")
    manifest.withColumnRenamed("position", "start").write.parquet(
        f"{target.path}/manifest"
    )
    return read_manifest(spark, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per shard, where ``start`` is the token count of all preceding shards."""
    return spark.read.parquet(f"{folder}/manifest")


def read_token_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Read each document as (``doc_id``, ``start``, ``n_tokens``, ``ids``), one task per shard.

    ``start`` is the document's token offset in the corpus, and ``n_tokens`` includes the end token.
    """
    shard_folder = f"{resolve_task_path(spark, folder)}/shards"

    def read_partition(batches: Batches) -> Batches:
        fs, path = open_file_system(shard_folder)
        for shard in chain.from_iterable(batch.to_pylist() for batch in batches):
            with fs.open_input_file(f"{path}/{shard['file']}") as file:
                for doc_ids, starts, token_ids in ShardReader(file).documents():
                    columns = [
                        doc_ids,
                        shard["start"] + starts,
                        token_ids.lengths,
                        token_ids.to_binary(),
                    ]
                    yield pa.record_batch(
                        columns, ["doc_id", "start", "n_tokens", "ids"]
                    )

    shards = read_manifest(spark, folder).select("file", "start")
    partitioned = shards.repartition(max(shards.count(), 1))
    return partitioned.mapInArrow(
        read_partition, "doc_id long, start long, n_tokens long, ids binary"
    )


def _build_manifest_row(file_name: str, writer: ShardWriter) -> pa.RecordBatch:
    return pa.record_batch(
        {
            "file": [file_name],
            "first_doc_id": pa.array(writer.doc_ids[:1], pa.int64()),
            "last_doc_id": pa.array(writer.doc_ids[-1:], pa.int64()),
            "n_docs": [len(writer.doc_ids)],
            "n_tokens": [writer.n_tokens],
        }
    )
