"""Write a tokenized corpus as seekable Zstandard files, and read it back in full or by id.

A dataset is a folder of files in the ``seekable.py`` format plus a Parquet manifest that lists
them in order. Executors access the folder through PyArrow, so it can be on a shared mount, HDFS
or an object store.
"""

import uuid
from collections.abc import Callable, Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_set,
    explode,
    lit,
    row_number,
    sequence,
)

from cellarscope.llm.arrays import (
    flatten_lists,
    build_list_array,
    lengths_to_offsets,
    slices_by_size,
)
from cellarscope.llm.columns import limit_arrow_batch_size
from cellarscope.llm.seekable import TokenFile, checksum, build_trailer
from cellarscope.sources.files import Folder

MANIFEST = "manifest.parquet"

_FILE_SCHEMA = (
    "number int, name string, first_id long, last_id long, n_docs long, n_tokens long"
)
_DOCUMENT_SCHEMA = "doc_id long, start long, token_ids array<int>"
_NULL_ID_SENTINEL = -(2**63)
_MIN_DOCS_PER_FILE = 1000
_SAMPLES_PER_FILE = 50
_TOKENS_PER_BATCH = 2**19
_WRITE_BUFFER_BYTES = 2**20

_PartitionFunction = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]


def write_token_files(
    docs: DataFrame,
    folder: str,
    end_id: int | None = None,
    id_width: int = 4,
    docs_per_file: int = 250_000,
    compression_level: int = 3,
) -> DataFrame:
    """Write each row's ``token_ids``, followed by ``end_id`` if set, in ascending ``doc_id`` order.

    Returns the manifest, with each file's ``name``, id range, counts and ``start`` offset in the
    global token stream. Frames are compressed before a single shuffle range-partitions them into
    files by id. Each task attempt uses unique file names, and files are only committed by the
    manifest, which is written last, so task retries and executor loss are safe.

    Null document ids sort first. Rows with duplicate ids are all written, ordered by content. A
    null list is treated as empty. Raises an error if a token id is null or does not fit in
    ``id_width`` bytes (2 or 4), or if the folder already has a manifest. Other columns are ignored.
    """
    spark = docs.sparkSession
    if id_width not in (2, 4):
        raise ValueError("id_width must be 2 or 4")
    if Folder(spark, folder).holds(MANIFEST):
        raise FileExistsError(f"{folder}/{MANIFEST}")
    limit_arrow_batch_size(spark)
    tokenized_docs = docs.select(col("doc_id").cast("long"), "token_ids")
    bounds = _file_bounds(tokenized_docs, docs_per_file)
    frames = tokenized_docs.select(
        "doc_id",
        _compress_token_ids(end_id, id_width, compression_level).alias("packed"),
    )
    frames = frames.select(
        "doc_id", "packed.*", _candidate_file_range(bounds, bounds).alias("files")
    )
    # Salt with the checksum to spread a hot id that spans several bounds across those files.
    file_number = col("files.low") + col("checksum") % (
        col("files.high") - col("files.low") + 1
    )
    files = (
        frames.select(
            file_number.cast("int").alias("number"),
            "doc_id",
            "frame",
            "size",
            "checksum",
        )
        .repartition("number")
        .sortWithinPartitions("number", "doc_id", "frame")
        .mapInArrow(_file_writer(_resolve_uri(spark, folder), id_width), _FILE_SCHEMA)
    )
    running_total = F.sum("n_tokens").over(Window.orderBy("number"))
    files.withColumn("start", running_total - col("n_tokens")).write.parquet(
        f"{folder}/{MANIFEST}"
    )
    return spark.read.parquet(f"{folder}/{MANIFEST}")


def read_token_files(
    spark: SparkSession, folder: str, requested_ids: DataFrame | None = None
) -> DataFrame:
    """Read each document's ``doc_id``, global ``start`` token offset and ``token_ids``.

    If ``requested_ids`` (a DataFrame with a ``doc_id`` column) is given, only those documents'
    frames are read; null, unknown and duplicate ids have no effect. Corrupt frames raise an error.
    """
    manifest = spark.read.parquet(f"{folder}/{MANIFEST}")
    if requested_ids is None:
        requests = manifest.withColumn("wanted", lit(None).cast("array<long>"))
    else:
        requests = _group_ids_by_file(manifest, requested_ids)
    return (
        requests.repartitionByRange(max(manifest.count(), 1), "number")
        .select("name", "start", "wanted")
        .mapInArrow(_file_reader(_resolve_uri(spark, folder)), _DOCUMENT_SCHEMA)
    )


def _resolve_uri(spark: SparkSession, folder: str) -> str:
    """Return the folder's fully qualified URI according to Spark's Hadoop configuration."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    qualified_path = path.getFileSystem(spark._jsc.hadoopConfiguration()).makeQualified(
        path
    )
    return qualified_path.toUri().toASCIIString()


def _doc_id_sort_key() -> Column:
    return coalesce("doc_id", lit(_NULL_ID_SENTINEL))


def _file_bounds(docs: DataFrame, docs_per_file: int) -> list[int]:
    """Estimate the id boundaries between files by sampling ids, without triggering tokenization.

    A small corpus is split into smaller files so that reads and writes use all cores.
    """
    n_docs = docs.count()
    parallelism = docs.sparkSession.sparkContext.defaultParallelism
    n_files = max(
        -(-n_docs // docs_per_file), min(2 * parallelism, n_docs // _MIN_DOCS_PER_FILE)
    )
    if n_files < 2:
        return []
    sample = docs.select(_doc_id_sort_key()).sample(
        min(_SAMPLES_PER_FILE * n_files / n_docs, 1.0), seed=0
    )
    sorted_ids = np.sort(sample.toArrow()[0].to_numpy())
    return sorted_ids[np.arange(1, n_files) * len(sorted_ids) // n_files].tolist()


def _candidate_file_range(upper_bounds: list[int], lower_bounds: list[int]) -> Column:
    """Return the ``low`` and ``high`` index of the files that may contain a row's id.

    ``upper_bounds`` holds the last id of every file except the last, and ``lower_bounds`` the
    first id of every file except the first.
    """
    last_ids = np.array(upper_bounds, np.int64)
    first_ids = np.array(lower_bounds, np.int64)

    @arrow_udf("low long, high long")
    def find_file_range(doc_ids: pa.Array) -> pa.Array:
        ids = doc_ids.to_numpy()
        file_indices = [
            last_ids.searchsorted(ids, "left"),
            first_ids.searchsorted(ids, "right"),
        ]
        return pa.StructArray.from_arrays(file_indices, ["low", "high"])

    return find_file_range(_doc_id_sort_key())


def _group_ids_by_file(manifest: DataFrame, requested_ids: DataFrame) -> DataFrame:
    """Prune the manifest by id range and attach the requested ids that each file may contain."""
    file_index = row_number().over(Window.orderBy("number")) - 1
    files = manifest.dropna(subset="last_id").withColumn("place", file_index)
    id_ranges = (
        files.fillna({"first_id": _NULL_ID_SENTINEL})
        .toArrow()
        .sort_by("place")
        .to_pydict()
    )
    file_range = _candidate_file_range(
        id_ranges["last_id"][:-1], id_ranges["first_id"][1:]
    )
    ids = requested_ids.select(col("doc_id").cast("long")).dropna()
    candidates = ids.select(
        "doc_id", explode(sequence(file_range.low, file_range.high)).alias("place")
    )
    return files.join(
        candidates.groupBy("place").agg(collect_set("doc_id").alias("wanted")), "place"
    )


def _compress_token_ids(
    end_id: int | None, id_width: int, compression_level: int
) -> Column:
    def compress_batch(token_lists: pa.Array) -> pa.Array:
        ids, offsets = flatten_lists(token_lists)
        ids = ids.fill_null(-1).to_numpy()
        if end_id is not None:
            ids, offsets = np.insert(ids, offsets[1:], end_id), offsets + np.arange(
                len(offsets)
            )
        if ids.min(initial=0) < 0 or ids.max(initial=0) >= min(256**id_width, 2**31):
            raise ValueError(f"a token id is null or does not fit {id_width} bytes")
        contents = [
            tokens.tobytes()
            for tokens in np.split(ids.astype(f"<u{id_width}"), offsets[1:-1])
        ]
        compressor = zstandard.ZstdCompressor(compression_level)
        frames = pa.array(map(compressor.compress, contents), pa.binary())
        checksums = pa.array(map(checksum, contents), pa.int64())
        sizes = np.diff(offsets) * id_width
        return pa.StructArray.from_arrays(
            [frames, sizes, checksums], ["frame", "size", "checksum"]
        )

    # Use an iterator UDF so that it shares a Python worker with the upstream tokenizer UDF.
    @arrow_udf("frame binary, size long, checksum long")
    def compress_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return map(compress_batch, batches)

    return compress_batches("token_ids")


def _file_writer(uri: str, id_width: int) -> _PartitionFunction:
    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, folder = FileSystem.from_uri(uri)
        rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
        for file_number, documents in groupby(rows, itemgetter(0)):
            file_name, entries, doc_ids = (
                f"tokens-{file_number:08d}-{uuid.uuid4().hex}.zst",
                [],
                [],
            )
            fs.create_dir(folder)
            with fs.open_output_stream(
                f"{folder}/{file_name}", None, _WRITE_BUFFER_BYTES
            ) as file:
                for _, doc_id, frame, size, frame_checksum in documents:
                    file.write(frame)
                    entries.append((len(frame), size, frame_checksum))
                    doc_ids.append(doc_id)
                file.write(build_trailer(entries, doc_ids, id_width))
            n_tokens = sum(size for _, size, _ in entries) // id_width
            file_stats = {"first_id": doc_ids[0], "last_id": doc_ids[-1]}
            file_stats |= {"n_docs": len(doc_ids), "n_tokens": n_tokens}
            yield pa.record_batch(
                {"number": pa.array([file_number], pa.int32()), "name": [file_name]}
                | {
                    column: pa.array([value], pa.int64())
                    for column, value in file_stats.items()
                }
            )

    return write_partition


def _file_reader(uri: str) -> _PartitionFunction:
    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, folder = FileSystem.from_uri(uri)
        for request in (row for batch in batches for row in batch.to_pylist()):
            with fs.open_input_file(f"{folder}/{request['name']}") as file:
                yield from _read_document_batches(
                    TokenFile(file), request["start"], request["wanted"]
                )

    return read_partition


def _read_document_batches(
    file: TokenFile, start_offset: int, requested_ids: list[int] | None
) -> Iterator[pa.RecordBatch]:
    doc_indices = np.arange(len(file.doc_ids))
    if requested_ids is not None:
        doc_indices = np.flatnonzero(
            pc.is_in(file.doc_ids, pa.array(requested_ids, pa.int64()))
        )
    lengths = np.diff(file.token_offsets)[doc_indices]
    for batch_slice in slices_by_size(lengths, _TOKENS_PER_BATCH):
        ids = file.token_ids(doc_indices[batch_slice])
        yield pa.record_batch(
            {
                "doc_id": file.doc_ids.take(doc_indices[batch_slice]),
                "start": start_offset + file.token_offsets[doc_indices[batch_slice]],
                "token_ids": build_list_array(
                    ids.astype(np.int32), lengths_to_offsets(lengths[batch_slice])
                ),
            }
        )
