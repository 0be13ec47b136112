"""Read, write and move landing folder files on the executors. Each file holds one JSON document."""

from __future__ import annotations

import posixpath
import re
import uuid
from collections.abc import Callable, Iterator, Mapping
from functools import partial

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.operators.sizing import estimate_input_bytes, get_target_partition_bytes
from starloom.session import get_parallelism, default_settings, get_listing_settings
from starloom.sources.documents import (
    BAD_PAYLOAD,
    small_arrow_batches,
    parse_document,
    parse_records_in_jvm,
)
from starloom.sources.tables import UNLIMITED_FILE_AGE
from starloom.storage import StoragePath

# Subfolder for validated documents that need the Python parser to be read exactly.
IRREGULAR = "irregular"
_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
# Files and folders that Spark ignores as markers or in-progress copies.
_IGNORED_FILE_PATTERN = re.compile(r"(^|/)[._]|\._COPYING_$")


def _load_documents(reader, folder: StoragePath) -> DataFrame:
    binary_reader = (
        reader.format("binaryFile")
        .schema(_BINARY_FILE_SCHEMA)
        .option("recursiveFileLookup", True)
    )
    with default_settings(folder.spark, get_listing_settings(folder.spark)):
        df = binary_reader.load(folder.uri)
    relative_path = F.substr("path", F.lit(len(folder.qualified().rstrip("/")) + 2))
    return df.select(
        relative_path.alias("file"),
        F.col("length").alias("size_bytes"),
        F.col("content").alias("body"),
    )


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder recursively, returning ``file`` (the relative path), ``size_bytes`` and ``body`` for each file."""
    documents = _load_documents(spark.read, StoragePath(spark, folder))
    # Spark packs only a few dozen files into a task, however small they are, and each task has to start Python.
    return documents.coalesce(
        get_parallelism(spark)
        + estimate_input_bytes(documents) // get_target_partition_bytes(documents)
    )


def stream_documents(spark: SparkSession, folder: str, **options) -> DataFrame:
    """Stream files as they arrive, regardless of their age, with the same columns as ``read_documents``."""
    landing_path = StoragePath(spark, folder)
    landing_path.make_folder()
    return _load_documents(
        spark.readStream.options(maxFileAge=UNLIMITED_FILE_AGE, **options), landing_path
    )


def read_json_batches(
    spark: SparkSession, folder: str, json_keys: Mapping[str, str] | None = None
) -> DataFrame:
    """Return ``file`` and the feed fields for each record in a folder. A malformed file raises an error naming it."""
    parsed_df = read_documents(spark, folder).select(
        "file", parse_document(F.col("body"), json_keys).alias("document")
    )
    parse_error = F.raise_error(
        F.concat(F.col("file"), F.lit(" is not a JSON array of events"))
    )
    records = F.when(F.col("document.outcome") == BAD_PAYLOAD, parse_error).otherwise(
        F.col("document.records")
    )
    return parsed_df.select("file", F.inline(records))


def read_checked_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Read files already validated by ``ingest_feed``, returning the same columns as ``read_json_batches``.

    Nearly all files are ``regular``, and those are parsed in the JVM.
    """
    regular_df = read_documents(spark, folder).filter(
        ~F.col("file").startswith(f"{IRREGULAR}/")
    )
    # No array is empty, but inline_outer stops the optimizer from parsing twice to filter out empty ones.
    records_df = regular_df.select(
        "file", F.inline_outer(parse_records_in_jvm(F.col("body")))
    )
    irregular_path = StoragePath(spark, folder) / IRREGULAR
    return (
        records_df.union(read_json_batches(spark, irregular_path.uri))
        if irregular_path.exists()
        else records_df
    )


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    scheme, _, rest = uri.partition(":")
    if scheme == "file":
        return fs.LocalFileSystem(), rest
    return fs.FileSystem.from_uri(f"s3:{rest}" if scheme == "s3a" else uri)


def find_empty_documents(spark: SparkSession, folder: str) -> DataFrame | None:
    """Return the ``file`` names of zero-byte files, or None. Spark lists these files but produces no rows for them."""
    filesystem, root = _resolve_filesystem(StoragePath(spark, folder).qualified())
    entries = filesystem.get_file_info(
        fs.FileSelector(root, allow_not_found=True, recursive=True)
    )
    names = (
        posixpath.relpath(entry.path, root)
        for entry in entries
        if entry.is_file and not entry.size
    )
    rows = [(name,) for name in names if not _IGNORED_FILE_PATTERN.search(name)]
    return spark.createDataFrame(rows, "file string") if rows else None


def _run_on_executors(
    df: DataFrame, process_rows: Callable[[Iterator[dict]], None]
) -> None:
    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        process_rows(row for batch in batches for row in batch.to_pylist())
        yield from ()

    with small_arrow_batches(df.sparkSession):
        df.mapInArrow(process_partition, "done boolean").write.format("noop").mode(
            "append"
        ).save()


def _write_files(folder: str, documents: Iterator[dict]) -> None:
    filesystem, root = _resolve_filesystem(folder)
    for document in documents:
        target = posixpath.join(root, document["file"])
        temp_path = posixpath.join(posixpath.dirname(target), f".{uuid.uuid4().hex}")
        filesystem.create_dir(posixpath.dirname(target))
        with filesystem.open_output_stream(temp_path, compression=None) as stream:
            stream.write(document["body"])
        filesystem.move(temp_path, target)


def write_documents(documents: DataFrame, folder: str) -> None:
    """Write each ``body``, byte for byte, to its ``file`` path in a folder.

    Files are written under a temporary name and renamed when complete, so readers never see a partial file
    and task retries are idempotent.
    """
    landing_path = StoragePath(documents.sparkSession, folder)
    landing_path.make_folder()
    files_df = documents.select("file", F.col("body").cast("binary"))
    _run_on_executors(files_df, partial(_write_files, landing_path.qualified()))


def _read_bytes(filesystem: fs.FileSystem, path: str) -> bytes:
    with filesystem.open_input_file(path) as file:
        return file.read()


def _move_files(source: str, target: str, files: Iterator[dict]) -> None:
    (filesystem, src_root), (_, dst_root) = _resolve_filesystem(
        source
    ), _resolve_filesystem(target)
    for row in files:
        src, dst = filesystem.get_file_info(
            [posixpath.join(root, row["file"]) for root in (src_root, dst_root)]
        )
        if not src.is_file:
            continue
        # On an object store a move is a copy followed by a delete, so an interrupted move leaves two identical files.
        if dst.is_file and _read_bytes(filesystem, dst.path) != _read_bytes(
            filesystem, src.path
        ):
            raise FileExistsError(f"moving {src.path} would replace {dst.path}")
        filesystem.create_dir(posixpath.dirname(dst.path))
        filesystem.move(src.path, dst.path)


def move_documents(files: DataFrame, source: str, target: str) -> None:
    """Move each ``file`` between two folders on the same file system, skipping files no longer in ``source``."""
    folders = [StoragePath(files.sparkSession, folder) for folder in (source, target)]
    folders[1].make_folder()
    _run_on_executors(
        files.select("file"),
        partial(_move_files, *(folder.qualified() for folder in folders)),
    )
