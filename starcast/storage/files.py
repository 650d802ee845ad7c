"""File utilities built on the Hadoop FileSystem API, so they work on any path Spark can read."""

import json
import uuid

from pyspark.sql import SparkSession


def join(base_path: str, *parts: str) -> str:
    """Join path components, preserving the URI scheme."""
    return "/".join([base_path.rstrip("/"), *parts])


def unique_name(prefix: str) -> str:
    """Generate a file name that is unique across runs and attempts."""
    return f"{prefix}-{uuid.uuid4().hex}"


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at the path."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Return whether the path is an existing directory."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isDirectory()


def list_names(spark: SparkSession, path: str) -> list[str]:
    """List a directory's entry names in sorted order.

    For a file, the list contains its own name. For a missing path, it is empty.
    """
    fs, hadoop_path = _get_fs_and_path(spark, path)
    statuses = fs.listStatus(hadoop_path) if fs.exists(hadoop_path) else []
    return sorted(status.getPath().getName() for status in statuses)


def fingerprint_files(spark: SparkSession, paths: list[str]) -> int | None:
    """Hash the path, size and mtime of each data file at or under `paths` without reading it."""
    listing = spark.read.load(paths, "binaryFile", recursiveFileLookup=True)
    return listing.selectExpr(
        "bit_xor(xxhash64(path, length, modificationTime))"
    ).first()[0]


def total_size(spark: SparkSession, path: str) -> int:
    """Return the total size in bytes of all files at or under a path, or 0 if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return (
        fs.getContentSummary(hadoop_path).getLength() if fs.exists(hadoop_path) else 0
    )


def replace_file(spark: SparkSession, source: str, destination: str) -> None:
    """Atomically rename a file, overwriting any existing file at the destination."""
    hadoop = spark._jvm.org.apache.hadoop.fs
    fs, source_path = _get_fs_and_path(spark, source)
    options = spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
    options[0] = hadoop.Options.Rename.OVERWRITE
    file_context = hadoop.FileContext.getFileContext(fs.getUri(), fs.getConf())
    file_context.rename(source_path, hadoop.Path(destination), options)


def read_json(spark: SparkSession, path: str) -> dict:
    """Read a small JSON document."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()


def publish_json(spark: SparkSession, folder: str, name: str, document: dict) -> None:
    """Atomically create a small JSON document. Raise `FileExistsError` if it already exists."""
    fs, temp_path = _get_fs_and_path(spark, join(folder, unique_name("_draft")))
    _, target_path = _get_fs_and_path(spark, join(folder, name))
    stream = fs.create(temp_path, False)
    try:
        stream.write(json.dumps(document, indent=2).encode())
    finally:
        stream.close()
    if fs.exists(target_path) or not fs.rename(temp_path, target_path):
        raise FileExistsError(f"{join(folder, name)} exists already.")


def make_temporary_folder(spark: SparkSession, parent: str, prefix: str) -> str:
    """Create a subdirectory of `parent` that is deleted on application exit. `parent` is kept."""
    temp_dir = join(parent, unique_name(prefix))
    fs, hadoop_path = _get_fs_and_path(spark, temp_dir)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return temp_dir


def _get_fs_and_path(spark: SparkSession, path: str) -> tuple:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )
