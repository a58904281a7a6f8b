"""Hadoop FileSystem helpers for small files and folders, supporting any path Spark can read."""

import json
import re
import uuid
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from typing import Any

from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession


def join(folder: str, *names: str) -> str:
    return "/".join([folder.rstrip("/"), *names])


def unique_name(prefix: str) -> str:
    return f"{prefix}-{uuid.uuid4().hex}"


def make_folder(spark: SparkSession, folder: str) -> None:
    filesystem, path = _resolve(spark, folder)
    if not filesystem.mkdirs(path):
        raise OSError(f"cannot create the folder {folder}")


def create_application_folder(spark: SparkSession, parent: str, prefix: str) -> str:
    """Create a new folder inside ``parent`` that is deleted when the application exits."""
    folder = join(parent, unique_name(prefix))
    make_folder(spark, folder)
    filesystem, path = _resolve(spark, folder)
    filesystem.deleteOnExit(path)
    return folder


@contextmanager
def temporary_folder(spark: SparkSession, parent: str, prefix: str) -> Iterator[str]:
    """Create a new folder inside ``parent`` that is deleted when the context exits."""
    folder = join(parent, unique_name(prefix))
    make_folder(spark, folder)
    try:
        yield folder
    finally:
        filesystem, path = _resolve(spark, folder)
        filesystem.delete(path, True)


def exists(spark: SparkSession, location: str) -> bool:
    filesystem, path = _resolve(spark, location)
    return filesystem.exists(path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return sorted entry names, excluding those Spark hides. A missing folder gives ``[]``."""
    filesystem, path = _resolve(spark, folder)
    if not filesystem.exists(path):
        return []
    names = (status.getPath().getName() for status in filesystem.listStatus(path))
    return sorted(name for name in names if not name.startswith(("_", ".")))


def escape_glob(path: str) -> str:
    """Escape glob metacharacters in a path, since Spark treats every path as a glob pattern."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def glob_for_names(names: Iterable[object]) -> str:
    """Build a glob pattern that matches exactly the given names."""
    return (
        "{"
        + ",".join(escape_glob(str(name)).replace(",", r"\,") for name in names)
        + "}"
    )


def matches(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match a glob pattern."""
    filesystem, path = _resolve(spark, pattern)
    return [status.getPath().toString() for status in filesystem.globStatus(path) or ()]


def mounted_path(spark: SparkSession, location: str) -> str | None:
    """Return the location's local filesystem path, or None if its scheme is not ``file``."""
    filesystem, path = _resolve(spark, location)
    uri = filesystem.makeQualified(path).toUri()
    return uri.getPath() if uri.getScheme() == "file" else None


def add_extension(spark: SparkSession, uris: Iterable[str], extension: str) -> None:
    """Rename each file by appending the extension."""
    path_class, hadoop_conf = _paths(spark)
    for uri in uris:
        source = path_class(uri)
        if not source.getFileSystem(hadoop_conf).rename(
            source, source.suffix(f".{extension}")
        ):
            raise OSError(f"cannot rename {uri}")


def parquet_layouts(spark: SparkSession, uris: Iterable[str]) -> list[str | None]:
    """Return each file's footer schema as text, or None for invalid Parquet. Runs no Spark job."""
    read_footer = _java_class(
        spark, "org.apache.parquet.hadoop.ParquetFileReader"
    ).readFooter
    path_class, hadoop_conf = _paths(spark)

    def read_schema(uri: str) -> str | None:
        try:
            footer = read_footer(hadoop_conf, path_class(uri))
        except Py4JJavaError as error:
            if re.search(
                "not a Parquet file|corrupted file|can not read class", str(error)
            ):
                return None
            raise
        return footer.getFileMetaData().getSchema().toString()

    return [read_schema(uri) for uri in uris]


def input_uris(rows: DataFrame) -> list[str]:
    """Return the input file URIs, fetched from the JVM in one call instead of one per file."""
    uris = _java_class(rows.sparkSession, "scala.Predef").genericWrapArray(
        _input_files(rows)
    )
    text = uris.mkString("\n")
    return text.split("\n") if text else []


def count_input_files(rows: DataFrame) -> int:
    """Count the DataFrame's input files."""
    return len(_input_files(rows))


def input_bytes(rows: DataFrame, limit: int) -> int | None:
    """Return the total input file size in bytes, or None if it is zero or exceeds ``limit``."""
    spark = rows.sparkSession
    total_bytes = 0
    for uri in _input_files(rows):
        filesystem, path = _resolve(spark, _java_class(spark, "java.net.URI")(uri))
        total_bytes += filesystem.getFileStatus(path).getLen()
        if total_bytes > limit:
            return None
    return total_bytes or None


@contextmanager
def drafted(spark: SparkSession, staging_folder: str, target: str) -> Iterator[str]:
    """Yield a staging path, and rename it to ``target`` once the write succeeds.

    Raises:
        FileExistsError: the target already exists. It is never overwritten.
    """
    staging_path = join(staging_folder, unique_name("_draft"))
    yield staging_path
    filesystem, source = _resolve(spark, staging_path)
    _, destination = _resolve(spark, target)
    filesystem.mkdirs(destination.getParent())
    if filesystem.exists(destination) or not filesystem.rename(source, destination):
        raise FileExistsError(f"another writer has created {target}")


def read_json(spark: SparkSession, file_path: str) -> Any:
    filesystem, path = _resolve(spark, file_path)
    stream = filesystem.open(path)
    try:
        return json.loads(stream.readAllBytes())
    finally:
        stream.close()


def create_json(spark: SparkSession, folder: str, name: str, content: Any) -> None:
    """Create a JSON file atomically. Raises `FileExistsError` if it already exists."""
    with drafted(spark, folder, join(folder, name)) as staging_path:
        filesystem, path = _resolve(spark, staging_path)
        stream = filesystem.create(path, False)
        try:
            stream.write(json.dumps(content).encode())
        finally:
            stream.close()


def _input_files(rows: DataFrame) -> Sequence[str]:
    """Return the input file URIs as a lazily accessed JVM array, as large tables have millions."""
    return rows._jdf.inputFiles()


def _resolve(
    spark: SparkSession, location: str | JavaObject
) -> tuple[JavaObject, JavaObject]:
    path_class, hadoop_conf = _paths(spark)
    path = path_class(location)
    return path.getFileSystem(hadoop_conf), path


def _paths(spark: SparkSession) -> tuple[Any, JavaObject]:
    """Return Hadoop's ``Path`` class and the configuration used to resolve a path's filesystem."""
    return (
        _java_class(spark, "org.apache.hadoop.fs.Path"),
        spark._jsc.hadoopConfiguration(),
    )


def _java_class(spark: SparkSession, name: str) -> Any:
    return getattr(spark._jvm, name)
