"""Utilities for running Python code on executors: package distribution and shared file access."""

import io
import re
import zipfile
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cache
from importlib import resources
from importlib.resources.abc import Traversable
from urllib.parse import quote
from uuid import uuid4

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import SparkContext
from pyspark.sql import SparkSession

from hiretide.session import configure_session
from hiretide.sources.files import Location
from hiretide.sources.scratch import new_scratch_folder


def prepare_workers(spark: SparkSession) -> SparkSession:
    """Configure the session and distribute this package to its executors, once per application."""
    _distribute_package(configure_session(spark).sparkContext)
    return spark


def resolve_file_system(uri: str) -> tuple[FileSystem, str]:
    """Resolve `Location.absolute` to a file system and path for tasks, which lack a Hadoop client."""
    return FileSystem.from_uri(quote(re.sub("^s3a:", "s3:", uri), safe=":/@"))


@contextmanager
def replacing(files: FileSystem, path: str) -> Iterator[pa.NativeFile]:
    """Write to a hidden temporary file, then rename it to `path` so that task retries are safe."""
    folder, _, _ = path.rpartition("/")
    files.create_dir(folder)
    temp_path = f"{folder}/.{uuid4().hex}.pending"
    with files.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 16
    ) as stream:
        yield stream
    files.move(temp_path, path)


@cache
def _distribute_package(context: SparkContext) -> None:
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, module in _iter_modules(resources.files("hiretide"), "hiretide"):
            archive.writestr(name, module.read_bytes())
    spark = SparkSession.active()
    zip_location = Location(spark, new_scratch_folder(spark, "package") + ".zip")
    zip_location.create_bytes(zip_buffer.getvalue())
    context.addPyFile(zip_location.absolute())


def _iter_modules(
    folder: Traversable, prefix: str
) -> Iterator[tuple[str, Traversable]]:
    for entry in folder.iterdir():
        if entry.is_dir():
            yield from _iter_modules(entry, f"{prefix}/{entry.name}")
        elif entry.name.endswith(".py"):
            yield f"{prefix}/{entry.name}", entry
