"""Access files from Python workers using Spark (Hadoop) paths.

Workers have no JVM, so they use `pyarrow.fs`, which does not support some Hadoop URI schemes:
`viewfs` is a mount table in the session configuration, and `s3a` is Hadoop's own S3 client. These
paths are resolved to the underlying file system each time they are opened.
"""

from __future__ import annotations

import re
from collections.abc import Mapping
from dataclasses import dataclass
from pathlib import PurePosixPath
from urllib.parse import quote, urlparse

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import SparkSession

from depositlens.sources.folders import get_hadoop_settings

_MOUNT_TABLE_PREFIX = "fs.viewfs.mounttable."
_VIEWFS_URI_PATTERN = re.compile(r"viewfs:(?://([^/]*))?(/.*)", re.DOTALL)


@dataclass(frozen=True)
class SharedFileSystem:
    """Storage shared by all executors. `mounts` holds ViewFS keys such as `<table>.link.<path>`."""

    mounts: Mapping[str, str]

    @classmethod
    def of(cls, spark: SparkSession) -> SharedFileSystem:
        """Build an instance from the session's mount table. It can be serialized to tasks."""
        return cls(get_hadoop_settings(spark, _MOUNT_TABLE_PREFIX))

    def open(self, path: str) -> pa.NativeFile:
        """Open a file for random-access reading."""
        file_system, location = self._locate(path)
        return file_system.open_input_file(location)

    def create(self, path: str) -> pa.NativeFile:
        """Create a file and its parent directories."""
        file_system, location = self._locate(path)
        file_system.create_dir(location.rpartition("/")[0])
        return file_system.open_output_stream(
            location, compression=None, buffer_size=1 << 20
        )

    def resolve(self, path: str) -> str:
        """Rewrite a path to a scheme Arrow supports. Unmounted ViewFS paths are left unchanged."""
        return re.sub("^s3[an]:", "s3:", self._unmounted(path))

    def _unmounted(self, path: str) -> str:
        if not (uri_match := _VIEWFS_URI_PATTERN.fullmatch(path)):
            return path
        mount_table = uri_match[1] or self.mounts.get("default.name.key", "default")
        view_path = PurePosixPath(uri_match[2])
        links = [
            (f"link.{mount_point}", mount_point)
            for mount_point in (view_path, *view_path.parents)
        ]
        for link, mount_point in [
            *links,
            ("linkMergeSlash", "/"),
            ("linkFallback", "/"),
        ]:
            if target := self.mounts.get(f"{mount_table}.{link}"):
                return "/".join(
                    [
                        target.removesuffix("/"),
                        *view_path.relative_to(mount_point).parts,
                    ]
                )
        return path

    def _locate(self, path: str) -> tuple[fs.FileSystem, str]:
        """Return the file system and path. Spark paths are literal, but Arrow needs URI escapes."""
        path = self.resolve(path)
        if not urlparse(path).scheme:
            return fs.LocalFileSystem(), path
        return fs.FileSystem.from_uri(quote(path, safe=":/@"))
