"""Path utilities and small metadata file I/O for any file system the Spark session can access."""

from __future__ import annotations

import os
import re
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from urllib.parse import urlsplit

import pyarrow.fs
from pyspark.sql import SparkSession

from shelfline.session import new_id

GLOB_TOKEN = re.compile(r"\\.|\[[^\]]+\]|.", re.S)
S3_SCHEMES = ("s3", "s3a")
# Maps Hadoop S3A config keys (without the `fs.s3a.` prefix) to Arrow option names.
S3_OPTIONS = {
    "access.key": "access_key",
    "secret.key": "secret_key",
    "session.token": "session_token",
    "endpoint": "endpoint_override",
    "endpoint.region": "region",
}


def join_path(root: str, *parts: str) -> str:
    return "/".join(
        [str(root).rstrip("/"), *(part.strip("/") for part in parts if part)]
    )


def escape_glob(text: str) -> str:
    """Escape Hadoop glob metacharacters so that `text` matches literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", text)


def glob_to_literal(glob: str) -> str | None:
    """Return the literal string that a glob matches, or None if it contains wildcards."""
    tokens = GLOB_TOKEN.findall(glob)
    return (
        None if any(t[0] in "*?[{" for t in tokens) else "".join(t[-1] for t in tokens)
    )


def glob_to_regex(glob: str) -> re.Pattern:
    """Compile a Hadoop glob to a regex for matching full names or paths."""
    translations = {"*": "[^/]*", "?": "[^/]", "{": "(?:", ",": "|", "}": ")"}
    parts, depth = [], 0
    for token in GLOB_TOKEN.findall(glob):
        if token in translations and (depth or token not in ",}"):
            depth += (token == "{") - (token == "}")
            parts.append(translations[token])
        elif token[0] == "[" and token[1:]:
            parts.append("[^" + token[2:] if token[1] == "!" else token)
        else:
            parts.append(re.escape(token[-1]))
    return re.compile("".join(parts))


@dataclass(frozen=True)
class ExecutorPath:
    """A qualified directory URI and the session's S3 options, for use in Python executor tasks."""

    uri: str
    s3_options: Mapping[str, object] = field(default_factory=dict, repr=False)

    def open(self) -> tuple[pyarrow.fs.FileSystem, str]:
        """Return the Arrow file system and the directory's path within it."""
        scheme, _, location = self.uri.partition(":")
        if scheme == "file":
            return pyarrow.fs.LocalFileSystem(), "/" + location.lstrip("/")
        if scheme in S3_SCHEMES:
            return pyarrow.fs.S3FileSystem(**self.s3_options), location.lstrip("/")
        host = urlsplit(self.uri).netloc
        fs, base_path = pyarrow.fs.FileSystem.from_uri(f"{scheme}://{host}")
        return fs, base_path.rstrip("/") + location.removeprefix(f"//{host}")

    def is_reachable(self) -> bool:
        """Return whether Arrow supports this file system and can access the directory."""
        try:
            fs, base_path = self.open()
            fs.get_file_info(base_path)
        except (OSError, pyarrow.ArrowException):
            return False
        return True


def s3_options(spark: SparkSession, bucket: str) -> dict[str, object]:
    """Convert the session's `fs.s3a` credentials and endpoint for a bucket to Arrow S3 options."""
    hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()

    def get_conf(name: str) -> str | None:
        return hadoop_conf.get(f"fs.s3a.bucket.{bucket}.{name}") or hadoop_conf.get(
            f"fs.s3a.{name}"
        )

    options = {
        option: value
        for name, option in S3_OPTIONS.items()
        if (value := get_conf(name))
    }
    if get_conf("connection.ssl.enabled") == "false":
        options["scheme"] = "http"
    if "endpoint_override" in options:
        options["force_virtual_addressing"] = get_conf("path.style.access") != "true"
    return options


def get_executor_path(spark: SparkSession, path: str) -> ExecutorPath:
    """Build an `ExecutorPath` so tasks can read and write under `path` with session settings."""
    parts = urlsplit(str(path))
    if parts.scheme in S3_SCHEMES:
        return ExecutorPath(str(path).rstrip("/"), s3_options(spark, parts.netloc))
    return ExecutorPath(Storage(spark, path).qualified(path))


def safe_join_path(base: str, relative: str) -> str:
    """Join a path derived from input data to `base`, rejecting path traversal."""
    if ".." in relative.split("/"):
        raise ValueError(f"path leads out of the output folder: {relative!r}")
    return f"{base}/{relative.lstrip('/')}"


class Storage:
    """Wrapper around the Hadoop file system of `root`, using the session's credentials.

    Only deletes temporary files and scratch directories that it has just created.
    """

    def __init__(self, spark: SparkSession, root: str):
        self._jvm = spark.sparkContext._jvm
        self._path = self._jvm.org.apache.hadoop.fs.Path
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._fs = self._path(str(root)).getFileSystem(hadoop_conf)

    def qualified(self, path: str) -> str:
        """Return the fully qualified path, including its scheme."""
        return self._fs.makeQualified(self._path(str(path))).toString()

    def absolute(self, path: str) -> str:
        """Return the absolute path without scheme, host or trailing slash."""
        return (
            self._fs.makeQualified(self._path(str(path))).toUri().getPath().rstrip("/")
        )

    def exists(self, path: str) -> bool:
        return self._fs.exists(self._path(path))

    def is_directory(self, path: str) -> bool:
        return self._fs.isDirectory(self._path(path))

    def matches(self, pattern: str) -> bool:
        statuses = self._fs.globStatus(self._path(pattern))
        return statuses is not None and len(statuses) > 0

    def names(self, directory: str) -> list[str]:
        """List the non-hidden entry names in `directory`. A missing one is treated as empty."""
        if not self.exists(directory):
            return []
        statuses = self._fs.listStatus(self._path(directory))
        paths = self._texts(
            self._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(statuses)
        )
        names = (path.rpartition("/")[2] for path in paths)
        return sorted(name for name in names if not name.startswith((".", "_")))

    def below_top(self, paths: Sequence[str]) -> tuple[str, list[str]]:
        """Return the file system root and the given paths or globs relative to it."""
        return self.qualified("/"), [self.absolute(path).lstrip("/") for path in paths]

    def holds(self, path: str) -> bool:
        """Return whether a qualified path is on this file system, so files can be moved to it."""
        return urlsplit(path)[:2] == urlsplit(self.qualified("/"))[:2]

    def move(self, source: str, target: str) -> None:
        """Rename a file or directory to `target`, which must not already exist."""
        self._fs.mkdirs(self._path(target).getParent())
        if not self._fs.rename(self._path(source), self._path(target)):
            raise OSError(f"cannot move {source} to {target}")

    @contextmanager
    def scratch(self, parent: str, prefix: str) -> Iterator[str]:
        """Yield a unique temporary directory path under `parent` and delete it on exit."""
        path = join_path(parent, f"{prefix}-{new_id()}")
        try:
            yield path
        finally:
            self._fs.delete(self._path(path), True)

    def _texts(self, java_array) -> list[str]:
        # Concatenate in the JVM to avoid one Py4J round trip per element.
        joined = self._jvm.scala.collection.mutable.ArraySeq.make(java_array).mkString(
            "\0"
        )
        return joined.split("\0") if joined else []

    def read_text(self, path: str) -> str:
        stream = self._fs.open(self._path(path))
        try:
            return self._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        finally:
            stream.close()

    def create_text(self, path: str, text: str) -> None:
        """Atomically create a text file. Raises `FileExistsError` if it already exists."""
        directory, _, name = path.rpartition("/")
        temp_path = self._path(f"{directory}/.{name}.{new_id()}")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        created = not self.exists(path) and self._claim(temp_path, self._path(path))
        self._fs.delete(temp_path, False)
        if not created:
            raise FileExistsError(path)

    def _claim(self, temp_path, target) -> bool:
        if self._fs.getUri().getScheme() != "file":
            return self._fs.rename(temp_path, target)
        # A POSIX rename would overwrite a concurrent writer's file; a hard link fails instead.
        try:
            os.link(*(self.absolute(path.toString()) for path in (temp_path, target)))
        except FileExistsError:
            return False
        return True
