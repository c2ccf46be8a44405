"""Hadoop FileSystem helpers and scratch space shared by all executors."""

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import ExitStack, closing, contextmanager
from contextvars import ContextVar

from py4j.java_gateway import JavaObject, JVMView
from pyspark.sql import DataFrame, SparkSession

SHARED_FOLDER_CONF = "spark.checkpoint.dir"

_HIDDEN_PATH_PATTERN = re.compile("(^|/)[_.]")
_CLEANUP_STACK: ContextVar[ExitStack | None] = ContextVar("cleanup", default=None)


class Folder:
    """A folder on a Hadoop-compatible file system, addressed by path or URI. It need not exist yet."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._jvm = spark._jvm
        self._path_type = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._path = self._path_type(path)
        self._files = self._path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    @property
    def absolute_path(self) -> str:
        """The absolute path, without scheme or host."""
        return self._files.makeQualified(self._path).toUri().getPath()

    @property
    def is_mounted(self) -> bool:
        """Whether the folder is on a local or mounted file system (the ``file`` scheme)."""
        return self._files.getUri().getScheme() == "file"

    def names(self, pattern: str = "*") -> list[str]:
        """Return the sorted paths that match a glob pattern, relative to this folder."""
        statuses = self._files.globStatus(self._path_type(self._path, pattern))
        paths = _java_paths_to_strings(
            self._jvm,
            getattr(self._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses),
        )
        depth = pattern.count("/") + 1
        return sorted("/".join(path.split("/")[-depth:]) for path in paths)

    def has(self, pattern: str) -> bool:
        """Return whether any path under this folder matches a glob pattern."""
        return bool(self._files.globStatus(self._path_type(self._path, pattern)))

    def hidden_files(self, exclude_pattern: re.Pattern) -> list[str]:
        """List the files that Spark readers skip because a path component starts with ``_`` or ``.``."""
        hidden_paths, depth = [], 1
        while names := self.names("/".join("*" * depth)):
            hidden_paths += [
                name
                for name in names
                if _HIDDEN_PATH_PATTERN.search(name)
                and not exclude_pattern.search(name)
            ]
            depth += 1
        return sorted(
            name
            for name in hidden_paths
            if self._files.getFileStatus(self._path_type(self._path, name)).isFile()
        )

    def write_text(self, name: str, text: str = "") -> None:
        """Create a small text file, failing if it already exists."""
        with closing(
            self._files.create(self._path_type(self._path, name), False)
        ) as stream:
            stream.write(text.encode())

    def read_text(self, name: str) -> str:
        """Read the contents of a small text file."""
        with closing(self._files.open(self._path_type(self._path, name))) as stream:
            return stream.readAllBytes().decode()

    def copy(self, name: str, target: str) -> None:
        """Copy one file to a new path, on any file system."""
        source_path = self._path_type(self._path, name)
        hadoop_conf = self._files.getConf()
        target_path = self._path_type(target)
        file_util = getattr(self._jvm, "org.apache.hadoop.fs.FileUtil")
        file_util.copy(
            self._files,
            source_path,
            target_path.getFileSystem(hadoop_conf),
            target_path,
            False,
            False,
            hadoop_conf,
        )

    def rename(self, name: str, new_name: str) -> None:
        """Rename a file or folder that the caller wrote, failing if the target already exists."""
        source = self._path_type(self._path, name)
        target = self._path_type(self._path, new_name)
        if self._files.exists(target) or not self._files.rename(source, target):
            raise FileExistsError(
                f"{target.toString()} could not be created; is another writer at work?"
            )

    def set_modified(self, name: str, epoch_millis: int) -> None:
        """Set the modification time of a file that the caller wrote."""
        self._files.setTimes(self._path_type(self._path, name), epoch_millis, -1)

    def remove(self, name: str) -> None:
        """Delete a file or folder recursively. Callers must only pass paths they generated and wrote themselves."""
        self._files.delete(self._path_type(self._path, name), True)

    def temporary_child(self, prefix: str) -> str:
        """Create a uniquely named subfolder that is deleted when the application exits."""
        child = self._path_type(self._path, f"{prefix}-{uuid.uuid4().hex}")
        self._files.mkdirs(child)
        self._files.deleteOnExit(child)
        return child.toString()


def list_input_files(df: DataFrame) -> list[str]:
    """Return the same paths as ``df.inputFiles()``, avoiding a JVM round trip per file."""
    return _java_paths_to_strings(df.sparkSession._jvm, df._jdf.inputFiles())


def create_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Create an empty folder in the cluster's shared storage, kept by default until the application exits."""
    shared_folder = Folder(spark, get_shared_folder(spark))
    path = shared_folder.temporary_child(prefix)
    if cleanup := _CLEANUP_STACK.get():
        cleanup.callback(shared_folder.remove, path.rpartition("/")[2])
    return path


@contextmanager
def short_lived_folders() -> Iterator[None]:
    """Delete the scratch folders created within this context on exit, including any staged tables."""
    with ExitStack() as cleanup:
        cleanup.callback(_CLEANUP_STACK.reset, _CLEANUP_STACK.set(cleanup))
        yield


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``.

    Only a single-machine session may leave it unset, and then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(SHARED_FOLDER_CONF, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise ValueError(
            f"set {SHARED_FOLDER_CONF} to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="formbook-"))
    return sc.getCheckpointDir()


def _java_paths_to_strings(jvm: JVMView, paths: JavaObject | None) -> list[str]:
    """Convert a Java array of paths to Python strings, fetching all elements in one call."""
    if not paths:
        return []
    return (
        getattr(jvm, "scala.Predef").genericWrapArray(paths).mkString("\0").split("\0")
    )
