"""File operations for any Hadoop-compatible file system."""

from py4j.java_gateway import JavaClass, JavaObject
from pyspark.sql import SparkSession

_PATH_CLASS = "org.apache.hadoop.fs.Path"
_RENAME_CLASS = "org.apache.hadoop.fs.Options$Rename"


class HadoopFileSystem:
    """Wrapper around the Hadoop FileSystem for `location`."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self._gateway = spark.sparkContext._gateway
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()
        self._path = self._class(_PATH_CLASS)
        fs = self._path(location).getFileSystem(self._conf)
        # Use the raw local file system to avoid writing checksum files next to the output.
        self._system = fs.getRawFileSystem() if fs.getScheme() == "file" else fs

    def absolute(self, path: str) -> str:
        return self._system.makeQualified(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        return self._system.exists(self._path(path))

    def modified_at(self, path: str) -> int:
        return self._system.getFileStatus(self._path(path)).getModificationTime()

    def names(self, directory: str) -> list[str]:
        """List the entry names in `directory`, or return an empty list if it does not exist."""
        if not self.exists(directory):
            return []
        return [
            entry.getPath().getName()
            for entry in self._system.listStatus(self._path(directory))
        ]

    def read_text(self, path: str) -> str:
        stream = self._system.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, path: str, text: str) -> None:
        """Write a new file. Fails if `path` exists."""
        stream = self._system.create(self._path(path), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def move_if_absent(self, source: str, target: str) -> bool:
        """Rename `source` unless `target` exists, and return whether it was renamed.

        This is atomic only on file systems where rename never overwrites, such as HDFS.
        """
        if self.exists(target):
            return False
        return self._system.rename(self._path(source), self._path(target))

    def move_over(self, source: str, target: str) -> None:
        """Atomically rename the file `source` to `target`, overwriting any existing file."""
        if self.move_if_absent(source, target):
            return
        file_context_cls = self._class("org.apache.hadoop.fs.FileContext")
        overwrite = self._array(_RENAME_CLASS, [self._class(_RENAME_CLASS).OVERWRITE])
        file_context = file_context_cls.getFileContext(
            self._system.getUri(), self._conf
        )
        file_context.rename(self._path(source), self._path(target), overwrite)

    def remove_own_folder(self, directory: str) -> None:
        """Recursively delete a uniquely named working directory the caller created in this run."""
        self._system.delete(self._path(directory), True)

    def _class(self, name: str) -> JavaClass:
        return getattr(self._gateway.jvm, name)

    def _array(self, class_name: str, items: list[JavaObject]) -> JavaObject:
        array = self._gateway.new_array(self._class(class_name), len(items))
        for index, item in enumerate(items):
            array[index] = item
        return array
