"""Read and write small control files on any Hadoop-compatible file system."""

import posixpath
import uuid
from urllib.parse import unquote, urlsplit

from pyspark.sql import SparkSession


class Folder:
    """A directory on HDFS, an object store or a local disk. It does not have to exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._jvm = spark._jvm
        self._gateway = spark.sparkContext._gateway
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._files = self._at("").getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def _at(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")

    def uri(self, name: str) -> str:
        """Return the fully qualified URI of an entry."""
        return self._files.makeQualified(self._at(name)).toUri().toString()

    def name_of(self, uri: str) -> str:
        """Convert a fully qualified URI to a path relative to this directory."""
        return unquote(
            posixpath.relpath(urlsplit(uri).path, urlsplit(self.uri("")).path)
        )

    def exists(self, name: str = "") -> bool:
        """Return whether the named entry exists. Checks the directory itself if ``name`` is omitted."""
        return self._files.exists(self._at(name))

    def names(self) -> list[str]:
        """List the names of the directory's entries in ascending order."""
        if not self.exists():
            return []
        return sorted(
            status.getPath().getName()
            for status in self._files.listStatus(self._at(""))
        )

    def read_text(self, name: str) -> str:
        return self.read_bytes(name).decode()

    def read_bytes(self, name: str) -> bytes:
        stream = self._files.open(self._at(name))
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def write_text(self, name: str, text: str = "") -> None:
        self.write_bytes(name, text.encode())

    def write_bytes(self, name: str, content: bytes) -> None:
        """Create a new file atomically, so readers never see a partial write."""
        temp_name = f".draft-{uuid.uuid4().hex}" if content else name
        self._create(temp_name, content)
        if temp_name != name:
            self.move(temp_name, name)

    def move(self, name: str, new_name: str) -> None:
        """Move an entry, failing if the target already exists. Both names may include subdirectories."""
        target_path = self._at(new_name)
        self._files.mkdirs(target_path.getParent())
        if self._files.exists(target_path) or not self._files.rename(
            self._at(name), target_path
        ):
            raise OSError(f"Cannot move {name} to {new_name} in {self.path}")

    def replace_text(self, name: str, text: str) -> None:
        self.replace_bytes(name, text.encode())

    def replace_bytes(self, name: str, content: bytes) -> None:
        """Create or overwrite a file. The existing file is kept until the new one is fully written."""
        temp_name = f".draft-{uuid.uuid4().hex}"
        self._create(temp_name, content)
        self.replace(temp_name, name)

    def replace(self, temp_name: str, name: str) -> None:
        """Rename the fully written file ``temp_name`` to ``name``, overwriting any existing file."""
        rename_options = self._gateway.new_array(
            getattr(self._jvm, "org.apache.hadoop.fs.Options$Rename"), 1
        )
        rename_options[0] = getattr(
            self._jvm, "org.apache.hadoop.fs.Options$Rename"
        ).OVERWRITE
        file_context_class = getattr(self._jvm, "org.apache.hadoop.fs.FileContext")
        file_context = file_context_class.getFileContext(
            self._files.getUri(), self._files.getConf()
        )
        file_context.rename(self._at(temp_name), self._at(name), rename_options)

    def remove(self, name: str) -> None:
        """Recursively delete an entry. Use only on entries that the caller created."""
        self._files.delete(self._at(name), True)

    def _create(self, name: str, content: bytes) -> None:
        stream = self._files.create(self._at(name), False)
        try:
            stream.write(bytearray(content))
        finally:
            stream.close()
