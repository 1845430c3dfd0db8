"""Directory operations on any Hadoop-compatible file system."""

from __future__ import annotations

import json
from dataclasses import dataclass
from typing import Any

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Folder:
    """A path on HDFS, an object store or local disk. The path may not exist yet."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path.rstrip('/')}/{name}")

    def exists(self) -> bool:
        return self.file_system().exists(self.hadoop_path())

    def create(self) -> None:
        self.file_system().mkdirs(self.hadoop_path())

    def children(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the folder does not exist."""
        if not self.exists():
            return []
        entries = self.file_system().listStatus(self.hadoop_path())
        return sorted(entry.getPath().getName() for entry in entries)

    def move_to(self, target: Folder) -> None:
        """Rename this folder. Raise ``FileExistsError`` rather than overwrite ``target``."""
        if target.exists():
            raise FileExistsError(target.path)
        if not self.file_system().rename(self.hadoop_path(), target.hadoop_path()):
            raise OSError(f"could not move {self.path} to {target.path}")

    def write_note(self, name: str, content: Any) -> None:
        """Write a small JSON file, such as a summary, without starting a Spark job."""
        text = json.dumps(content, ensure_ascii=False, indent=2, default=str)
        stream = self.file_system().create((self / name).hadoop_path(), True)
        try:
            stream.write(f"{text}\n".encode())
        finally:
            stream.close()

    def publish_note(self, name: str, content: Any) -> None:
        """Create a JSON file atomically by writing a temporary file and renaming it."""
        self.write_note(f"_{name}", content)
        (self / f"_{name}").move_to(self / name)

    def pin_settings(self, name: str, settings: Any) -> None:
        """Persist an output's settings on first use, and raise an error if they later differ."""
        filename = f"{name}_settings.json"
        if not (self / filename).exists():
            self.publish_note(filename, settings)
        elif self.read_note(filename) != json.loads(json.dumps(settings, default=str)):
            raise FileExistsError(
                f"{self.path} was made with other settings; use a new folder"
            )

    def read_note(self, name: str) -> Any:
        """Read a JSON file written by :meth:`write_note`."""
        stream = self.file_system().open((self / name).hadoop_path())
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def hadoop_path(self) -> Any:
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    def file_system(self) -> Any:
        return self.hadoop_path().getFileSystem(self.spark._jsc.hadoopConfiguration())
