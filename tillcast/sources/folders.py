"""Job output folders on any file system that Spark supports."""

from __future__ import annotations

import json
import logging
from collections.abc import Callable, Mapping
from contextlib import closing
from dataclasses import dataclass
from functools import partial
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tillcast.session import run_concurrently, get_shared_dir

log = logging.getLogger(__name__)

_FINISHED_MARKER = "_FINISHED"


@dataclass(frozen=True)
class Folder:
    """A storage location for Parquet tables and small JSON reports. Writes never overwrite existing data."""

    spark: SparkSession
    path: str

    @classmethod
    def of_application(cls, spark: SparkSession) -> Folder:
        """Return this Spark application's folder on the cluster's shared storage."""
        return (
            cls(spark, get_shared_dir(spark))
            / "tillcast"
            / spark.sparkContext.applicationId
        )

    @classmethod
    def for_job(
        cls, spark: SparkSession, job_name: str, output_dir: str | None
    ) -> Folder:
        """Return the folder at ``output_dir``, defaulting to a new one on shared storage."""
        folder = (
            cls(spark, str(output_dir))
            if output_dir
            else cls.of_application(spark).new_child(job_name)
        )
        log.info("%s writes to %s", job_name, folder.path)
        return folder

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path.rstrip('/')}/{name}")

    def new_child(self, prefix: str) -> ManagedFolder:
        """Return a subfolder with a name that is unique across runs."""
        return ManagedFolder(self.spark, (self / f"{prefix}-{uuid4().hex[:12]}").path)

    def write_table(self, name: str, df: DataFrame) -> DataFrame:
        """Write a table and read it back, so that downstream steps do not recompute it."""
        path = (self / name).path
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def write_apart(
        self, name: str, df: DataFrame, flag_col: str, unflagged_name: str
    ) -> tuple[DataFrame, DataFrame]:
        """Write flagged and unflagged rows to separate tables in a single pass, and return both."""
        (file_system, target_path), staging_folder = (
            self / name
        )._resolve(), self / unflagged_name
        if file_system.exists(target_path):
            raise FileExistsError(f"{target_path} already exists.")
        df.write.partitionBy(flag_col).parquet(staging_folder.path)
        written_df = self.spark.read.schema(df.schema).parquet(staging_folder.path)
        unflagged_df = written_df.filter(f"NOT {flag_col}").drop(flag_col)
        flagged_folder = staging_folder / f"{flag_col}=true"
        if not flagged_folder.exists():
            return self.write_table(name, unflagged_df.limit(0)), unflagged_df
        if not file_system.rename(flagged_folder._resolve()[1], target_path):
            raise OSError(f"Could not move {flagged_folder.path} to {target_path}.")
        return (
            self.spark.read.schema(unflagged_df.schema).parquet((self / name).path),
            unflagged_df,
        )

    def write_tables(
        self, builders: Mapping[str, Callable[[], DataFrame]]
    ) -> dict[str, DataFrame]:
        """Build and write independent tables concurrently."""

        def build_and_write(name: str) -> DataFrame:
            return self.write_table(name, builders[name]())

        return dict(
            zip(
                builders,
                run_concurrently(
                    self.spark, (partial(build_and_write, name) for name in builders)
                ),
            )
        )

    def read_table(self, name: str) -> DataFrame:
        """Read a table written by ``write_table``."""
        return self.spark.read.parquet((self / name).path)

    def write_text(self, file_name: str, text: str) -> None:
        """Write a small UTF-8 file without triggering a Spark job."""
        file_system, path = (self / file_name)._resolve()
        with closing(file_system.create(path, False)) as stream:
            stream.write(text.encode())

    def write_json(self, name: str, content: Mapping) -> None:
        """Write ``<name>.json``."""
        self.write_text(f"{name}.json", json.dumps(content, indent=1))

    def read_json(self, name: str) -> dict:
        """Read a file written by ``write_json``."""
        file_system, path = (self / f"{name}.json")._resolve()
        with closing(file_system.open(path)) as stream:
            return json.loads(bytes(stream.readAllBytes()))

    def report(self, name: str, metrics: Mapping) -> None:
        """Log metrics and save them as a JSON file."""
        log.info("%s: %s", name, metrics)
        self.write_json(name, metrics)

    def exists(self) -> bool:
        """Return whether a file or folder exists at this path."""
        file_system, path = self._resolve()
        return file_system.exists(path)

    def size(self) -> int:
        """Return the total size in bytes of all files at or under this path, or 0 if it does not exist."""
        file_system, path = self._resolve()
        return file_system.getContentSummary(path).getLength() if self.exists() else 0

    def mark_finished(self) -> None:
        """Write a marker file indicating that all writes to this folder are complete."""
        self.write_text(_FINISHED_MARKER, "")

    def last_finished_child(self) -> Folder | None:
        """Return the last subfolder by name that has a completion marker, or None if there is none."""
        if not self.exists():
            return None
        file_system, path = self._resolve()
        names = sorted(
            (status.getPath().getName() for status in file_system.listStatus(path)),
            reverse=True,
        )
        return next(
            (
                self / name
                for name in names
                if (self / name / _FINISHED_MARKER).exists()
            ),
            None,
        )

    def build_once(self, build_fn: Callable[[Folder], None]) -> Folder:
        """Return the subfolder populated by ``build_fn``, calling it only if no previous attempt completed.

        Each attempt uses its own folder and writes the completion marker last, so partial output from a failed
        attempt is never read and needs no cleanup. No rename is involved, which keeps this safe on object stores.
        """
        if finished_folder := self.last_finished_child():
            log.info("reusing %s", finished_folder.path)
            return finished_folder
        attempt_folder = self.new_child("attempt")
        build_fn(attempt_folder)
        attempt_folder.mark_finished()
        return attempt_folder

    def _resolve(self):
        path = self.spark._jvm.org.apache.hadoop.fs.Path(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path


class ManagedFolder(Folder):
    """A folder created and owned by the current run. Only managed folders are ever deleted."""

    def remove(self) -> None:
        """Recursively delete the folder and its contents."""
        file_system, path = self._resolve()
        file_system.delete(path, True)
