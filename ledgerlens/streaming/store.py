"""Append-only keyed tables with a commit log, for idempotent upserts.

Each merge step (a load batch, or a streaming micro-batch) writes its rows
into a fresh folder and then records a commit marker naming that folder.
Readers see only committed folders.  A step that is repeated, or restarted
after a crash, finds its marker and does nothing; an attempt that died
before committing is simply never read.  Nothing is ever deleted or
overwritten, so a half-written step can never corrupt the table.

Which row wins for a key is decided when reading (for the ledger: the
greatest ``loaded_at``), so steps may commit in any order.

Markers and listings go through Hadoop's FileSystem API, so the same code
works on a local disk, HDFS or an object store.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def fs_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath))


def fs_write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a small file (fails if it already exists)."""
    fs, hpath = _fs(spark, path)
    out = fs.create(hpath, False)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def fs_read_text(spark: SparkSession, path: str) -> str:
    fs, hpath = _fs(spark, path)
    stream = fs.open(hpath)
    try:
        reader = spark.sparkContext._jvm.java.io.BufferedReader(
            spark.sparkContext._jvm.java.io.InputStreamReader(stream, "UTF-8")
        )
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
        return "\n".join(lines)
    finally:
        stream.close()


def fs_list_names(spark: SparkSession, path: str) -> list[str]:
    fs, hpath = _fs(spark, path)
    if not fs.exists(hpath):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hpath))


class CommitLog:
    """A folder of steps; each committed step names the folder holding its rows.

    Many steps can be committed at once: one marker then names them all and a
    folder with a sub-folder ``batch=<step>`` for each.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self._opened: dict[str, dict] = {}  # markers never change once they are whole

    def _marker(self, step: int) -> str:
        return f"{self.folder}/_commits/{step:020d}"

    def _single_steps(self) -> list[int]:
        return [int(name) for name in fs_list_names(self.spark, f"{self.folder}/_commits") if name.isdigit()]

    def _groups(self) -> list[dict]:
        """Steps and folder of every marker that commits many steps."""
        names = fs_list_names(self.spark, f"{self.folder}/_groups")
        for name in names:
            if name not in self._opened:
                try:
                    self._opened[name] = json.loads(fs_read_text(self.spark, f"{self.folder}/_groups/{name}"))
                except ValueError:  # its writer stopped half-way, so it commits nothing
                    continue
        return [self._opened[name] for name in names if name in self._opened]

    def committed(self, step: int) -> bool:
        return fs_exists(self.spark, self._marker(step)) or any(step in group["steps"] for group in self._groups())

    def steps(self) -> list[int]:
        return sorted({*self._single_steps(), *(s for group in self._groups() for s in group["steps"])})

    def commits(self) -> list[int]:
        """The last step of every commit, in order."""
        return sorted([*self._single_steps(), *(max(group["steps"]) for group in self._groups())])

    def data_folders(self, steps: list[int] | None = None) -> list[str]:
        """A folder for each of the given committed steps, or of all; opens only their markers."""
        grouped = {s: f"{group['folder']}/batch={s}" for group in self._groups() for s in group["steps"]}
        steps = self.steps() if steps is None else steps
        return [grouped[s] if s in grouped else fs_read_text(self.spark, self._marker(s)).strip() for s in steps]

    def covering_folders(self, steps: list[int]) -> list[str]:
        """As few folders as hold exactly the given steps, to be read with their sub-folders."""
        left, folders = set(steps), []
        for group in self._groups():
            if left.issuperset(group["steps"]):
                folders.append(group["folder"])
                left.difference_update(group["steps"])
        return folders + self.data_folders(sorted(left))

    def commit(self, step: int, rows: DataFrame, note: str = "") -> bool:
        """Write ``rows`` for ``step`` and commit it; False if already committed."""
        if self.committed(step):
            return False
        target = self.stage(step, rows)
        if note:
            fs_write_text(self.spark, f"{target}._note", note)
        return self.adopt(step, target)

    def stage(self, step: int, rows: DataFrame) -> str:
        """Write ``rows`` for ``step`` without committing them; returns their folder."""
        target = f"{self.folder}/data/step={step:020d}/attempt={uuid.uuid4().hex}"
        rows.write.parquet(target)
        return target

    def adopt(self, step: int, folder: str) -> bool:
        """Commit rows that ``folder`` already holds; False if already committed."""
        if self.committed(step):
            return False
        fs_write_text(self.spark, self._marker(step), folder)
        return True

    def adopt_all(self, steps: list[int], folder: str) -> None:
        """Commit many new steps at once; ``folder`` holds ``batch=<step>`` for each of them and nothing else."""
        if steps:
            text = json.dumps({"folder": folder, "steps": steps})
            fs_write_text(self.spark, f"{self.folder}/_groups/{uuid.uuid4().hex}", text)

    def read(self, schema) -> DataFrame:
        folders = self.data_folders()
        if not folders:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*folders)


class Compacted:
    """A commit log with snapshots, for tables whose rows are combined when read.

    Every ``compact_every`` steps the combined rows are written once, and reads
    use the newest snapshot plus the steps after it.  Reading the table as it
    stood before a step lets an unfinished step be repeated safely.
    """

    def __init__(self, spark: SparkSession, folder: str, schema, compact_every: int = 32):
        self.spark = spark
        self.schema = schema
        self.log = CommitLog(spark, folder)
        self.snapshots = CommitLog(spark, f"{folder.rstrip('/')}/_snapshots")
        self.compact_every = compact_every

    def rows(self, before: int | None = None) -> DataFrame:
        """Stored rows of all steps, or of those before one."""
        snapshots = [s for s in self.snapshots.steps() if before is None or s < before][-1:]
        later = [s for s in self.log.steps() if (before is None or s < before) and (not snapshots or s > snapshots[0])]
        folders = self.snapshots.data_folders(snapshots) + self.log.data_folders(later)
        if not folders:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*folders)

    def compact(self, combine: Callable[[DataFrame], DataFrame]) -> None:
        """Write a snapshot of ``combine(rows)`` if enough steps came after the last one."""
        done, steps = self.snapshots.steps(), self.log.steps()
        if self.compact_every and sum(not done or s > done[-1] for s in steps) >= self.compact_every:
            self.snapshots.commit(steps[-1], combine(self.rows()))


def split_source(spark: SparkSession, source: str) -> tuple[str, str | None]:
    """(folder, file pattern) of a stream source: a folder of part files, one file, or a pattern of files.

    A table written by Spark is a folder even if its name ends in ``.parquet``.
    """
    fs, path = _fs(spark, source)
    if any(ch in source for ch in "*?[") or (fs.exists(path) and fs.getFileStatus(path).isFile()):
        folder, _, name = source.rstrip("/").rpartition("/")
        return folder, name
    return source, None
