"""Lake folder sink: plain GZIP Parquet files that any engine can read.

New files are written to a staging folder and validated there. The swap is committed by writing a
journal of the files to add and remove. From then on, `read` returns the new data and a rerun
completes the swap. Replaced files are archived in `_upkeep/FOLDER/replaced` next to the folder.
"""

import json
from collections.abc import Callable, Sequence
from datetime import datetime
from itertools import chain
from posixpath import basename, dirname

from pyspark.sql import DataFrame, SparkSession

from lakeferry.parallel import parallel_map
from lakeferry.sinks.files import get_file_system, unglobbed, unique_name
from lakeferry.sinks.scratch import writer_without_success_marker
from lakeferry.sinks.table import Batch, Rows, as_frames, verify_count

# The jobs that write to lake folders.
REPLICATION = "replication"
COMPACTION = "compaction"

MAINTENANCE_DIR = "_upkeep"
_JOURNAL = "_swap.json"
_CONTENTS = "_contents.json"
_NAMES_PER_LOOKUP = 1000


def published_name(label: str, index: int) -> str:
    """Return the name of the file at `index` among those published under `label`."""
    return f"{label}-{index:05d}.parquet"


class LakeFolder:
    """The files of one source table. Supports concurrent writers, but only one per job."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._files = get_file_system(spark, path)
        self.path = self._files.qualified(path)
        maintenance_dir = (
            f"{dirname(self.path)}/{MAINTENANCE_DIR}/{basename(self.path)}"
        )
        self.staging = f"{maintenance_dir}/staging"
        self.archive = f"{maintenance_dir}/replaced"
        self.contents = f"{maintenance_dir}/contents"

    def file_names(self) -> list[str]:
        return [
            name for name in self._files.names(self.path) if name.endswith(".parquet")
        ]

    def read(self) -> DataFrame:
        """Read each row exactly once with a merged schema, even if a swap was interrupted."""
        paths = [self.path]
        swaps = {name: self._journal(name) for name in self._files.names(self.staging)}
        if swaps := {name: swap for name, swap in swaps.items() if swap}:
            replaced = {name for swap in swaps.values() for name in swap["out"]}
            paths = [
                f"{self.path}/{name}"
                for name in self.file_names()
                if name not in replaced
            ]
            paths += [f"{self.staging}/{name}" for name in swaps]
        return self.spark.read.parquet(
            *map(unglobbed, paths), mergeSchema=True, pathGlobFilter="*.parquet"
        )

    def replaced_folders(self) -> dict[str, datetime]:
        """Map the non-empty archive folders of completed swaps to their commit times."""
        archive_dirs = (
            f"{self.archive}/{label}" for label in self._files.names(self.archive)
        )
        journals = {
            path: f"{path}/_staging/{_JOURNAL}"
            for path in archive_dirs
            if self._files.names(path)
        }
        completed = (path for path in journals if self._files.exists(journals[path]))
        return {path: self._files.modified_at(journals[path]) for path in completed}

    def has(self, job: str, batch: Batch) -> bool:
        """Return whether `batch` has been fully published."""
        return self._files.exists(f"{self.archive}/{job}-{batch.name}/_staging")

    def replace(self, rows: Rows, job: str, batch: Batch | None = None) -> None:
        """Replace all files in the folder with `rows`."""
        self.finish(job)
        self.publish(rows, job, batch, replacing=self.file_names())

    def publish(
        self,
        rows: Rows,
        job: str,
        batch: Batch | None = None,
        replacing: Sequence[str] = (),
        expected_rows: int | None = None,
        describe: Callable[[str], DataFrame] | None = None,
    ) -> None:
        """Write `rows` as one new file per partition and archive the files in `replacing`.

        A `batch` is published only once. `describe` takes the label that prefixes the new file
        names and returns manifest lines, which are written to `contents` before the files appear.
        """
        self.finish(job)
        self.swap_in(rows, job, batch, replacing, expected_rows, describe)

    def swap_in(
        self,
        rows: Rows,
        job: str,
        batch: Batch | None = None,
        replacing: Sequence[str] = (),
        expected_rows: int | None = None,
        describe: Callable[[str], DataFrame] | None = None,
    ) -> None:
        """Like `publish`, but the job must already have called `finish`.

        Concurrent calls are safe as long as they replace disjoint sets of files.
        """
        if batch and self.has(job, batch):
            return
        attempt = unique_name(job)
        label = f"{job}-{batch.name}" if batch else attempt
        staging_dir = f"{self.staging}/{attempt}"
        for df in as_frames(rows):
            writer = writer_without_success_marker(df).option("maxRecordsPerFile", 0)
            writer.parquet(staging_dir, "append", compression="gzip")
        if expected_rows is not None:
            staged_df = self.spark.read.schema(df.schema).parquet(
                unglobbed(staging_dir)
            )
            verify_count(staged_df, expected_rows, self.path)
        names = self._files.names(staging_dir)
        new_names = {
            name: published_name(label, index) for index, name in enumerate(names)
        }
        if describe:
            self._stage_contents(staging_dir, describe(label))
        swap = {"label": label, "in": new_names, "out": list(replacing)}
        self._files.create_text(f"{staging_dir}/{_JOURNAL}", json.dumps(swap))
        self._carry_out(attempt, swap)

    def complete_swaps(self, job: str) -> None:
        """Roll forward any swaps that an interrupted job had already committed."""
        for attempt in self._attempts(job):
            if swap := self._journal(attempt):
                self._carry_out(attempt, swap)

    def finish(self, job: str) -> None:
        """Recover an interrupted job: complete committed swaps and archive uncommitted attempts."""
        for attempt in self._attempts(job):
            abandoned = {"label": f"abandoned-{attempt}", "in": {}, "out": []}
            self._carry_out(attempt, self._journal(attempt) or abandoned)

    def _attempts(self, job: str) -> list[str]:
        return [
            name
            for name in self._files.names(self.staging)
            if name.rpartition("-")[0] == job
        ]

    def _journal(self, attempt: str) -> dict | None:
        path = f"{self.staging}/{attempt}/{_JOURNAL}"
        return (
            json.loads(self._files.read_text(path))
            if self._files.exists(path)
            else None
        )

    def _stage_contents(self, staging_dir: str, manifest_df: DataFrame) -> None:
        """Stage the manifest. A single task is enough because it covers only one swap."""
        temp_dir = f"{staging_dir}/{unique_name('_draft')}"
        writer_without_success_marker(manifest_df.coalesce(1)).text(
            temp_dir, compression="none"
        )
        (name,) = self._files.names(temp_dir)
        self._files.move(f"{temp_dir}/{name}", f"{staging_dir}/{_CONTENTS}")

    def _carry_out(self, attempt: str, swap: dict) -> None:
        staging_dir = f"{self.staging}/{attempt}"
        archive_dir = f"{self.archive}/{swap['label']}"
        if self._files.exists(f"{staging_dir}/{_CONTENTS}") and swap["in"]:
            self._files.make_folder(self.contents)
            self._files.move(
                f"{staging_dir}/{_CONTENTS}", f"{self.contents}/{swap['label']}.json"
            )
        self._move_remaining(staging_dir, self.path, swap["in"])
        self._move_remaining(
            self.path, archive_dir, {name: name for name in swap["out"]}
        )
        self._files.move(staging_dir, f"{archive_dir}/_staging")

    def _move_remaining(
        self, source: str, target: str, new_names: dict[str, str]
    ) -> None:
        """Move the named files still in `source`. Avoids listing it, as it may hold millions."""
        names = list(new_names)

        def find_existing(start: int) -> list[str]:
            return self._files.existing(
                source, names[start : start + _NAMES_PER_LOOKUP]
            )

        def move(name: str) -> None:
            self._files.move(f"{source}/{name}", f"{target}/{new_names[name]}")

        self._files.make_folder(target)
        remaining = parallel_map(find_existing, range(0, len(names), _NAMES_PER_LOOKUP))
        parallel_map(move, chain.from_iterable(remaining))
