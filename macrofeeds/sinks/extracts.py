"""Narrow Parquet extracts of a CSV table, so that a writer's lookups avoid reparsing old parts."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from macrofeeds.session import NewFolder, literal_glob, glob_paths
from macrofeeds.sinks.tables import Table


@dataclass(frozen=True)
class TableExtract:
    """A per-part cache of the `take` transformation, sorted by `rising` to allow data skipping.

    Parts are immutable, so an extract never goes stale. A missing one only affects performance.
    """

    table: Table
    name: str
    take: Callable[[DataFrame], DataFrame]
    rising: str

    @property
    def path(self) -> str:
        """The extract directory, located next to the table, with one subdirectory per part."""
        return f"{self.table.path}_extracts/{self.name}"

    def update(self) -> None:
        """Write an extract for each part that does not have one yet."""
        for part in sorted(set(self.table.parts()) - self._folders().keys()):
            extract_df = self.take(self.table.read([part])).sortWithinPartitions(
                self.rising
            )
            staging_dir = NewFolder(self.table.spark, self.path, part)
            extract_df.write.save(staging_dir.path, "parquet")
            staging_dir.complete()

    def read(self) -> DataFrame:
        """Read the extracts of all current parts, computing any missing ones from the table."""
        parts = self.table.parts()
        extract_dirs = self._folders()
        computed_df = self.take(
            self.table.read([part for part in parts if part not in extract_dirs])
        )
        if not (
            paths := [
                literal_glob(extract_dirs[part])
                for part in parts
                if part in extract_dirs
            ]
        ):
            return computed_df
        return computed_df.union(
            self.table.spark.read.schema(computed_df.schema).parquet(*paths)
        )

    def _folders(self) -> dict[str, str]:
        markers = glob_paths(self.table.spark, f"{literal_glob(self.path)}/*/_SUCCESS")
        dir_names = [marker.split("/")[-2] for marker in markers]
        return {name.rpartition("-")[0]: f"{self.path}/{name}" for name in dir_names}
