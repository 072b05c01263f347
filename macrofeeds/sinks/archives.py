"""Content-addressed archives that store file contents separately from file names.

Contents are stored by digest in *packs*, immutable Parquet directories that are never compacted.
A lightweight catalog maps digests to packs, and a lightweight index maps names to digests. The
write order is pack, catalog, index, so an interrupted write never leaves a dangling reference.
"""

from collections.abc import Callable, Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat_ws,
    element_at,
    expr,
    input_file_name,
    isnotnull,
    isnull,
    lit,
    split,
    xxhash64,
)

from macrofeeds.functions.verdicts import first_failed_check
from macrofeeds.operators.keyed import (
    IdBitmapFilter,
    broadcast_if_small,
    first_per_key,
    last_per_key,
    salted_join,
    join_large_columns,
)
from macrofeeds.session import (
    NewFolder,
    in_parallel,
    literal_glob,
    glob_paths,
    materialize,
)
from macrofeeds.sinks.tables import KeyedTable, Table
from macrofeeds.sources.bodies import (
    CHUNKS_SCHEMA,
    read_large_body_chunks,
    compute_content_digests,
)
from macrofeeds.sources.tables import empty_table

CATALOG_SCHEMA = "sha256 string, n_bytes long, pack string"
# Skew threshold: a digest with more file names than this is a hot key and gets a salted join.
NAMES_PER_READER = 256

# Takes rows with a `download_id` and returns batches of downloads that together cover those IDs.
DownloadSource = Callable[[DataFrame], Iterable[DataFrame]]

# By default, Parquet checks the page size only after 100 rows.
_PACK_OPTIONS = {
    "parquet.page.size.row.check.min": "1",
    "parquet.enable.dictionary": "false",
}


def _list_packs(entries: DataFrame) -> list[str]:
    return [row.pack for row in entries.select("pack").distinct().collect()]


def _assemble_chunks(chunks: DataFrame) -> DataFrame:
    """Reassemble the full `body` of each `sha256`. Only multi-chunk bodies are shuffled."""
    is_single_chunk = col("n_chunks") == 1
    concat_sql = "listagg(bytes) WITHIN GROUP (ORDER BY chunk)"
    bodies = chunks.where(is_single_chunk).select("sha256", col("bytes").alias("body"))
    return bodies.union(
        chunks.where(~is_single_chunk).groupBy("sha256").agg(expr(concat_sql))
    )


@dataclass(frozen=True)
class ContentStore:
    """Deduplicated store for bodies of any size, keyed by `sha256`. Allows one writer at a time."""

    spark: SparkSession
    path: str

    @property
    def catalog(self) -> Table:
        """The catalog table, with one row per stored body."""
        return Table(self.spark, f"{self.path}/catalog", CATALOG_SCHEMA)

    def add(self, files: DataFrame, source: DownloadSource) -> None:
        """Store any new bodies of `files`, which must have `sha256`, `n_bytes` and `download_id`."""
        missing = materialize(
            self._lacking(first_per_key(files, ["sha256"], ["download_id"]))
        )
        if not (n_missing := missing.count()):
            return
        for batch_index, downloads in enumerate(source(missing)):
            # Recheck the catalog, because a duplicate download may appear in two batches.
            remaining = materialize(self._lacking(missing)) if batch_index else missing
            n_missing -= self._pack(remaining, downloads)
        if n_missing:
            raise LookupError(
                f"The downloads no longer hold {n_missing} of the wanted bodies."
            )

    def chunks(self, files: DataFrame) -> DataFrame:
        """Return the chunks of each `sha256` in `files`, reading only packs that contain them."""
        entries = materialize(
            self.catalog.read().join(files.select("sha256").distinct(), "sha256")
        )
        candidates = IdBitmapFilter(entries, xxhash64("sha256")).candidates(
            self._read(_list_packs(entries))
        )
        return candidates.join(
            broadcast_if_small(entries.select("sha256")), "sha256", "left_semi"
        )

    def with_bodies(self, files: DataFrame) -> DataFrame:
        """Add the `body` of each `sha256`, or null. Use `chunks` above the 2 GiB value limit.

        Single-chunk bodies are not shuffled if the file rows are small enough to broadcast. Hot
        keys use a salted join instead, so that no single task produces every copy of a body.
        """
        files, is_hot_key = materialize(files), col("count") > NAMES_PER_READER
        hot_keys = broadcast_if_small(files.groupBy("sha256").count().where(is_hot_key))
        regular_files, skewed_files = (
            files.join(hot_keys, "sha256", how) for how in ("left_anti", "left_semi")
        )
        chunks = self.chunks(regular_files)
        return (
            _assemble_chunks(chunks)
            .join(broadcast_if_small(regular_files), "sha256")
            .unionByName(
                salted_join(
                    skewed_files,
                    _assemble_chunks(self.chunks(skewed_files)),
                    ["sha256"],
                    "left",
                )
            )
            .unionByName(
                regular_files.join(chunks, "sha256", "left_anti"),
                allowMissingColumns=True,
            )
            .select(*files.columns, "body")
        )

    def audited(self) -> DataFrame:
        """Verify every stored body and return the catalog with `flaw` set on corrupt entries.

        The flaw is 'missing_bytes' if data is missing or unreadable, and 'wrong_digest' otherwise.
        Read errors may be transient, so an entry is flagged only if it also fails a second read.
        """
        first_pass = materialize(self._with_flaws(self.catalog.read()))
        if (failed_entries := first_pass.dropna(subset="flaw").drop("flaw")).isEmpty():
            return first_pass
        return first_pass.where(isnull("flaw")).unionByName(
            materialize(self._with_flaws(failed_entries))
        )

    def retire(self, audit_results: DataFrame) -> None:
        """Remove corrupt packs from the catalog, so that their corrupt bodies can be added again.

        Their intact bodies are copied to a new pack and verified before the catalog is updated.
        The retired packs stay on disk.
        """
        if not (corrupt_packs := _list_packs(audit_results.dropna(subset="flaw"))):
            return
        is_retired = col("pack").isin(corrupt_packs)
        new_entries = self._moved(
            audit_results.where(is_retired & isnull("flaw")).drop("flaw")
        )
        self.catalog.replace(
            self.catalog.read().where(~is_retired).unionByName(new_entries)
        )

    def reclaim(self, required: DataFrame) -> None:
        """Recover missing bodies in `required` (`sha256`, `n_bytes`) found intact in unused packs.

        This recovers data from packs that were retired during an outage or restored from a backup.
        """
        if not (unused_packs := self.unused_packs()):
            return
        missing = materialize(
            self._lacking(required.select("sha256", "n_bytes")).distinct()
        )
        pack = element_at(split(input_file_name(), "/"), -2).alias("pack")
        available = self._salvaged(unused_packs).select("sha256", pack)
        # Process one pack at a time: several may hold the same body, and their chunks must not mix.
        for pack_name in sorted(
            _list_packs(available.join(missing, "sha256", "left_semi"))
        ):
            checked = self._with_flaws(
                self._lacking(missing).withColumn("pack", lit(pack_name))
            )
            if not (
                valid_entries := materialize(checked.where(isnull("flaw")).drop("flaw"))
            ).isEmpty():
                self.catalog.append(self._moved(valid_entries))

    def unused_packs(self) -> list[str]:
        """List packs on disk that are not in the catalog: retired or left by interrupted writes."""
        return sorted(
            self._packs_on_disk().difference(_list_packs(self.catalog.read()))
        )

    def _moved(self, valid_entries: DataFrame) -> DataFrame:
        """Copy these bodies to a new pack, verify the copies and return their catalog entries."""
        digests = broadcast_if_small(valid_entries.select("sha256"))
        pack = self._write(
            self._salvaged(_list_packs(valid_entries)).join(
                digests, "sha256", "left_semi"
            )
        )
        new_entries = valid_entries.withColumn("pack", lit(pack))
        if not self._with_flaws(new_entries).dropna(subset="flaw").isEmpty():
            raise OSError(
                f"More contents of {self.path} were damaged while they were moved."
            )
        return new_entries

    def _with_flaws(self, entries: DataFrame) -> DataFrame:
        actual_digests = compute_content_digests(self._salvaged(_list_packs(entries)))
        checks = {
            "missing_bytes": col("found_bytes") >= col("n_bytes"),
            "wrong_digest": col("found_sha256") == col("sha256"),
        }
        joined = entries.join(actual_digests, "sha256", "left")
        return joined.select(*entries.columns, first_failed_check(checks).alias("flaw"))

    def _lacking(self, contents: DataFrame) -> DataFrame:
        return self.catalog.lacking(contents, ["sha256"])

    def _pack(self, contents: DataFrame, downloads: DataFrame) -> int:
        """Write and catalog a pack of the `contents` found in `downloads`; return their count."""
        contents = contents.select("download_id", "sha256", "n_bytes")
        inline_bodies = downloads.select("download_id", "body").dropna()
        inline_contents = join_large_columns(contents, inline_bodies, "download_id")
        large_bodies = downloads.where(isnotnull("large_body.path")).select(
            "download_id", "large_body"
        )
        large_chunks = read_large_body_chunks(
            large_bodies.distinct().join(contents, "download_id", "left_semi")
        )
        chunks = large_chunks.union(
            inline_contents.select("sha256", "n_bytes", lit(0), lit(1), "body")
        )
        pack = self._write(chunks)
        written = self._read([pack]).where(col("chunk") == 0)
        entries = written.withColumn("pack", lit(pack))
        return in_parallel(
            self.spark, written.count, lambda: self.catalog.append(entries)
        )[0]

    def _write(self, chunks: DataFrame) -> str:
        pack = NewFolder(self.spark, f"{self.path}/packs", "pack")
        chunks.write.options(**_PACK_OPTIONS).save(pack.path, "parquet")
        return pack.name

    def _packs_on_disk(self) -> set[str]:
        pack_dirs = glob_paths(self.spark, f"{literal_glob(self.path)}/packs/*")
        return {pack_dir.rpartition("/")[2] for pack_dir in pack_dirs}

    def _salvaged(self, packs: list[str]) -> DataFrame:
        """Read chunks from these packs, skipping missing packs and corrupt files."""
        existing_packs = self._packs_on_disk().intersection(packs)
        return self._read(sorted(existing_packs), ignoreCorruptFiles="true")

    def _read(self, packs: list[str], **options: str) -> DataFrame:
        if not packs:
            return empty_table(self.spark, CHUNKS_SCHEMA)
        paths = [literal_glob(f"{self.path}/packs/{pack}") for pack in packs]
        return self.spark.read.schema(CHUNKS_SCHEMA).options(**options).parquet(*paths)


@dataclass(frozen=True)
class Archive:
    """Files keyed by name. Each name maps to its latest download; superseded contents are retained.

    `address` is the name of the index column that holds each file's source URL.
    """

    index: KeyedTable
    contents: ContentStore
    address: str

    def files(self) -> DataFrame:
        """Return the index in a common schema; `source` concatenates all keys but `file_name`."""
        source = concat_ws(" ", *[key for key in self.index.keys if key != "file_name"])
        return self.index.read().select(
            source.alias("source"),
            "file_name",
            col(self.address).alias("url"),
            *self.index.order,
            "n_bytes",
            "sha256",
        )

    def store(self, files: DataFrame, source: DownloadSource) -> None:
        """Upsert the latest file per name. `files` must be materialized, with the index columns."""
        latest_files = self.index.newer(
            last_per_key(files, self.index.keys, self.index.order)
        )
        self.contents.add(latest_files, source)
        self.index.append(latest_files)

    def read(self, condition: Column | str = "true") -> DataFrame:
        """Return the current files whose index rows match `condition`, each with its `body`."""
        return self.contents.with_bodies(self.index.read().where(condition))
