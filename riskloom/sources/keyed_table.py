"""Merge-on-read upserts on plain Parquet."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from riskloom.operators.ordering import first_per_key
from riskloom.operators.reshaping import union_by_name
from riskloom.sources.files import is_write_complete, names_in

_UPSERTS_PER_DIRECTORY = 1_000


@dataclass(frozen=True)
class KeyedTable:
    """A Parquet-backed table with one row per key. Supports a single writer at a time.

    Upserts are atomic: each writes only the changed rows to a numbered directory, which becomes visible once the write
    completes. Reads return the latest row per key. The table is periodically compacted into a full snapshot;
    directories older than the latest snapshot are no longer read and can be expired.

    Directories are sharded into parent directories of 1,000 upserts each. Shards are listed only as far back as the
    latest snapshot, so a read lists about 2,000 names after a million upserts.
    """

    spark: SparkSession
    folder: str
    keys: Sequence[str]
    upserts_per_snapshot: int = 16

    def exists(self) -> bool:
        """Return whether at least one upsert has been committed."""
        return bool(self._current_parts())

    def read(self) -> DataFrame:
        """Read the table as of the latest committed upsert."""
        paths = [f"{self.folder}/{name}" for name in self._current_parts()]
        if not paths:
            raise FileNotFoundError(f"Nothing has been stored in {self.folder} yet.")
        latest_df = self.spark.read.parquet(paths[0])
        dfs = [
            latest_df,
            *(
                self.spark.read.schema(latest_df.schema).parquet(path)
                for path in paths[1:]
            ),
        ]
        combined_df = union_by_name(
            df.selectExpr("*", f"{age} AS _age") for age, df in enumerate(dfs)
        )
        return (
            latest_df
            if len(dfs) == 1
            else first_per_key(combined_df, self.keys, ["_age"]).drop("_age")
        )

    def upsert(self, changes_df: DataFrame, number: int | None = None) -> None:
        """Insert or replace rows. Streaming queries pass their batch ID as ``number`` to make replays idempotent."""
        parts = self._current_parts()
        if number is None:
            number = int(parts[0].split("/")[-1].split("-")[0]) + 1 if parts else 0
        path_prefix = (
            f"{self.folder}/{number // _UPSERTS_PER_DIRECTORY:07d}/{number:010d}"
        )
        changes_df.write.parquet(f"{path_prefix}-changes", mode="overwrite")
        if len(parts) > self.upserts_per_snapshot:
            self.read().write.parquet(f"{path_prefix}-snapshot", mode="overwrite")

    def _current_parts(self) -> list[str]:
        """List committed directories back to and including the latest snapshot, newest first."""
        parts = []
        for name in self._newest_first():
            if is_write_complete(self.spark, f"{self.folder}/{name}"):
                parts.append(name)
                if name.endswith("-snapshot"):
                    break
        return parts

    def _newest_first(self) -> Iterator[str]:
        """Yield sharded directories newest first, followed by any from the legacy unsharded layout."""
        names = names_in(self.spark, self.folder)[::-1]
        for shard in filter(str.isdigit, names):
            yield from (
                f"{shard}/{name}"
                for name in reversed(names_in(self.spark, f"{self.folder}/{shard}"))
            )
        yield from (name for name in names if not name.isdigit())
