"""Tables of current rows per key, for streams that change few of many keys at a time."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fibreledger.operators.ranking import window_by_keys
from fibreledger.sources.warehouse import CompactionPolicy, CommitMarker, Table


def append_batch(
    table: Table,
    rows: DataFrame,
    mark: CommitMarker,
    compaction: CompactionPolicy | None = None,
) -> None:
    """Append a micro-batch once. A replayed one is still read to its end, since only that saves a stream's state."""
    if table.has(mark):
        rows.write.format("noop").mode("append").save()
    else:
        table.append(rows, mark, compaction)


class MergeOnReadTable:
    """Writes only the keys of a batch; reading merges the rows that several batches wrote for a key.

    ``merge`` must give the same result in any number of steps. Once ``compact_after`` batches have piled up in a month,
    or in a table without months, the next one stores them merged.
    """

    def __init__(
        self,
        table: Table,
        merge: Callable[[DataFrame], DataFrame],
        compact_after: int = 16,
    ) -> None:
        self.table = table
        self._compaction = CompactionPolicy(compact_after, merge)

    def upsert(self, rows: DataFrame, mark: CommitMarker) -> None:
        append_batch(self.table, rows, mark, self._compaction)

    def read(self) -> DataFrame:
        return self._compaction.merge(self.table.read())


class UpsertTable(MergeOnReadTable):
    """A merged table in which a batch's rows replace all earlier rows of their keys."""

    def __init__(
        self, table: Table, keys: Sequence[str], compact_after: int = 16
    ) -> None:
        super().__init__(table, self._latest, compact_after)
        self.keys = list(keys)

    def upsert(self, rows: DataFrame, mark: CommitMarker) -> None:
        super().upsert(rows.withColumn("_batch", F.lit(mark.number).cast("long")), mark)

    def read(self) -> DataFrame:
        return super().read().drop("_batch")

    def _latest(self, rows: DataFrame) -> DataFrame:
        newest = F.max("_batch").over(window_by_keys(*self.keys))
        return (
            rows.withColumn("_newest", newest)
            .filter("_batch = _newest")
            .drop("_newest")
        )
