"""Incrementally maintained tables whose update cost scales with the micro-batch size, not the table size."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from rollcall.operators.persons import latest_per_key
from rollcall.sinks.store import Step, Store

MAX_PARTS = 64

_COMMIT = "_commit"


class MergedTable:
    """A merge-on-read table: each micro-batch appends partial aggregates, which `merge_fn` combines at read time.

    The table is compacted once the delta rows outnumber the base rows, or there are more than `MAX_PARTS` parts.
    `merge_fn` must be associative and preserve the schema.
    """

    def __init__(
        self, store: Store, name: str, merge_fn: Callable[[DataFrame], DataFrame]
    ):
        self._store = store
        self._name = name
        self._merge = merge_fn

    def create(self, template_df: DataFrame) -> None:
        """Create the table with the schema of `template_df`, so it can be read before the first micro-batch."""
        self._store.create(self._name, template_df.schema)

    def read(self) -> DataFrame:
        """Return the merged rows of all committed micro-batches."""
        snapshot = self._store.snapshot()
        df = snapshot.read(self._name)
        return self._merge(df) if len(snapshot.notes.get(self._name, [])) > 1 else df

    def upsert(self, batch_df: DataFrame, step: Step) -> None:
        """Upsert a micro-batch, skipping a replayed `step`. Rows within `batch_df` must already be merged."""
        name = self._name
        step = Step(f"{step.writer}/{name}", step.token)
        with self._store.transaction(step) as txn:
            if txn.has_applied(step) or not (n_rows := txn.append(name, batch_df)):
                return
            # The table's metadata in `notes` holds the row count of each part, oldest first.
            part_sizes = [*txn.notes.get(name, []), n_rows]
            if sum(part_sizes[1:]) > part_sizes[0]:
                part_sizes = [txn.replace(name, self._merge(txn.read(name)))]
            elif len(part_sizes) > MAX_PARTS:
                delta_folders = txn.folders(name)[1:]
                part_sizes[1:] = [
                    txn.append(name, self._merge(txn.read(name, delta_folders)))
                ]
                txn.remove(name, delta_folders)
            txn.notes[name] = part_sizes


class KeyedTable(MergedTable):
    """A merge-on-read table that keeps the most recently committed row for each key."""

    def __init__(self, store: Store, name: str, keys: Sequence[str]):
        super().__init__(
            store, name, lambda rows: latest_per_key(rows, keys, [_COMMIT])
        )

    def _stamped(self, rows: DataFrame) -> DataFrame:
        return rows.withColumn(
            _COMMIT, lit(self._store.snapshot().version).cast("bigint")
        )

    def create(self, template_df: DataFrame) -> None:
        super().create(self._stamped(template_df))

    def read(self) -> DataFrame:
        return super().read().drop(_COMMIT)

    def upsert(self, batch_df: DataFrame, step: Step) -> None:
        super().upsert(self._stamped(batch_df), step)
