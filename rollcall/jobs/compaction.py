"""Compaction of the small files created by frequent appends to the archive or any other folder store."""

from math import ceil
from typing import NamedTuple

from rollcall.runtime import run_in_parallel
from rollcall.sinks.archive import as_file_content
from rollcall.sinks.store import Store

TARGET_FILE_BYTES = 128 << 20


class FileCounts(NamedTuple):
    """The number of files in a partition before and after compaction."""

    before: int
    after: int


def compact(
    store: Store, table: str, target_bytes: int = TARGET_FILE_BYTES
) -> dict[str | None, FileCounts]:
    """Compact each partition that has more files than its size requires, and return file counts per partition.

    Files are coalesced without a shuffle, and large partitions are spread across multiple tasks. All partitions are
    committed atomically, so an interrupted run leaves the original files active. After the commit, small files written
    by this run are deleted, and those from earlier runs are listed by `Store.superseded`.
    """
    with store.transaction() as txn:
        partitions = txn.partitions(table)

        def compact_partition(partition: str | None) -> int:
            folders = partitions[partition]
            usage = store.folder.usage(folders)
            n_target_files = max(1, ceil(usage.bytes / target_bytes))
            if n_target_files < usage.files:
                df = txn.read(table, folders).coalesce(n_target_files)
                txn.append(
                    table,
                    as_file_content(df) if txn.file_format(table) == "text" else df,
                    partition,
                )
                txn.remove(table, folders)
            return usage.files

        counts_before = run_in_parallel(store.spark, compact_partition, partitions)
    partitions_after = txn.partitions(table)
    return {
        name: FileCounts(counts_before[name], store.folder.usage(folders).files)
        for name, folders in partitions_after.items()
    }
