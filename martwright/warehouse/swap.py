"""Swap a table's data files, with support for rollback.

Publishing a new *version* only updates the catalog; the files stay where they were written. Files
destined for the table's own directory are swapped with the old ones using two renames, while the
catalog redirects readers to the new files. In both cases the table resolves to either all old rows
or all new rows at every step, even if the run crashes. Only partition-level swaps are not atomic:
readers may briefly see a mix of old and new partitions, with one missing.

The journal record is used to roll back a change: immediately after an error, on the next run after
a crash, or on request. Replaced files are moved to the table's history and are never deleted.
"""

import logging
import uuid
from collections.abc import Collection, Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from martwright.sources.filesystem import FileSystem
from martwright.warehouse import catalog
from martwright.warehouse.catalog import Entry
from martwright.warehouse.datamart import Table
from martwright.warehouse.journal import Change, Journal, Run

log = logging.getLogger(__name__)

# Sentinel for the table's own directory among the directories that a change swaps.
WHOLE_TABLE = ""


@contextmanager
def changing(spark: SparkSession, table: Table) -> Iterator["Turn"]:
    """Lock a table for at most one change, and roll that change back if the block raises."""
    journal = Journal(spark, table)
    with journal.take_turn() as number:
        txn = Turn(spark, table, journal, number)
        txn.undo_unfinished()
        try:
            yield txn
            journal.end(number, txn.in_effect)
        except (Exception, KeyboardInterrupt):
            txn.undo_unfinished()
            journal.end(number, txn.in_effect)
            raise


def resolve_committed_folder(spark: SparkSession, table: Table) -> str:
    """Return the data directory after waiting for an active run or rolling back a crashed one."""
    current_change, pending_change = Journal(spark, table).state()
    if pending_change:
        with changing(spark, table) as txn:
            current_change = txn.in_effect
    return get_data_folder(table, current_change)


def get_data_folder(table: Table, change: Change | None) -> str:
    """Return the table's data directory as of ``change``."""
    return table.location + (change.version if change else "")


def get_backup_folder(table: Table, change: Change) -> str:
    """Return the backup directory for the files replaced by ``change``."""
    return f"{table.history_folder}/{change.number}"


class Turn:
    """A table transaction: the operations available to a run while it holds the table lock."""

    def __init__(
        self, spark: SparkSession, table: Table, journal: Journal, number: int
    ) -> None:
        self._spark = spark
        self._journal = journal
        self._number = number
        self._files = FileSystem(spark, table.root)
        self._table = Table(
            table.database, table.name, self._files.qualified(table.root)
        )
        self.in_effect: Change | None = None

    def folder(self) -> str:
        """Return the table's current data directory."""
        return get_data_folder(self._table, self.in_effect)

    def show_version(self, entry: Entry, run: Run | None = None) -> None:
        """Switch to a version under the table directory. Omit ``run`` if the rows are unchanged."""
        self._begin(entry, run, {})
        self._register(entry)

    def swap_table(self, staged: Entry, run: Run) -> None:
        """Replace the entire table directory with the staged files."""
        live_dir = self._table.location
        change = self._begin(
            staged.at(live_dir), run, {WHOLE_TABLE: self._files.exists(live_dir)}
        )
        self._exchange(
            staged.location, get_backup_folder(self._table, change), change.after
        )
        self._register(change.after)

    def swap_parts(self, staged: Entry, partitions: Collection[str]) -> None:
        """Replace the given partition directories, dropping any with no staged counterpart."""
        if self._files.is_object_store():
            log.warning("Exchanging partitions of %s copies their files", self._table)
        live_dir = self.folder()
        existed = {
            name: self._files.exists(f"{live_dir}/{name}")
            for name in sorted(partitions)
        }
        change = self._begin(staged.at(live_dir), None, existed)
        for name in existed:
            self._move(
                f"{live_dir}/{name}", f"{get_backup_folder(self._table, change)}/{name}"
            )
            self._move(f"{staged.location}/{name}", f"{live_dir}/{name}")
        self._register(change.after)

    def restore_previous(self) -> None:
        """Roll back the change currently in effect."""
        change = self.in_effect
        if change is None:
            raise LookupError(f"{self._table} has no change to take back")
        backup_dir = get_backup_folder(self._table, change)
        required = [
            f"{backup_dir}/{name}"
            for name, existed in change.existed.items()
            if existed
        ]
        if change.before and not change.existed:
            required.append(change.before.location)
        if not all(map(self._files.exists, required)):
            raise LookupError(
                f"The previous files of {self._table} are no longer there"
            )
        self._journal.record(self._number, change)
        self.undo_unfinished()

    def undo_unfinished(self) -> None:
        """Roll back any applied steps of an uncommitted change. Idempotent."""
        self._journal.check(self._number)
        self.in_effect, change = self._journal.state()
        if change is None:
            return
        log.warning("Taking back change %d of %s", change.number, self._table)
        live_dir = get_data_folder(self._table, change)
        backup_dir = get_backup_folder(self._table, change)
        reverted_dir = f"{backup_dir}.undone-{uuid.uuid4().hex}"
        for name, existed in change.existed.items():
            if existed and not self._files.exists(f"{backup_dir}/{name}"):
                continue
            if name == WHOLE_TABLE:
                self._exchange(backup_dir, reverted_dir, change.before)
            else:
                self._move(f"{live_dir}/{name}", f"{reverted_dir}/{name}")
                self._move(f"{backup_dir}/{name}", f"{live_dir}/{name}")
        self._register(change.before)

    def _begin(
        self, new_entry: Entry, run: Run | None, existed: dict[str, bool]
    ) -> Change:
        previous_change = self.in_effect
        change = Change(
            number=self._number,
            previous=previous_change.number if previous_change else 0,
            before=catalog.get_entry(self._spark, self._table),
            after=new_entry,
            version=new_entry.location.removeprefix(self._table.location),
            run=run or (previous_change.run if previous_change else Run(started_at=0)),
            existed=existed,
        )
        self._journal.record(self._number, change)
        self.in_effect = change
        return change

    def _exchange(self, source_dir: str, backup_dir: str, entry: Entry | None) -> None:
        """Move the live files to ``backup_dir`` and swap in ``source_dir``, redirecting readers."""
        live_dir = self._table.location
        root = self._table.root.rstrip("/") + "/"
        is_registered = catalog.table_exists(self._spark, self._table)

        def redirect_readers(location: str) -> None:
            self._journal.check(self._number)
            if entry and is_registered:
                catalog.point(self._spark, self._table, entry.moved(live_dir, location))

        if entry is None:
            self._register(None)
        redirect_readers(source_dir)
        self._move(live_dir, backup_dir)
        # Spark treats the location as a glob, and only one of these two paths exists at a time.
        redirect_readers(
            f"{root}{{{source_dir.removeprefix(root)},{self._table.name}}}"
        )
        self._move(source_dir, live_dir)

    def _move(self, source: str, destination: str) -> None:
        self._journal.check(self._number)
        if self._files.exists(source):
            self._files.move(source, destination)

    def _register(self, entry: Entry | None) -> None:
        self._journal.check(self._number)
        if entry:
            catalog.register(self._spark, self._table, entry)
        else:
            catalog.drop_table(self._spark, self._table)
