"""Warehouse loads that can resume after an interrupted attempt."""

from collections.abc import Iterator

from kerbstone.warehouse.batch import FactBatch
from kerbstone.warehouse.model import DIMENSIONS, FACT_TABLE
from kerbstone.warehouse.store import Warehouse

_DIMENSIONS = {dimension.name: dimension for dimension in DIMENSIONS}
LOAD_ORDER = (*_DIMENSIONS, FACT_TABLE)


class ResumableLoad:
    """A resumable load of one snapshot, identified by `load_id`.

    Each table's rows are committed atomically with the attempt number, so a failure cannot leave them out of sync.
    """

    def __init__(self, warehouse: Warehouse, load_id: str):
        self._warehouse = warehouse
        self._load_id = load_id

    def finished_in(self, table_name: str) -> int | None:
        """Return the number of the attempt that committed the table, or None if it is still pending."""
        return (
            self._warehouse.target.table(table_name).version().marks.get(self._load_id)
        )

    def finish(self, batch: FactBatch) -> list[str]:
        """Load all pending tables in a new attempt and return their names."""
        return list(self.attempt(batch))

    def attempt(self, batch: FactBatch) -> Iterator[str]:
        """Load pending tables in order, yielding each table name after staging and before committing.

        If the caller stops iterating, e.g. because its load window closes, only that table's staged work is lost.
        """
        attempts_folder = self._warehouse.target.folder(f"attempts/{self._load_id}")
        attempt_number = attempts_folder.count("*.started") + 1
        attempts_folder.create_text(f"{attempt_number}.started", "")
        for name in LOAD_ORDER:
            if self.finished_in(name) is not None:
                continue
            if dimension := _DIMENSIONS.get(name):
                staged_part = self._warehouse.stage_members(
                    dimension, batch.members(dimension)
                )
            else:
                staged_part = self._warehouse.stage_facts(batch)
            yield name
            self._warehouse.target.table(name).commit(
                staged_part,
                replace=name == FACT_TABLE,
                marks={self._load_id: attempt_number},
            )
