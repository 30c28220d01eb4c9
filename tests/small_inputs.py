"""Small synthetic inputs and fault injection helpers for end-to-end job tests."""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable
from typing import TypeVar

from driftmill.ml.features import Numbers
from driftmill.ml.forest import ForestClassifier, ForestRegressor
from driftmill.schemas import ENCOUNTER_NUMERIC_FIELDS
from driftmill.sources.files import Files
from driftmill.sources.warehouse import Warehouse

T = TypeVar("T")

_INTERRUPTION_MESSAGE = "interrupted for the test"
_create_file = Files.create
# Maps each warehouse root under fault injection to the tables already interrupted once.
_interrupted_writes: dict[str, set[str]] = {}


def create_or_stop(files: Files, path: str, content: bytes = b"") -> None:
    """Wrap ``Files.create``, injecting faults only inside ``run_with_interruptions``."""
    for root, interrupted_tables in list(_interrupted_writes.items()):
        table = path.removeprefix(root).partition("/")[0]
        if path.startswith(root) and table not in interrupted_tables:
            interrupted_tables.add(table)
            raise RuntimeError(_INTERRUPTION_MESSAGE)
    _create_file(files, path, content)


def run_with_interruptions(warehouse: Warehouse, job: Callable[[], T]) -> T:
    """Fail the job just before its first commit to each table, retrying until it completes."""
    _interrupted_writes[warehouse.path("")] = set()
    try:
        while True:
            try:
                return job()
            except Exception as error:
                if _INTERRUPTION_MESSAGE not in str(error):
                    raise
    finally:
        assert _interrupted_writes.pop(
            warehouse.path("")
        ), "the job was never interrupted"


def make_small_forest(label: str, *columns: str) -> list:
    """Return the pipeline steps for a minimal classifier that trains quickly."""
    return [Numbers(columns, fill=0), ForestClassifier(label, trees=1, max_depth=2)]


def make_listings(count: int, house_size: float) -> list[dict]:
    """Build valid listings of similar size, then one duplicate, one rejected and one filtered."""
    common = {
        "status": "listed",
        "bed": 3.0,
        "bath": 1.0,
        "acre_lot": 0.1,
        "city": "Town",
    }
    valid = [
        {**common, "house_size": house_size + n, "price": 9 * house_size + n}
        for n in range(count)
    ]
    invalid = [{**common, "house_size": 1.5, "price": 1.0}, common]
    return valid + valid[:1] + invalid


def cell(number: int) -> list[str]:
    """Build a forest cover record whose class is determined by its elevation."""
    return [
        str(number),
        *["1"] * 9,
        f"Area {number % 3}",
        "C7",
        str(int(number % 100 >= 50)),
    ]


def make_cover_poll(
    poll_id: int, elevations: Iterable[int], *extra_rows: list | None
) -> dict:
    """Build a poll response from the forest cover feed."""
    body = json.dumps({"data": [*map(cell, elevations), *extra_rows]})
    return {"poll_id": poll_id, "batch_id": f"batch {poll_id}", "body": body}


def make_encounter(
    line_no: int, encounter_id: object, batch_id: int | None = None
) -> dict:
    """Build a raw encounter, labelled an early readmission iff it has a prior inpatient visit."""
    numeric_fields = {
        **dict.fromkeys(ENCOUNTER_NUMERIC_FIELDS, "1"),
        "number_inpatient": str(line_no % 2),
    }
    keys = {"line_no": line_no, "encounter_id": str(encounter_id), "batch_id": batch_id}
    return {**numeric_fields, **keys, "readmitted": "<30" if line_no % 2 else "NO"}
