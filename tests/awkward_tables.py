"""Small edge-case source tables. All values are synthetic, and many are deliberately malformed."""

from __future__ import annotations

import json
import math
import random
from datetime import date, datetime, timedelta
from pathlib import Path
from typing import Any

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from driftmill.schemas import (
    COVER_FEATURES,
    COVER_FIELDS,
    ENCOUNTER_FIELDS,
    MEASUREMENTS,
    SOURCE_SCHEMAS,
    ENCOUNTER_NUMERIC_FIELDS,
)

NULL_AND_NON_FINITE = (None, math.nan, math.inf, -math.inf)
EDGE_CASE_STRINGS = (
    None,
    "",
    " ",
    "?",
    " ? ",
    "None",
    "none",
    "a|b",
    'a,"b"\r\nc\\',
    "é",
    "￮",
    "😀",
)
EDGE_CASE_NUMERIC_STRINGS = (
    *(
        None,
        "",
        "NaN",
        " null\t",
        "\t7\r\n",
        " 8 ",
        "+007",
        "-6.7",
        "1e3",
        ".5",
        "5.",
        "1e",
        "1d",
    ),
    *(
        "0x10",
        "Infinity",
        "12 m",
        "1,5",
        "٣",
        "2147483647.9",
        "2147483648",
        "-2147483649",
        "1e400",
    ),
)
MALFORMED_BODIES = (
    None,
    "",
    "[]",
    "null",
    "<html>",
    '{"data":[',
    "{'data':[]}",
    '{"a":1} x',
    "{}",
)
EDGE_CASE_TIMESTAMPS = (
    None,
    datetime(2025, 5, 2),
    datetime(2025, 6, 1),
    datetime(2025, 5, 31, 23, 59, 59, 999999),
)


class EdgeCaseTables:
    """Seeded test data generator. Each method named after a source table returns its rows.

    Many tables are skewed, with about a third of the rows sharing one key.
    """

    def __init__(self, seed: int) -> None:
        self.random = random.Random(seed)

    def pick(self, *values: Any) -> Any:
        return self.random.choice(values)

    def mostly(self, default: Any, *edge_cases: Any, rate: float = 0.08) -> Any:
        return self.pick(*edge_cases) if self.random.random() < rate else default

    def ids(self, count: int) -> list[int]:
        return [
            number * 3**19
            for number in self.random.sample(range(-20, 5 * count), count)
        ]

    def time(self) -> datetime | None:
        timestamp = datetime(2025, 3, 1) + timedelta(
            seconds=self.random.uniform(0, 1e7)
        )
        return self.mostly(timestamp, *EDGE_CASE_TIMESTAMPS, rate=0.4)

    def model(self) -> str:
        return self.pick(
            "main", "main", "Main", "", f"m{self.random.randrange(12)}", "😀"
        )

    def run(self) -> str:
        return self.mostly(f"r{self.random.randrange(220)}", "r0", rate=0.3)

    def with_copies(self, rows: list[dict]) -> list[dict]:
        return rows + self.random.sample(rows, len(rows) // 5) + rows[:1] * 10

    def listing(self, edge_cases: tuple) -> dict:
        return {
            "brokered_by": self.mostly(
                7.0, 2.0**63, -(2.0**63), 0.5, *edge_cases, rate=0.04
            ),
            "status": self.mostly(self.pick("listed", "closed"), None, "", "Listed"),
            "price": self.mostly(
                self.pick(3e5, 2.675, 1e9), 0.0, 9999999999.994, 1e10, *edge_cases
            ),
            "bed": self.mostly(
                self.pick(1.0, 3.0), 0.0, 2.5, 2.0**31, *edge_cases, rate=0.04
            ),
            "bath": self.mostly(self.pick(0.0, 2.0), -1.0, 1.5, *edge_cases, rate=0.04),
            "acre_lot": self.mostly(
                0.12345, 0.0, -1.0, 1e-5, 999999.99995, *edge_cases, rate=0.3
            ),
            "street": self.mostly(float(self.random.randrange(4)), *edge_cases),
            "city": self.mostly("Town", *EDGE_CASE_STRINGS, rate=0.4),
            "state": self.mostly("North", None),
            "zip_code": self.mostly(
                self.pick(601.0, 10.0, 9.0), 6.5, 1e15, *edge_cases
            ),
            "house_size": self.mostly(1500.0, 7.0, -5.0, *edge_cases),
        }

    def listing_raw(self) -> list[dict]:
        envelope = {
            "group_number": 1,
            "feed_day": "",
            "batch_number": 0,
            "ingestion_ts": EDGE_CASE_TIMESTAMPS[3],
        }
        duplicate_listing = self.listing((None,))
        return [
            {
                **self.mostly(
                    self.listing(NULL_AND_NON_FINITE), duplicate_listing, rate=0.33
                ),
                **envelope,
                "listing_id": key,
                "batch_id": self.pick(-3, 0, 2, 2, 2, 7, 2**33),
                "prev_sold_date": self.pick(None, date(1959, 4, 29), date(2024, 2, 29)),
            }
            for key in self.ids(600)
        ]

    def listing_feed(self) -> list[dict]:
        def make_record() -> Any:
            sold_date = self.pick(
                None, "", "2024-02-29", "2023-02-29", "2024-2-3", "2024-02-03 ", "x"
            )
            fields = {
                **self.listing((None,)),
                "prev_sold_date": sold_date,
                "extra": {"city": 1},
            }
            fields.pop(self.pick(*fields))
            return self.mostly(
                fields, None, 5, {"city": 5}, {"price": "5"}, {}, rate=0.05
            )

        def make_body() -> str | None:
            data = [make_record() for _ in range(self.random.randrange(5))]
            envelope = {
                "group_number": 1,
                "day": "Mon",
                "batch_number": 2,
                "data": data,
            }
            overrides = self.mostly(
                {}, {"day": 1}, {"day": None}, {"data": {}}, {"group_number": "1"}
            )
            return self.mostly(
                json.dumps(envelope | overrides), *MALFORMED_BODIES, rate=0.15
            )

        polls = [
            {
                "poll_id": key,
                "received_at": EDGE_CASE_TIMESTAMPS[3],
                "body": make_body(),
            }
            for key in self.ids(90)
        ]
        return self.with_copies(
            [{**poll, "http_status": self.mostly(200, 400, 500)} for poll in polls]
        )

    def cell(self) -> list[str | None]:
        area = self.mostly(
            self.pick("Ridge", " RIDGE\n", "PEÑA", "pena"), *EDGE_CASE_STRINGS, rate=0.3
        )
        soil = self.mostly(
            "C7744", "xc12y", "cc", "40.0", "C99999999999", "3e10", None, rate=0.2
        )
        numeric_values = [
            self.mostly("1", *EDGE_CASE_NUMERIC_STRINGS, "9" * 91, rate=0.03)
            for _ in range(9)
        ]
        label = self.mostly(self.pick(*"0001236"), "7", "-1", " 1 ", "1.0", None)
        return [str(self.random.randrange(40)), *numeric_values, area, soil, label]

    def cover_raw(self) -> list[dict]:
        return [
            {
                **dict(zip(COVER_FIELDS, self.cell())),
                "raw_id": key,
                "created_at": self.time(),
                "batch_id": self.pick("", "a", "A/ b=c", "￮", "😀"),
                "processing_status": self.pick(
                    "raw", "processed", "processed", "RAW", None
                ),
            }
            for key in self.ids(500)
        ]

    def cover_feed(self) -> list[dict]:
        def make_body() -> str | None:
            edge_cases = (None, [], ["1"] * 14, ["None"] * 13, ["1", "2"])
            data = [
                self.mostly(self.cell(), *edge_cases)
                for _ in range(self.pick(0, 3, 10, 25, 130))
            ]
            valid_body = json.dumps({"group_number": "any", "data": data})
            return self.mostly(
                valid_body, *MALFORMED_BODIES, '{"data":[["1"],2]}', rate=0.15
            )

        polls = [
            {"poll_id": key, "batch_id": f"b{key % 7}", "body": make_body()}
            for key in self.ids(60)
        ]
        return self.with_copies(
            [{**poll, "received_at": EDGE_CASE_TIMESTAMPS[1]} for poll in polls]
        )

    def area_codes(self) -> list[dict]:
        entries = {"ridge": 4, "Ridge": 4, "RIDGE": 9, "Peña": 2**33, "unused": 0}
        return [
            {"area_text": text, "area_code": code} for text, code in entries.items()
        ]

    def encounter_raw(self) -> list[dict]:
        text_values = (
            "M",
            "female",
            "Yes",
            "CH",
            "t",
            "[60-70)",
            "<30",
            ">30",
            "NO",
            "no",
            *EDGE_CASE_STRINGS,
        )
        rows = []
        for index, key in enumerate(self.ids(400)):
            batch_id = (None, None, -1, 0, 3, 4, 9, None)[index % 8]
            encounter_id = index // (16 if batch_id == 4 else 8)
            row = {name: self.pick(*text_values) for name in ENCOUNTER_FIELDS}
            row |= {
                name: self.mostly("3", *EDGE_CASE_NUMERIC_STRINGS, rate=0.02)
                for name in ENCOUNTER_NUMERIC_FIELDS
            }
            row["patient_nbr"] = self.mostly("0", str(2**63 - 1), str(2**63), None)
            row["encounter_id"] = self.mostly(
                str(encounter_id), f" 0{encounter_id}", None, "x", "😀", "￮"
            )
            rows.append({**row, "line_no": key, "batch_id": batch_id})
        return rows

    def penguin_raw(self) -> list[dict]:
        def make_measurements() -> list[float | None]:
            grid_values = [
                self.mostly(
                    self.random.randrange(6) / 10, *NULL_AND_NON_FINITE, rate=0.02
                )
                for _ in range(3)
            ]
            return [*self.mostly(grid_values, [0.2, 0.2, 0.3], rate=0.33), 4000.0]

        return [
            {
                **dict(zip(MEASUREMENTS, make_measurements())),
                "penguin_id": key,
                "species": self.pick(None, "a", "A", "", "￮", "😀"),
                "island": self.pick(*EDGE_CASE_STRINGS),
                "sex": self.pick(None, "male", "MALE"),
                "study_year": self.pick(None, -2008, -2007),
                "created_at": self.time(),
            }
            for key in self.ids(1500)
        ]

    def model_runs(self) -> list[dict]:
        def make_metrics() -> dict | None:
            values = {
                "accuracy": self.pick(0.5, 0.12345, 0.9),
                "f1_macro": self.pick(0.0, 0.66665),
                "rmse": self.mostly(
                    self.random.uniform(70, 100), 100.0, 95.0, rate=0.3
                ),
                "n_samples_train": self.pick(10.7, 800.0),
                "n_samples_test": 20.7,
                "training_time_seconds": 1.00005,
            }
            return self.mostly(
                {k: self.mostly(v, *NULL_AND_NON_FINITE) for k, v in values.items()},
                None,
                {},
            )

        return [
            {
                "run_id": f"r{run_index}",
                "experiment": self.model(),
                "model_name": self.mostly(
                    "main" if run_index % 3 == 0 else f"m{run_index % 12}", None
                ),
                "status": self.mostly(
                    "FINISHED", "FAILED", "KILLED", "finished", None, rate=0.2
                ),
                "batch_id": self.pick(None, "", "a", "gone"),
                "params": self.pick(
                    None, {}, {"b": None, "a": 'é"\\\n', "😀": "", "￮": "/"}
                ),
                "metrics": make_metrics(),
                "tags": self.mostly(
                    {"dataset": self.pick("listing", "cover"), "status": ""}, None
                ),
                "model_path": self.mostly(f"models/{run_index}", None),
                "created_at": self.time(),
                "updated_at": self.time(),
            }
            for run_index in range(200)
        ]

    def model_versions(self) -> list[dict]:
        rows = []
        for key in self.ids(300):
            run_index = int(self.run()[1:])
            model_name = "main" if run_index % 3 == 0 else f"m{run_index % 12}"
            rows.append(
                {
                    "version_id": key,
                    "model_name": self.mostly(model_name, self.model()),
                    "model_version": self.random.randrange(-1, 15),
                    "run_id": f"r{run_index}",
                    "stage": self.mostly(
                        "None", "Production", "Staging", "production", rate=0.25
                    ),
                    "created_at": self.time(),
                }
            )
        return rows

    def holdout_scores(self) -> list[dict]:
        def make_scores() -> list | None:
            length = self.pick(0, 1, 1, 3, 3, 3)
            return [
                self.mostly(self.pick(0.0, 0.5, 0.7), *NULL_AND_NON_FINITE, rate=0.03)
                for _ in range(length)
            ]

        return [
            {
                "score_id": key,
                "run_id": self.mostly(self.run(), None),
                "actual_class": self.mostly(self.random.randrange(3), None, -1, 40),
                "scores": self.mostly(make_scores(), None),
                "class_names": self.pick(
                    None, ["a"], ["a", "b", "a"], ["a", None, "c"]
                ),
                "actual_value": self.mostly(
                    self.pick(0.1, 0.1, 5.0), *NULL_AND_NON_FINITE
                ),
                "output_value": self.mostly(
                    self.pick(0.1, 0.1, 4.0), *NULL_AND_NON_FINITE
                ),
            }
            for key in self.ids(700)
        ]

    def score_requests(self) -> list[dict]:
        text_fields = dict.fromkeys(
            ("race", "gender", "age_bucket", "insulin", "diag_1"), ""
        )
        templates = {
            "cover": dict.fromkeys(COVER_FEATURES, 90),
            "readmission": {
                **dict.fromkeys(ENCOUNTER_NUMERIC_FIELDS, 14),
                **text_fields,
                "change_med": "true",
            },
            "penguin": {
                **dict.fromkeys(MEASUREMENTS, 4.5),
                "year": 2009,
                "sex": "FEMALE",
            },
        }
        edge_cases = (
            None,
            "",
            -1,
            0,
            91,
            256,
            3.0,
            2.5,
            "3",
            "1e2",
            " 3",
            "x",
            True,
            "True",
            [1],
            {},
        )

        def make_request(key: int) -> dict:
            service = self.pick(*templates)
            fields = {**templates[service], "diabetes_med": False}
            fields["island"] = self.pick("Kelmarsk", "Tolvane", "tolvane", None)
            body = {
                self.mostly(k, k.upper(), rate=0.02): self.mostly(v, *edge_cases)
                for k, v in fields.items()
            }
            return {
                "request_id": key,
                "service": service,
                "model_name": self.mostly(self.model(), None),
                "pinned_version": self.mostly(None, -1, 0, 3, 99, rate=0.4),
                "received_at": EDGE_CASE_TIMESTAMPS[1],
                "body": self.mostly(json.dumps(body), *MALFORMED_BODIES),
            }

        return self.with_copies(list(map(make_request, self.ids(600))))

    def serving_log(self) -> list[dict]:
        return [
            {
                "log_id": key,
                "model_name": self.model(),
                "model_version": self.pick(None, 1, 2),
                "prediction": self.pick(None, "", "1"),
                "duration_s": self.mostly(
                    self.random.random(),
                    0.0,
                    -1.0,
                    0.1,
                    11.0,
                    *NULL_AND_NON_FINITE,
                    rate=0.3,
                ),
                "error_type": self.mostly(None, "", "timeout", rate=0.03),
                "logged_at": self.time(),
                "load_test_id": self.mostly(1, None, *range(2, 30), rate=0.3),
                "scenario": self.pick("high", "high", "High", "light", None),
            }
            for key in self.ids(900)
        ]

    def model_files(self) -> list[dict]:
        contents = (None, b"", b"made up to be unreadable")
        return [
            {"file_id": n, "model_path": "", "content": x}
            for n, x in enumerate(contents)
        ]

    network_files = model_files


def write_tables(output_dir: Path, tables: dict[str, list[dict]]) -> str:
    """Write every source table as Parquet. Tables missing from ``tables`` are written empty."""
    for name, ddl in SOURCE_SCHEMAS.items():
        schema = to_arrow_schema(
            StructType.fromDDL(ddl.replace("timestamp", "timestamp_ntz"))
        )
        table = pa.Table.from_pylist(tables.get(name, []), schema)
        pq.write_table(table, output_dir / f"{name}.parquet", store_schema=False)
    return str(output_dir)


def write_edge_case_tables(output_dir: Path, seed: int = 0) -> str:
    """Generate and write edge-case rows for every source table."""
    generator = EdgeCaseTables(seed)
    return write_tables(
        output_dir, {name: getattr(generator, name)() for name in SOURCE_SCHEMAS}
    )


def write_cold_start_tables(output_dir: Path) -> str:
    """Write edge-case tables with no history: one batch, and no tags, labels, codes or versions."""
    overrides = {
        "listing_raw": {"batch_id": 1},
        "encounter_raw": {"batch_id": None},
        "penguin_raw": {"species": None, "study_year": None},
    }
    generator = EdgeCaseTables(seed=1)
    tables = {
        name: [row | overrides.get(name, {}) for row in getattr(generator, name)()[:30]]
        for name in SOURCE_SCHEMAS
        if name not in ("area_codes", "model_versions")
    }
    return write_tables(output_dir, tables)
