"""Generate a small synthetic dataset with frequent data quality issues of every kind.

Names and values are drawn from short lists to produce collisions, duplicates, and case or whitespace variants.
"""

from __future__ import annotations

import json
import random
from decimal import Decimal
from itertools import product
from pathlib import Path

from keyscout.schemas import RELATIONSHIP_KEY, TABLE_KEY
from tests.support import utc_day, entry, record, write_inputs, write_rows

DATABASES = ["shop", "Shop", "HubCore"]
SCHEMAS = ["sales", "telemetry"]
TABLES = ["Ticket", "ticket", "ScanType", "TagCode", "倉庫", "O'Neil.x", "😀", "Ａ"]
COLUMNS = [
    "Id",
    "_id",
    "TicketId",
    "ticket_id",
    "OldTicketId",
    "ScanTypeId",
    "UUID",
    "Name",
    "name",
    "TagCodeId ",
]
VALUES = [
    None,
    "",
    " 1",
    "01",
    "+1",
    "-1",
    "a",
    "A",
    "😀",
    "Ａ",
    "1\n",
    "9" * 19,
    "63",
    "64",
    *"0112233",
]
COUNTS = [None, 0, 1, 7, 49, 9_999, 10_000, 99_999, 100_000, 1_000_000]
RAW_COUNTS = [
    None,
    "",
    "nan",
    "7",
    " 7 ",
    "7.00",
    "+7",
    "7.",
    "7.5",
    "\t7",
    "1,204",
    "0",
    "-3",
    "14",
    "9" * 19,
    "٧",
]
PAYLOADS = [
    None,
    None,
    "",
    " ",
    ",",
    "Name",
    "name",
    " Name ,UUID",
    "UUID,Name,Name",
    "Nope",
    "Name\t",
]
BROKEN_CONFIGS = [
    None,
    "",
    "[]",
    "7",
    '"x"',
    "null",
    "{",
    "{}",
    '{"table_name": "Ticket"} x',
    "{'table_name': 'T'}",
]
ALL_TABLES = list(product(DATABASES, SCHEMAS, TABLES))
ALL_COLUMNS = list(product(DATABASES, SCHEMAS, TABLES, COLUMNS))

SHIPMENTS_SCHEMA = (
    "shipment_id BIGINT, haulier_id BIGINT, trailer_type_id BIGINT, rebooked_from_id BIGINT, voyage_id BIGINT, "
    "leg_id BIGINT, zone_id BIGINT, old_system_id BIGINT, tag_uuid STRING, was_paid BOOLEAN, "
    "winning_bid DECIMAL(12,2), remark STRING"
)
HAULIERS_SCHEMA = (
    "haulier_id BIGINT, trailer_type_id BIGINT, licence_id STRING, haulier_name STRING"
)
TRAILER_TYPES = (
    "trailer_type_id BIGINT, axle_class_id BIGINT, short_code STRING, caption STRING"
)


def write_freight_tables(
    data_dir: Path, shipments=(), hauliers=(), trailer_types=()
) -> None:
    """Write the three typed freight tables as Parquet files."""
    write_rows(data_dir / "shipments.parquet", shipments, SHIPMENTS_SCHEMA)
    write_rows(data_dir / "hauliers.parquet", hauliers, HAULIERS_SCHEMA)
    write_rows(data_dir / "trailer_types.parquet", trailer_types, TRAILER_TYPES)


class _RandomRowGenerator(random.Random):
    """Generate random rows for each input table."""

    def some(self, items, fraction):
        return [item for item in items if self.random() < fraction]

    def with_repeats(self, rows):
        rows = rows + self.some(rows, 0.15)
        return self.sample(rows, len(rows))

    def blurred(self, name):
        return self.choice([name] * 25 + [None, name.upper()])

    def feed(self):
        fields = {"sink": {"table_name": "raw"}}
        for field, name in zip(TABLE_KEY, self.choice(ALL_TABLES)):
            fields[field] = self.choice(
                [name] * 12
                + [f"\xa0{name}\t\n", name.upper(), None, "", 7, True, [name], "[x"]
            )
        config = json.dumps(fields, indent=self.choice([None, 1]))
        if self.random() < 0.15:
            config = self.choice(BROKEN_CONFIGS)
        return (
            self.blurred("sqlserver"),
            self.blurred("extraction"),
            config,
            self.choice([True, False, None]),
        )

    def record(self, record_id, table_key, cells):
        database, schema, table = table_key
        extracted_day = self.choice([0, 1, 1.5, 58.99, 59, 70])
        created_day = self.choice([None, 0, 0.5])
        return record(
            record_id, table, cells, extracted_day, created_day, schema, database
        )

    def records(self):
        """Yield records with random cells, then records for three duplicate or near-duplicate tables."""
        for record_id in range(-50, 450):
            cells = [
                (self.choice([*COLUMNS, None]), self.choice(VALUES))
                for _ in range(self.randrange(9))
            ]
            yield self.record(
                record_id,
                self.choice(ALL_TABLES[5:]),
                self.choice([cells] * 8 + [None, [None, *cells]]),
            )
        for record_id, (table_key, code) in enumerate(
            product(ALL_TABLES[:3], "01"), start=900
        ):
            yield self.record(
                record_id, table_key, {"Name": self.choice("x" * 9 + "y"), "UUID": code}
            )

    def stored_row(self):
        metrics = (
            self.choice([0, 0, 0, 1, 1, None, 2]),
            self.choice(COUNTS),
            self.choice(COUNTS[:5]),
        )
        return *self.choice(ALL_COLUMNS), *metrics, utc_day(self.choice([-9, 99]))

    def staged_rows(self):
        for column in self.some(ALL_COLUMNS, 0.4):
            for _ in range(self.choice([1, 2, 6])):
                metrics = map(
                    self.choice,
                    (["1", "1.0", "0", "True"], RAW_COUNTS, ["7", "14", "nan"]),
                )
                yield *map(self.blurred, column), *metrics, utc_day(
                    7 * self.randrange(6)
                )

    def entries(self):
        for _ in range(200):
            names = map(
                self.blurred,
                self.choice(ALL_COLUMNS[::3]) + self.choice(ALL_COLUMNS[::14]),
            )
            relationship = dict(zip(RELATIONSHIP_KEY, names))
            for _ in range(self.choice([1, 1, 3])):
                yield entry(
                    **relationship,
                    payload=self.choice(PAYLOADS),
                    row_count=self.choice(COUNTS[:7]),
                    created_at=self.choice([None, utc_day(1)]),
                    updated_at=self.choice([None, utc_day(1), utc_day(2)]),
                )

    def shipments(self):
        """Yield rows where (voyage_id, leg_id) is a composite key and voyage_id functionally determines zone_id."""
        ids = [-(2**63), 2**63 - 1, *range(-5, 60)]
        for index, shipment_id in enumerate(ids):
            foreign_keys = map(
                self.choice,
                ([None, 1, 1, 2, 99], [None, 0, 1, 2], [None, None, 777, *ids[::3]]),
            )
            attributes = map(
                self.choice,
                (VALUES, [None, True, False], [None, Decimal("1.50"), Decimal(-1)]),
            )
            yield shipment_id, *foreign_keys, index // 4, index % 4, index // 8 or None, None, *attributes, ""


def write_edge_case_inputs(data_dir: Path, seed: int = 0) -> str:
    """Write all input tables and return the directory path."""
    rng = _RandomRowGenerator(seed)
    hauliers = [
        (n, *map(rng.choice, ([None, 1], [None, "a", "A", "a "], [None, "Firm"])))
        for n in range(12)
    ]
    write_freight_tables(
        data_dir,
        rng.shipments(),
        hauliers,
        [(1, 1, "BOX", None), (2, None, "TANK", "Tanker")],
    )
    columns = rng.some(ALL_COLUMNS, 0.7)
    partitions = rng.some(product(ALL_TABLES, range(3), range(2)), 0.4)
    constraint_columns = rng.some(product(ALL_COLUMNS[20:], ["PK", "PK2", "UQ"]), 0.07)
    return write_inputs(
        data_dir,
        registry=rng.with_repeats([rng.feed() for _ in range(250)]),
        allowed_databases=[("shop",), ("HubCore",), ("gone",)],
        catalog_columns=[
            (*column, rng.randint(1, 3), rng.choice(["int", "varchar"]), True)
            for column in columns
        ],
        key_constraints=[
            (*column, name, name[:2], 1) for column, name in constraint_columns
        ],
        partition_stats=[
            (*table_key, index, part, rng.choice(COUNTS[:7]))
            for table_key, index, part in partitions
        ],
        source_records=rng.with_repeats(list(rng.records())),
        stored_profile=rng.with_repeats([rng.stored_row() for _ in range(330)]),
        staged_profiles=rng.with_repeats(list(rng.staged_rows())),
        relationships=rng.with_repeats(list(rng.entries())),
    )
