"""Generate small synthetic source tables with nulls, ties, duplicates and extreme values.

Values are sampled from short lists to hit boundary conditions and cause key collisions. The data
is skewed: a single customer, invoice, name and job each account for about a third of their table.
"""

from datetime import date, datetime, timedelta
from random import Random

from duebook.schemas import RAW_INVOICES_SCHEMA
from duebook.sources.feeds import FEEDS
from tests.builders import to_json_lines

NAMES = [
    "Alder Ltd",
    "ALDER LTD.",
    "Alder Ltd",
    "Adler Ltd",
    "Birch",
    "Brich",
    "",
    ". ,",
]
NAMES += [
    "Élan",
    "Elan",
    "商会",
    "Cedar & Sons",
    "Cedar & Son",
    "a",
    "Fir",
    "Fig",
    "Hazel Trading",
]
AMOUNTS = [
    "0.00",
    "0.01",
    "-0.50",
    "100.00",
    "100.00",
    "100.00",
    "250.55",
    "99999999999.99",
]
CURRENCIES = ["USD", "USD", "EUR", "EUR", "JPY", "usd", "XXX"]
STATES = [
    "Posted",
    "Posted",
    "Partially Paid",
    "Paid",
    "Written Off",
    "Reversed",
    "paid",
]
EXTRACT_DATES = [
    "2023-12-31",
    "2024-01-31",
    "2024-02-29",
    "2024-06-30",
    "2024-07-01",
    "2024-12-31",
]
JOB_NAMES = [*(feed.job_name for feed in FEEDS), "ledger", "LEDGER", " ledger", ""]
# The first timestamp falls in New York's DST gap, the second in its ambiguous fall-back hour.
TIMESTAMPS = [
    "2024-03-10 02:30:00",
    "2024-11-03 01:30:00",
    "2024-07-01 00:00:00",
    "2023-05-07 00:00:00",
]
TIMESTAMPS += ["2024-10-01 00:00:00", "2024-01-01 00:00:00"]


def generate_messy_tables(seed: int) -> dict[str, list[dict]]:
    generator = _MessyDataGenerator(seed)
    return {
        "raw_invoices": generator.repeated(generator.distinct_invoices(400)),
        "payment_master": generator.repeated([generator.payment() for _ in range(400)]),
        "customer_master": generator.repeated(
            [generator.customer() for _ in range(50)]
        ),
        "agency_rating": generator.repeated([generator.grade() for _ in range(25)]),
        "stage_files": generator.stage_files(),
        "invoice_batches": [generator.batch_row(row_no) for row_no in range(1, 60)],
        "job_runs": [
            generator.run(run_id) for run_id in generator.sample(range(1000), 250)
        ],
        "audit_requests": [generator.request(request_id) for request_id in range(200)],
        "fx_rates": generator.rates(),
    }


class _MessyDataGenerator(Random):
    def skewed(self, values) -> object:
        return values[0] if self.random() < 1 / 3 else self.choice(values)

    def day(self) -> str:
        offset = self.choice(
            [-400, -91, -90, -89, -61, -60, -31, -30, -8, -7, -1, 0, 1, 45]
        )
        return str(date.fromisoformat(self.choice(EXTRACT_DATES)) + timedelta(offset))

    def time(self, fractions: bool = True) -> str:
        seconds = self.choice([-121, -120, -1, 0, 0, 60, 120, 121, 3600, 7 * 86400])
        micros = self.choice([0, 0, 1, 500_000]) if fractions else 0
        return str(
            datetime.fromisoformat(self.choice(TIMESTAMPS))
            + timedelta(0, seconds, micros)
        )

    def with_nulls(self, required: dict, **nullable: object) -> dict:
        return required | {
            k: None if self.random() < 0.1 else v for k, v in nullable.items()
        }

    def repeated(self, rows: list[dict]) -> list[dict]:
        rows = rows + self.choices(rows, k=len(rows) // 5)
        return self.sample(rows, len(rows))

    def invoice(self) -> dict:
        generators_by_type = {
            "date": self.day,
            "decimal(18,2)": lambda: self.choice(AMOUNTS),
        }
        values = {
            name: generators_by_type[dtype]()
            for name, dtype in RAW_INVOICES_SCHEMA.items()
            if dtype in generators_by_type
        }
        del values["as_of_date"]
        prefix = self.choice(["A-", "A-", "A-00", "A-B-", "-", "A", "A-" + "9" * 17])
        return self.with_nulls(
            {
                "record_number": self.skewed(range(-5, 120)),
                "as_of_date": self.choice(EXTRACT_DATES),
                "when_modified": self.time(fractions=False),
            },
            created_at_entity_id=self.choice(["E1", "E2"]),
            customer_id=self.skewed(range(1, 5)) ** 3,
            invoice_number=f"{prefix}{self.randrange(30)}",
            reference_number=self.choice(["PO-1", " po-1 ", "PO-É", "po-é"]),
            description=self.choice(["", "two\nlines", 'a "quoted" 1.500']),
            state=self.choice(STATES),
            base_currency=self.choice(CURRENCIES),
            transaction_currency=self.choice(CURRENCIES),
            **values,
        )

    def distinct_invoices(self, count: int) -> list[dict]:
        rows = [self.invoice() for _ in range(count)]
        duplicate_invoices = [
            row | {"record_number": 200 + n} for n, row in enumerate(rows[:20] * 2)
        ]
        versions = {
            (row["record_number"], row["as_of_date"], row["when_modified"]): row
            for row in rows + duplicate_invoices
        }
        return list(versions.values())

    def payment(self) -> dict:
        return self.with_nulls(
            {
                "payment_id": self.skewed(range(150)),
                "entered_at": self.time(fractions=False),
            },
            customerid=self.skewed(range(1, 45)),
            customername=self.choice(NAMES) if self.random() < 0.03 else "",
            inv_age=self.choice([-2_147_483_648, 0, 29, 30, 31, 45, 2_147_483_647]),
            term_days=self.choice([0, 30, 30, 60]),
            transaction_amount_in_usd=self.choice(AMOUNTS),
            age_weighted_amount=self.choice(AMOUNTS),
            term_weighted_amount=self.choice(AMOUNTS),
            before_due=self.choice([0, 1, 2]),
            payment_date=self.day(),
        )

    def customer(self) -> dict:
        return self.with_nulls(
            {},
            customer_id=self.skewed(range(1, 25)),
            customer_name=self.skewed(NAMES),
            region=self.choice(["East", "West"]),
            sub_region=self.choice(["Coast", "Inland"]),
            country=self.choice(["Avrenia", "AVRENIA", "Zorvenia"]),
            parent_id=self.randrange(1, 25),
        )

    def grade(self) -> dict:
        rating = self.choice(["AAA", "A", "BB", "CCC", "bb", " A", "NR"])
        name = self.skewed(NAMES[::2])
        return self.with_nulls(
            {}, customer_name=name, rating=rating, rated_on=self.day()
        )

    def run(self, run_id: int) -> dict:
        return self.with_nulls(
            {
                "run_id": run_id,
                "job_name": self.skewed(JOB_NAMES),
                "logical_date": self.time(),
            },
            state=self.choice(
                ["success", "success", "failed", "failed", "running", "Success"]
            ),
            start_date=self.time(),
            end_date=self.time(),
        )

    def request(self, request_id: int) -> dict:
        row_count = self.choice(
            [0, 1, 10, 10, 10, 100, 101, "None", "9" * 15, "9" * 16]
        )
        return self.with_nulls(
            {"request_id": request_id, "requested_at": self.time()},
            dag_id=self.skewed([*JOB_NAMES, "unknown"]),
            source_table="S3",
            dest_table="AR_DETAILS",
            description=f"AR data json file load - {row_count}rows",
        )

    def rates(self) -> list[dict]:
        return [
            {
                "currency": code,
                "rate_date": day,
                "usd_rate": self.choice(["0", "0.5", "1.234567"]),
            }
            for code in ("EUR", "JPY", "USD")
            for day in sorted({self.day() for _ in range(8)})
        ]

    def batch_row(self, row_no: int) -> dict:
        row = self.invoice()
        cells = [
            None if row.get(name) is None else str(row[name])
            for name in RAW_INVOICES_SCHEMA
        ]
        if self.random() < 0.2:
            cells[self.randrange(25)] = self.choice(
                ["", " 1", "1.234", "2023-02-29", "9" * 19]
            )
        cells = self.choice([cells] * 20 + [cells[1:], [*cells, None], None])
        return {"batch_id": self.skewed(range(25)), "row_no": row_no, "cells": cells}

    def stage_files(self) -> list[dict]:
        factories_by_prefix = {
            "ar_details_": self.invoice,
            "customer_details_": lambda: self.customer()
            | {"when_modified": self.time(False)},
            "PAYMENT_DETAILS_": lambda: self.payment() | {"applied": self.applied()},
        }
        contents = {"ar_details_/customer_details_.json": self.content(self.customer)}
        for prefix, make_record in factories_by_prefix.items():
            duplicate_content = self.content(make_record)
            contents |= {
                f"{prefix}1.json": duplicate_content,
                f"{prefix}1 again.json": duplicate_content,
                f"eu+uk/{prefix}100%25/é.json": self.content(make_record).replace(
                    "\n", "\r\n"
                ),
                f"{prefix}sound.json": to_json_lines(
                    make_record(), make_record()
                ).rstrip(),
                f"{prefix}empty.json": "",
                f"{prefix}blank.json": " \t\n",
                f"{prefix}2_json": duplicate_content,
                f"{prefix.swapcase()}3.json": "not JSON",
            }
        return [
            {
                "file_path": path,
                "content": content,
                "last_modified": self.time(fractions=False),
            }
            for path, content in contents.items()
        ]

    def applied(self) -> list[dict]:
        return [
            self.with_nulls(
                {}, record_number=self.skewed(range(-5, 120)), amount=amount
            )
            for amount in self.choices(AMOUNTS, k=self.randrange(3))
        ]

    def content(self, make_record) -> str:
        uppercase_key_record = {
            name.upper(): value for name, value in make_record().items()
        }
        edge_case_lines = [
            "",
            " \t",
            "null",
            "7",
            "{}",
            '{"cut',
            "plain text",
            '{"a":1} {"a":2}',
        ]
        type_mismatch_record = {
            name: self.choice([value, "n/a", True, [1]])
            for name, value in make_record().items()
        }
        lines = [
            *edge_case_lines,
            uppercase_key_record,
            type_mismatch_record,
            [make_record(), 3, [make_record()]],
        ]
        lines += [make_record() for _ in range(30)]
        return to_json_lines(*self.sample(lines, len(lines)))
