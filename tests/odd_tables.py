"""Random input tables that cover the edge cases allowed in the data. All content is synthetic.

Values come from small pools, so ties, duplicates and boundary cases are frequent. The data is
skewed: one part accounts for a third of the jobs, orders and requests.
"""

import random
from datetime import datetime, timedelta

from quotewright.functions.money import COST_BUCKETS

HOT_PART = "HOT-1"
PARTS = [
    *(f"P-{number:02d}" for number in range(36)),
    *(
        "NA",
        "0047",
        "47",
        " P-01",
        "",
        "O'X/2",
        '3/8"-HEX,ZN',
        "Ø18-HÜLSE",
        "P.01",
        "---",
    ),
]
UNKNOWN_PARTS = ["P-1", "P-011", "Q-01", "P01", "HOT1", "HTO-1", "...", "ZZZZ"]
REVISIONS = ["01", "01", "01", "02", "002", "A", ""]
CUSTOMERS = ["0001", "0001", "0002", "0003", "001", ""]
STATUSES = ["CLOSED"] * 6 + ["RELEASED"] * 2 + ["OPEN", "CANCELLED", " CLOSED"]
QUANTITIES = [1, 1, 2, 3, 7, 10, 100, 1000, "2.5", "0.5", "9.99999", 0, -1, "-2.5"]
AMOUNTS = [
    0,
    100,
    100,
    80,
    "0.004",
    "0.015",
    "2.675",
    "1716.12",
    "33333.33333",
    900000,
    -50,
]
WORDS = "shaft plate cover steel brass left right plain 10mm 20mm".split()
TEXTS = [
    "",
    "  ",
    'a "quoted", text',
    "two\r\nlines\rand\nmore",
    "<b> & \\ \t\x07",
    " 洗浄 ",
]
TIMESTAMPS = [
    *(
        "2018-11-04",
        "2019-07-01",
        "2020-06-30 23:59:59.999999",
        "2020-07-01",
        "2021-05-23",
    ),
    *(
        "2020-07-01 00:00:00.000001",
        "2022-12-31 23:59:59",
        "2023-07-02",
        "2024-02-29 12:00",
    ),
    *(
        "2024-07-01",
        "2024-10-03",
        "2025-01-01",
        "2025-04-01",
        "2025-07-01",
        "2026-02-01",
    ),
]


def generate_tables(seed: int) -> dict[str, list[dict]]:
    """Generate all input tables deterministically from the seed."""
    generator = _RowGenerator(seed)
    jobs = [generator.job(number) for number in range(900)]
    lines = [
        generator.order_line(order, line)
        for order in range(260)
        for line in range(order % 5)
    ]
    return {
        "rfq": [
            generator.request(number) for number in generator.sample(range(2000), 300)
        ],
        "rfq_files": [],
        "inmast": [generator.item(*key) for key in generator.item_keys()],
        "inmast_changes": generator.with_copies(
            [generator.cost_entry(number) for number in range(400)]
        ),
        "inboms": generator.with_copies(generator.positions()),
        "jomast": jobs[:860],
        "jopact": [job for job in jobs if generator.random() < 0.9],
        "job_changes": generator.with_copies(
            [generator.job_change(number) for number in range(300)]
        ),
        "somast": [generator.order(number) for number in range(250)],
        "soitem": [line for line in lines if generator.random() < 0.95],
        "sorels": generator.with_copies(
            [generator.release(line) for line in generator.choices(lines, k=1200)]
        ),
        "draft_boms": generator.with_copies(generator.positions()[:15]),
    }


class _RowGenerator(random.Random):
    def maybe(self, pool, nulls=0.06):
        return None if self.random() < nulls else self.choice(pool)

    def spelled(self, code):
        return (
            code
            if code is None
            else self.choice([code, code, code.lower(), f"{code}  "])
        )

    def part(self, nulls=0.03):
        return self.spelled(
            HOT_PART if self.random() < 1 / 3 else self.maybe(PARTS, nulls)
        )

    def moment(self, nulls=0.04):
        text = self.maybe(TIMESTAMPS, nulls)
        offset = timedelta(days=self.choice([0, 0, 0, 1, 90, 91, -self.randrange(400)]))
        return text and datetime.fromisoformat(text) + offset

    def description(self):
        phrase = " ".join(self.sample(WORDS, self.randint(2, 6)))
        return self.maybe([phrase, phrase.upper(), self.choice(TEXTS)])

    def with_copies(self, rows):
        rows = rows + self.sample(rows, len(rows) // 10)
        return self.sample(rows, len(rows))

    def item_keys(self):
        facilities = ["Default", "Default", "DEFAULT ", "Annex"]
        keys = [
            (
                self.spelled(part),
                self.spelled(self.choice(REVISIONS)),
                self.choice(facilities),
            )
            for part in [HOT_PART, *PARTS[3:]] * 3
        ]
        return dict.fromkeys(keys)

    def item(self, part, revision, facility):
        amount_columns = (
            "base_price",
            "standard_cost",
            "unit_labor",
            "unit_material",
            "unit_overhead",
        )
        return {
            "part_number": part,
            "revision": revision,
            "facility": facility,
            "description": self.description(),
            "purchased": self.maybe(["N"] * 10 + ["n ", "y"]),
            **{name: self.maybe(AMOUNTS) for name in amount_columns},
            **{
                name: self.maybe(QUANTITIES)
                for name in ("on_hand", "on_order", "booked")
            },
        }

    def cost_entry(self, change_id):
        return {
            "change_id": change_id,
            "changed_at": self.moment(nulls=0),
            "part_number": self.part(nulls=0),
            "revision": self.spelled(self.choice(REVISIONS)),
            "facility": self.choice(["Default", "default ", "Annex"]),
            "standard_cost": self.maybe([10, 10, 20, "0.00005"], nulls=0.2),
        }

    def positions(self):
        edges = [sorted(self.sample(range(4, len(PARTS)), 2)) for _ in range(70)]
        cyclic_subgraph = [(0, 1), (1, 2), (2, 1), (2, 3), (3, 3), (3, 20)]
        return [
            {
                "parent": self.spelled(PARTS[parent]),
                "parent_rev": "01" if parent < 4 else self.choice(REVISIONS[:5]),
                "component": self.spelled(PARTS[component]),
                "component_rev": "01 " if parent < 4 else self.choice(REVISIONS[:4]),
                "quantity": self.maybe([1, 2, 3, "0.33333", "1.5", 0]),
            }
            for parent, component in edges + edges[:15] + cyclic_subgraph
        ]

    def job(self, job_no):
        return {
            "job_no": f"{job_no:05d}",
            "part_number": self.part(),
            "revision": self.spelled(self.maybe(REVISIONS)),
            "status": self.spelled(self.maybe(STATUSES)),
            "quantity": self.maybe(QUANTITIES),
            "customer_no": self.maybe(CUSTOMERS),
            "released_at": self.moment(),
            "due_at": self.moment(),
            **{bucket: self.maybe(AMOUNTS[:8], nulls=0.02) for bucket in COST_BUCKETS},
            "other": self.maybe([0, 0, 0, -500]),
        }

    def job_change(self, change_id):
        job = self.job(self.randrange(760, 900))
        op = self.choice("IUUUD")
        if self.random() < 0.1:
            job |= dict.fromkeys(COST_BUCKETS)
        timestamps = {
            "changed_at": self.moment(nulls=0),
            "sent_at": self.moment(nulls=0),
        }
        payload = {"job_no": job["job_no"]} if op == "D" and change_id % 2 else job
        return {"change_id": change_id, "op": op, **timestamps, **payload}

    def order(self, order_no):
        return {
            "order_no": f"{order_no:05d}" if order_no != 4 else "",
            "customer_no": self.maybe(CUSTOMERS),
            "customer_name": self.maybe(["Acme", "ACME Ltd ", ""], nulls=0.2),
            "ordered_at": self.moment(),
        }

    def order_line(self, order_no, line_no):
        return {
            "order_no": f"{order_no:05d}" if order_no != 4 else "",
            "order_line": f"{line_no:03d}",
            "part_number": self.part(),
            "revision": self.spelled(self.maybe(REVISIONS)),
            "status": self.spelled(self.maybe(STATUSES)),
            "quantity": self.maybe(QUANTITIES),
            "line_price": self.maybe(AMOUNTS),
        }

    def release(self, line):
        release_no = self.choice(["000", "000", "001", "010", "9"])
        return line | {
            "release_no": release_no,
            "amount": self.maybe(AMOUNTS, nulls=0.1),
        }

    def request(self, line_no):
        return {
            "line_no": line_no,
            "quote_no": self.randrange(60),
            "customer_no": self.maybe(CUSTOMERS),
            "received_at": self.moment(nulls=0),
            "part_number": (
                self.part() if self.random() < 0.9 else self.choice(UNKNOWN_PARTS)
            ),
            "revision": self.spelled(self.maybe(REVISIONS, nulls=0.2)),
            "quantity": self.maybe(QUANTITIES),
            "description": self.description(),
        }
