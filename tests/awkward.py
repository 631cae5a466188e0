"""Schema-valid edge-case data for a small retail chain. All data is synthetic, including the malformed text.

Values are sampled from short lists, so ties, duplicates, overlaps and boundary values are frequent. The data
is skewed, with a third of the rows in one series, and the calendar has gaps and nulls.
"""

from __future__ import annotations

import json
import random
from datetime import datetime, time, timedelta

from shelfcast.sources import schemas
from shelfcast.sources.schemas import TableSpec
from tests.building import make_calendar_rows, day, days, make_staged_rows

STORES = [
    *((f"S{number}", "Shop", "North", "Metro", "2020-01-01") for number in range(1, 6)),
    *((f"S{number}", None, "South", None, None) for number in range(6, 9)),
    ("S9", "Outpost", "north ", "Rural", None),
    ("S10", "Nowhere", None, None, None),
    ("S11", "Elsewhere", None, None, None),
    ("S12", "Not open yet", "West", None, None),
]
SKUS = [
    ("K1", "Plain", "Food", "Tins", "1.2345", "2.5"),
    ("K'2", 'Has "quotes",\nand a break', "food ", None, "4", "3.333"),
    ("K/3-É", None, None, None, None, "0.99"),
    ("K4", "", "Food", "Jars", "0.5", None),
    ("k4", "Differs by case", "Home", None, "0", "10.05"),
]
GRANTS = [
    ("admin", "ROLE", "dataeng"),
    ("dataeng", "ROLE", "planner"),
    ("planner", "ROLE", "viewer"),
    ("user_02", "ROLE", "ring_a"),
    ("ring_a", "ROLE", "ring_b"),
    ("ring_b", "ROLE", "ring_a"),
    ("ring_b", "ROLE", "admin"),
    ("ring_b", "ROLE", "desk_a"),
    ("desk_a", "ROLE", "desk_a"),
    ("desk_a", "REGION", "North"),
    ("desk_a", "REGION", "North"),
    ("desk_a", "role", "planner"),
    ("desk_a", "REGION", "planner"),
    ("desk_a", "REGION", None),
    ("viewer", "REGION", "West"),
    ("viewer", None, "South"),
    (None, "REGION", "South"),
]
SALES_LINES = [
    "txn_ts,store_id,sku_id,qty,revenue",
    "2025-02-08 10:00:00,S1,K1,2,5.00",
    '"2025-02-09 23:59:59"," S2 ","K""9","1.0005","-0.005"',
    "2025-02-30 10:00:00,S1,K1,2,5.00",
    "2025-02-08 10:00:00,S1,K1,1e3,5.00",
    "2025-02-08 10:00:00,S1,K1,1000000000,5.00",
    '2025-02-08 10:00:00,S1,K1,2,"5.0',
    ",,,,",
    "   ",
    "txn_ts,store_id,sku_id,qty,revenue",
]
STOCK_LINES = [
    '{"as_of_date":"2025-02-08","store_id":" S1","sku_id":"K1","on_hand":1.5e1,"more":[1]}',
    '{"as_of_date":"2025-02-09","store_id":"S2","sku_id":"K1","on_hand":0,"on_order":null}',
    '{"as_of_date":"2025-2-8"}',
    '{"store_id":7}',
    '{"on_hand":"3"}',
    '{"on_hand":3} and more',
    '[{"on_hand":3}]',
    "{}",
]
ORDER_LINES = [
    '{"po_id":"P1","store_id":"S1","promised_date":"2025-02-12","lines":[{"sku_id":"K1","ordered_qty":6},{}]}',
    '{"po_id":"P2","lines":[{"sku_id":"K1"},null]}',
    '{"po_id":"P3","lines":{"sku_id":"K1"}}',
    '{"po_id":"P4","lines":[]}',
    '{"po_id":"P5","lines":[{"sku_id":"K1"},{"shipped_date":"2025-02-31"}]}',
]
SKU_LINES = [
    '{"sku_id":"K1","sku_name":"Plain","category":"Food","subcategory":"Tins","unit_cost":1.2345,"unit_price":2.5}',
    '{"sku_id":" K4 ","sku_name":" padded "}',
    '{"sku_id":"K5","unit_price":1}',
    '{"sku_id":"K5","unit_price":2}',
    '{"sku_id":"K5","unit_price":"three"}',
    '{"sku_id":"  "}',
]
TESTS = [
    ("returns", "WARNING", "select * from fact_sales_raw where qty < 0"),
    ("keys", "ERROR", "select sku_id from dim_sku group by 1 having count(*) > 1"),
    ("draft", "ERROR", None),
]


class _RandomRowGenerator(random.Random):
    DAYS = days("2024-09-20", "2025-02-03")

    def pick(self, *options):
        return self.choice(options)

    def day(self):
        return self.choice(self.DAYS if self.random() < 0.8 else self.DAYS[-14:])

    def mostly(self, value):
        return value if self.random() < 0.96 else None

    def series(self) -> tuple:
        if self.random() < 1 / 3:
            return "S1", "K1"
        if self.random() < 0.1:
            return self.pick(None, "", " S1", "s2", "S99", "S1"), self.pick(
                None, "K1", "K1 ", "k/3-é", "K99"
            )
        return self.choice(STORES[:-1])[0], self.choice(SKUS + SKUS[:2])[0]

    def loaded_at(self, event_date) -> datetime:
        return datetime.combine(event_date, time.min) + timedelta(
            hours=self.pick(-30, 12, 24, 24, 24, 71, 72, 500)
        )

    def sale(self) -> tuple:
        d = self.day()
        txn_ts = datetime.combine(d, self.pick(time.min, time(12), time.max))
        qty = self.pick(1, 1, 1, 2, 3, 0, -1, "0.125", 40)
        revenue = self.pick("2.5", "0.01", "-2.5", 100)
        return (
            self.mostly(txn_ts),
            *self.series(),
            self.mostly(qty),
            self.mostly(revenue),
            self.loaded_at(d),
        )

    def snapshot(self) -> tuple:
        d = self.day()
        on_hand = self.pick(0, 0, -2, 1, 3, 7, "10.5", 90, 400)
        on_order = self.pick(0, 0, 6, -300, 50)
        return (
            self.mostly(d),
            *self.series(),
            self.mostly(on_hand),
            self.mostly(on_order),
            self.loaded_at(d),
        )

    def order_state(self) -> tuple:
        d = self.day()
        promised, shipped, delivered = (
            d + timedelta(self.pick(0, 1, 2, 9)) for _ in range(3)
        )
        ordered_qty = self.mostly(self.pick(6, 6, 12, 0, -1))
        shipped_qty = self.mostly(self.pick(6, 6, 12, 0, -1))
        line_key = self.mostly(f"P{self.randrange(150)}"), *self.series()
        state = (
            ordered_qty,
            self.mostly(promised),
            shipped_qty,
            self.mostly(shipped),
            self.pick(delivered, delivered, None),
        )
        return *line_key, *state, self.loaded_at(d.replace(day=1))

    def promotion(self) -> tuple:
        d = self.day()
        end = d + timedelta(self.pick(0, 1, 3, 3, 10, 10, 10, -2, 27000))
        lift = self.mostly(self.pick("1.5", 2, 0, "-1.2"))
        return (
            self.mostly(d),
            self.mostly(end),
            *self.series(),
            self.pick("Bundle", "", None),
            lift,
            self.loaded_at(d),
        )

    def registry_entry(self) -> tuple:
        updated_at = self.pick(
            "2024-12-31 23:59:59", "2025-01-01 00:00:00", "2025-06-01 00:00:00", None
        )
        return (
            *self.series(),
            self.pick("elsewhere/a.bin", None),
            self.pick("2024-01-01 00:00:00", None),
            updated_at,
        )

    def answer(self, plan_id: int) -> tuple:
        plan = {
            "action": self.pick(
                "reorder", "reorder", " PRICE ", "exposure", "transfer", "delist", 3
            ),
            "qty": self.pick(4, 4, 4, 7, 100, 0.0004, "4", 1e9),
            "est_cost": self.pick(5, 12, 20, 20.01, -0.004, -1),
            "est_impact": self.mostly(self.pick(0, 30.125)),
        }
        text = json.dumps(plan)
        response = self.pick(
            *[text] * 8, f"\n {text}\t", f"```{text}```", text[:-1], text + text, None
        )
        return plan_id, *self.series(), self.loaded_at(self.day()), response

    def report(self, report_id: int) -> tuple:
        d = self.day()
        status = self.pick("accepted", "done", "done", "cancelled", None)
        metrics = self.mostly(self.pick(4, 0)), self.mostly(self.pick(0, "1.5"))
        return (
            report_id,
            self.mostly(self.randrange(620)),
            status,
            self.mostly(d),
            *metrics,
            self.loaded_at(d),
        )

    def reply(self, reply_id: int) -> tuple:
        _, *series, _, response = self.answer(reply_id)
        return (
            reply_id,
            self.mostly(self.pick("2025-01-30", "2025-01-31")),
            *series,
            response,
        )


def generate_edge_case_tables(seed: int = 7) -> dict[TableSpec, list[tuple]]:
    rng = _RandomRowGenerator(seed)
    gaps = {day("2024-10-15"), day("2024-12-27"), day("2025-01-06"), day("2025-01-07")}
    holidays = [day("2024-11-20"), day("2024-12-25"), day("2025-01-20")]
    calendar = make_calendar_rows(
        [d for d in days("2024-09-25", "2025-01-31") if d not in gaps], holidays
    )
    calendar[40] = (calendar[40][0], *[None] * 8)
    return {
        schemas.STORES: STORES,
        schemas.SKUS: SKUS,
        schemas.CALENDAR: calendar,
        schemas.SALES: [rng.sale() for _ in range(6000)],
        schemas.SNAPSHOTS: [rng.snapshot() for _ in range(4000)],
        schemas.ORDERS: [rng.order_state() for _ in range(900)],
        schemas.PROMOTIONS: [
            row for _ in range(90) for row in [rng.promotion()] * rng.pick(1, 1, 2)
        ],
        schemas.REGISTRY: [rng.registry_entry() for _ in range(60)],
        schemas.PLAN_ANSWERS: [rng.answer(plan_id) for plan_id in range(600)],
        schemas.GRANTS: GRANTS,
        schemas.DATA_TESTS: TESTS,
        schemas.STAGED_LINES: [
            *make_staged_rows(
                "sales", "sales/b.csv", SALES_LINES, "2025-02-09 01:00:00"
            ),
            *make_staged_rows(
                "sales", "sales/a_again.csv", SALES_LINES, "2025-02-10 01:00:00"
            ),
            *make_staged_rows(
                "sales", "sales/reversed.csv", SALES_LINES[::-1], "2025-02-10 01:00:00"
            ),
            *make_staged_rows(
                "inventory", "inventory/a.json", STOCK_LINES, "2025-02-09 12:00:00"
            ),
            *make_staged_rows(
                "inventory", "inventory/B.json", STOCK_LINES, "2025-02-09 12:00:00"
            ),
            *make_staged_rows("po", "po/a.json", ORDER_LINES, "2025-02-10 02:00:00"),
            *make_staged_rows("sku", "sku/a.json", SKU_LINES, "2025-02-10 02:00:00"),
            *make_staged_rows(
                "sku", "sku/z_older.json", SKU_LINES[::-1], "2025-02-09 02:00:00"
            ),
            *make_staged_rows(
                "weather", "weather/a.txt", ["rain"], "2025-02-09 02:00:00"
            ),
        ],
        schemas.EXECUTIONS: [rng.report(report_id) for report_id in range(700)],
        schemas.REPLIES: [rng.reply(reply_id) for reply_id in range(300)],
    }
