"""A small marketplace dataset covering data skew and edge cases.

One seller, listing, phone, photo and text each account for about a third of their rows. Timestamps tie and arrive
out of order, values fall exactly on thresholds, and messages are duplicated, dropped, truncated and mistyped.
All data, including the corrupted text and the tokens, is synthetic.
"""

import base64
import json
import random
from collections import Counter
from datetime import datetime, timedelta
from decimal import Decimal

from stallwatch import rules, schemas
from stallwatch.functions.times import to_epoch_ms
from tests.rows import START, make_change_event, format_iso_timestamp

WORDS = "oak pine wide calm deep roof door lamp seat tyre 12 7 300 café".split()
LOCATIONS = [
    "Old Town",
    "old town",
    " Quay ",
    "Léssin",
    'The "Docks", East',
    "Two\nLines",
    "Back\\slash",
    "",
]
CATEGORY_PAIRS = [
    ("property", "flat"),
    ("car", "van"),
    ("car", "van"),
    ("car", "VAN"),
    ("classified", "tools"),
    ("boat", ""),
]
EDGE_CASE_TEXTS = [
    "",
    "!!!",
    "明亮 рядом",
    "one",
    "two words",
    "İstanbul Kelvin straße\tx\ny",
    "word " * 1100,
]
PRICES = [399.99, 400, 400.01, 1000, 1000, 1000, 1100.5, 950, 3000, 3000.01, 20]
CLOCK_SKEW_SECONDS = [-600, -600.000001, -3000, -3600, -9000, 3000, 3600]
STOCK_PHOTO_HASH = -(2**63) + 0x1234_5678_9ABC
MISTYPED_VALUES = [None, "12", 1.5, True, [1], {"a": 1}, "", 2**70]
UNCASTABLE_VALUES = [None, "twelve", [1], {"a": 1}, ""]
NON_OBJECT_PAYLOADS = [
    "",
    " ",
    "null",
    "7",
    '"text"',
    "[{}]",
    "gateway down",
    "{'op': 'c'}",
    '{"op": "c"} x',
    "{}{}",
    "{},{}",
]


class MarketplaceGenerator:
    """Generates the tables of a random dataset from a seed."""

    def __init__(self, seed: int):
        self.random = random.Random(seed)
        self.copied_text = self._words(30)

    def tables(self) -> dict[str, list[tuple]]:
        """Generate all tables, with rows in random order."""
        lake, backlog = self._lake(), self._backlog()
        risk_events = self._risk_events()
        tables = {
            "topic_messages": backlog,
            "raw_lake": lake,
            "offset_snapshots": self._snapshots(),
            "cloud_deliveries": [
                self._delivery(delivery_id) for delivery_id in range(80)
            ],
            "sellers": [
                tuple(self._seller(seller_id, START).values())[:4] + (START,)
                for seller_id in range(1, 28)
            ],
            "listings": self._listings(),
            "listing_interactions": [
                (
                    interaction_id,
                    self._hot(1, 330),
                    self._interaction_type(),
                    self._in_february(24 * 28),
                )
                for interaction_id in range(1500)
            ],
            "benchmark_prices": [
                ("property", location, Decimal(1000 * (location != "Léssin")))
                for location in LOCATIONS[2:]
            ]
            + [
                ("property", "Old Town", Decimal(1000)),
                ("car", "old town", Decimal(5)),
            ],
            "risk_events": risk_events,
            "review_verdicts": [
                (row[0], self._pick(True, False, False, None), None)
                for row in risk_events[::2]
            ],
            "service_metrics": [self._reading() for _ in range(60)] * 2,
            "recon_results": [self._recon_result() for _ in range(40)] * 2,
        }
        return {
            name: self.random.sample(rows, len(rows)) for name, rows in tables.items()
        }

    def _pick(self, *values):
        return self.random.choice(values)

    def _chance(self, probability: float) -> bool:
        return self.random.random() < probability

    def _hot(self, hot_key: int, key_count: int) -> int:
        return hot_key if self._chance(1 / 3) else self.random.randint(1, key_count)

    def _in_february(self, hours: int) -> datetime:
        elapsed = timedelta(
            hours=self.random.randrange(0, hours, 6), microseconds=self._pick(0, 0, 1)
        )
        return datetime(2025, 2, 1) + elapsed

    def _interaction_type(self) -> str:
        return self._pick("view", "view", "view", "favorite", "lead", "share", "VIEW")

    def _words(self, count: int) -> list[str]:
        return self.random.choices(WORDS, k=count)

    def _text(self) -> str:
        if self._chance(0.1):
            return self._pick(*EDGE_CASE_TEXTS)
        if self._chance(0.6):
            return " ".join(self._words(self.random.randint(3, 25)))
        words = list(self.copied_text)
        for _ in range(self._pick(0, 1, 1, 2, 3)):
            words[self.random.randrange(len(words))] = self._pick(*WORDS)
        return self._pick(str.upper, str.lower)(", ".join(words))

    def _photo(self) -> int | None:
        if self._chance(0.1):
            return None
        if self._chance(0.4):
            return self.random.getrandbits(64) - 2**63
        # Generate dissimilar hashes that collide on one quarter, plus near-duplicates of a few of them.
        phash = STOCK_PHOTO_HASH
        if not self._chance(0.4):
            phash ^= random.Random(self.random.randrange(40)).getrandbits(47) << 16
        for bit in self.random.sample(range(63), self._pick(0, 0, 0, 1, 2, 3, 4, 6, 7)):
            phash ^= 1 << bit
        return phash

    def _listing(self, listing_id: int, created_at: datetime) -> dict:
        category, subcategory = self._pick(*CATEGORY_PAIRS)
        return {
            "listing_id": listing_id,
            "seller_id": self._hot(1, 30),
            "category": category,
            "subcategory": subcategory,
            "location": self._pick(*LOCATIONS),
            "title": self._pick("", "", "", "Fine"),
            "description": self._text(),
            "price": self._pick(*PRICES),
            "image_phash": self._photo(),
            "created_at": format_iso_timestamp(created_at),
            "updated_at": format_iso_timestamp(
                created_at - timedelta(days=self._pick(0, 0, 21, 22))
            ),
        }

    def _seller(self, seller_id: int, created_at: datetime) -> dict:
        own_phone = f"+999{seller_id}"
        shared_phone = f"+999{seller_id // 2}"
        return {
            "seller_id": seller_id,
            "name": ' Zoë "Z" ',
            "phone": self._pick(
                "+999 0", "+9990", "+9990", "", own_phone, own_phone, shared_phone
            ),
            "seller_type": self._pick(*schemas.SELLER_TYPES, "Agency"),
            "created_at": format_iso_timestamp(created_at),
        }

    def _interaction(self, created_at: datetime) -> dict:
        ids = {
            "interaction_id": self.random.randrange(400),
            "listing_id": self._hot(1, 150),
        }
        return ids | {
            "interaction_type": self._interaction_type(),
            "created_at": format_iso_timestamp(created_at),
        }

    def _flags(self) -> list[str | None]:
        return self.random.choices(
            [*rules.FLAGS, "unknown", None], k=self._pick(0, 0, 1, 2, 3, 5)
        )

    def _risk_record(self, timestamp: datetime) -> dict:
        return {
            "listing_id": self._hot(1, 120),
            "seller_id": self._hot(1, 30),
            "risk_score": self._pick(0, 0.25, 0.513, 0.6, 0.001),
            "flags": self._flags(),
            "status": self._pick("OK", "OK", "WATCH", "REVIEW", "HOLD"),
            "source_partition": self.random.randrange(3),
            "source_offset": 2**32 + self.random.randrange(60),
            "event_ts_ms": to_epoch_ms(
                timestamp
                - timedelta(hours=self._pick(0, 0, 0, self.random.randrange(99)))
            ),
            "latency_ms": self._pick(
                0, -5, self.random.randrange(500), self.random.randrange(500)
            ),
        }

    def _image(self, topic: str, key: int, created_at: datetime) -> dict:
        if topic == schemas.LISTINGS_TOPIC:
            return self._listing(key, created_at)
        if topic == schemas.SELLERS_TOPIC:
            return self._seller(self._hot(1, 25), created_at)
        return (
            self._interaction(created_at)
            if topic == schemas.INTERACTIONS_TOPIC
            else self._risk_record(created_at)
        )

    def _damaged(self, row_image: dict | None, invalid_values: list) -> dict | None:
        """Return the row image, occasionally with one field dropped or replaced by an invalid value."""
        if row_image is None or not self._chance(0.12):
            return row_image
        field = self._pick(*row_image)
        other_fields = {key: value for key, value in row_image.items() if key != field}
        return (
            other_fields
            if self._chance(0.2) or field == "flags"
            else other_fields | {field: self._pick(*invalid_values)}
        )

    def _changes(
        self, start: datetime, count: int, first_offset: int, invalid_values: list
    ):
        """Yield change events as (topic, partition, offset, broker timestamp, op, before, after) tuples."""
        timestamp, offsets = start, Counter()
        for _ in range(count):
            timestamp += timedelta(
                seconds=self._pick(0, 0, 0, 0, 5, 5, 20, 60, 60, 300)
            )
            created_at = timestamp + timedelta(
                seconds=self._pick(*[0] * 20, *CLOCK_SKEW_SECONDS)
            )
            topic = self._pick(*[schemas.LISTINGS_TOPIC] * 3, *schemas.ALL_TOPICS)
            op = self._pick(*"ccccccruuuuudd", "t", None)
            key = self._hot(1, 120) if op == "u" else self.random.randint(1, 120)
            before, after = (
                self._damaged(self._image(topic, key, created_at), invalid_values)
                for _ in range(2)
            )
            if topic == schemas.RISK_TOPIC:
                op, before = None, None
            else:
                before = before if op in ("u", "d") and self._chance(0.95) else None
                after = None if op in ("d", "t") else after
            partition = (key + self._chance(0.05)) % 3
            offsets[topic, partition] += self._pick(*[1] * 30, 2, 70)
            yield topic, partition, first_offset + offsets[
                topic, partition
            ], to_epoch_ms(timestamp), op, before, after

    def _backlog(self) -> list[tuple]:
        rows = []
        for *position, arrival_ms, op, before, after in self._changes(
            START, 1100, 2**32 + 150, MISTYPED_VALUES
        ):
            after = self._pick("gone", 5, []) if self._chance(0.02) else after
            commit_ms = (
                self._pick(*MISTYPED_VALUES)
                if self._chance(0.03)
                else arrival_ms - self.random.randrange(300)
            )
            value = (
                json.dumps(after)
                if position[0] == schemas.RISK_TOPIC
                else make_change_event(op, after, before, commit_ms)
            )
            if self._chance(0.06):
                truncated = value[: self.random.randrange(len(value))]
                value = self._pick(
                    None,
                    "{}",
                    '{"source": null}',
                    truncated,
                    self._pick(*NON_OBJECT_PAYLOADS),
                )
            rows += [
                (*position, arrival_ms, self._pick(None, "", "7"), value)
            ] * self._pick(*[1] * 9, 2)
        return rows

    def _lake(self) -> list[tuple]:
        def serialize_or_corrupt(row_image: dict | None) -> str | None:
            text = row_image and json.dumps(row_image)
            return (
                self._pick(text[:-3], "[1]", "gateway down")
                if text and self._chance(0.03)
                else text
            )

        rows = []
        for *position, arrival_ms, op, before, after in self._changes(
            datetime(2025, 3, 24, 20), 900, 2**32, UNCASTABLE_VALUES
        ):
            partition_time = datetime(1970, 1, 1) + timedelta(milliseconds=arrival_ms)
            commit_ms = None if self._chance(0.03) else arrival_ms
            row = (
                *position,
                arrival_ms,
                op,
                None,
                commit_ms,
                serialize_or_corrupt(before),
                serialize_or_corrupt(after),
                partition_time.date(),
                partition_time.hour,
            )
            rows += [row] * self._pick(*[1] * 9, 3)
        return rows

    def _snapshots(self) -> list[tuple]:
        def pick_committed_offset(low_watermark: int) -> int:
            return self._pick(
                -1001,
                low_watermark,
                low_watermark + 64,
                *range(low_watermark + 90, low_watermark + 300, 30),
            )

        return [
            (
                START + timedelta(hours=hour),
                group,
                topic,
                partition,
                low_watermark,
                pick_committed_offset(low_watermark),
                low_watermark + 250,
            )
            for hour in range(5)
            for group in (schemas.ARCHIVER_GROUP, schemas.DETECTOR_GROUP)[hour == 4 :]
            for topic in schemas.ALL_TOPICS
            for partition in range(4)
            for low_watermark in [2**32 + self._pick(0, 1, 20, 64)]
            if self._chance(0.9)
        ]

    def _delivery(self, delivery_id: int) -> tuple:
        def make_payload() -> str:
            row_image = self._listing(delivery_id, START) | {"category": "property"}
            text = make_change_event(
                self._pick(*"ccud"), self._damaged(row_image, MISTYPED_VALUES)
            )
            text = self._pick(
                *[text] * 12,
                "null",
                " { } ",
                '{"a": 1}',
                '{"payload": 1}',
                self._pick("7", '"x"', "[]"),
            )
            text = self._pick(
                text, text, text, f'{{"schema": null, "payload": {text}}}'
            )
            return text[:-1] if self._chance(0.04) else text

        def make_base64_payload() -> str | None:
            if self._chance(0.04):
                return self._pick(None, "", "%%%", "/w==")
            return base64.b64encode(make_payload().encode()).decode()

        received_at = START + timedelta(minutes=13 * delivery_id)
        if delivery_id % 2:
            sequence_numbers = self.random.choices(
                ["1", "2", None], k=self.random.randrange(5)
            )
            records = [
                {"sequence_number": sequence_number, "data": make_base64_payload()}
                for sequence_number in sequence_numbers
            ]
            return str(delivery_id), received_at, records, None, None, None
        blank = self._pick((None, True), ("", True), (" ", None))
        body, is_base64 = self._pick(
            (make_payload(), None),
            (make_payload(), False),
            (make_base64_payload(), True),
            blank,
        )
        return (
            str(delivery_id),
            received_at,
            None,
            body,
            is_base64,
            self._pick(*["demo-token"] * 6, "DEMO-TOKEN", None),
        )

    def _listings(self) -> list[tuple]:
        rows = []
        for listing_id in (*range(1, 300), -4, 2**62):
            created_at = datetime(2025, 2, self._pick(1, 1, 9, 16, 23)) + timedelta(
                seconds=100 * self.random.randrange(14),
                microseconds=self._pick(0, 0, 1),
            )
            row_image = self._listing(listing_id, created_at) | {
                "created_at": created_at,
                "updated_at": created_at,
            }
            rows.append(
                tuple(
                    (
                        row_image
                        | {"price": Decimal(str(self._pick(*PRICES * 3, 0, -1)))}
                    ).values()
                )
            )
        return rows

    def _risk_events(self) -> list[tuple]:
        rows = []
        for event_id in range(300):
            record = self._risk_record(START)
            timestamp = self._in_february(24 * 20)
            ids = (record["listing_id"], record["seller_id"])
            score = Decimal(str(record["risk_score"]))
            source_position = (record["source_partition"], 2**32 + 30 + event_id // 2)
            risk_fields = (score, record["flags"], record["status"])
            rows.append(
                (
                    event_id,
                    *ids,
                    *risk_fields,
                    *source_position,
                    timestamp,
                    timestamp,
                    record["latency_ms"],
                )
            )
        return rows

    def _reading(self) -> tuple:
        timestamp = datetime(2025, self._pick(2, 3), 1) + timedelta(
            microseconds=self._pick(-1, 0, 1)
        )
        metrics = (
            self._pick(0.1, 2.5),
            self._pick(None, 3),
            self._pick(None, 9.1),
            self._pick(None, 20.2, 30.3),
        )
        return (
            timestamp,
            self._pick("detector", "archiver"),
            5,
            *metrics,
            self.random.randrange(3),
        )

    def _recon_result(self) -> tuple:
        counts = self.random.choices(range(2), k=6)
        return (
            self._in_february(12),
            self._pick(*schemas.ALL_TOPICS),
            *counts,
            self._pick("OK", "MISMATCH"),
        )
