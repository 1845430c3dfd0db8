"""Generate small synthetic exports that cover common edge cases and data quality issues.

Keys are low-cardinality and skewed, with one hot value covering about a third of the rows.
Timestamps fall on a five-minute grid with occasional jitter, such as a second or a microsecond, so
ties and boundary values are common. Any value may be null, and rows may be duplicated, arrive late
or be out of order.
"""

from datetime import datetime, timedelta
from decimal import Decimal
from random import Random

from afterdesk import rules
from afterdesk.schemas import BLOCKS, CALLS, CASES, CHANGES, MESSAGES

_NIGHT_START_TIMES = [
    datetime(2023, 12, 31, 22),
    datetime(2024, 2, 29, 22),
    datetime(2024, 3, 9, 22),
]
_JITTER_SECONDS = [0, 0, 0, 0, 1, -1, 59, 60, 1e-6, -1e-6]
_STATUSES = [rules.WARM_CARD] * 4 + [
    rules.VALID_CARD,
    rules.PICK_UP_CARD,
    rules.AUTO_LOCKED_CARD,
]
_AGENTS = [
    "Тестова А. Б.",
    "Тёстова А.Б.",
    "ТЕСТОВ А. Б.",
    "Пробин В. Г.",
    "Пробен В.",
    "",
]
_INVALID_TIMESTAMPS = [
    "",
    "########",
    "31.11.2023 10:00:00",
    "29.02.2023 10:00:00",
    "01.03.2024 24:00:00",
    "01.03.2024 23:59:60",
    "1.03.2024 10:00:00",
    "01.03.2024 10:00",
    "01.03.0000 10:00:00",
    "2024-03-01T10:00:00",
    "2024-03-01 10:00:00\n",
    "\t01.03.2024 10:00:00",
    "٠١.03.2024 10:00:00",
]


class _ExportGenerator(Random):
    def skewed(self, cardinality: int) -> int:
        return 0 if self.random() < 0.33 else self.randrange(cardinality)

    def rarely(
        self, default: object, *edge_cases: object, share: float = 0.1
    ) -> object:
        return self.choice(edge_cases) if self.random() < share else default

    def span(self, low: int, high: int) -> timedelta:
        return timedelta(
            minutes=5 * self.randint(low, high), seconds=self.choice(_JITTER_SECONDS)
        )

    def time(self) -> datetime:
        return (
            self.choice(_NIGHT_START_TIMES)
            + timedelta(days=self.choice([0, 0, 1]))
            + self.span(0, 60)
        )

    def time_text(self) -> str:
        text = self.time().strftime(
            self.choice(["%d.%m.%Y %H:%M:%S", "%Y-%m-%d %H:%M:%S"])
        )
        return self.rarely(
            text, f" {text} ", "01.01.0001 00:00:00", *_INVALID_TIMESTAMPS, share=0.15
        )

    def phone(self, cardinality: int = 12) -> str:
        number = f"0005550{self.skewed(cardinality):03}"
        formatted = f"+7 ({number[:3]}) {number[3:6]}-{number[6:]}"
        default = self.choice(["+7", "8", ""]) + number
        edge_cases = [formatted, f"{number} ", f"48{number}", "", "4812", "нет"]
        return self.rarely(default, *edge_cases, share=0.2)

    def txn_id(self) -> int:
        return self.rarely(
            30_000_000_000 + self.skewed(130), 21, 12, -5, 10**11 + 1, share=0.05
        )

    def change(self) -> dict:
        key = f"{self.txn_id():011}"
        edge_case_comments = [
            f"{key} ",
            f"{key}.",
            key[3:],
            f"{key}, 1{key}",
            " 21 ",
            "",
            f"{key}\n",
        ]
        return {
            "pan": f"000000000000{self.skewed(150):04}"
            + self.rarely("", " ", share=0.02),
            "changed_at": self.time_text(),
            "new_status": self.rarely(
                self.choice(_STATUSES), "2 (warm card)", "6 (LOST CARD)"
            ),
            "comment": self.rarely(
                f"😀 проверка {key}", *edge_case_comments, share=0.2
            ),
            "service": self.choice(["Автомат", " ", ""]),
        }

    def case(self) -> dict:
        pan_suffix = f"{self.skewed(4):04}"
        return {
            "txn_id": self.txn_id(),
            "card_state": self.rarely(
                rules.BLOCKED, rules.ACTIVE, "активна", share=0.3
            ),
            "fraud_flag": self.rarely(
                rules.NOT_FRAUD, rules.FRAUD, "HET", "НЕТ ", share=0.2
            ),
            "outcome": self.rarely(
                "Не ответил",
                *rules.UNREACHABLE_OUTCOMES,
                ' "a",\r\nb\\ 📞',
                "NA",
                "",
                share=0.4,
            ),
            "phone": self.phone(90),
            "masked_pan": self.rarely(
                f"***{pan_suffix}", f"000000***{pan_suffix}", "*", share=0.5
            ),
            "auth_at": self.time_text(),
            "event_user": "robot",
            "interaction_user": f"user{self.skewed(40)}",
            "event_type": "Покупка",
            "has_note": rules.NOT_FRAUD,
            "event_at": self.time(),
            "interaction_at": self.time(),
        }

    def message(self) -> dict:
        separator = self.rarely(
            " ", "\xa0", "\n", "\N{EM SPACE}", "\x85", "\x1f", "  ", share=0.3
        )
        timestamp = self.time().strftime(
            self.choice(["%d.%m.%Y_%H:%M:%S", "%d.%m_%H:%M:%S"])
        )
        text = f"Карта *{self.skewed(4):04} от {timestamp.replace('_', separator)}"
        edge_case_texts = [
            f"250 руб. {text}",
            f"31.02 10:00:00 {text}",
            f"{text}7",
            "Позвоните",
            "",
        ]
        return {
            "phone": self.phone(90),
            "text": self.rarely(text, *edge_case_texts, share=0.25),
            "created_at": self.time(),
            "gateway_state": self.rarely("Доставлено", "Отклонено", "", share=0.4),
        }

    def block(self) -> dict:
        blocked_at = self.time()
        handled_at = blocked_at + self.rarely(
            self.span(0, 8), self.span(-12, 0), self.span(280, 3000)
        )
        callback_time = (handled_at + self.span(-2, 24)).strftime("%H:%M")
        callback_time = self.rarely(
            callback_time,
            "0:05",
            "24:05",
            "23:65",
            "99:99",
            "00.10",
            "утром",
            share=0.2,
        )
        comment = f"{rules.CALLBACK_MARKER} {self.choice(['в', '📞'])} {callback_time}"
        return {
            "operation_id": f"op{self.rarely(self.randrange(400), 0)}",
            "phone": self.phone(self.choice([12, 12, 150])),
            "extra_phone": self.choice([None, self.phone(), self.phone(150)]),
            "agent": _AGENTS[self.skewed(len(_AGENTS))],
            "fraud_status": self.rarely("L", "H", "l", "L ", share=0.3),
            "blocked_at": self.rarely(blocked_at, datetime(1900, 1, 1), share=0.01),
            "handled_at": handled_at,
            "closed_at": self.rarely(
                handled_at + self.span(-1, 40), None, datetime(9999, 1, 1)
            ),
            "comment": self.rarely(
                comment, comment.lower(), "Подтверждён", "", share=0.3
            ),
            "channel": self.choice(["web", "mobile"]),
            "amount": Decimal(self.randrange(-100, 10**7)) / 100,
        }

    def call(self) -> dict:
        return {
            "phone": self.phone(),
            "agent": self.rarely(
                f"10{self.randrange(2)} {_AGENTS[self.skewed(4)]}", "IVR"
            ),
            "started_at": self.rarely(self.time(), datetime(2099, 1, 1), share=0.01),
            "dialing": self.choice(["00:00:03", "00:00:40"]),
            "failed": self.rarely(self.randrange(2), 2, share=0.02),
            "cancelled": self.randrange(2),
        }

    def exported(self, rows: list[dict], time_column: str) -> list[dict]:
        exported_rows = []
        for row in rows:
            event_time = row.get(time_column)
            if not (
                isinstance(event_time, datetime) and 2023 <= event_time.year <= 2024
            ):
                event_time = self.time()
            row_with_nulls = {
                name: self.rarely(value, None, share=0.04)
                for name, value in row.items()
            }
            for _ in range(self.rarely(1, 2, 3)):
                days_late = self.rarely(1, -1, 2, 7, 8, 30, share=0.25)
                base_export_time = event_time.replace(
                    hour=1, minute=0, second=0, microsecond=0
                )
                exported_rows.append(
                    {
                        **row_with_nulls,
                        "exported_at": base_export_time + timedelta(days=days_late),
                    }
                )
        self.shuffle(exported_rows)
        return [
            {**row, "src_order": 3 * index - 10}
            for index, row in enumerate(exported_rows)
        ]


def generate_edge_case_exports(seed: int) -> dict[str, list[dict]]:
    """Generate rows for the five daily exports, keyed by table name."""
    generator = _ExportGenerator(seed)
    return {
        CHANGES: generator.exported(
            [generator.change() for _ in range(400)], "changed_at"
        ),
        CASES: generator.exported(
            [generator.case() for _ in range(250)], "interaction_at"
        ),
        MESSAGES: generator.exported(
            [generator.message() for _ in range(150)], "created_at"
        ),
        BLOCKS: generator.exported(
            [generator.block() for _ in range(400)], "blocked_at"
        ),
        CALLS: generator.exported(
            [generator.call() for _ in range(1200)], "started_at"
        ),
    }
