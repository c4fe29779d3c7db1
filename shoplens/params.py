"""Task parameters: one JSON object that names a date range and optional filters.

A filter whose key is missing or empty is off. Both dates are required and must
be valid ``yyyy-MM-dd`` dates with the start not after the end.
"""

from __future__ import annotations

import datetime as dt
import json
import re
from dataclasses import dataclass, field, replace
from typing import Any

# Keys of the task object.
START_DATE = "startDate"
END_DATE = "endDate"
START_AGE = "startAge"
END_AGE = "endAge"
PROFESSIONALS = "professionals"
CITIES = "cities"
SEX = "sex"
KEYWORDS = "keywords"
CATEGORY_IDS = "categoryIds"
TARGET_PAGE_FLOW = "targetPageFlow"

_DATE = re.compile(r"^\d{4}-\d{2}-\d{2}$")
_INT = re.compile(r"^[+-]?\d+$")


class TaskError(ValueError):
    """A task object that cannot be run."""


def _text(value: Any) -> str | None:
    """A parameter as text; ``None`` and the empty string mean 'not given'."""
    if value is None:
        return None
    if isinstance(value, bool):
        raise TaskError(f"unexpected boolean parameter {value!r}")
    text = value if isinstance(value, str) else str(value)
    return text if text != "" else None


def parse_date(value: Any, key: str) -> dt.date:
    text = _text(value)
    if text is None:
        raise TaskError(f"task parameter {key} is required")
    if not _DATE.match(text):
        raise TaskError(f"task parameter {key} is not a yyyy-MM-dd date: {text!r}")
    try:
        return dt.date.fromisoformat(text)
    except ValueError as exc:
        raise TaskError(f"task parameter {key} is not a valid date: {text!r}") from exc


def _int(value: Any, key: str) -> int | None:
    if isinstance(value, int) and not isinstance(value, bool):
        return value
    if isinstance(value, float) and value.is_integer():
        return int(value)
    text = _text(value)
    if text is None:
        return None
    if not _INT.match(text.strip()):
        raise TaskError(f"task parameter {key} is not an integer: {text!r}")
    return int(text.strip())


def _items(value: Any) -> tuple[str, ...] | None:
    """Split a comma list literally: no trimming, items kept as written."""
    text = _text(value)
    if text is None:
        return None
    return tuple(text.split(","))


def _int_items(value: Any, key: str) -> tuple[int, ...] | None:
    items = _items(value)
    if items is None:
        return None
    out = []
    for item in items:
        if not _INT.match(item.strip()):
            raise TaskError(f"task parameter {key} holds a non-integer item: {item!r}")
        out.append(int(item.strip()))
    return tuple(out)


@dataclass(frozen=True)
class TaskParams:
    """The criteria of one analysis task.

    ``None`` in any optional field switches that filter off.
    """

    start_date: dt.date
    end_date: dt.date
    start_age: int | None = None
    end_age: int | None = None
    professionals: tuple[str, ...] | None = None
    cities: tuple[str, ...] | None = None
    sex: str | None = None
    keywords: tuple[str, ...] | None = None
    category_ids: tuple[int, ...] | None = None
    page_flow: tuple[int, ...] | None = None
    extra: dict = field(default_factory=dict, compare=False, repr=False)

    def __post_init__(self) -> None:
        if self.start_date > self.end_date:
            raise TaskError(
                f"startDate {self.start_date} is after endDate {self.end_date}"
            )

    @property
    def age_filter_on(self) -> bool:
        return self.start_age is not None and self.end_age is not None

    def with_dates(self, start: dt.date, end: dt.date) -> "TaskParams":
        return replace(self, start_date=start, end_date=end)

    @classmethod
    def from_dict(cls, obj: dict) -> "TaskParams":
        if not isinstance(obj, dict):
            raise TaskError("task parameters must be a JSON object")
        flow = obj.get(TARGET_PAGE_FLOW)
        return cls(
            start_date=parse_date(obj.get(START_DATE), START_DATE),
            end_date=parse_date(obj.get(END_DATE), END_DATE),
            start_age=_int(obj.get(START_AGE), START_AGE),
            end_age=_int(obj.get(END_AGE), END_AGE),
            professionals=_items(obj.get(PROFESSIONALS)),
            cities=_items(obj.get(CITIES)),
            sex=_text(obj.get(SEX)),
            keywords=_items(obj.get(KEYWORDS)),
            category_ids=_int_items(obj.get(CATEGORY_IDS), CATEGORY_IDS),
            page_flow=_int_items(flow, TARGET_PAGE_FLOW) if _text(flow) else None,
            extra={k: v for k, v in obj.items() if k not in _KNOWN},
        )

    @classmethod
    def from_json(cls, text: str) -> "TaskParams":
        try:
            obj = json.loads(text)
        except json.JSONDecodeError as exc:
            raise TaskError(f"task parameters are not JSON: {exc}") from exc
        return cls.from_dict(obj)


_KNOWN = {
    START_DATE,
    END_DATE,
    START_AGE,
    END_AGE,
    PROFESSIONALS,
    CITIES,
    SEX,
    KEYWORDS,
    CATEGORY_IDS,
    TARGET_PAGE_FLOW,
}

# The standard task: January 2024 up to the 30th, users aged 20 to 50, the
# other filters off, and the page flow 1 -> 2 -> 3 -> 4.
DEFAULT_TASK_JSON = json.dumps(
    {
        START_DATE: "2024-01-01",
        END_DATE: "2024-01-30",
        START_AGE: 20,
        END_AGE: 50,
        PROFESSIONALS: "",
        CITIES: "",
        SEX: "",
        KEYWORDS: "",
        CATEGORY_IDS: "",
        TARGET_PAGE_FLOW: "1,2,3,4",
    }
)


def default_task() -> TaskParams:
    return TaskParams.from_json(DEFAULT_TASK_JSON)


def parse_page_flow(text: Any) -> tuple[int, ...]:
    """A target page flow: at least two integer page ids, comma-separated."""
    items = _items(text)
    if items is None:
        raise TaskError("targetPageFlow is required")
    flow = []
    for item in items:
        if not _INT.match(item.strip()):
            raise TaskError(f"targetPageFlow holds a non-integer page id: {item!r}")
        flow.append(int(item.strip()))
    if len(flow) < 2:
        raise TaskError("targetPageFlow needs at least two page ids")
    return tuple(flow)


# The standard daily run: the day before 2024-01-31.
DEFAULT_AS_OF = dt.date(2024, 1, 31)
DEFAULT_DAYS_BACK = 1

# Sample budget per task and the seed of the standard draw.
DEFAULT_SAMPLE_BUDGET = 100
DEFAULT_SEED = 42
