"""Time-based splits that define each table's event window, feature cutoff and label window."""

from dataclasses import astuple, dataclass
from datetime import date, timedelta


@dataclass(frozen=True)
class Split:
    """A time-based split defined by four inclusive dates.

    The window contains purchases from ``start`` to ``label_end`` and unused coupons received from
    ``start`` to ``label_start``; if ``start`` is None, it has no lower bound. Features use events
    up to ``cutoff``, and purchases on or after ``label_start`` are labelled positive.
    """

    start: date | None
    cutoff: date
    label_start: date
    label_end: date

    def __post_init__(self) -> None:
        dates = [day for day in astuple(self) if day is not None]
        if dates != sorted(dates):
            raise ValueError(f"the dates of a split must not run backwards: {self}")

    def shifted(self, days: int) -> "Split":
        """Return a copy with all dates shifted by ``days``."""
        return Split(*(day and day + timedelta(days) for day in astuple(self)))


# The default calendar assumes a log from January to June 2016 and scores coupons issued in July.
TRAINING = Split(None, date(2016, 4, 1), date(2016, 4, 15), date(2016, 5, 15))
VALIDATION = Split(
    date(2016, 2, 1), date(2016, 5, 1), date(2016, 5, 15), date(2016, 6, 15)
)
SCORING = Split(
    date(2016, 3, 15), date(2016, 6, 15), date(2016, 7, 1), date(2016, 7, 1)
)


@dataclass(frozen=True)
class Calendar:
    """The splits for the training, validation and scoring feature tables."""

    training: Split = TRAINING
    validation: Split = VALIDATION
    scoring: Split = SCORING


DEFAULT_CALENDAR = Calendar()
