"""The export time window: two ISO-8601 zoned instants reduced to inclusive UTC days.

Job parameters are validated on the driver (they are two strings, not data). The
rules: each end is ``yyyy-MM-ddTHH:mm:ss[.fraction](Z|+HH:mm|-HH:mm)``, names a
real instant on a whole hour, is not after ``as_of``, and start <= end. The hours
are then dropped: a window covers every UTC day from the start's day to the end's
day, both included, so back-to-back windows share a day.
"""

from __future__ import annotations

import datetime as dt
import re
from dataclasses import dataclass

ISO_INSTANT = re.compile(
    r"^(\d{4})-(\d{2})-(\d{2})T(\d{2}):(\d{2}):(\d{2})(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})$"
)

UTC = dt.timezone.utc


class WindowError(ValueError):
    """A window parameter breaks one of the window rules."""


def parse_instant(text: str | None) -> dt.datetime:
    """Parse one strict ISO-8601 zoned instant into an aware UTC datetime."""
    if text is None:
        raise WindowError("missing instant")
    m = ISO_INSTANT.fullmatch(text)
    if not m:
        raise WindowError(f"not an ISO zoned instant: {text!r}")
    year, month, day, hour, minute, second = (int(m.group(i)) for i in range(1, 7))
    frac = m.group(7) or ""
    micros = int((frac[1:] + "000000")[:6]) if frac else 0
    zone = m.group(8)
    if zone == "Z":
        offset = dt.timedelta(0)
    else:
        sign = 1 if zone[0] == "+" else -1
        zh, zm = int(zone[1:3]), int(zone[4:6])
        if zh > 18 or zm > 59:
            raise WindowError(f"bad offset: {text!r}")
        offset = sign * dt.timedelta(hours=zh, minutes=zm)
    try:
        local = dt.datetime(year, month, day, hour, minute, second, micros,
                            tzinfo=dt.timezone(offset))
    except ValueError as exc:
        raise WindowError(f"not a calendar instant: {text!r}") from exc
    return local.astimezone(UTC)


def is_whole_hour(instant: dt.datetime, text: str | None = None) -> bool:
    """True when the instant has zero minutes, seconds and fraction in UTC."""
    if instant.minute or instant.second or instant.microsecond:
        return False
    if text is not None:
        m = ISO_INSTANT.fullmatch(text)
        frac = (m.group(7) or "") if m else ""
        if frac.strip(".0"):
            return False
    return True


def day_key(day: dt.date) -> str:
    """A date as compact ``yyyyMMdd`` text."""
    return day.strftime("%Y%m%d")


@dataclass(frozen=True)
class TimeWindow:
    """A validated export window; ``first_day``/``last_day`` are inclusive UTC days."""

    start: dt.datetime
    end: dt.datetime
    start_text: str
    end_text: str

    @classmethod
    def parse(cls, start: str, end: str, as_of: dt.datetime | None = None,
              check_hours: bool = True) -> "TimeWindow":
        s, e = parse_instant(start), parse_instant(end)
        if check_hours:
            for text, inst in ((start, s), (end, e)):
                if not is_whole_hour(inst, text):
                    raise WindowError(f"not on a whole hour: {text!r}")
        now = as_of or dt.datetime.now(UTC)
        for text, inst in ((start, s), (end, e)):
            if inst > now:
                raise WindowError(f"in the future: {text!r}")
        if s > e:
            raise WindowError(f"start {start!r} is after end {end!r}")
        return cls(s, e, start, end)

    @property
    def first_day(self) -> dt.date:
        return self.start.date()

    @property
    def last_day(self) -> dt.date:
        return self.end.date()

    def days(self, pad: int = 0, lookback: int = 0) -> tuple[dt.date, dt.date]:
        """Inclusive day bounds widened by ``pad`` days at both ends.

        ``lookback`` moves only the start earlier, keeping the shared end.
        """
        lo = self.first_day - dt.timedelta(days=pad + lookback)
        hi = self.last_day + dt.timedelta(days=pad)
        return lo, hi

    def folder_name(self) -> str:
        """Compact, colon-free rendering of both ends for run folder names."""
        fmt = "%Y%m%dT%H%M%SZ"
        return f"{self.start.strftime(fmt)}_{self.end.strftime(fmt)}"
