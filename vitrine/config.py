"""Study parameters.

Every job is parameterised by a :class:`StudyConfig`; the defaults are the
twelve-month study window the marketplace's purchase study uses.
"""

from __future__ import annotations

from dataclasses import dataclass, field

# Product format codes and their labels, as the marketplace's catalog names them.
FORMAT_LABELS: dict[int, str] = {
    1: "E-books, Documents",
    2: "Software",
    3: "Apps",
    4: "Video Lessons, Screencasts, Movies",
    5: "Audios, Musics, Ringtones",
    6: "Templates, Source Code",
    7: "Images",
    8: "Online Courses, Members Site, Signature Services",
    9: "Serial Codes, Discount Coupons",
    10: "E-tickets",
    11: "Online Services",
    12: "Online Events",
    13: "Bundle",
}

# Role ids counted per account: 1 is the buyer role, 186 the producer sign-up.
LISTED_ROLES: tuple[int, ...] = (1, 144, 2, 3, 177, 186)


@dataclass(frozen=True)
class StudyConfig:
    """Window, cohort and decoding parameters shared by the jobs.

    Times are wall-clock timestamps without zone, written ``yyyy-MM-dd HH:mm:ss``.
    ``window_end`` is compared with a timestamp, so on the last day only
    midnight qualifies.
    """

    window_start: str = "2021-07-01 00:00:00"
    window_end: str = "2022-06-30 00:00:00"
    cohort_since: str = "2021-07-01 00:00:00"
    segment_since_month: str = "2021-07"
    base_currency: str = "BRL"
    buyer_role: int = 1
    signup_role: int = 186
    listed_roles: tuple[int, ...] = LISTED_ROLES
    purchase_event_type: int = 4
    event_range: tuple[str, str] = ("2021-06-01 00:00:00", "2022-07-05 00:00:00")
    device_slice: tuple[str, str] = ("2022-02-01 00:00:00", "2022-03-31 00:00:00")
    club_rule: tuple[int, int, int] = (8, 4, 2)  # format, activation form, distribution form
    format_labels: dict[int, str] = field(default_factory=lambda: dict(FORMAT_LABELS))
    # Manual category corrections, product id -> category; empty unless a site supplies its own.
    category_overrides: dict[int, str] = field(default_factory=dict)
    buyer_slots: int = 6
    key_buckets: int = 10


DEFAULT = StudyConfig()
