"""Business rules shared by every job: sheet headers, payment literals, dates.

The literals below are the values typed into the sign-up sheets; they must
match the sheets exactly, so they are configuration rather than code.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

# Sheet header -> column name used throughout the library.
HEADER_COLUMNS: dict[str, str] = {
    "Email": "email",
    "姓名": "name",
    "手機": "phone",
    "訂單時間": "order_time",
    "實際付款金額": "amount",
    "付款狀態": "pay_status",
    "付款方式": "pay_method",
    "票種": "ticket",
    "備註": "note",
    "座位": "seat",
}

# Headers a sheet must carry before its rows can be loaded, in report order.
# The phone header is optional: sheets without it load with a null phone.
REQUIRED_HEADERS: tuple[str, ...] = ("Email", "姓名", "訂單時間", "實際付款金額", "付款狀態", "付款方式")
OPTIONAL_HEADERS: tuple[str, ...] = ("手機",)

# Columns of the order table produced by loading, in output order.
ORDER_COLUMNS: tuple[str, ...] = (
    "source", "source_row", "email", "name", "phone",
    "order_time", "amount", "pay_status", "pay_method",
)

# Fixed columns of the customer score table, in output order.
SCORE_COLUMNS: tuple[str, ...] = (
    "email", "name", "phone", "recency", "frequency", "monetary", "times", "average",
    "r_score", "f_score", "m_score", "t_score", "a_score", "segment_code",
)

MEASURE_COLUMNS: tuple[str, ...] = (
    "recency", "frequency", "monetary", "times", "average",
    "r_score", "f_score", "m_score", "t_score", "a_score", "segment_code",
)

# The reporting date of a scoring run unless the caller gives another.
DEFAULT_AS_OF = dt.date(2026, 7, 1)


@dataclass(frozen=True)
class SheetRules:
    """Literals that decide which sheet rows are valid paid orders."""

    # Payment status meaning "paid".
    paid_status: str = "已付款"
    # Payment method meaning "paid on site"; such orders count whatever the amount.
    onsite_method: str = "現場付款"
    # Payment statuses set when a paid order is undone.
    refunded_status: str = "已退款"
    cancelled_status: str = "已取消"
    # Names containing this token are placeholders ("participant 1", ...).
    placeholder_token: str = "參加者"
    # Exact type amounts are parsed into; sums stay exact and independent of partitioning.
    amount_type: str = "decimal(18,2)"
    # Sum type for per-group money totals.
    total_type: str = "decimal(28,2)"
    # Number of score bins for M, T and A (and the quartiles of R).
    n_bins: int = 4
    # Days after which a synced row counts as late.
    late_after_seconds: int = 7 * 24 * 3600
    header_columns: dict[str, str] = field(default_factory=lambda: dict(HEADER_COLUMNS))


DEFAULT_RULES = SheetRules()
