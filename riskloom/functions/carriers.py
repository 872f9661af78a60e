"""Counterparty classification: carriers, service line, persons.

The carrier of a mobile number is decided by its three leading digits
(``opp_head``), matched exactly as strings.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Mobile number prefixes of China Telecom (DIANXIN).
DIANXIN_PREFIXES = ("133", "149", "153", "173", "177", "180", "181", "189", "199")
# Mobile number prefixes of China Unicom (LIANTONG).
LIANTONG_PREFIXES = ("130", "131", "132", "145", "155", "156", "166", "171",
                     "175", "176", "185", "186")
# Mobile number prefixes of China Mobile (YIDONG).
YIDONG_PREFIXES = ("134", "135", "136", "137", "138", "139", "147", "150",
                   "151", "152", "157", "158", "159", "178", "182", "183",
                   "184", "187", "188", "198")
# The head of service-line numbers (customer service, KEFU).
SERVICE_LINE_HEAD = "1"

CARRIER_PREFIXES = {
    "liantong": LIANTONG_PREFIXES,
    "yidong": YIDONG_PREFIXES,
    "dianxin": DIANXIN_PREFIXES,
}

# Length of an ordinary mobile number; such counterparties count as persons.
PERSON_NUMBER_LENGTH = 11


def is_service_line(head: str | Column) -> Column:
    head = F.col(head) if isinstance(head, str) else head
    return F.coalesce(head == SERVICE_LINE_HEAD, F.lit(False))


def is_person(length: str | Column = "opp_len") -> Column:
    """Counterparty is a person when its number has eleven digits; a null
    length is a business."""
    length = F.col(length) if isinstance(length, str) else length
    return F.coalesce(length == PERSON_NUMBER_LENGTH, F.lit(False))


def is_person_by_head_digit(length: str | Column = "opp_len",
                            head: str | Column = "opp_head",
                            position: int = 2, digit: str = "1") -> Column:
    """Stricter person rule for distinct contacts: eleven digits and the
    given character of the head equal to ``digit`` (the second character by
    default).  A head too short to have that character is a business."""
    length = F.col(length) if isinstance(length, str) else length
    head = F.col(head) if isinstance(head, str) else head
    return F.coalesce(
        (length == PERSON_NUMBER_LENGTH)
        & (F.length(head) >= position)
        & (F.substring(head, position, 1) == digit),
        F.lit(False))


def carrier_sql(carrier: str, head: str = "opp_head") -> str:
    """Whether a number's head is one of the carrier's prefixes, as SQL text."""
    codes = ", ".join(f"'{c}'" for c in CARRIER_PREFIXES[carrier])
    return f"coalesce({head} IN ({codes}), false)"


def service_line_sql(head: str = "opp_head") -> str:
    return f"coalesce({head} = '{SERVICE_LINE_HEAD}', false)"


def person_sql(length: str = "opp_len") -> str:
    return f"coalesce({length} = {PERSON_NUMBER_LENGTH}, false)"


def person_by_head_digit_sql(position: int = 2, digit: str = "1",
                             length: str = "opp_len", head: str = "opp_head") -> str:
    return (f"coalesce({length} = {PERSON_NUMBER_LENGTH} AND length({head}) >= {position}"
            f" AND substring({head}, {position}, 1) = '{digit}', false)")
