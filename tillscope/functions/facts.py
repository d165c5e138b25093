"""Reference codes, amounts of money and dates named in a notice's text, as typed values."""

from __future__ import annotations

import datetime as dt
import decimal
import re

import pandas as pd
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import ArrayType, DateType, DecimalType, StringType, StructType

from tillscope.functions.text import folded, masked_pieces

_LETTER = r"[^\W\d_]"
# A number with its currency before it, its unit behind it, or both.
_AMOUNT = re.compile(
    rf"(?P<currency>(?:₹|(?<!{_LETTER})(?:rs\.?|inr|rupees?))\s*)?(?P<number>[0-9][0-9,]*(?:\.[0-9]+)?)"
    rf"(?:\s*(?P<unit>crores?|cr|lakhs?)(?!{_LETTER}))?"
)
_RUPEES = {"c": 10_000_000, "l": 100_000}
_EXACT = decimal.Context(prec=200, rounding=decimal.ROUND_HALF_UP)
#: The largest amounts that the column holds have this many digits before the point.
_MAX_DIGITS = 36

MONTHS = ("january", "february", "march", "april", "may", "june", "july", "august", "september", "october", "november", "december")
_MONTH_NUMBERS = {name: k + 1 for k, month in enumerate(MONTHS) for name in (month, month[:3])}


def amounts(text: str) -> list[decimal.Decimal]:
    """Amounts in rupees, to 2 places; numbers too large for the column are left out."""
    found = set()
    for m in _AMOUNT.finditer(text):
        if m["currency"] or m["unit"]:
            value = _EXACT.multiply(decimal.Decimal(m["number"].replace(",", "")), _RUPEES[m["unit"][0]] if m["unit"] else 1)
            if value.adjusted() < _MAX_DIGITS - 1:
                found.add(value.quantize(decimal.Decimal("0.01"), context=_EXACT))
    return sorted(found)


def day_of(piece: str) -> dt.date | None:
    """The day that a piece of text names: day before month, unless the year leads with four digits."""
    parts = re.findall(r"\d+|[a-z]+", piece)
    if parts[0].isalpha():
        month, day, year = parts
    elif len(parts[0]) == 4:
        year, month, day = parts
    else:
        day, month, year = parts
    try:
        number = _MONTH_NUMBERS[month] if month.isalpha() else int(month)
        return dt.date(int(year) + 2000 * (len(year) == 2), number, int(day))
    except (KeyError, ValueError):
        return None


FACTS_TYPE = (
    StructType().add("reference_codes", ArrayType(StringType())).add("amounts", ArrayType(DecimalType(38, 2))).add("dates", ArrayType(DateType()))
)


@pandas_udf(FACTS_TYPE)
def text_facts(title: pd.Series, body: pd.Series) -> pd.DataFrame:
    """Distinct reference codes, amounts and dates of each notice, in ascending order."""
    rows = []
    for t, b in zip(title.where(title.notna(), None), body.where(body.notna(), None)):
        text = folded(t, b)
        pieces = masked_pieces(text)
        codes = {code.upper().replace("/", "-") for code in pieces["REFNUM"]}
        rows.append((sorted(codes), amounts(text), sorted({day_of(piece) for piece in pieces["DATE"]} - {None})))
    return pd.DataFrame(rows, columns=["reference_codes", "amounts", "dates"])
