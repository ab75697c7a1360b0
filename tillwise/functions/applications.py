"""Column rules for membership applications.

Each function maps raw application columns to one cleaned or validated column,
built only from Spark's native expressions so whole-stage code generation
covers them and no Python worker is involved.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillwise.functions.text import collapse_ws, strip_ws

# Titles dropped from the front of a name and suffixes dropped from its end,
# compared lower-cased with trailing dots removed.
TITLES = ("mr", "mrs", "ms", "miss", "dr")
SUFFIXES = ("md", "dds", "dvm", "phd", "jr", "sr", "ii", "iii", "iv", "v")

# The accepted e-mail endings, compared case-sensitively.
EMAIL_ENDINGS = ("com", "net")

# Age rule: at least 18 years old on 1 January 2022.
ADULT_CUTOFF = dt.date(2022, 1, 1)
ADULT_YEARS = 18

# Birthday layouts, tried in this order: (shape, regex, order of the groups).
DATE_LAYOUTS = (
    ("year_dash", r"^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})\z", ("y", "m", "d")),
    ("year_slash", r"^([0-9]{4})/([0-9]{1,2})/([0-9]{1,2})\z", ("y", "m", "d")),
    ("slash_year", r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})\z", ("m", "d", "y")),
    ("dash_year", r"^([0-9]{1,2})-([0-9]{1,2})-([0-9]{4})\z", ("d", "m", "y")),
)

_TITLE_RUN = r"(?i)^((" + "|".join(TITLES) + r")\.*( |\z))+"
_SUFFIX_RUN = r"(?i)((^| )(" + "|".join(SUFFIXES) + r")\.*)+\z"


def core_name(name: Column) -> Column:
    """Whitespace-normalised name with leading titles and trailing suffixes removed."""
    bare = F.regexp_replace(collapse_ws(name), _TITLE_RUN, "")
    return F.regexp_replace(bare, _SUFFIX_RUN, "")


def first_token(core: Column) -> Column:
    """First token of a core name, or null when it has fewer than two."""
    return F.when(F.instr(core, " ") > 0, F.substring_index(core, " ", 1))


def later_tokens(core: Column) -> Column:
    """All tokens of a core name after the first, joined by one space, or null when there are none."""
    pos = F.instr(core, " ")
    return F.when(pos > 0, core.substr(pos + 1, F.length(core)))


def first_name(name: Column) -> Column:
    """First remaining token, or null when fewer than two tokens remain."""
    return first_token(core_name(name))


def last_name(name: Column) -> Column:
    """All tokens after the first, joined by one space, or null when no name."""
    return later_tokens(core_name(name))


def birthday(raw: Column) -> Column:
    """The first layout that fits and names a real calendar day, as 'yyyyMMdd'; else null."""
    return stripped_birthday(strip_ws(raw))


def stripped_birthday(text: Column) -> Column:
    """As :func:`birthday`, for text without surrounding whitespace."""
    candidates = []
    for _, pattern, order in DATE_LAYOUTS:
        parts = {key: F.regexp_extract(text, pattern, i + 1) for i, key in enumerate(order)}
        iso = F.concat_ws("-", parts["y"], F.lpad(parts["m"], 2, "0"), F.lpad(parts["d"], 2, "0"))
        parsed = F.try_to_date(iso, "yyyy-MM-dd")
        fits = text.rlike(pattern) & (parts["y"] != F.lit("0000"))
        candidates.append(F.when(fits, F.date_format(parsed, "yyyyMMdd")))
    return F.coalesce(*candidates)


def above_age(yyyymmdd: Column, cutoff: dt.date = ADULT_CUTOFF, years: int = ADULT_YEARS) -> Column:
    """True when born on or before ``cutoff`` minus ``years``; false (never null) otherwise.

    The limit is computed by subtracting from the cutoff, so a 29 February
    birthday counts as 1 March in a non-leap year.
    """
    born = F.try_to_date(yyyymmdd, "yyyyMMdd")
    limit = F.add_months(F.lit(cutoff), -12 * years)
    return F.coalesce(born <= limit, F.lit(False))


def mobile_valid(raw: Column) -> Column:
    """Exactly eight ASCII digits once surrounding whitespace is stripped; never null."""
    return F.coalesce(strip_ws(raw).rlike(r"^[0-9]{8}\z"), F.lit(False))


def email_valid(raw: Column, endings: tuple[str, ...] = EMAIL_ENDINGS) -> Column:
    """Non-empty text before the first '@' and an accepted ending after it; untrimmed, never null."""
    pattern = r"(?s)^[^@]+@.*\.(" + "|".join(endings) + r")\z"
    return F.coalesce(raw.rlike(pattern), F.lit(False))


def membership_id(last: Column, yyyymmdd: Column) -> Column:
    """Last name, '_', then the first five hex characters of SHA-256 of the birthday."""
    return F.concat(last, F.lit("_"), F.substring(F.sha2(yyyymmdd, 256), 1, 5))


def date_shape(raw: Column) -> Column:
    """Name of the birthday layout the trimmed text has, or 'other'."""
    text = strip_ws(raw)
    shape = F.lit("other")
    for name, pattern, _ in reversed(DATE_LAYOUTS):
        shape = F.when(F.coalesce(text.rlike(pattern), F.lit(False)), F.lit(name)).otherwise(shape)
    return shape


def date_parts(raw: Column) -> tuple[Column, Column]:
    """First and second non-year numbers of a shaped birthday, as integers (null for 'other')."""
    text = strip_ws(raw)
    first, second = F.lit(None).cast("int"), F.lit(None).cast("int")
    for _, pattern, order in reversed(DATE_LAYOUTS):
        groups = [i + 1 for i, key in enumerate(order) if key != "y"]
        hit = F.coalesce(text.rlike(pattern), F.lit(False))
        first = F.when(hit, F.regexp_extract(text, pattern, groups[0]).cast("int")).otherwise(first)
        second = F.when(hit, F.regexp_extract(text, pattern, groups[1]).cast("int")).otherwise(second)
    return first, second
