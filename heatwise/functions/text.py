"""Text column expressions shared by the cleaning jobs.

All functions take and return ``Column`` objects and compile to built-in Spark
expressions, so they run inside whole-stage code generation (except ``without_accents``).
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# A character that can be part of a word: letters, digits and underscore, in any script.
_WORD = r"[\p{L}\p{N}_]"
NOT_WORD_BEFORE = rf"(?<!{_WORD})"
NOT_WORD_AFTER = rf"(?!{_WORD})"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: Column | str) -> Column:
    """Remove leading and trailing whitespace of any kind (``trim`` only removes spaces)."""
    return F.regexp_replace(_col(c), r"(?U)^\s+|\s+$", "")


def squash_spaces(c: Column | str) -> Column:
    """Collapse every whitespace run, no-break spaces included, to one space and trim."""
    return F.trim(F.regexp_replace(_col(c), r"(?U)\s+", " "))


def blank_to_null(c: Column | str) -> Column:
    """An empty string becomes null."""
    c = _col(c)
    return F.when(c != "", c)


@F.pandas_udf(T.StringType())
def without_accents(text: pd.Series) -> pd.Series:
    """Letters without their marks (canonical decomposition), for which Spark has no function."""
    return text.map(lambda t: "".join(c for c in unicodedata.normalize("NFD", t) if not unicodedata.combining(c)), na_action="ignore")


def title_case(c: Column | str) -> Column:
    """Upper-case every letter that starts the text or follows a non-letter; lower-case the others.

    ``o'neil jean-luc`` becomes ``O'Neil Jean-Luc`` (``initcap`` would give ``O'neil Jean-luc``).
    """
    c = _col(c)
    runs = F.regexp_extract_all(c, F.lit(r"\p{L}+|\P{L}+"), 0)
    cased = F.transform(runs, lambda r: F.concat(F.upper(F.substring(r, 1, 1)), F.lower(F.substring(r, 2, 1 << 30))))
    return F.when(c.isNotNull(), F.array_join(cased, ""))


def status_label(c: Column | str) -> Column:
    """Raw status to its display label: underscores become spaces, then title case."""
    return title_case(F.translate(_col(c), "_", " "))


def event_location(name: Column | str) -> Column:
    """Text before the first colon (all of it if none), stripped and title-cased."""
    return title_case(strip_ws(F.substring_index(_col(name), ":", 1)))


def event_stars(name: Column | str) -> Column:
    """Digits of the first ``<digits> star`` in any case, as an integer; null when absent."""
    digits = F.regexp_extract(_col(name), r"(?i)(\d+)\s*star", 1)
    return F.when(digits != "", digits).try_cast("int")


def whole_word(words: str) -> str:
    """Pattern matching any of ``words`` (an alternation) as a whole word, in any case."""
    return rf"(?i){NOT_WORD_BEFORE}({words}){NOT_WORD_AFTER}"


def sex_from_division(name: Column | str) -> Column:
    """``Men`` for the whole word Men or Boys, else ``Women`` for Women or Girls; null otherwise."""
    name = _col(name)
    return (
        F.when(name.rlike(whole_word("men|boys")), F.lit("Men"))
        .when(name.rlike(whole_word("women|girls")), F.lit("Women"))
    )


def sex_from_label(label: Column | str) -> Column:
    """The first whole word men or women of a rank label, capitalised; null if there is none."""
    found = F.lower(F.regexp_extract(_col(label), whole_word("men|women"), 1))
    return F.when(found != "", F.initcap(found))


def sex_from_ladder_name(name: Column | str) -> Column:
    """Ladder names: ``Women`` if the name contains ``Women`` (case-sensitive), else ``Men``."""
    name = _col(name)
    return F.when(name.contains("Women"), F.lit("Women")).when(name.isNotNull(), F.lit("Men"))


def sex_from_code(code: Column | str) -> Column:
    """Ladder XML sex codes: ``male`` gives ``Men``, ``female`` gives ``Women``."""
    code = _col(code)
    return F.when(code == "male", F.lit("Men")).when(code == "female", F.lit("Women"))


def elimination_type(name: Column | str) -> Column:
    """``Double`` for a double elimination, ``Single`` for any other elimination, else null."""
    low = F.lower(_col(name))
    return F.when(low.contains("double elimination"), F.lit("Double")).when(low.contains("elimination"), F.lit("Single"))


def digits_to_int(c: Column | str) -> Column:
    """Drop every non-digit and read the rest as an integer; null when nothing is left."""
    digits = F.regexp_replace(_col(c), r"[^0-9]", "")
    return F.when(digits != "", digits).try_cast("int")


def day_first_date(c: Column | str) -> Column:
    """Date of ``d/m/yyyy`` text, the day first; null for other text and impossible dates."""
    text = F.regexp_extract(_col(c), r"^\s*([0-9]{1,2}/[0-9]{1,2}/[0-9]{4})\s*$", 1)
    return F.try_to_date(F.when(text != "", text), "d/M/yyyy")


def int_text(c: Column | str) -> Column:
    """Integer value of text such as ``"3"`` or ``" 3 "``; null when the text is not an integer."""
    return _col(c).try_cast("int")


def after_last(c: Column | str, sep: str) -> Column:
    """Text after the last ``sep`` (all of it when absent)."""
    return F.substring_index(_col(c), sep, -1)


def join_key(*parts: Column | str) -> Column:
    """``a_b`` keys; null when any part is null, so a missing part never forms a false key."""
    cols = []
    for i, p in enumerate(parts):
        if i:
            cols.append(F.lit("_"))
        cols.append(_col(p))
    return F.concat(*cols)


def drop_first_word(name: Column | str) -> Column:
    """A multi-word name without its first word; a one-word name unchanged."""
    name = _col(name)
    rest = F.get(F.split(name, " ", 2), 1)
    return F.when(rest.isNotNull(), rest).otherwise(name)


def url_param(url: Column | str, key: str) -> Column:
    """Text after the last ``key=`` up to the next ``&``; null when ``key=`` is absent.

    ``&amp;`` in the URL is read as ``&``.  ``key`` is matched as written, so encoded
    keys such as ``tx_ladder%5Bladder%5D`` are given encoded.
    """
    decoded = F.replace(_col(url), F.lit("&amp;"), F.lit("&"))
    marker = key + "="
    tail = F.substring_index(decoded, marker, -1)
    return F.when(decoded.contains(marker), F.substring_index(tail, "&", 1))


# Fixed display names for the big tour stops, checked in this order against the
# lower-cased event name when an event has 4 or 5 stars or no star rating.
STANDARD_EVENT_KEYWORDS = (
    ("gran canaria", "Gran Canaria World Cup"),
    ("tenerife", "Tenerife World Cup"),
    ("sylt", "Sylt World Cup"),
    ("aloha classic", "Aloha Classic"),
    ("chile", "Chile World Cup"),
    ("japan", "Japan World Cup"),
)


def standard_event_name(name: Column | str, stars: Column | str) -> Column:
    """One display name for an event across providers.

    Standalone 4-digit numbers are removed first.  Major stops (4 or 5 stars, or
    unrated) get a fixed name by the first keyword found; otherwise the text after
    the first "star" (any case, also inside words) up to the next one, else the text
    after the first colon, else the whole name, stripped.
    """
    stars = _col(stars)
    raw = F.regexp_replace(_col(name), rf"{NOT_WORD_BEFORE}[0-9]{{4}}{NOT_WORD_AFTER}", "")
    low = F.lower(raw)
    major = stars.isNull() | stars.isin(4, 5)
    star_parts = F.split(raw, "(?i)star")
    out = None
    for keyword, label in STANDARD_EVENT_KEYWORDS:
        cond = major & low.contains(keyword)
        out = F.when(cond, F.lit(label)) if out is None else out.when(cond, F.lit(label))
    out = (
        out.when(F.size(star_parts) > 1, strip_ws(F.get(star_parts, 1)))
        .when(raw.contains(":"), strip_ws(F.substring(raw, F.instr(raw, ":") + 1, 1 << 30)))
        .otherwise(strip_ws(raw))
    )
    return out
