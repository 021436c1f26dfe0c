"""Declared schemas of every landed document type.

Documents are parsed with these schemas only, never by inference, so a new or
missing field can not change the shape of any table.  A ``_corrupt`` field
receives the text of a document that is not valid JSON or XML.
"""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()
I = T.IntegerType()
DEC = T.DecimalType(10, 2)
CORRUPT = "_corrupt"


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


ATHLETE = _struct(("id", S), ("name", S), ("image", S), ("dob", S), ("nationality", S))

RIDE = _struct(
    ("scores", T.MapType(S, DEC)),
    ("total", DEC),
    ("modified_total", DEC),
    ("modifier", S),
    ("category", S),
    ("scoring_ride", T.BooleanType()),
)

RESULT = _struct(
    ("athleteId", S),
    ("total", DEC),
    ("winBy", DEC),
    ("needs", DEC),
    ("place", S),
    ("rides", T.MapType(S, T.ArrayType(RIDE))),
)

HEAT = _struct(
    ("id", S),
    ("eventDivisionId", S),
    ("round", S),
    ("roundPosition", I),
    ("position", I),
    ("startTime", T.TimestampType()),
    ("endTime", T.TimestampType()),
    ("competitors", T.ArrayType(_struct(("athlete", ATHLETE)))),
    ("result", T.ArrayType(RESULT)),
)

RULE = _struct(("max", I), ("to_round", I))

EVENT_DIVISION = _struct(
    ("id", S),
    ("division", _struct(("id", S), ("name", S))),
    ("formatDefinition", _struct(("progression", T.MapType(S, T.ArrayType(RULE))))),
    ("heatConfig", _struct(("totalCountingRides", I))),
    ("heats", T.ArrayType(HEAT)),
)

# One division-results document: data.eventDivision.
DIVISION_DOC = _struct(("data", _struct(("eventDivision", EVENT_DIVISION))), (CORRUPT, S))

# One catalogue poll: data.organisationByShortName.events.
CATALOG_ITEM = _struct(("id", S), ("name", S), ("status", S), ("date", S), ("daysWindow", I))
CATALOG_DOC = _struct(
    ("data", _struct(("organisationByShortName", _struct(("events", T.ArrayType(CATALOG_ITEM)))))),
    (CORRUPT, S),
)

# The division list of one event: data.event.eventDivisions.
DIVISION_LIST_ITEM = _struct(("id", S), ("division", _struct(("id", S), ("name", S))))
DIVISION_LIST_DOC = _struct(
    ("data", _struct(("event", _struct(("eventDivisions", T.ArrayType(DIVISION_LIST_ITEM)))))),
    (CORRUPT, S),
)

# A roster file is a top-level JSON array of athletes.
ROSTER_DOC = T.ArrayType(ATHLETE)

# Ladder XML below the <eliminations> root; repeated tags are declared as arrays.
SAILOR = _struct(("sailorName", S), ("sailNr", S), ("place", S))
LADDER_HEAT = _struct(("heatId", S), ("heatName", S), ("sailors", _struct(("sailor", T.ArrayType(SAILOR)))))
LADDER_ROUND = _struct(
    ("name", S),
    ("toAdvance", S),
    ("heats", _struct(("heatGroup", T.ArrayType(_struct(("heat", T.ArrayType(LADDER_HEAT))))))),
)
ELIMINATION = _struct(
    ("discipline", S),
    ("event", S),
    ("name", S),
    ("sex", S),
    ("toAdvance", S),
    ("rounds", _struct(("round", T.ArrayType(LADDER_ROUND)))),
)
LADDER_DOC = _struct(("elimination", T.ArrayType(ELIMINATION)), (CORRUPT, S))

# One heat score sheet.  Score items are objects or empty strings, so each item is
# kept as its JSON text and read again on its own.
SHEET_SAILOR = _struct(
    ("sailorName", S),
    ("sailNo", S),
    ("totalWave", S),
    ("totalJump", S),
    ("totalPoints", S),
    ("totalPos", S),
    ("scores", T.MapType(S, T.ArrayType(S))),
)
HEAT_SHEET_DOC = _struct(
    (
        "heat",
        _struct(
            ("heatId", S),
            ("heatNo", S),
            ("waveCount", S),
            ("jumpsCount", S),
            ("waveFactor", S),
            ("jumpFactor", S),
            ("sailors", T.ArrayType(_struct(("sailor", SHEET_SAILOR)))),
        ),
    ),
    (CORRUPT, S),
)
SCORE_ITEM = _struct(("type", S), ("score", S), ("counting", S))

# The tour's scraped calendar; the last four columns hold dict and list text.
CALENDAR = _struct(("year", I), *[(name, S) for name in (
    "id", "section", "event_name", "event_href", "event_date", "event_id", "ladder_url", "final_rank", "category_codes", "elimination_names")])

JSON_OPTIONS = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT}
