"""A hand-sized set of collections with odd rows, built as DataFrames.

All names, addresses and texts below are made up for the tests. The rows
cover the awkward cases: a consultation with an empty links array, one with a
null links array, a null key, an unknown key, an empty answer list, a
malformed embedded country, a missing surname, repeated rows and a second
version of a submission.
"""

from __future__ import annotations

import datetime as dt

from consultflow.sources import schemas

T0 = dt.datetime(2017, 3, 1, 12, 0, 0)


def _answer(number, text, translated=None, language=None, attachment=None, group=None, sentiment=None):
    return (number, text, translated, language, attachment, group, sentiment)


CORES = [
    ("c1", "PC-A", "OPC_LAUNCHED", "Clean air", "air", "2017-01-01", "2017-04-01", "2017-05-01", ["ENV"], 2,
     "CLOSED", ["o1", "o2", "o3"], [(10,), (11,)], [(1, [1]), (2, [2])], (1,)),
    ("c2", "PC-B", "FEEDBACK", None, None, None, None, None, None, None, None, ["o4"], [], [(1, [1, 2])], None),
    ("c3", "PC-C", None, None, None, None, None, None, None, None, None, [], None, [(1, [1])], (1,)),
    ("c4", None, "OPC_LAUNCHED", None, None, None, None, None, None, None, None, ["o5"], [(10,)], [(1, [1])], (1,)),
]

COUNTRY = '{"geometry":{"type":"Point"},"country":"Belgium"}'

RESPONSES = [
    (("r1",), "PC-A", "fr", ("Sam", "Doe", "sam@example.org", "citizen", "small", COUNTRY),
     [_answer(1, "U-1", group=0), _answer(2, "Bien", "Good", "fr", "a.pdf", 1, ("positive", 0.75))], T0, T0),
    (("r2",), "PC-A", None, None, [], T0, T0),
    (("r3",), "PC-B", None, ("Kim", None, None, None, None, "{bad"), [_answer(1, "No")], T0, T0),
    (("r4",), "PC-C", None, None, [_answer(1, "U-4")], T0, T0),
    (("r5",), "PC-X", None, None, [_answer(1, "Lost")], T0, T0),
    (("r6",), None, None, None, [_answer(1, "Nowhere")], T0, T0),
    # r3 delivered twice as the same row, and r1 in a later second version.
    (("r3",), "PC-B", None, ("Kim", None, None, None, None, "{bad"), [_answer(1, "No")], T0, T0),
    (("r1",), "PC-A", "fr", ("Sam", "Doe", "sam@example.org", "citizen", "small", COUNTRY),
     [_answer(1, "U-1", group=0), _answer(2, "Très bien", "Very good", "fr", None, 1, ("POSITIVE", 0.5))],
     T0, T0 + dt.timedelta(days=1)),
]

QUESTIONS = [
    ("PC-A", 1, "Case id", "false"),
    ("PC-A", 2, "Comments", "true"),
    ("PC-B", 1, "Agree?", None),
    ("PC-C", 1, "Case id", "false"),
    ("PC-C", 1, "Case id", "false"),
]

TOTALS = [
    ("PC-A", 2, (["Air is good."], [(3, "air"), (1, "good")], [(0.5, "LOCATION", "Belgium")])),
    ("PC-B", 1, ([], None, None)),
]


def frames(spark):
    """The four collections with their declared schemas."""
    return {
        "cores": spark.createDataFrame(CORES, schemas.CORES),
        "responses": spark.createDataFrame(RESPONSES, schemas.RESPONSES),
        "questions": spark.createDataFrame(QUESTIONS, schemas.QUESTIONS),
        "question_totals": spark.createDataFrame(TOTALS, schemas.QUESTION_TOTALS),
    }
