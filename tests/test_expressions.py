"""Column expressions on hand-made odd values."""

from __future__ import annotations

from pyspark.sql import functions as F

from consultflow.functions import columns as C
from consultflow.functions import text as X


def values(spark, rows, schema, expr):
    df = spark.createDataFrame(rows, schema)
    return [r[0] for r in df.select(expr).collect()]


def test_parse_country_rules(spark):
    # Made-up location texts for the test, including deliberately broken JSON.
    cases = [
        ('{"geometry":{"type":"Point"},"country":"Belgium"}', "Belgium"),
        ('{"country":"\\u00c9ire"}', "Éire"),
        ('{"country":" SPAIN "}', " SPAIN "),
        ('[{"country":"Luxembourg"}]', None),
        ('{"geometry":{"type":"Point","coordinates":[4.3', None),
        ("", None),
        ("   ", None),
        ('{"country":null}', None),
        ('{"country":5}', None),
        ('{"geometry":{}}', None),
        ('{"country":"Malta"} trailing', None),
        (None, None),
    ]
    got = values(spark, [(c,) for c, _ in cases], "c string", C.parse_country(F.col("c")))
    assert got == [e for _, e in cases]


def test_country_failure_reasons(spark):
    # Made-up location texts for the test, including deliberately broken JSON.
    cases = [
        ('{"country":"Belgium"}', None),
        ("  ", "empty"),
        ("[1]", "malformed"),
        ('{"country":', "malformed"),
        ('{"country":null}', "no_country"),
        ('{"geometry":{}}', "no_country"),
        (None, None),
    ]
    got = values(spark, [(c,) for c, _ in cases], "c string", C.country_failure(F.col("c")))
    assert got == [e for _, e in cases]


def test_kind_and_question_type(spark):
    rows = [("OPC_LAUNCHED",), ("opc_launched",), (None,), ("FEEDBACK",)]
    assert values(spark, rows, "t string", C.consultation_kind(F.col("t"))) == ["EUSurvey", "BRP", "BRP", "BRP"]
    flags = [("true",), ("True",), (" true",), (None,), ("false",)]
    assert values(spark, flags, "f string", C.question_type(F.col("f"))) == ["open", "closed", "closed", "closed", "closed"]
    assert values(spark, flags, "f string", C.question_type(F.col("f"), "close"))[3] == "close"


def test_full_name_and_paths_are_null_safe(spark):
    # Made-up names and file names for the test.
    rows = [("Sam", "Doe", "PC-A", "a b.pdf"), ("Kim", None, None, "x.pdf"), (None, "Doe", "PC-A", None)]
    schema = "n string, s string, k string, f string"
    assert values(spark, rows, schema, C.full_name(F.col("n"), F.col("s"))) == ["Sam Doe", None, None]
    paths = values(spark, rows, schema, C.attachment_path(F.col("k"), C.UPLOADED_FILES, F.col("f")))
    assert paths == ["attachments/PC-A/999999/UploadedFiles/no-feedback-id/a b.pdf", None, None]


def test_respondent_id_and_question_key(spark):
    rows = [(1, 1, "RC-1"), (1, 2, "x"), (None, 1, "y")]
    schema = "c bigint, n bigint, t string"
    assert values(spark, rows, schema, C.respondent_id(F.col("c"), F.col("n"), F.col("t"))) == ["RC-1", None, None]
    keys = [("PC-A", 3), (None, 3), ("PC-A", None)]
    assert values(spark, keys, "k string, n bigint", C.question_key(F.col("k"), F.col("n"))) == ["PC-A_3", None, None]


def test_normal_text(spark):
    decomposed = "Cafe\u0301\u00a0 au LAIT "
    composed = "caf\u00e9 au lait"
    rows = [(decomposed,), (composed,), ("   ",), (None,), ("A\tB\nC",)]
    got = values(spark, rows, "t string", X.normal_text(F.col("t")))
    assert got == [composed, composed, None, None, "a b c"]


def test_labels_and_emails(spark):
    rows = [("Citizen ",), ("citizen",), ("",), (None,)]
    assert values(spark, rows, "v string", X.label(F.col("v"))) == ["citizen", "citizen", "unknown", "unknown"]
    # Made-up addresses for the test.
    mails = [(" Sam@Example.ORG",), ("",), (None,)]
    assert values(spark, mails, "v string", X.email_key(F.col("v"))) == ["sam@example.org", None, None]
