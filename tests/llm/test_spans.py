"""Places of matches in long texts, and redaction. All data in the texts are made up."""

import random
import re
import time

import pytest
from pyspark.sql import functions as F

from farebox.llm import credentials, personal, spans


def test_running_values(spark):
    draw = random.Random(3)
    rows = [[draw.randrange(-9, 9) for _ in range(n)] for n in (0, 1, 255, 256, 257, 700)]
    values, found = F.col("values"), spark.createDataFrame([(row,) for row in rows], "values array<int>")
    found = found.select("values", spans.running(values, 0, lambda a, b: a + b), spans.running(values, -3, lambda a, b: F.greatest(a, b)))
    for row, sums, tops in found.collect():
        assert sums == [sum(row[: i + 1]) for i in range(len(row))]
        assert tops == [max(-3, *row[: i + 1]) for i in range(len(row))]


@pytest.mark.parametrize("scope", [0, 4])
def test_spans_beside_others_equal_comparing_all_pairs(spark, scope):
    draw, rows = random.Random(scope), []
    for size in (0, 1, 3, 8, 400):
        some = [[(start, start + draw.randrange(1, 6), "v") for start in (draw.randrange(size * 12) for _ in range(draw.randrange(size + 1)))] for _ in range(2)]
        rows += [tuple(some), (some[0], []), ([], some[1])]
    table = spark.createDataFrame(rows, f"a {spans.SPANS}, b {spans.SPANS}")
    found = table.select("a", "b", spans.near(F.col("a"), F.col("b"), scope), spans.without_overlaps(F.col("a"), F.col("b")))
    for own, others, close, apart in found.collect():
        meets = [any(y.start < x.end + scope and x.start < y.end + scope for y in others) for x in own]
        assert sorted(close) == sorted(x for x, meet in zip(own, meets) if meet)
        assert sorted(apart) == sorted(x for x in own if not any(y.start < x.end and x.start < y.end for y in others))


def test_a_hundred_thousand_matches_in_one_text(spark):
    log = " ".join(f"10.{i % 200}.{i % 99}.7 é" for i in range(100_000))
    keys = " ".join(f"password={i:08d} user=u{i}" for i in range(50_000))
    table = spark.createDataFrame([(1, log), (2, keys)], "doc_id long, text string")
    began = time.time()
    found = {row.doc_id: row for row in personal.find_personal_data(table, set()).collect()}
    secrets = {row.doc_id: row for row in credentials.find_credentials(table).collect()}
    assert time.time() - began < 60
    assert found[1].n_ip == 100_000 and secrets[2].n_assign == 50_000
    last = [match.span() for match in re.finditer(r"[0-9.]+", log)][-1]
    assert found[1].spans.endswith(f",ip:{last[0]}:{last[1]}")


def test_findings_are_replaced_by_their_kind(spark):
    mail, address = "ann.b@example.org", "203.0.113.9"
    texts = {
        f"Mail {mail}, then {address}": "Mail [email], then [ip]",
        mail: "[email]",
        "nothing here": "nothing here",
        "": "",
        None: None,
        f"é {address} {mail}!" * 700: "é [ip] [email]!" * 700,
    }
    table = personal.with_candidates(spark.createDataFrame([(text,) for text in texts], "text string"), "text", "found")
    found = table.select("text", personal.redact(F.col("text"), F.col("found"), set())).collect()
    assert {row[0]: row[1] for row in found} == texts
