"""Lenient parsing agrees with the reference SQL on many generated strings."""

import random

import duckdb

from tillroll.functions.parsing import parse_decimal, parse_local_timestamp, parse_whole_number

# Characters that make up number-like text, plus junk; strings are made up for the test.
ALPHABET = list("0123456789") * 3 + [".", "-", "+", " ", "\t", "x", ",", "?"]
FIXED = ["", " 12 ", "+5", ".5", "5.", "-0", "00012", "1.2345", "12.0", "20345.5", "21934.0",
         "99999999999999999999", "1,5", "\t7\t", "-.5", "?", "-", "n/a"]
DATES = ["2025-01-05 10:11:12", "2025-02-30 00:00:00", "2025-1-5 01:02:03", "2025-01-05", "n/a", "",
         "2025-01-05T10:11:12", " 2025-01-05 10:11:12", "2025-01-05 10:11:12 ", "2024-02-29 23:59:59",
         "2025-13-01 00:00:00", "2025-01-05 24:00:00"]


def _strings(n=1500, seed=7):
    rng = random.Random(seed)
    values = {"".join(rng.choice(ALPHABET) for _ in range(rng.randint(0, 7))) for _ in range(n)}
    return sorted(values | set(FIXED))


def test_numbers_match_reference(spark):
    values = _strings()
    df = spark.createDataFrame([(v,) for v in values], "s string")
    got = {
        r.s: (r.q, r.p, r.c)
        for r in df.select(
            "s",
            parse_decimal("s", "decimal(18,3)").alias("q"),
            parse_decimal("s", "decimal(18,4)").alias("p"),
            parse_whole_number("s").alias("c"),
        ).collect()
    }
    con = duckdb.connect()
    con.execute("CREATE TABLE t (s VARCHAR)")
    con.executemany("INSERT INTO t VALUES (?)", [(v,) for v in values])
    want = {
        row[0]: tuple(row[1:])
        for row in con.sql(
            """SELECT s, TRY_CAST(s AS DECIMAL(18,3)), TRY_CAST(s AS DECIMAL(18,4)),
                      CASE WHEN TRY_CAST(s AS DECIMAL(38,10)) = floor(TRY_CAST(s AS DECIMAL(38,10)))
                           THEN TRY_CAST(TRY_CAST(s AS DECIMAL(38,10)) AS BIGINT) END
               FROM t"""
        ).fetchall()
    }
    assert got == want


def test_timestamps_match_reference(spark):
    df = spark.createDataFrame([(v,) for v in DATES], "s string")
    got = {r.s: r.t for r in df.select("s", parse_local_timestamp("s").alias("t")).collect()}
    con = duckdb.connect()
    con.execute("CREATE TABLE t (s VARCHAR)")
    con.executemany("INSERT INTO t VALUES (?)", [(v,) for v in DATES])
    want = dict(
        con.sql(
            r"""SELECT s, CASE WHEN regexp_full_match(s, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
                               THEN try_strptime(s, '%Y-%m-%d %H:%M:%S') END FROM t"""
        ).fetchall()
    )
    assert got == want
    assert got["2025-01-05 10:11:12"] is not None and got["2025-02-30 00:00:00"] is None
    assert got["2025-01-05"] is None and got["2025-01-05T10:11:12"] is None
