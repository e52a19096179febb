"""Jobs whose output carries the SHA-224 pseudonym, checked against DuckDB
statements grouped by the cleaned name with the digest applied in Python."""

from __future__ import annotations

import hashlib

import numpy as np
import pytest

from chatterlens.plans import messages, reference_sql, users
from tests.compare import assert_same_rows, duckdb_rows

USER_SQL = "WITH " + ",".join([reference_sql.PARSED_MESSAGES, reference_sql.USER_STATS_CTE]) + " SELECT * FROM user_stats"
USER_FIRST_WORD_SQL = "WITH " + reference_sql.PARSED_MESSAGES + r""",
fw AS (
  SELECT user_name, avg(first_word_sentiment) AS avg_sentiment, count(*) AS total_messages,
         count(DISTINCT first_word) AS uniq_messages, count(DISTINCT first_word)::DOUBLE / count(*) AS uniqueness
  FROM scored WHERE user_name IS NOT NULL GROUP BY user_name
) SELECT * FROM fw"""


def sha(name: str) -> str:
    return hashlib.sha224(name.encode("utf-8")).hexdigest()


def unit(text: str) -> float:
    return int(hashlib.md5(f"7:{text}".encode()).hexdigest()[:6], 16) / 2**24


def reference_users(tables_dir: str, sql: str = USER_SQL) -> list[tuple]:
    _, rows = duckdb_rows(tables_dir, sql)
    return [(sha(r[0]), *r[1:]) for r in rows]


COLS = ["user", "avg_sentiment", "total_messages", "uniq_messages", "uniqueness"]


@pytest.fixture(params=["sf001", "odd_dir"])
def tables_dir(request):
    return request.getfixturevalue(request.param)


def test_user_stats(spark, tables_dir):
    assert_same_rows(users.user_stats(spark, tables_dir), COLS, reference_users(tables_dir))


def test_user_stats_first_word(spark, tables_dir):
    expected = reference_users(tables_dir, USER_FIRST_WORD_SQL)
    assert_same_rows(users.user_stats_first_word(spark, tables_dir), COLS, expected)


def test_most_active_users(spark, tables_dir):
    ref = sorted(reference_users(tables_dir), key=lambda r: (-r[2], r[0]))[:20]
    assert_same_rows(users.most_active_users(spark, tables_dir), ["rank", *COLS],
                     [(i + 1, *r) for i, r in enumerate(ref)])


def test_samples_and_their_statistics(spark, tables_dir):
    ref = reference_users(tables_dir)
    sample = [r for r in ref if unit(r[0]) < 0.1]
    assert_same_rows(users.sample_users(spark, tables_dir), COLS, sample)
    k = int(round(0.1 * len(ref)))
    exact = sorted(ref, key=lambda r: (unit(r[0]), r[0]))[:k]
    assert_same_rows(users.sample_users_exact(spark, tables_dir), COLS, exact)

    counts = np.array([r[2] for r in sample], dtype=float)
    q1, med, q3 = np.percentile(counts, [25, 50, 75])
    box = users.activity_box_stats(spark, tables_dir).first()
    assert (box["n"], box["q1"], box["median"], box["q3"]) == (len(sample), q1, med, q3)
    lo, hi = q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1)
    out = [r for r in sample if r[2] < lo or r[2] > hi]
    assert box["n_outliers"] == len(out)
    assert_same_rows(users.activity_outliers(spark, tables_dir), COLS, out)

    pts = [(r[1], r[4]) for r in sample if r[1] is not None]
    slope, intercept = np.polyfit([p[0] for p in pts], [p[1] for p in pts], 1)
    trend = users.uniqueness_trend(spark, tables_dir).first()
    assert (trend["slope"], trend["intercept"], trend["n"]) == (pytest.approx(slope), pytest.approx(intercept), len(pts))
    r2 = np.corrcoef([p[0] for p in pts], [p[1] for p in pts])[0, 1] ** 2
    assert trend["r2"] == pytest.approx(r2)


def test_pseudonyms_cover_parsed_users(spark, tables_dir):
    names = users_names = messages.pseudonymize_users(spark, tables_dir).collect()
    assert all(r["user"] == sha(r["user_name"]) for r in users_names)
    parsed = {r["user"] for r in messages.parse_chat_lines(spark, tables_dir).select("user").distinct().collect()}
    assert {r["user"] for r in names} == parsed - {None}


def test_approx_profiles_within_tolerance(spark, tables_dir):
    from chatterlens.plans import channels

    exact = {r["channel"]: r for r in channels.channel_stats(spark, tables_dir).collect()}
    approx = {r["channel"]: r for r in channels.approx_channel_chatters(spark, tables_dir).collect()}
    assert set(exact) == set(approx)
    close = sum(1 for c in exact if abs(approx[c]["est_chatters"] - exact[c]["total_chatters"])
                <= 0.1 * exact[c]["total_chatters"])
    assert close >= 0.95 * len(exact)
    assert all(approx[c]["est_chatters"] >= 1 for c in exact if exact[c]["total_messages"] > 0)

    ex_users = {r["user"]: r for r in users.user_stats(spark, tables_dir).collect()}
    ap_users = {r["user"]: r for r in users.approx_user_uniqueness(spark, tables_dir).collect()}
    assert set(ex_users) == set(ap_users)
    ok = sum(1 for u in ex_users if abs(ap_users[u]["est_uniq_messages"] - ex_users[u]["uniq_messages"])
             <= 0.1 * ex_users[u]["uniq_messages"])
    assert ok >= 0.95 * len(ex_users)
    assert all(0 <= ap_users[u]["est_uniq_messages"] <= ap_users[u]["total_messages"] for u in ap_users)

    quart = users.approx_activity_quartiles(spark, tables_dir).first()
    vals = sorted(r["total_messages"] for r in ex_users.values())
    assert quart["n"] == len(vals)
    for p, v in ((0.25, quart["q1"]), (0.5, quart["median"]), (0.75, quart["q3"])):
        assert v in vals
        assert sum(1 for x in vals if x < v) <= (p + 0.01) * len(vals)
        assert sum(1 for x in vals if x <= v) >= (p - 0.01) * len(vals)
