"""Feature table, alignment, split and folds of purchase models."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd

from shopscope.plans import purchase_features as pf
from shopscope.plans import reference_sql
from tests.oracle import assert_same, duck


def test_features_match_pandas(spark, odd):
    cols, rows = duck(odd, reference_sql("load_sessions"))
    raw = pd.DataFrame(rows, columns=cols).sort_values("session_id").reset_index(drop=True)
    df = raw.drop(columns=["visitor_id", "session_start", "exported_at", "OperatingSystems", "Browser", "Region", "TrafficType"])
    for c in pf.LOGGED:
        x = df[c].astype(float)
        df[c] = np.where(x > -1, np.log1p(x.where(x > -1)), np.nan)
    df["Weekend"] = df["Weekend"].astype("Int64")
    df["Revenue"] = df["Revenue"].astype("boolean").astype("Int64")
    want = pd.get_dummies(df, columns=["Month", "VisitorType"], dtype=int)
    got = pf.session_model_features(spark, odd).toPandas().sort_values("session_id").reset_index(drop=True)
    assert list(got.columns) == list(want.columns)
    for c in got.columns:
        a, b = got[c].astype(float).to_numpy(), want[c].astype(float).to_numpy()
        assert np.allclose(a, b, equal_nan=True), c


def test_alignment_sets_unknown_levels_to_nothing(spark, odd):
    aligned = pf.score_request_alignment(spark, odd)
    spec = pf.feature_spec(pf.sessions(spark, odd))
    assert aligned.columns == ["request_id"] + spec.names
    req = spark.read.parquet(f"{odd}/score_requests.parquet")
    assert aligned.count() == req.count()
    # Level names may differ only by case, so the check runs on the collected rows.
    rows = aligned.collect()
    assert all(v is not None for r in rows for v in r)
    month_pos = [i for i, c in enumerate(aligned.columns) if c.startswith("Month_")]
    known = {aligned.columns[i][len("Month_"):] for i in month_pos}
    months = {r.request_id: r.Month for r in req.select("request_id", "Month").collect()}
    for r in rows:
        assert sum(r[i] for i in month_pos) == (1 if months[r[0]] in known else 0)


def test_stratified_split_quota(spark, odd):
    split = pf.session_stratified_split(spark, odd)
    lab = pf.labelled(pf.sessions(spark, odd)).select("session_id", "Revenue")
    n = lab.count()
    counts = {r.Revenue: r["count"] for r in lab.groupBy("Revenue").count().collect()}
    test = split.where("part = 'test'").join(lab, "session_id")
    got = {r.Revenue: r["count"] for r in test.groupBy("Revenue").count().collect()}
    assert sum(got.values()) == math.ceil(0.2 * n - 1e-9)
    for c, m in counts.items():
        assert got[c] in (math.floor(0.2 * m), math.floor(0.2 * m) + 1)


def test_feature_tables_can_be_written(spark, odd, tmp_path):
    """Level names that differ only by case survive Parquet, and the caller's session is unchanged."""
    before = spark.conf.get("spark.sql.caseSensitive")
    for job in (pf.session_model_features, pf.score_request_alignment, pf.smote_oversample):
        table = job(spark, odd)
        path = str(tmp_path / job.__name__)
        table.write.parquet(path)
        assert table.sparkSession.read.parquet(path).columns == table.columns
        assert {"Month_Dec", "Month_dec"} <= set(table.columns)
    assert table.columns[:3] == ["source_session_id", "neighbour_session_id", "synthetic"]
    assert table.columns[13:16] == ["Weekend", "Revenue", next(c for c in table.columns if c.startswith("Month_"))]
    assert spark.conf.get("spark.sql.caseSensitive") == before
