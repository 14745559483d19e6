import datetime as dt

import pytest
from pyspark.sql import functions as F

from strata.plans import incidents as inc
from tests.compare import assert_same_rows, duck
from tests.conftest import tables

UTC = dt.timezone.utc


@pytest.fixture(scope="module")
def con():
    return duck(tables("sf0.01"))


def test_features_match_plain_windows(spark, con):
    df = inc.incident_features(spark, tables("sf0.01"))
    assert_same_rows(df, con, inc.FEATURES_SQL)
    assert spark.table("incident_features").count() == df.count()


def test_features_on_odd_rows(spark):
    assert_same_rows(inc.incident_features(spark, tables("odd")), duck(tables("odd")),
                     inc.FEATURES_SQL)


def test_moments_inputs_split_recent(spark, con):
    t = tables("sf0.01")
    assert_same_rows(inc.incident_feature_moments(spark, t), con, inc.FEATURE_MOMENTS_SQL)
    assert_same_rows(inc.incident_model_features(spark, t), con, inc.MODEL_FEATURES_SQL)
    assert_same_rows(inc.incident_train_eval_split(spark, t), con, inc.TRAIN_EVAL_SPLIT_SQL)
    assert_same_rows(inc.incident_recent_features(spark, t), con, inc.RECENT_FEATURES_SQL)


def test_month_rows_and_batch_scoring(spark, con):
    t = tables("sf0.01")
    assert_same_rows(inc.incident_month_rows(spark, t), con, inc.MONTH_ROWS_SQL)
    assert_same_rows(inc.incident_batch_scoring(spark, t), con, inc.BATCH_SCORING_SQL)


def _rows(spark, items):
    # Hand-made incidents: (number, seconds after a base time, description, close note).
    base = dt.datetime(2023, 6, 1, 12, 0, 0, tzinfo=UTC)
    data = [(n, base + dt.timedelta(seconds=s), d, c, "2023-06") for n, s, d, c in items]
    return spark.createDataFrame(
        data, "number string, opened_at timestamp, description string, close_notes string, ym_opened string")


def test_window_edges(spark):
    items = [("A", 0, "Socket Timeout on x", None), ("B", 30, None, None),
             ("C", 31, "NAGIOS check", "no notes"), ("D", 450, "x", "Fixed"),
             ("E", 451, "AutoSys job", "Fixed "), ("F", 0, "dup", None), (None, 10, "n", None)]
    out = {r.number: r for r in inc.burst_features(_rows(spark, items)).collect()}
    assert out["A"].network_incident and not out["B"].network_incident
    assert out["C"].nagios_incident and out["E"].autosys_incident
    # A, B, C, F share the note key "no notes" (null notes join it); the null number does not count.
    assert out["A"].close_count == 4 and out["C"].close_count == 4
    assert out["D"].close_count == 1 and out["E"].close_count == 1
    # ±30 s: A sees A, B, F (not C at 31 s); B sees A, C, F, B.
    assert out["A"].minute_count == 3 and out["B"].minute_count == 4
    assert out["A"].avg_count == 4


def test_label_at_fifteen(spark):
    fourteen = [(f"N{i}", i, "x", "same") for i in range(14)]
    fifteen = [(f"M{i}", 5000 + i, "x", "other") for i in range(15)]
    out = inc.burst_features(_rows(spark, fourteen + fifteen))
    labels = {r.number[0]: r.label for r in out.collect()}
    assert labels == {"N": False, "M": True}


def test_split_holds_out_last_quarter(spark):
    items = [(f"X{i:02d}", i * 60, "d", "n") for i in range(10)] + [("X00", 0, "d", "n")]
    rows = inc.burst_features(_rows(spark, items))
    split = inc.train_eval_split(rows).where(F.col("is_eval")).select("number").collect()
    assert sorted(r.number for r in split) == ["X08", "X09"]


def test_search_fit_and_predict(spark, scratch_dir):
    t = tables("sf0.01")
    search = inc.incident_l2_search(spark, t).collect()
    assert len(search) == 10
    assert all(0.0 <= r.auc <= 1.0 for r in search)
    assert max(r.auc for r in search) >= 0.7
    model_path = scratch_dir + "/model"
    coefs = {r.term: r.coefficient for r in inc.incident_model_fit(spark, t, model_path).collect()}
    assert len(coefs) == 8 and coefs["scaled_log_avg_count"] > 0
    preds = inc.incident_predictions(spark, t, model_path)
    recent = inc.incident_recent_features(spark, t)
    assert preds.count() == recent.count()
    pos = preds.where("label")
    if pos.count():
        assert pos.where("predicted_label").count() / pos.count() > 0.5
