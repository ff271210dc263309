"""Tests for ML models, evaluated on held-out outcomes."""

from datetime import date

import numpy as np
import pytest

from tablework.operators.learning import (
    PropensityModel,
    SegmentationModel,
    evaluate_predictions,
)
from tablework.plans.models.propensities import (
    member_repurchase_model,
    refund_risk_model,
    score_refund_risk,
    score_repurchase,
)
from tablework.plans.models.segments import member_rfm_clusters
from tablework.plans.retail import CLOSING_DAY, MONTH_START
from tablework.sinks.versions import get_published_content
from tablework.sources.databases import FolderDatabase
from tests.support import assert_rows_equal, data_dir, connect_duckdb

SALES_SUBQUERY = "(SELECT * FROM trades WHERE delete_flag = 0 AND order_status IN (1, 3, 4) AND pay_time < DATE '2018-07-01')"


@pytest.fixture(scope="module")
def sample_dir():
    return data_dir("sf0.01")


def area_under_roc(scores, labels):
    positives = labels.sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * (len(labels) - positives)
    )


def assert_as_good_as_baseline(scored_df, ground_truth, label_col):
    merged = scored_df.toPandas().merge(ground_truth)
    assert len(merged) == len(ground_truth) == scored_df.count()
    assert (
        area_under_roc(merged.probability, merged[label_col])
        >= area_under_roc(merged.baseline, merged[label_col]) - 0.02
    )
    assert abs(merged.probability.mean() - merged[label_col].mean()) <= 0.1


def test_repurchase_model_meets_baseline_without_data_leakage(
    spark, sample_dir, tmp_path
):
    ground_truth = connect_duckdb(sample_dir).execute(f"""
        SELECT member_id, count(*) FILTER (pay_time < DATE '2018-06-01') AS past_orders, past_orders AS baseline,
               count(*) FILTER (pay_time >= DATE '2018-06-01') > 0 AS bought
        FROM members m LEFT JOIN {SALES_SUBQUERY} USING (member_id) WHERE m.creation_time < DATE '2018-06-01' GROUP BY 1
    """)
    scored_df = member_repurchase_model(spark, sample_dir)
    assert_as_good_as_baseline(scored_df, ground_truth.df(), "bought")

    tables = FolderDatabase(spark, sample_dir)
    past_trades_df = tables["trades"].where("to_date(pay_time) < DATE'2018-06-01'")
    rescored_df = score_repurchase(
        tables["members"], past_trades_df, MONTH_START, CLOSING_DAY, str(tmp_path)
    )
    assert_rows_equal(rescored_df.drop("bought"), scored_df.drop("bought"))
    assert get_published_content(spark, f"{tmp_path}/quality")["actual_share"] == 0


def test_refund_risk_model_meets_baseline_without_data_leakage(
    spark, sample_dir, tmp_path
):
    ground_truth = connect_duckdb(sample_dir).execute("""
        SELECT trade_id, ifnull(order_amount, 0) AS baseline, EXISTS (
            SELECT 1 FROM refunds r
            WHERE r.trade_id = t.trade_id
              AND r.creation_time >= pay_time AND r.creation_time < pay_time + INTERVAL 14 DAY
        ) AS claimed
        FROM trades t WHERE channel = 'direct' AND pay_time >= DATE '2018-05-15' AND pay_time < DATE '2018-06-15'
    """)
    scored_df = refund_risk_model(spark, sample_dir)
    assert_as_good_as_baseline(scored_df, ground_truth.df(), "claimed")

    tables = FolderDatabase(spark, sample_dir)
    other_refunds_df = tables["refunds"].join(scored_df, "trade_id", "left_anti")
    rescored_df = score_refund_risk(
        tables["trades"],
        other_refunds_df,
        date(2018, 5, 15),
        date(2018, 6, 15),
        str(tmp_path),
    )
    assert_rows_equal(rescored_df.drop("claimed"), scored_df.drop("claimed"))


def test_rfm_clusters_are_compact_and_non_empty(spark, sample_dir):
    segmented_df = member_rfm_clusters(spark, sample_dir)
    expected_rfm = connect_duckdb(sample_dir).execute(f"""
        SELECT member_id, DATE '2018-07-01' - max(pay_time)::DATE, count(*), ifnull(sum(order_amount), 0)
        FROM {SALES_SUBQUERY} WHERE member_id IS NOT NULL GROUP BY 1
    """)
    assert_rows_equal(segmented_df.drop("segment"), expected_rfm.fetchall())

    buyers = np.array(segmented_df.drop("member_id").collect(), dtype=float)
    features, segments = np.log1p(buyers[:, :3].clip(0)), buyers[:, 3].astype(int) - 1
    features = (features - features.mean(0)) / features.std(0)
    assert set(segments) == set(range(5))
    sq_distances = np.stack(
        [
            ((features - features[segments == segment].mean(0)) ** 2).sum(1)
            for segment in range(5)
        ]
    )
    assert (
        sq_distances[segments, np.arange(len(features))].sum()
        <= 0.4 * (features**2).sum()
    )
    assert (sq_distances.argmin(0) == segments).mean() >= 0.9


def test_models_handle_zero_variance_input(frame):
    df = frame("x int, y boolean", [(1, True)] * 8)
    assert df.select(PropensityModel.fit(df, {"f": "x"}, "y").probability()).first()[
        0
    ] == pytest.approx(0.9)
    assert_rows_equal(
        df.select(SegmentationModel.fit(df, {"f": "x"}, 5).segment()).distinct(), [(1,)]
    )


def test_auc_gives_half_credit_to_tied_scores(frame):
    scored_df = frame(
        "probability double, y boolean",
        [(0.1, False), (0.5, False), (0.5, True), (0.9, True)],
    )
    assert evaluate_predictions(scored_df, "y") == {
        "rows": 4,
        "actual_share": 0.5,
        "mean_probability": 0.5,
        "area_under_roc": 0.875,
    }
