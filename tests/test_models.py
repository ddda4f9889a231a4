"""Tests for the ML models, evaluated on held-out rows or against synthetic ground truth."""

from __future__ import annotations

import random
from collections import Counter
from datetime import timedelta
from pathlib import Path

import numpy as np
import pytest

from fibreledger import Feeds
from fibreledger.config import DEFAULT_SCOPE
from fibreledger.models import churn, queries
from fibreledger.models.segments import FEATURES, SegmentationModel
from fibreledger.sources.feeds import data_day
from fibreledger.sources.files import Journal
from tests.feed_rows import (
    access,
    day,
    gmm_router,
    make_indicator,
    make_snapshot,
    values,
)

SCORING_DAY = day("11-10")


@pytest.fixture(scope="module")
def risk(spark, large_sample_dir):
    return queries.churn_risk_model(spark, large_sample_dir).collect()


def test_risk_scores_rank_churned_above_retained(risk):
    churned, retained = (
        np.array([row.score for row in risk if row.did_leave == label])
        for label in (True, False)
    )
    assert min(len(churned), len(retained)) >= 100 and all(
        0 <= row.score <= 1 for row in risk
    )
    auc = (np.sign(churned[:, None] - retained[None, :]).mean() + 1) / 2
    assert auc >= 0.65


def test_future_data_does_not_leak_into_risk_scores(
    spark, large_sample_dir, risk, tmp_path
):
    feeds = Feeds.in_folder(spark, large_sample_dir)
    as_of_feeds = Feeds(
        spark,
        lambda name: feeds[name].where(data_day(name) <= SCORING_DAY).repartition(3),
    )
    scores_df = churn.score_churn_risk(
        as_of_feeds, DEFAULT_SCOPE, SCORING_DAY, f"{tmp_path}/model"
    )
    assert dict(values(scores_df, "pk", "score")) == {row.pk: row.score for row in risk}


def test_churn_label_is_true_when_no_snapshot_28_to_35_days_later(spark, feeds_dir):
    next_date_by_gap = {"27": 20241207, "28": 20241208, "35": 20241215, "36": 20241216}
    rows = [
        make_snapshot(date_key, service_id=gap)
        for gap, next_date in next_date_by_gap.items()
        for date_key in (20241110, next_date)
    ]
    scores_df = queries.churn_risk_model(spark, feeds_dir(customer_base=rows))
    assert [label for _, label in values(scores_df, "pk", "did_leave")] == [
        True,
        False,
        False,
        True,
    ]


def test_upgrade_effect_recovers_true_effect_despite_confounding(spark, feeds_dir):
    """Tenure is a confounder: older services churn more and get most upgrades. An upgrade lowers churn risk by 0.2."""
    snapshots, indicators, routers = [], [], []
    cohorts = [
        (2000, True, 80, 0.6),
        (2000, False, 20, 0.8),
        (100, True, 20, 0.1),
        (100, False, 80, 0.3),
    ]
    for tenure, upgraded, cohort_size, churn_rate in cohorts:
        for i in range(cohort_size):
            code, activation_date = f"{tenure}-{upgraded}-{i}", SCORING_DAY - timedelta(
                days=tenure
            )
            date_keys = (
                [20241110]
                if i < round(cohort_size * churn_rate)
                else [20241110, 20241210]
            )
            snapshots += [
                make_snapshot(date_key, service_id=code, activation_dt=activation_date)
                for date_key in date_keys
            ]
            indicators.append(make_indicator(service_id=code, fix_access=access(code)))
            for month_day, wifi in (
                ("09-05", "WIFI4"),
                ("11-09", "WIFI6" if upgraded else "WIFI4"),
                ("11-20", "WIFI6"),
            ):
                routers.append(
                    gmm_router(
                        wifi,
                        provcode_id=code,
                        data_day_dt=day(month_day),
                        router_model_wifi_type=wifi,
                    )
                )
    folder = feeds_dir(
        customer_base=snapshots, service_kpis=indicators, routers_gmm=routers
    )
    for feed in ("tv_gmm", "tv_krtv"):
        Path(folder, f"{feed}.parquet").write_bytes(b"not read")
    overall = queries.router_upgrade_effect(spark, folder).where("feed = 'all'").first()
    assert (overall.upgraded, overall.compared, overall.controls) == (100, 100, 100)
    assert overall.effect == pytest.approx(
        -0.2
    ) and overall.naive_effect == pytest.approx(0.1)
    assert overall.effect_low < -0.2 < overall.effect_high < 0


def test_wifi_imputation_beats_majority_class_baseline_on_held_out_rows(
    spark, large_sample_dir, warehouse
):
    rows = queries.wifi_type_imputation(
        spark, large_sample_dir, output=warehouse.path
    ).collect()
    labelled = [row for row in rows if row.known_type]
    accuracy = sum(row.predicted_type == row.known_type for row in labelled) / len(
        labelled
    )
    assert (
        accuracy
        >= max(Counter(row.known_type for row in labelled).values()) / len(labelled)
        + 0.15
    )
    assert {row.predicted_type for row in rows} <= {"WIFI4", "WIFI5", "WIFI6", "WIFI7"}
    assert Journal(warehouse.root, "models/wifi_type_accuracy").latest()[1][
        "accuracy"
    ] == pytest.approx(accuracy)


def test_wifi_imputation_has_no_label_leakage(spark, feeds_dir):
    """Each service has a unique plan and a random Wi-Fi type, so only a model trained on that row could predict it."""
    rng = random.Random(2)
    lines = list(map(str, range(200)))
    folder = feeds_dir(
        customer_base=[
            make_snapshot(phone_nm=line, plan_id=int(line)) for line in lines
        ],
        service_kpis=[
            make_indicator(phone_nm=line, fix_access=access(line)) for line in lines
        ],
        routers_gmm=[
            gmm_router(
                provcode_id=line, router_model_wifi_type=f"wifi{rng.randint(4, 7)}"
            )
            for line in lines
        ],
    )
    rows = queries.wifi_type_imputation(spark, folder).collect()
    assert (
        len(rows) == 200
        and sum(row.predicted_type == row.known_type for row in rows) < 80
    )


def test_segments_are_compact_and_scaling_is_persisted(
    spark, large_sample_dir, warehouse
):
    customers_pdf = queries.customer_segments(
        spark, large_sample_dir, output=warehouse.path
    ).toPandas()
    features = customers_pdf[FEATURES].to_numpy()
    segments = customers_pdf["segment"].to_numpy()
    scaled = (features - features.mean(axis=0)) / features.std(axis=0)
    centroids = np.array(
        [scaled[segments == segment].mean(axis=0) for segment in range(5)]
    )
    squared_distances = ((scaled[:, None, :] - centroids[None, :, :]) ** 2).sum(axis=2)
    assert ((scaled - centroids[segments]) ** 2).sum() <= 0.45 * (scaled**2).sum()
    assert (squared_distances.argmin(axis=1) == segments).mean() >= 0.99

    saved_model = SegmentationModel.load(warehouse)
    assert saved_model.deviations == pytest.approx(features.std(axis=0))
    assert np.allclose(saved_model.centres, centroids, atol=0.05)


@pytest.mark.parametrize("customers", [0, 1, 3])
def test_segmentation_handles_fewer_customers_than_segments(
    spark, feeds_dir, customers
):
    rows = [
        make_snapshot(customer_id=str(i), activation_dt=day(f"0{i + 1}-01"))
        for i in range(customers)
    ]
    assert values(
        queries.customer_segments(spark, feeds_dir(customer_base=rows)), "segment"
    ) == list(range(customers))
