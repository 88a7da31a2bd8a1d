"""Tests for model accuracy on held-out servers and for data leakage."""

from random import Random

import numpy as np
import pytest

from rackwatch.learning.fits import fit_power_model, fit_thermal_model
from rackwatch.learning.forecasts import predict_critical_risks, predict_fault_scores
from rackwatch.learning.workloads import (
    RESOURCES,
    compute_mean_usage,
    predict_profiles,
    cluster_workloads,
)
from rackwatch.plans import models
from rackwatch.rules import DEFAULT_RULES
from rackwatch.sources.tables import StoredTables
from tests.builders import at, frame, make_reading, make_series
from tests.compare import assert_same_rows, rows_of
from tests.streams import column


@pytest.fixture
def sample(spark, sample_data):
    return StoredTables(spark, str(sample_data / "sf0.1"))


def make_inventory(spark, *profiles):
    """Build one server per profile, named S1, S2, etc. Every fourth server falls in the test set."""
    return frame(
        spark,
        [(f"S{i}", i, "RACK01", profile) for i, profile in enumerate(profiles, 1)],
        "servers",
    )


def generate_cpu_readings(server_id, minutes=40):
    rng = Random(server_id)
    return [
        make_reading(
            20 * step, server_id=server_id, cpu_utilization=rng.uniform(30, 95)
        )
        for step in range(3 * minutes)
    ]


def area_under_roc(scored_df, label_col, score_col):
    table = scored_df.select(label_col, score_col).toArrow()
    labels = table[label_col].to_numpy()
    scores = table[score_col].to_numpy()
    assert labels.sum() >= 100 and ((scores >= 0) & (scores <= 1)).all()
    return (np.sign(scores[labels][:, None] - scores[~labels]).mean() + 1) / 2


def test_fits_recover_coefficients_from_noiseless_readings(spark):
    rng, temperature, readings = (
        Random(9),
        30.0,
        make_series([50] * 40, server_id="steady"),
    )
    for step in range(40):
        load = rng.uniform(0, 100)
        temperature = 4 + 0.8 * temperature + 0.05 * load
        power = 260 + 4 * load
        readings.append(
            make_reading(
                5 * step,
                cpu_utilization=load,
                temperature=temperature,
                power_consumption=power,
            )
        )
    readings = frame(spark, readings + make_series(range(29), server_id="too few"))

    assert {row[0]: row[1:] for row in fit_power_model(readings).collect()} == {
        "SRV001": pytest.approx((40, 260, 4, 0), abs=1e-5),
        "steady": (40, None, None, None),
    }
    assert {row[0]: row[1:] for row in fit_thermal_model(readings).collect()} == {
        "SRV001": pytest.approx((39, 4, 0.8, 0.05, 0), abs=1e-5),
        "steady": (39, None, None, None, None),
    }


def test_clusters_are_compact_converged_and_deterministic(spark, sample):
    clusters_df = models.workload_clusters(spark, sample.data_dir)
    table = clusters_df.join(
        compute_mean_usage(sample.valid_readings(), sample.read("servers")), "server_id"
    ).toArrow()
    usage = np.column_stack([table[metric] for metric in RESOURCES])
    points = (usage - usage.mean(axis=0)) / usage.std(axis=0)
    assignments = table["cluster_no"].to_numpy()
    assert set(assignments) == set(range(5))

    centroids = np.array(
        [points[assignments == cluster_no].mean(axis=0) for cluster_no in range(5)]
    )
    distances = np.linalg.norm(points[:, None] - centroids, axis=2)
    assert (distances.argmin(axis=1) == assignments).all()
    assert table["distance"].to_numpy() == pytest.approx(distances.min(axis=1))
    assert (distances.min(axis=1) ** 2).sum() <= (points**2).sum() / 4
    assert_same_rows(models.workload_clusters(spark, sample.data_dir), clusters_df)


@pytest.mark.parametrize(
    "loads", [[], [10.0, 10.0], [10.0, 10.0, 50.0, 90.0, 90.0, 90.0]]
)
def test_cluster_count_does_not_exceed_distinct_points(spark, loads):
    readings = [
        make_reading(server_id=f"S{i}", cpu_utilization=load)
        for i, load in enumerate(loads, 1)
    ]
    clusters_df = cluster_workloads(
        frame(spark, readings), make_inventory(spark, *[None] * 7)
    ).orderBy("server_id")
    assert [row[1:] for row in clusters_df.collect()] == [
        (sorted(set(loads)).index(load), pytest.approx(0, abs=1e-9)) for load in loads
    ]


def test_profile_classifier_accuracy_on_held_out_servers(spark, sample):
    predictions_df = models.workload_profile_classifier(spark, sample.data_dir).join(
        sample.read("servers"), "server_id"
    )
    rows = rows_of(predictions_df)
    is_correct = [
        row["predicted_profile"] == row["workload_profile"]
        for row in rows
        if row["row_role"] == "test"
    ]
    assert len(is_correct) >= 40 and np.mean(is_correct) >= 0.85
    assert all(0 <= row["confidence"] <= 1 for row in rows)


@pytest.mark.parametrize(
    ("taught", "expected"),
    [
        (["idle", "idle", "busy"], "busy"),
        (["idle", None, None], "idle"),
        ([None, None, None], None),
    ],
)
def test_profile_prediction_uses_only_training_labels(spark, taught, expected):
    loads = [10.0, 12.0, 90.0, 91.0]
    readings_df = frame(
        spark,
        [
            make_reading(server_id=f"S{i}", cpu_utilization=load)
            for i, load in enumerate(loads, 1)
        ],
    )
    predictions_df = predict_profiles(
        readings_df, make_inventory(spark, *taught, "never taught")
    ).filter("row_role = 'test'")
    assert predictions_df.select("server_id", "predicted_profile").collect() == [
        ("S4", expected)
    ]


def test_fault_score_auc_on_held_out_servers(spark, sample):
    assert (
        area_under_roc(
            models.fault_detection_model(spark, sample.data_dir),
            "in_fault",
            "fault_score",
        )
        >= 0.85
    )


def test_risk_score_auc_on_held_out_servers(spark, sample):
    assert (
        area_under_roc(
            models.critical_early_warning(spark, sample.data_dir),
            "turns_critical",
            "risk_score",
        )
        >= 0.65
    )


def test_held_out_faults_affect_labels_but_not_scores(spark):
    readings_df = frame(
        spark, generate_cpu_readings("S1") + generate_cpu_readings("S4")
    )
    servers_df = make_inventory(spark, *[None] * 4)
    intervals = [
        ("S1", 0, 600),
        ("S4", 119, 180),
        ("S4", 130, 140),
        ("S4", 600, None),
        ("S4", 930, 910),
        ("S4", 999, 0),
    ]
    faults = [
        (i, server, "ANY", at(start), None if end is None else at(end), None)
        for i, (server, start, end) in enumerate(intervals)
    ]
    unlabelled_df = predict_fault_scores(
        readings_df, servers_df, frame(spark, faults[:1], "fault_labels")
    )
    labelled_df = predict_fault_scores(
        readings_df, servers_df, frame(spark, faults, "fault_labels")
    )

    assert column(labelled_df, "server_id") == ["S4"] * 40
    assert column(labelled_df.filter("in_fault"), "minute_start") == [
        at(60),
        at(120),
        at(180),
        at(900),
    ]
    assert_same_rows(labelled_df.drop("in_fault"), unlabelled_df.drop("in_fault"))


def test_future_readings_affect_labels_but_not_risk_scores(spark):
    servers_df = make_inventory(spark, *[None] * 4)
    past = generate_cpu_readings("S1") + [make_reading(59, server_id="S4")]
    loads = {60: 95.0, 120: 40.0, 240: 95.0}
    future = [
        make_reading(seconds, server_id="S4", cpu_utilization=load)
        for seconds, load in loads.items()
    ]
    (before,) = predict_critical_risks(
        frame(spark, past), servers_df, DEFAULT_RULES
    ).collect()
    after = rows_of(
        predict_critical_risks(
            frame(spark, past + future), servers_df, DEFAULT_RULES
        ).orderBy("minute_start")
    )

    assert [(row["minute_start"], row["turns_critical"]) for row in after] == [
        (at(0), True),
        (at(120), False),
    ]
    assert after[0]["risk_score"] == pytest.approx(before.risk_score)
