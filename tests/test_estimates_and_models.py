"""Tests for approximation error bounds, model performance against baselines, and held-out data leakage."""

import bisect
import math
from collections import Counter, defaultdict
from datetime import timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    floor,
    lit,
    sqrt,
    timestamp_add,
    to_date,
    when,
)

from gradedesk.operators.appeals import forecast, subscribers, trends
from gradedesk.operators.scores import difficulty, people, prediction
from gradedesk.queries.catalog import QUERIES
from gradedesk.schemas import APPEALS, PERSON_KEY, STUDENTS
from gradedesk.session import settings
from gradedesk.sources.tables import read_table
from tests import brute_force
from tests.support import (
    LARGE_DATA_CONF,
    NON_UTC_CONF,
    assert_same_rows,
    create_df,
    read_rows,
)


@pytest.fixture(params=["sample_dir", "awkward_dir", "empty_dir"])
def data_dir(request, spark):
    with settings(
        spark, LARGE_DATA_CONF | NON_UTC_CONF if request.param == "awkward_dir" else {}
    ):
        yield request.getfixturevalue(request.param)


@pytest.fixture
def appeals(data_dir):
    return [
        dict(zip(APPEALS.names, row, strict=True))
        for row in read_rows(data_dir, "appeals")
    ]


def approx_count(count):
    return pytest.approx(count, rel=0.05, abs=2)


def test_distinct_people(spark, data_dir):
    groups = defaultdict(list)
    for row in read_rows(data_dir, "students"):
        groups[False, row[3]].append(row)
        groups[True, None].append(row)
    expected = {
        key: (
            len(rows),
            approx_count(len({row[1:4] for row in rows})),
            approx_count(len({row[4] for row in rows})),
        )
        for key, rows in groups.items()
    }
    assert {
        row[:2]: row[2:]
        for row in QUERIES["distinct_people_approx"](spark, data_dir).collect()
    } == expected


def test_high_cardinality_people_estimate_is_accurate_and_ignores_duplicates(spark):
    columns = {
        "lastname": col("id").cast("string"),
        **dict.fromkeys(["firstname", "faculty", "course"], lit("")),
    }
    students = spark.range(150_000, numPartitions=1).withColumns(columns)
    estimate, estimate_with_duplicates = (
        people.estimate_distinct_counts(df).filter("is_total").first().people_estimate
        for df in (students, students.union(students).repartition(7))
    )
    assert estimate == estimate_with_duplicates == approx_count(150_000)


def test_rolling_subscribers(spark, data_dir, appeals):
    phones_by_day = defaultdict(list)
    for appeal in appeals:
        phones_by_day[appeal["created_at"].date()].append(appeal["phone"][-10:])

    def rolling_count(day, window_days):
        return approx_count(
            len(
                {
                    phone
                    for lag in range(window_days)
                    for phone in phones_by_day.get(day - timedelta(lag), [])
                }
            )
        )

    expected = {
        day: (
            len(phones_by_day[day]),
            rolling_count(day, 1),
            rolling_count(day, 7),
            rolling_count(day, 28),
        )
        for day in phones_by_day
    }
    assert {
        row[0]: row[1:]
        for row in QUERIES["rolling_subscribers_approx"](spark, data_dir).collect()
    } == expected


def test_report_delay_quantiles(spark, data_dir, appeals):
    delays = defaultdict(list)
    for appeal in appeals:
        for issue in set(appeal["issues"]) - {None}:
            bisect.insort(
                delays[issue],
                (appeal["created_at"] - appeal["issue_datetime"])
                // timedelta(seconds=1),
            )
    actual = QUERIES["report_delay_quantiles_approx"](spark, data_dir).collect()
    assert {row.issue: row.appeal_count for row in actual} == {
        issue: len(values) for issue, values in delays.items()
    }
    for issue, count, *estimates in actual:
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates, strict=True):
            ranks = [
                rank for rank, delay in enumerate(delays[issue], 1) if delay == estimate
            ]
            assert (
                min(abs(rank - quantile * count) for rank in ranks) <= 0.001 * count + 1
            )


def assert_heavy_hitters(actual, exact_counts):
    total = exact_counts.total()
    assert {row.subscriber for row in actual} >= {
        phone for phone, count in exact_counts.items() if count > 0.002 * total
    }
    for subscriber, estimate, total_appeals in actual:
        assert total_appeals == total
        assert (
            abs(estimate - exact_counts[subscriber])
            <= 0.001 * total
            <= exact_counts[subscriber]
        )


def test_frequent_subscribers(spark, data_dir, appeals):
    exact_counts = Counter(appeal["phone"][-10:] for appeal in appeals)
    assert_heavy_hitters(
        QUERIES["frequent_subscribers_approx"](spark, data_dir).collect(), exact_counts
    )


def test_frequent_subscribers_when_cardinality_exceeds_sketch_capacity(spark):
    row_id = col("id")
    phones = spark.range(200_000).select(
        when(row_id % 2 == 0, -floor(sqrt(row_id))).otherwise(row_id).cast("string")
    )
    exact_counts = Counter(phone for (phone,) in phones.collect())
    assert_heavy_hitters(
        subscribers.find_frequent_subscribers(phones.toDF("phone")).collect(),
        exact_counts,
    )


def test_sketches_merged_across_many_partitions_stay_within_error_bounds(spark):
    row_count = 200_000
    row_id = col("id")
    start = lit("2023-10-02").cast("timestamp_ntz")
    appeals = spark.range(row_count, numPartitions=300).select(
        when(row_id % 3 == 0, row_id % 50)
        .otherwise(row_id)
        .cast("string")
        .alias("phone"),
        array(lit("reason")).alias("issues"),
        start.alias("issue_datetime"),
        timestamp_add("second", row_id, start).alias("created_at"),
    )
    exact_counts = Counter(str(n if n % 3 else n % 50) for n in range(row_count))
    assert_heavy_hitters(
        subscribers.find_frequent_subscribers(appeals).collect(), exact_counts
    )
    [(_issue, count, *estimates)] = trends.estimate_report_delay_quantiles(
        appeals
    ).collect()
    assert count == row_count
    assert estimates == pytest.approx(
        [0.5 * row_count, 0.9 * row_count, 0.99 * row_count], abs=0.001 * row_count
    )


def test_identity_groups(spark, data_dir, appeals):
    edges = []
    for appeal in appeals:
        identifiers = {
            "appeal": appeal["appeal_id"],
            "phone": appeal["phone"][-10:],
            "email": appeal["email"].lower(),
        }
        edges += [
            (("appeal", appeal["appeal_id"]), (kind, value))
            for kind, value in identifiers.items()
            if value
        ]
    groups = [
        [value for kind, value in nodes if kind == "appeal"]
        for nodes in brute_force.components(edges)
    ]
    expected = [
        (appeal_id, min(group), len(group)) for group in groups for appeal_id in group
    ]
    assert_same_rows(QUERIES["subscriber_identity_groups"](spark, data_dir), expected)


def assert_ridge_solution(actual, students):
    scores_pdf = pd.DataFrame(students, columns=STUDENTS.names).query(
        "0 <= score <= 100"
    )
    course_idx, courses = pd.factorize(scores_pdf.course)
    person_idx = scores_pdf.groupby(list(PERSON_KEY)).ngroup().to_numpy() + len(courses)
    num_features = person_idx.max(initial=0) + 1
    normal_matrix = 5 * np.eye(num_features)
    rhs = np.zeros(num_features)
    for row_idx in (course_idx, person_idx):
        np.add.at(
            rhs, row_idx, (scores_pdf.score - scores_pdf.score.mean()).to_numpy(float)
        )
        for col_idx in (course_idx, person_idx):
            np.add.at(normal_matrix, (row_idx, col_idx), 1)
    effects = dict(zip(courses, np.linalg.solve(normal_matrix, rhs), strict=False))
    assert {row[0]: row[1:] for row in actual.collect()} == {
        name: (
            len(scores),
            pytest.approx(scores.mean()),
            pytest.approx(scores_pdf.score.mean() + effects[name], rel=1e-3),
        )
        for name, scores in scores_pdf.groupby("course").score
    }


def test_course_difficulty(spark, data_dir):
    assert_ridge_solution(
        QUERIES["course_difficulty_fit"](spark, data_dir),
        read_rows(data_dir, "students"),
    )


def test_course_difficulty_converges_on_long_course_chain(spark):
    scores = [
        (str(person), "", "", str(person + offset), person + 9 * offset)
        for person in range(60)
        for offset in (0, 1)
    ]
    students = [(row_id, *score) for row_id, score in enumerate(scores * 1000)]
    assert_ridge_solution(
        difficulty.fit_course_difficulty(create_df(spark, students, STUDENTS)), students
    )


def test_predictions_cover_every_in_bounds_record(spark, data_dir):
    scores = {
        row[0]: row[-1]
        for row in read_rows(data_dir, "students")
        if 0 <= row[-1] <= 100
    }
    predictions, risks = (
        QUERIES[name](spark, data_dir).collect()
        for name in ("score_prediction", "low_score_risk")
    )
    assert_same_rows(
        [row[:3] for row in predictions],
        [(row_id, row_id % 5 == 0, score) for row_id, score in scores.items()],
    )
    assert_same_rows(
        [row[:3] for row in risks],
        [(row_id, row_id % 5 == 0, score < 30) for row_id, score in scores.items()],
    )
    assert all(0 <= row.predicted_score <= 100 for row in predictions)
    assert all(0 < row.risk < 1 for row in risks)


def perturb_held_out_scores(students):
    score = col("score")
    perturbed = students.withColumn(
        "score", when(col("id") % 5 == 0, 100 - score).otherwise(score)
    )
    return perturbed.repartition(5)


def test_score_prediction_beats_mean_baseline_on_held_out_records(spark, sample_dir):
    students = read_table(spark, sample_dir, "students")
    predictions, metrics = prediction.predict_scores(students)
    predictions_pdf = predictions.toPandas()
    held_out = predictions_pdf[predictions_pdf.held_out]
    estimates = (
        held_out.predicted_score,
        predictions_pdf[~predictions_pdf.held_out].score.mean(),
    )
    rmse, baseline_rmse = (
        math.sqrt(((held_out.score - estimate) ** 2).mean()) for estimate in estimates
    )
    assert rmse < 0.9 * baseline_rmse
    assert tuple(metrics.first()) == pytest.approx((len(held_out), rmse, baseline_rmse))
    perturbed_predictions = prediction.predict_scores(
        perturb_held_out_scores(students)
    ).predictions
    assert_same_rows(perturbed_predictions.drop("score"), predictions.drop("score"))


def test_low_score_risk_beats_auc_and_log_loss_thresholds_on_held_out_records(
    spark, sample_dir
):
    students = read_table(spark, sample_dir, "students")
    predictions, metrics = prediction.predict_low_score_risk(students)
    predictions_pdf = predictions.toPandas()
    held_out = predictions_pdf[predictions_pdf.held_out]
    positive_risks = held_out[held_out.is_low].risk.to_numpy()[:, None]
    negative_risks = held_out[~held_out.is_low].risk.to_numpy()
    roc_auc = (positive_risks > negative_risks).mean() + (
        positive_risks == negative_risks
    ).mean() / 2
    risks = held_out.risk, predictions_pdf[~predictions_pdf.held_out].is_low.mean()
    log_loss, baseline_log_loss = (
        -np.log(np.where(held_out.is_low, risk, 1 - risk)).mean() for risk in risks
    )
    assert roc_auc > 0.7
    assert log_loss < baseline_log_loss
    assert tuple(metrics.first()) == pytest.approx(
        (len(held_out), roc_auc, log_loss, baseline_log_loss)
    )
    perturbed_predictions = prediction.predict_low_score_risk(
        perturb_held_out_scores(students)
    ).predictions
    assert_same_rows(perturbed_predictions.drop("is_low"), predictions.drop("is_low"))


def test_volume_forecast(spark, data_dir, appeals):
    dates = [appeal["created_at"].date() for appeal in appeals]
    counts = Counter(
        (appeal["created_at"].date(), issue)
        for appeal in appeals
        for issue in set(appeal["issues"])
    )
    calendar = list(pd.date_range(min(dates), max(dates)).date) if dates else []
    training_days = calendar[:-14]
    held_out_days = calendar[-14:]
    issues = {issue for day, issue in counts if day in training_days} - {None}
    predictions = QUERIES["appeal_volume_forecast"](spark, data_dir).collect()
    actual_counts = [
        (day, issue, counts[day, issue]) for day in held_out_days for issue in issues
    ]
    assert_same_rows([row[:3] for row in predictions], actual_counts)

    def weekday_mean(day, issue):
        return np.mean(
            [
                counts[training_day, issue]
                for training_day in training_days
                if training_day.weekday() == day.weekday()
            ]
            or [0]
        )

    baseline_error = sum(
        abs(weekday_mean(day, issue) - actual)
        for day, issue, actual, _forecast in predictions
    )
    assert all(0 <= row.forecast_count < math.inf for row in predictions)
    error = sum(abs(row.forecast_count - row.actual_count) for row in predictions)
    assert error <= 1.25 * baseline_error
    metrics = (
        forecast.backtest_volume(read_table(spark, data_dir, "appeals"))
        .measures.fillna(0)
        .first()
    )
    assert tuple(metrics) == pytest.approx((len(predictions), error, baseline_error))


@pytest.mark.parametrize("horizon_days", [14, 88])
def test_forecast_ignores_held_out_counts_even_with_unseen_weekdays(
    spark, sample_dir, horizon_days
):
    appeals = read_table(spark, sample_dir, "appeals")
    original = forecast.backtest_volume(appeals, horizon_days).predictions
    held_out = appeals.filter(
        to_date("created_at") >= original.agg(F.min("forecast_date")).first()[0]
    )
    doubled = forecast.backtest_volume(
        appeals.union(held_out), horizon_days
    ).predictions
    assert_same_rows(
        doubled, original.withColumn("actual_count", col("actual_count") * 2).dropna()
    )
