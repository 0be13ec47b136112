"""Tests for model quality on holdout data and for data leakage."""

from collections import Counter, defaultdict
from datetime import date

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest

from starloom.models import jobs
from starloom.schema import DIM_CONTENT, FACTS
from tests import awkward
from tests.support import (
    assert_same_rows,
    at,
    collect_dicts,
    read_rows,
    to_sorted_tuples,
    write_tables,
)

HOLDOUT_START_DATE = date(2025, 7, 15)
SHARE_EVENT_TYPES = ("hover", "scroll", "dwell", "click")


@pytest.fixture(scope="module")
def awkward_folder(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("awkward"), awkward.generate_tables())


def read_report(output_dir, name="quality"):
    return pq.read_table(output_dir / name).to_pylist()


def exposures(folder):
    events_by_key = defaultdict(set)
    for row in read_rows(folder, FACTS):
        day = row["event_timestamp"] and row["event_timestamp"].date()
        key = (day, row["user_sk"], row["content_sk"], row["banner_sk"])
        if None not in key:
            events_by_key[key].add(row["event_name"])
    return [
        (*key, "click" in events)
        for key, events in events_by_key.items()
        if "impression" in events
    ]


def log_loss(clicked, probability):
    return -np.log(np.where(clicked, probability, 1 - probability)).mean()


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_click_model_outperforms_training_ctr_baseline(
    spark, data_dir, tmp_path, scale
):
    folder = str(data_dir / scale)
    predictions = (
        jobs.predict_clicks(spark, folder, str(tmp_path)).toArrow().to_pandas()
    )
    clicked = predictions["clicked"].to_numpy()
    probability = predictions["probability"].to_numpy()
    positives = clicked.sum()
    ranks = pd.Series(probability).rank()
    auc = (ranks[clicked].sum() - positives * (positives + 1) / 2) / (
        positives * (~clicked).sum()
    )
    baseline_loss = log_loss(
        clicked,
        np.mean([row[4] for row in exposures(folder) if row[0] < HOLDOUT_START_DATE]),
    )
    assert auc >= 0.6 and log_loss(clicked, probability) < baseline_loss
    (metrics,) = read_report(tmp_path)
    expected = [len(predictions), auc, log_loss(clicked, probability), baseline_loss]
    assert list(metrics.values()) == pytest.approx(expected, rel=0.01)


def test_scores_all_holdout_exposures_without_label_leakage(
    spark, awkward_folder, tmp_path
):
    scored_df = jobs.predict_clicks(spark, awkward_folder)
    assert_same_rows(
        scored_df.drop("probability"),
        [row for row in exposures(awkward_folder) if row[0] >= HOLDOUT_START_DATE],
    )
    assert all(0 < row["probability"] < 1 for row in collect_dicts(scored_df))

    tables = awkward.generate_tables()
    filtered_facts = [
        row
        for row in tables[FACTS]
        if row["event_name"] == "impression"
        or (row["event_timestamp"] or at()).date() < HOLDOUT_START_DATE
    ]
    rescored_df = jobs.predict_clicks(
        spark, write_tables(tmp_path, tables | {FACTS: filtered_facts})
    )
    assert_same_rows(rescored_df.drop("clicked"), scored_df.drop("clicked"))


def test_predicts_clicks_without_training_data(spark, tmp_path):
    impression = {
        "event_id": 1,
        "event_timestamp": at(days=30),
        "event_name": "impression",
    }
    folder = write_tables(
        tmp_path,
        {FACTS: [impression | {"user_sk": 1, "content_sk": 1, "banner_sk": 1}]},
    )
    assert [
        row["probability"] for row in collect_dicts(jobs.predict_clicks(spark, folder))
    ] == [pytest.approx(0.5)]


def test_segmentation_deduplicates_facts_and_groups_identical_profiles(
    spark, awkward_folder
):
    events_by_user = defaultdict(list)
    for row in {
        repr(row): row
        for row in read_rows(awkward_folder, FACTS)
        if row["user_sk"] is not None
    }.values():
        events_by_user[row["user_sk"]].append(row["event_name"])
    users_df = jobs.segment_users(spark, awkward_folder)
    expected = [
        (
            user,
            len(events),
            *(events.count(name) / len(events) for name in SHARE_EVENT_TYPES),
        )
        for user, events in events_by_user.items()
    ]
    assert_same_rows(users_df.drop("segment"), expected)
    assert len({row[2:] for row in to_sorted_tuples(users_df)}) == len(
        {row[2:] for row in expected}
    )


def test_segmentation_handles_fewer_profiles_than_segments(spark, tmp_path):
    folder = write_tables(
        tmp_path, {FACTS: [{"event_id": 1, "user_sk": user} for user in range(5)]}
    )
    assert [
        row["segment"] for row in collect_dicts(jobs.segment_users(spark, folder))
    ] == [0] * 5


def test_segments_are_compact_and_users_are_assigned_to_nearest_centroid(
    spark, data_dir, tmp_path
):
    users = (
        jobs.segment_users(spark, str(data_dir / "sf0.01"), str(tmp_path))
        .toArrow()
        .to_pandas()
    )
    profiles = users[[f"{name}_share" for name in SHARE_EVENT_TYPES]].to_numpy()
    labels = users["segment"].to_numpy()
    assert set(labels) == {0, 1, 2, 3}
    centroids = np.array(
        [profiles[labels == segment].mean(axis=0) for segment in range(4)]
    )
    distances = ((profiles[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == labels).mean() >= 0.95
    assert ((profiles - centroids[labels]) ** 2).sum() <= 0.6 * (
        (profiles - profiles.mean(axis=0)) ** 2
    ).sum()
    for row in read_report(tmp_path, "segments"):
        assert [row[f"{name}_share"] for name in SHARE_EVENT_TYPES] == pytest.approx(
            centroids[row["segment"]]
        )


def test_category_model_outperforms_majority_class_baseline(spark, data_dir, tmp_path):
    pages = to_sorted_tuples(
        jobs.predict_page_category(spark, str(data_dir / "sf0.1"), str(tmp_path))
    )
    holdout = [
        (actual, predicted) for _, actual, predicted in pages if actual is not None
    ]
    accuracy = np.mean([actual == predicted for actual, predicted in holdout])
    assert (
        accuracy
        >= max(Counter(actual for actual, _ in holdout).values()) / len(holdout) + 0.2
    )
    assert read_report(tmp_path) == [
        {"pages": len(holdout), "accuracy": pytest.approx(accuracy)}
    ]


def test_category_model_trains_only_on_min_row_per_training_page(spark, tmp_path):
    pages = [
        (1, "Ada", "News"),
        (2, None, "News"),
        (3, "Bo, ada,Cy", "Sport"),
        (3, "Di", "Zoo"),
    ]
    pages += [
        (-5, "BO ", "Secret"),
        (10, "Di", "Secret"),
        (15, "Di", "Secret"),
        (4, "cy,Ada", ""),
        (6, None, None),
    ]
    content = [
        {"content_sk": key, "url": "/", "entities": entities, "category_l1": label}
        for key, entities, label in pages
    ]
    assert_same_rows(
        jobs.predict_page_category(
            spark, write_tables(tmp_path, {DIM_CONTENT: content})
        ),
        [
            (-5, "Secret", "Sport"),
            (10, "Secret", "News"),
            (15, "Secret", "News"),
            (4, None, "Sport"),
            (6, None, "News"),
        ],
    )


def split_engagements(folder):
    train = defaultdict(set)
    holdout = defaultdict(set)
    for row in read_rows(folder, FACTS):
        if row["event_name"] in SHARE_EVENT_TYPES and None not in (
            row["user_sk"],
            row["banner_sk"],
            row["event_timestamp"],
        ):
            (train if row["event_timestamp"].date() < HOLDOUT_START_DATE else holdout)[
                row["user_sk"]
            ].add(row["banner_sk"])
    return train, holdout


def validate_recommendations(recommendations_df, train):
    catalog = set().union(*train.values())
    recs_by_user = defaultdict(list)
    for user, *rec in sorted(to_sorted_tuples(recommendations_df)):
        recs_by_user[user].append(rec)
    assert set(recs_by_user) == {
        user for user, banners in train.items() if banners != catalog
    }
    for user, recs in recs_by_user.items():
        ranks, banners, scores = zip(*recs)
        assert list(ranks) == list(range(1, min(5, len(catalog - train[user])) + 1))
        assert (
            len(set(banners)) == len(banners) and set(banners) <= catalog - train[user]
        )
        assert np.isfinite(scores).all() and list(scores) == sorted(
            scores, reverse=True
        )
    return {
        user: {banner for _, banner, _ in recs} for user, recs in recs_by_user.items()
    }


def test_recommendations_outperform_popularity_baseline(spark, data_dir, tmp_path):
    folder = str(data_dir / "sf0.1")
    train, holdout = split_engagements(folder)
    recommended = validate_recommendations(
        jobs.recommend_banners(spark, folder, str(tmp_path)), train
    )
    user_counts = Counter(banner for banners in train.values() for banner in banners)
    by_popularity = sorted(
        user_counts, key=lambda banner: (-user_counts[banner], banner)
    )
    eval_users = [
        user for user in train if holdout[user] & set(user_counts) - train[user]
    ]
    hits = sum(bool(recommended[user] & holdout[user]) for user in eval_users)
    baseline = {
        user: [banner for banner in by_popularity if banner not in train[user]][:5]
        for user in eval_users
    }
    baseline_hits = sum(
        bool(holdout[user].intersection(baseline[user])) for user in eval_users
    )
    assert hits > 1.1 * baseline_hits
    assert read_report(tmp_path) == [{"judged_users": len(eval_users), "hits": hits}]


def test_returns_fewer_recommendations_when_candidates_run_out(
    spark, awkward_folder, as_if_large
):
    train, _ = split_engagements(awkward_folder)
    recommended = validate_recommendations(
        jobs.recommend_banners(spark, awkward_folder), train
    )
    assert min(map(len, recommended.values())) < 5


def test_no_recommendations_when_all_users_engaged_with_all_banners(spark, tmp_path):
    click = {
        "event_id": 1,
        "event_timestamp": at(),
        "event_name": "click",
        "banner_sk": 1,
    }
    folder = write_tables(
        tmp_path, {FACTS: [click | {"user_sk": user} for user in range(3)]}
    )
    assert jobs.recommend_banners(spark, folder).isEmpty()
