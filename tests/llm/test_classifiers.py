"""Test the toxicity and quality models on held-out data. The insults and low-quality text are synthetic."""

import random

import numpy as np
import pytest

from tests.llm.corpus import random_text, table, random_words
from tillworks.llm import jobs
from tillworks.llm.quality import (
    STATISTICS,
    FourierFeatureMap,
    fit_quality_model,
    fit_isotonic_curve,
    with_quality_score,
    with_text_statistics,
)
from tillworks.llm.toxicity import (
    FtrlConfig,
    drop_toxic,
    fit_toxicity_model,
    with_toxicity_score,
)

LABELLED_SCHEMA = "doc_id long, text string, label int"
EDGE_CASE_ROWS = [
    (-1, None, 0),
    (-2, "", 0),
    (None, "no id", 1),
    (-3, "no label", None),
    (-4, "twice", 0),
    (-4, "twice", 1),
]


def accuracy(scored_df, score_col, threshold):
    rows = scored_df.filter("doc_id % 5 = 0").select(score_col, "label").collect()
    return np.mean([(score >= threshold) == label for score, label in rows])


@pytest.fixture(scope="module")
def remarks(spark):
    """Build labelled documents where toxicity is signalled by a unigram, a bigram or a skip-gram with a one-word gap."""
    rng, rows = random.Random(11), []
    for n in range(2400):
        toxic = ["Snarfhead!", "utter turnip", f"you {random_words(rng, 1)[0]} walnut"]
        clean = ["", "turnip utter", "walnut you", "you turnip", "utter walnut"]
        rows.append(
            (
                n,
                f"{random_text(rng, 20)} {rng.choice(toxic if n % 4 == 0 else clean)} {random_text(rng, 20)}",
                n % 4 == 0,
            )
        )
    return table(
        spark,
        [(n, text, int(label)) for n, text, label in rows] + EDGE_CASE_ROWS,
        LABELLED_SCHEMA,
    )


@pytest.fixture(scope="module")
def toxicity_model(remarks):
    return fit_toxicity_model(
        remarks, remarks.filter("doc_id % 5 != 0"), shard_bytes=200_000
    )


def test_sharded_toxicity_model_is_accurate_and_sparse(remarks, toxicity_model):
    assert (
        accuracy(with_toxicity_score(remarks, toxicity_model), "toxicity", 0.5) >= 0.99
    )
    dense_model = fit_toxicity_model(
        remarks,
        remarks.filter("doc_id % 5 != 0"),
        FtrlConfig(l1=0),
        shard_bytes=200_000,
    )
    assert len(toxicity_model.features) < 0.01 * len(dense_model.features)


def test_drop_toxic_scores_full_text_and_preserves_other_columns(spark, toxicity_model):
    long_text = "plain filler " * 100_000
    rows = [
        (1, long_text),
        (2, long_text + "snarfhead"),
        (3, None),
        (4, ""),
        (None, "fine"),
    ]
    df = table(
        spark,
        [(*row, "mine") for row in rows],
        "doc_id long, text string, toxicity string",
    )
    filtered_df = drop_toxic(df, toxicity_model).select("doc_id", "toxicity")
    assert dict(filtered_df.collect()) == dict.fromkeys([1, 3, 4, None], "mine")


def test_learns_toxic_terms_from_five_examples_each(spark):
    rng = random.Random(15)
    rows = [
        (n, f"{random_text(rng, 30)} snarf{n % 50} {random_text(rng, 30)}", 1)
        for n in range(300)
    ]
    rows += [(n, random_text(rng, 61), 0) for n in range(300, 3000)]
    df = table(spark, rows, LABELLED_SCHEMA)
    holdout_filter = "doc_id BETWEEN 250 AND 799"
    model = fit_toxicity_model(df, df.filter(f"NOT {holdout_filter}"))
    assert {
        row.doc_id for row in drop_toxic(df.filter(holdout_filter), model).collect()
    } == set(range(300, 800))


def test_single_ftrl_step_matches_expected_weights():
    optimizer = FtrlConfig(alpha=2, beta=1, l1=0.2, l2=0, epochs=1, toxic_weight=1)
    # The gradients are -0.5, -0.15 and -0.5. L1 shrinks the first by 0.2, zeroes the second and skips the intercept.
    weights = optimizer.learn([np.arange(3)], np.ones(1), np.array([1, 0.3, 1]))
    assert weights == pytest.approx([0.3 / 0.75, 0, 0.5 / 0.75])


@pytest.mark.parametrize("rows", [[], EDGE_CASE_ROWS])
def test_models_handle_empty_or_minimal_training_data(spark, rows):
    train_df = table(spark, rows, LABELLED_SCHEMA)
    test_df = table(spark, [(1, "some text"), (2, None)])
    toxicity = fit_toxicity_model(train_df, train_df)
    quality = fit_quality_model(with_text_statistics(train_df))
    scored = with_quality_score(
        with_text_statistics(with_toxicity_score(test_df, toxicity)), quality
    ).collect()
    assert all(0 <= row.toxicity <= 1 and 0 <= row.quality <= 1 for row in scored)
    assert rows or {(row.toxicity, row.quality) for row in scored} == {(0, 1)}
    assert with_quality_score(
        with_text_statistics(with_toxicity_score(train_df, toxicity)), quality
    ).count() == len(rows)


def test_text_statistics_match_expected_values(spark):
    df = table(
        spark,
        [("Go go go!\nGo go go!\n12345", "old"), (None, "old")],
        "text string, statistics string",
    )
    stats = {
        row.text is None: np.array(row.statistics)
        for row in with_text_statistics(df).collect()
    }
    ratios = dict(zip(STATISTICS, stats[False] ** 2))
    sizes = dict(zip(STATISTICS, np.expm1(stats[False])))
    expected = {
        "upper_case": 2 / 25,
        "digits": 5 / 25,
        "repeated_words": 4 / 7,
        "commonest_word": 3 / 7,
    }
    expected |= {
        "repeated_lines": 1 / 3,
        "unfinished_lines": 1 / 3,
        "repeated_trigrams": 1 / 5,
    }
    assert {name: ratios[name] for name in expected} == pytest.approx(expected)
    assert (sizes["words"], sizes["line_length"]) == pytest.approx(
        (7, 23 / 3)
    ) and not stats[True].any()


def test_fourier_features_approximate_the_gaussian_kernel():
    points = np.random.default_rng(1).normal(size=(30, 3))
    bandwidths = np.array([1.0, 2.0, 4.0])
    features = FourierFeatureMap.draw(bandwidths, 20_000, seed=0)(points)[:, :-1]
    kernel = np.exp(-0.5 * (((points[:, None] - points) / bandwidths) ** 2).sum(axis=2))
    assert np.abs(features @ features.T - kernel).max() < 0.04


def test_isotonic_curve_pools_adjacent_violators():
    scores, probabilities = fit_isotonic_curve(
        np.array([[0.0, 0, 2], [0.4, 2, 2], [1.2, 1, 2], [1.0, 1, 1]])
    )
    assert scores == pytest.approx([0, 0.4, 1]) and probabilities == pytest.approx(
        [0, 0.75, 1]
    )


def test_quality_model_is_nonlinear_and_calibrated_on_noisy_labels(spark):
    rng, rows = random.Random(12), []
    for n in range(3000):
        # Only medium-length prose is high quality. Each label is flipped with probability 0.2.
        text = [
            random_text(rng, 60),
            random_text(rng, 60),
            random_text(rng, 5),
            random_text(rng, 600),
            "$$$ ".join(random_words(rng, 60)),
        ][n // 5 % 5]
        rows.append((n, text, int((n // 5 % 5 < 2) != (rng.random() < 0.2))))
    stats_df = with_text_statistics(table(spark, rows, LABELLED_SCHEMA))
    scored = with_quality_score(
        stats_df.filter("doc_id % 5 = 0"),
        fit_quality_model(stats_df.filter("doc_id % 5 != 0")),
    ).collect()
    assert (
        np.mean(
            [
                abs(row.quality - (0.8 if row.doc_id // 5 % 5 < 2 else 0.2))
                for row in scored
            ]
        )
        < 0.05
    )


@pytest.mark.parametrize(
    "job, label", [(jobs.toxicity_scores, "toxic"), (jobs.quality_scores, "quality")]
)
def test_held_out_accuracy_on_the_sample_corpus(spark, corpus_dir, job, label):
    sf_dir = corpus_dir("sf0.1")
    rows = (
        job(spark, sf_dir)
        .filter("held_out")
        .join(jobs.read_corpus_table(spark, sf_dir, "labels"), "doc_id")
        .collect()
    )
    for value in (0, 1):
        assert (
            np.mean([row.predicted == value for row in rows if row[label] == value])
            >= 0.85
        )
    assert np.mean([row.predicted == row[label] for row in rows]) >= 0.97
