"""Tests for text statistics against reference counts, and for learned rules and the classifier on held-out labels."""

import re
import zlib
from collections import Counter

import numpy as np
import pytest

from gradedesk.llm.quality_classifier import (
    estimate_prior,
    filter_by_quality_score,
    minimize_risk,
    train_quality_model,
)
from gradedesk.llm.quality_rules import (
    Condition,
    evaluate_documents,
    filter_passing_documents,
    learn_rules,
)
from gradedesk.llm.queries import quality_scores, quality_verdicts
from gradedesk.llm.tables import read_table
from tests.llm.corpus import (
    create_documents_df,
    generate_edge_case_documents,
    generate_prose,
    add_conflicting_columns,
    split_words,
    write_corpus,
)
from tests.support import assert_same_rows, create_df, read_rows

LABEL_SCHEMA = "doc_id long, quality int"


def reference_statistics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    num_repeated = len(
        {
            i + offset
            for i, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(5)
        }
    )
    num_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    base_failed = len(words) < 10 or 100 * num_repeated > 20 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        num_symbols,
        len(lines) - len(set(lines)),
        num_repeated,
        base_failed,
    )


def make_distinct_words(count):
    return " ".join(f"w{n}" for n in range(count))


def test_edge_case_statistics_match_reference_and_only_base_rules_apply_without_labels(
    spark, tmp_path
):
    boundary_texts = [make_distinct_words(9), make_distinct_words(10)]
    boundary_texts += [
        f"a b # d e {make_distinct_words(n)} a b # d e" for n in (39, 40)
    ]
    docs = generate_edge_case_documents() + list(enumerate(boundary_texts, 1000))
    expected = [
        (doc_id, *(stats := reference_statistics(text)), not stats[-1], None)
        for doc_id, text in docs
    ]
    assert [row[-2] for row in expected[-4:]] == [False, True, False, True]
    assert_same_rows(
        quality_verdicts(spark, write_corpus(tmp_path, documents=docs)), expected
    )


def test_learned_rules_generalize_to_held_out_labels(spark, sample_dir):
    docs_df = read_table(spark, sample_dir, "documents")
    labels_df = read_table(spark, sample_dir, "labels")
    rules = learn_rules(docs_df, labels_df.filter("doc_id % 4 != 0"))
    held_out_df = (
        evaluate_documents(docs_df, rules)
        .join(labels_df.filter("doc_id % 4 = 0"), "doc_id")
        .filter("NOT base_failed")
    )
    assert np.mean([row.kept == row.quality for row in held_out_df.collect()]) >= 0.98


def test_learns_conjunction_despite_noisy_null_and_duplicate_labels(spark):
    def make_text(n):
        prose = generate_prose(n, 60).upper() if n % 2 else generate_prose(n, 60)
        return prose.replace(" ", " 77 ") if n % 3 == 0 else prose

    labels = [(n, int((n % 6 != 3) != (n % 97 == 0))) for n in range(600)] + [
        (None, 0),
        (700, None),
        (1, 1),
    ]
    docs_df = create_documents_df(spark, [(n, make_text(n)) for n in range(720)])
    (rule,) = learn_rules(
        docs_df,
        add_conflicting_columns(create_df(spark, labels, LABEL_SCHEMA)),
        max_examples=500,
    )
    assert len(rule) == 2
    assert_same_rows(
        filter_passing_documents(docs_df, [rule]), docs_df.filter("doc_id % 6 != 3")
    )


def test_reports_first_rejecting_rule_for_each_duplicate_row(spark):
    rules = [(Condition("digit_share", True, 0.3), Condition("echo_share", False, 0.1))]
    rules.append((Condition("digit_share", True, 0),))
    actual_df = evaluate_documents(
        create_documents_df(spark, [(None, make_distinct_words(50))] * 2), rules
    ).select("doc_id", "kept", "rule")
    assert_same_rows(
        actual_df, [(None, False, "digit_share >= 0.3 AND echo_share < 0.1")] * 2
    )


def test_classifier_generalizes_to_held_out_fold(spark, sample_dir):
    rows = {row.doc_id: row for row in quality_scores(spark, sample_dir).collect()}
    assert all(
        row.held_out == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        for doc_id, row in rows.items()
    )
    labelled = [
        (rows[doc_id], quality)
        for doc_id, quality, _toxic in read_rows(sample_dir, "labels")
    ]
    assert (
        np.mean([row.predicted == quality for row, quality in labelled if row.held_out])
        >= 0.97
    )


def test_held_out_negative_and_null_labels_do_not_affect_edge_case_scores(
    spark, tmp_path_factory
):
    docs = generate_edge_case_documents()
    held_out_ids = [
        doc_id for doc_id, _text in docs if zlib.crc32(str(doc_id).encode()) % 5 == 0
    ]
    positive_labels = [
        (doc_id, 1) for doc_id in range(20, 50) if doc_id not in held_out_ids
    ]
    scores = [
        quality_scores(
            spark,
            write_corpus(
                tmp_path_factory.mktemp("corpus"), documents=docs, labels=labels
            ),
        ).collect()
        for labels in (
            positive_labels,
            [
                *positive_labels,
                *((doc_id, 1) for doc_id in held_out_ids),
                (51, 0),
                (52, None),
            ],
        )
    ]
    assert_same_rows(*scores)
    assert len(scores[0]) == len(docs) and all(0 <= row.score <= 1 for row in scores[0])


@pytest.mark.parametrize("prior", [0.3, 0.8])
def test_recovers_class_prior_and_decision_boundary_from_mixture(prior):
    rng = np.random.default_rng(0)

    def sample_points(count, mean):
        return np.c_[
            rng.normal(mean, 0.12, count), rng.uniform(size=count), np.ones(count)
        ]

    positive = sample_points(3000, 0.2)
    unlabelled = np.r_[
        sample_points(int(5000 * prior), 0.2),
        sample_points(5000 - int(5000 * prior), 0.8),
    ]
    estimated_prior = estimate_prior(positive, unlabelled)
    assert estimated_prior == pytest.approx(prior, abs=0.03)
    weights = minimize_risk(positive, unlabelled, estimated_prior)
    assert (
        np.mean(sample_points(1000, 0.2) @ weights > 0) > 0.97
        and np.mean(sample_points(1000, 0.8) @ weights < 0) > 0.95
    )


def test_prior_includes_documents_outside_training_sample(spark):
    # The spam is synthetic. A sample of 100 documents cannot have a positive fraction of exactly 0.705.
    texts = [
        (n, make_distinct_words(30) if n < 705 else "BUY NOW !!! $$$ " * 10)
        for n in range(1000)
    ]
    docs_df = create_documents_df(spark, [*texts, *texts[-50:], (None, "")])
    model = train_quality_model(
        docs_df, docs_df.filter("doc_id < 200"), max_examples=100
    )
    assert model.prior == pytest.approx(0.705)


def test_classifier_keeps_all_rows_without_positive_examples(spark):
    docs_df = create_documents_df(spark, [(1, "a"), (1, "a"), (None, None)])
    assert_same_rows(
        filter_by_quality_score(
            docs_df, train_quality_model(docs_df, docs_df.limit(0)), 0.3
        ),
        docs_df,
    )
