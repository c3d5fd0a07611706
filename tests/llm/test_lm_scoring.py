"""Tests for context-mixing scores, and for the unigram baseline against reference counts."""

import math
import random
import zlib
from collections import Counter

import numpy as np
import pytest

from gradedesk.llm import context_table
from gradedesk.llm.context_mixing import (
    ByteCounts,
    ContextCounts,
    Mixer,
    iter_events,
    last_bytes,
    split_fragments,
)
from gradedesk.llm.lm_scoring import score_documents, train_language_model
from gradedesk.llm.queries import language_model_scores
from tests.llm.corpus import (
    create_documents_df,
    lower_words,
    generate_edge_case_documents,
    generate_prose,
    write_corpus,
)
from tests.support import create_df

TRAINING_DOCS = [(n, generate_prose(n, 400)) for n in range(150)]


@pytest.fixture(scope="module")
def model(spark):
    return train_language_model(create_documents_df(spark, TRAINING_DOCS))


def collect_by_doc_id(scores_df):
    return {row.doc_id: row for row in scores_df.collect()}


def costs(spark, fragments, contexts, mixer):
    bits_df = context_table.with_bits(
        create_df(spark, enumerate(fragments), "n long, fragment binary"),
        contexts,
        mixer,
    )
    return bits_df.toArrow().sort_by("n")["bits"].to_numpy()


def split_text_fragments(text):
    return split_fragments([text.encode()])[0].dictionary_decode()


def test_counts_and_baseline_scores_match_reference_on_edge_cases(spark, tmp_path):
    docs = generate_edge_case_documents()
    tokens = {doc_id: [*lower_words(text), None] for doc_id, text in docs}
    held_out_ids = {
        doc_id for doc_id in tokens if zlib.crc32(str(doc_id).encode()) % 7 == 2
    }
    counts = Counter(
        token for doc_id in tokens.keys() - held_out_ids for token in tokens[doc_id]
    )
    rows = collect_by_doc_id(
        language_model_scores(spark, write_corpus(tmp_path, documents=docs))
    )
    assert held_out_ids and rows.keys() == tokens.keys()
    for doc_id, doc_tokens in tokens.items():
        num_known = sum(token in counts for token in doc_tokens)
        assert rows[doc_id][1:5] == (
            doc_id in held_out_ids,
            len(doc_tokens),
            num_known,
            counts.total(),
        )
        baseline_score = sum(
            math.log10((counts[token] + 1) / (counts.total() + len(counts) + 1))
            for token in doc_tokens
        )
        assert rows[doc_id].base_score == pytest.approx(baseline_score, rel=1e-9)
        assert -math.inf < rows[doc_id].score < 0


def test_model_beats_oov_penalized_baseline_on_held_out_documents(spark, sample_dir):
    # The baseline gives all out-of-vocabulary (OOV) words one shared probability, while the model encodes
    # them byte by byte. A penalty of one byte per OOV word is conservative.
    held_out_rows = (
        language_model_scores(spark, sample_dir).filter("held_out").collect()
    )
    baseline_score = sum(
        row.base_score - (row.n_tokens - row.n_known) * math.log10(256)
        for row in held_out_rows
    )
    assert sum(row.score for row in held_out_rows) > baseline_score


def test_scores_are_independent_of_broadcast_size(spark, model, as_if_large):
    docs_df = create_documents_df(spark, generate_edge_case_documents(10))
    joined = collect_by_doc_id(
        score_documents(
            docs_df,
            train_language_model(
                create_documents_df(spark, TRAINING_DOCS), max_frequent=0
            ),
        )
    )
    for doc_id, row in collect_by_doc_id(score_documents(docs_df, model)).items():
        assert tuple(joined[doc_id]) == pytest.approx(tuple(row), rel=1e-5)


def test_unseen_prose_has_far_fewer_bits_per_byte_than_shuffled_text(spark, model):
    text = generate_prose(1000, 2000)
    shuffled = "".join(random.Random(0).sample(text, len(text)))
    rows = collect_by_doc_id(
        score_documents(create_documents_df(spark, [(1, text), (2, shuffled)]), model)
    )
    assert rows[1].bits_per_byte < 2.2 and rows[2].bits_per_byte > 5


def test_continuation_probabilities_sum_to_one(spark, model):
    boundary_fragments = [b"aba " + pair.to_bytes(2) for pair in range(2**16)]
    assert np.exp2(
        -costs(spark, boundary_fragments, model.contexts, model.mixer)
    ).sum() == pytest.approx(1, abs=1e-4)


def test_learned_weights_beat_uniform_weights_on_unseen_prose(spark, model):
    fragments = split_text_fragments(generate_prose(1000, 2000)).to_pylist()
    trained_bits, uniform_bits = (
        costs(spark, fragments, model.contexts, mixer).sum()
        for mixer in (model.mixer, Mixer())
    )
    assert trained_bits < 0.98 * uniform_bits


def test_unseen_contexts_do_not_use_counts_of_other_contexts(spark, model):
    # These letters never occur in the training data, so their order must not affect the score of the known suffix.
    suffix = "".join(generate_prose(0, 60).split())
    words = [
        f"qq{''.join(random.Random(n).sample('cjqwxy' * 20, 120))}qqqqqq{suffix}"
        for n in range(5)
    ]
    scores = [
        row.score
        for row in score_documents(
            create_documents_df(spark, enumerate(words)), model
        ).collect()
    ]
    assert scores == pytest.approx([scores[0]] * 5, rel=1e-6)


def test_context_counts_match_reference_counts():
    def iter_context_bits(fragments, order):
        for fragment in fragments.to_pylist():
            for offset in range(4 if b" " in fragment[:-1] else 2, len(fragment)):
                bits = f"{fragment[offset]:08b}"
                yield from (
                    (fragment[:offset][-order:], bits[:bit_index], bits[bit_index])
                    for bit_index in range(8)
                )

    train_fragments, query_fragments = (
        split_text_fragments(f"{generate_prose(n, 500)} abc \0abd {n}-same-ending")
        for n in range(2)
    )
    ((train_events, _indices),), ((query_events, _indices),) = iter_events(
        train_fragments
    ), iter_events(query_fragments)
    ones = np.ones(train_events.shape[1], np.int64)
    counts = ContextCounts(
        np.vstack([train_events, ones]),
        ByteCounts(last_bytes(train_events[0], 3), ones),
    )
    for order, actual in zip((2, 4, 6, 1000), counts.seen(query_events), strict=True):
        expected = Counter(iter_context_bits(train_fragments, order))
        assert actual.tolist() == [
            [expected[*event[:2], bit] for bit in "01"]
            for event in iter_context_bits(query_fragments, order)
        ]


def test_context_table_bucketing_and_replication_do_not_change_costs(
    spark, model, monkeypatch
):
    fragments = split_text_fragments(generate_prose(1000, 2000)).to_pylist()
    expected = costs(spark, fragments, model.contexts, model.mixer)
    monkeypatch.setattr(context_table, "_FRAGMENT_BYTES_PER_BUCKET", 4096)
    rebucketed = context_table.count_contexts(model.fragments)
    assert rebucketed.buckets > 10 * model.contexts.buckets
    for contexts in (rebucketed, model.contexts):
        assert costs(spark, fragments, contexts, model.mixer) == pytest.approx(
            expected, rel=1e-5
        )


def test_untrained_model_scores_duplicate_rows_and_null_ids_at_eight_bits_per_byte(
    spark,
):
    untrained_model = train_language_model(create_documents_df(spark, []))
    rows = score_documents(
        create_documents_df(spark, [(1, "abc"), (1, "abc"), (None, "xyz")]),
        untrained_model,
    ).collect()
    assert Counter(row[:5] for row in rows) == {
        (1, 2, 0, 0, 0.0): 2,
        (None, 2, 0, 0, 0.0): 1,
    }
    assert [row.score for row in rows] == pytest.approx(
        [-8 * len("abc \n\n\n ") * math.log10(2)] * 3
    )
