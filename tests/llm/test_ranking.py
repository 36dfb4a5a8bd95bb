import random
import shutil
import zlib

import numpy as np
import pytest

from aftercast.llm import queries, ranking
from aftercast.llm.logistic import fit_logistic
from aftercast.llm.text_features import extract_text_features
from tests.llm.support import documents, prose, stored, with_conflicting_columns
from tests.support import collect_sorted_rows

LABELS_SCHEMA = "doc_id long, quality int"


def make_noisy_text(seed, noise_fraction):
    """Generate synthetic text with the given fraction of words deliberately corrupted."""
    words = prose(seed, 100).split()
    return " ".join(
        word + "###" * (i < noise_fraction * 100) for i, word in enumerate(words)
    )


def test_fit_logistic_recovers_weights_from_pairwise_comparisons():
    rng = np.random.default_rng(1)
    true_weights = np.array([2.0, -1.0, 0.0])
    differences = rng.normal(size=(20_000, 3))
    first_wins = rng.random(len(differences)) < 1 / (
        1 + np.exp(-differences @ true_weights)
    )
    fitted_weights = fit_logistic(
        np.where(first_wins[:, None], differences, -differences), ridge=1.0
    )
    assert fitted_weights == pytest.approx(true_weights, abs=0.1)


def test_ranks_documents_by_preferences_and_thresholds_at_quantile(build):
    rng = random.Random(2)
    docs_df = documents(build, [make_noisy_text(i, i / 100) for i in range(100)])
    pairs = [sorted(rng.sample(range(0, 100, 2), 2)) for _ in range(300)] + [
        (0, 999),
        (None, 1),
    ]
    preferences_df = build.frame("winner long, loser long", pairs)
    strengths_df = ranking.fit_strengths(extract_text_features(docs_df), preferences_df)
    scored_df = ranking.score_against_quantile(
        strengths_df, ranking.compute_quantile_thresholds(strengths_df), 0.3
    )

    rows = sorted(scored_df.collect())
    assert np.corrcoef(range(50), [row.strength for row in rows[1::2]])[0, 1] < -0.9
    rejected_ids = [row.doc_id for row in rows if not row.predicted]
    assert 27 <= len(rejected_ids) <= 30 and min(rejected_ids) > 50


def test_preference_pairs_scale_linearly_and_pair_opposite_labels(build):
    labels_df = build.frame(
        "doc_id long, good boolean", [(i, i >= 100) for i in range(1000)]
    )
    pairs = ranking.build_preference_pairs(labels_df).collect()
    assert 3000 < len(pairs) <= 4000
    assert all(winner >= 100 > loser for winner, loser in pairs)


def test_handles_edge_case_documents_and_labels(build):
    rows = [(i, make_noisy_text(i, i % 2)) for i in range(40)]
    rows += [
        (40, None),
        (41, ""),
        (42, prose(1, 100_000)),
        rows[3],
        (43, rows[3][1]),
        (None, "x"),
    ]
    labels = [(i, 1 - i % 2) for i in range(30)]
    labels += [labels[0], (30, None), (31, 0), (31, 1), (None, 1), (999, 0)]
    docs_df = with_conflicting_columns(documents(build, rows))
    scored_df = ranking.classify_quality(
        docs_df, with_conflicting_columns(build.frame(LABELS_SCHEMA, labels))
    )

    results = scored_df.collect()
    scores = {row.doc_id: row.score for row in results}
    assert len(results) == len(rows) - 1 and all(
        0 <= score <= 1 for score in scores.values()
    )
    assert all(
        row.predicted == 1 - row.doc_id % 2 for row in results if row.doc_id < 40
    )
    assert scores[40] == scores[41] and scores[3] == scores[43]


@pytest.mark.parametrize("labels", [[], [(0, 0), (1, 0)]])
def test_accepts_all_documents_when_a_label_class_is_missing(build, labels):
    docs_df = documents(build, [prose(1), make_noisy_text(2, 1)])
    scored_df = ranking.classify_quality(docs_df, build.frame(LABELS_SCHEMA, labels))
    assert collect_sorted_rows(scored_df, "predicted") == [(1,), (1,)]


def test_query_predicts_held_out_labels_without_leakage(spark, data_dir, tmp_path):
    scored_rows = sorted(queries.compute_quality_scores(spark, data_dir).collect())
    true_labels = stored(data_dir, "labels", "doc_id", "quality")
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 3 == 1) for row in scored_rows
    )
    for label in (0, 1):
        held_out_rows = [
            row
            for row in scored_rows
            if row.held_out and true_labels.get(row.doc_id) == label
        ]
        assert np.mean([row.predicted == label for row in held_out_rows]) >= 0.95

    shutil.copy(f"{data_dir}/documents.parquet", tmp_path)
    queries.read_training_labels(spark, data_dir).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    assert (
        sorted(queries.compute_quality_scores(spark, str(tmp_path)).collect())
        == scored_rows
    )
