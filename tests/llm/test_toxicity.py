"""Tests for toxicity lexicon matching and training. All toxic examples are synthetic."""

import math

import numpy as np
import pytest

from afterdesk.llm import toxicity
from afterdesk.llm.queries import toxicity_scores
from afterdesk.llm.tables import read_corpus_table
from tests.llm.corpus import (
    documents,
    to_sorted_tuples,
    labels,
    documents_from_texts,
    edge_case_documents,
    prose,
)

LEXICON = toxicity.Lexicon(
    {"idiot": 8, "loser": 8, "stupid*": 8, "trash": 8, "shut up": 8}, -4
)


def score_texts(spark, texts, lexicon=LEXICON):
    scores_df = documents_from_texts(spark, texts).select(
        "doc_id", toxicity.toxicity("text", lexicon)
    )
    return [score for _, score in sorted(scores_df.collect())]


def test_obfuscation_does_not_change_score(spark):
    obfuscated = [
        "IDIOT!!",
        "1d10t",
        "id!ot",
        "іdіоt",
        "ｉｄｉｏｔ",
        "id\u200biot",
        "1053r",
        "$tupidity",
    ]
    obfuscated += ["tr@sh", "idiot$$$", "(idiot)", "i\u0336diot"]
    assert (
        len(set(score_texts(spark, [f"you {word}" for word in ["idiot", *obfuscated]])))
        == 1
    )


def test_weights_are_summed_and_scaled_by_length(spark):
    texts = [
        "idiot idiot, shut\nup",
        "idiot " + prose(0, 899),
        "idiots closer",
        "",
        None,
    ]
    margins = [-4 + 24 * 100 / 104, -4 + 0.8, -4, -4, -4]
    assert score_texts(spark, texts) == pytest.approx(
        [1 / (1 + math.exp(-m)) for m in margins]
    )


def test_allowlisted_phrase_suppresses_only_matches_inside_it(spark):
    texts = ["a Trash-can", "idiot-proof trash bags", "trash trash can", "trash cannot"]
    assert [score >= 0.5 for score in score_texts(spark, texts)] == [
        False,
        False,
        True,
        True,
    ]


def test_learned_stem_matches_unseen_word_forms(spark):
    suffixes = "abcdefghij"
    texts = [
        f"{prose(i)} zorgx{suffixes[i]}" if i < 10 else prose(i) for i in range(80)
    ]
    labels_df = labels(
        spark, [(i, int(i < 10)) for i in range(80)] + [(None, 1), (80, None)]
    )
    lexicon = toxicity.learn_lexicon(documents_from_texts(spark, texts), labels_df)
    toxic_score, clean_score = score_texts(
        spark, [f"{prose(100)} Z0RGXES", prose(100)], lexicon
    )
    assert clean_score < 0.1 < 0.5 < toxic_score


def test_learns_stem_from_two_examples_with_multiple_word_forms(spark):
    texts = [
        f"{prose(0)} zorgal zorgen",
        f"{prose(1)} zorgam zorgux",
        *map(prose, range(2, 16)),
    ]
    labels_df = labels(spark, [(i, int(i < 2)) for i in range(len(texts))])
    lexicon = toxicity.learn_lexicon(documents_from_texts(spark, texts), labels_df)
    toxic_score, clean_score = score_texts(
        spark, [f"{prose(100)} zorgo zorgy", prose(100)], lexicon
    )
    assert clean_score < 0.5 < toxic_score


def test_held_out_accuracy(spark, sample_dir):
    labels_df = read_corpus_table(spark, sample_dir, "labels")
    rows = (
        toxicity_scores(spark, sample_dir)
        .where("held_out")
        .join(labels_df, "doc_id")
        .collect()
    )
    assert np.mean([row.predicted for row in rows if not row.toxic]) <= 0.02
    assert np.mean([row.predicted for row in rows if row.toxic]) >= 0.6


def test_filter_keeps_edge_case_rows_and_drops_row_at_threshold(spark):
    edge_case_df = edge_case_documents(spark)
    at_threshold_df = documents(spark, [(9, "idiot " + prose(0, 99))])
    filtered_df = toxicity.drop_toxic(
        edge_case_df.unionByName(at_threshold_df, allowMissingColumns=True), LEXICON
    )
    assert to_sorted_tuples(filtered_df.collect()) == to_sorted_tuples(
        edge_case_df.collect()
    )


def test_rejects_nothing_without_labels(spark):
    lexicon = toxicity.learn_lexicon(edge_case_documents(spark), labels(spark, []))
    assert score_texts(spark, ["idiot"], lexicon)[0] < 0.5
    assert toxicity.drop_toxic(documents(spark, []), lexicon).collect() == []
