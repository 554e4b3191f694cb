import math
from collections import Counter

import pytest
import regex

from riskloom.llm.jobs import language_model_scores
from riskloom.llm.language_model import (
    StupidBackoff,
    count_ngrams,
    score_documents,
    score_with_counts,
)
from riskloom.sources.tables import create_small_df, write_table
from tests.llm.support import (
    documents,
    sort_rows,
    make_edge_case_rows,
    generate_text,
    read_stored_documents,
)
from tests.support import get_executed_plan


def tokenize_words(text):
    return regex.findall(
        r"[\pL\pN\pM]+", "".join(char.lower()[0] for char in text or "")
    )


def ngram_counts(words, order):
    return Counter(
        tuple(words[start : start + n])
        for n in range(order + 1)
        for start in range(len(words) - max(n - 1, 0))
    )


def reference_ngram_scores(rows, corpus, order):
    corpus_counts = Counter()
    for _, text in rows if corpus is None else corpus:
        corpus_counts.update(ngram_counts(tokenize_words(text), order))

    def score(ngram, excluded_counts):
        count = corpus_counts[ngram] - excluded_counts[ngram]
        context_count = corpus_counts[ngram[:-1]] - excluded_counts[ngram[:-1]]
        return (
            max(count, 1) / max(context_count, 1)
            if count or len(ngram) == 1
            else 0.4 * score(ngram[1:], excluded_counts)
        )

    for doc_id, text in rows:
        words = tokenize_words(text)
        excluded_counts = ngram_counts(words if corpus is None else [], order)
        log_score = sum(
            math.log10(score(tuple(words[max(0, n - order) : n]), excluded_counts))
            for n in range(1, len(words) + 1)
        )
        yield doc_id, len(words), sum(
            corpus_counts[word,] == excluded_counts[word,] for word in words
        ), log_score


def assert_same_scores(actual, expected):
    actual, expected = sort_rows(row[:4] for row in actual.collect()), sort_rows(
        expected
    )
    assert [row[:3] for row in actual] == [row[:3] for row in expected]
    assert [row[3] for row in actual] == pytest.approx([row[3] for row in expected])


def test_score_matches_hand_computed_value(spark):
    corpus_df = documents(spark, [(1, "a b c"), (2, "A, b: d!"), (3, "c d")])
    (row,) = score_documents(
        documents(spark, [(9, "a b c d a z")]), corpus_df
    ).collect()
    # Factors: unigram, bigram, trigram, one backoff, two backoffs, out-of-vocabulary word.
    expected = math.log10(
        2 / 8 * 2 / 2 * 1 / 2 * (0.4 * 1 / 2) * (0.16 * 2 / 8) * (0.16 * 1 / 8)
    )
    assert row[:] == pytest.approx((9, 6, 1, expected, 10 ** (-expected / 6)))


@pytest.mark.parametrize(
    "order, own_corpus", [(3, True), (5, True), (1, True), (2, False)]
)
def test_edge_case_scores_match_reference_across_blocks_and_shards(
    spark, many_tasks, order, own_corpus
):
    rows = (
        make_edge_case_rows()
        + [(100 + n, generate_text(n, n % 40, vocabulary=6)) for n in range(120)]
        + [(7, "same " * 200)] * 30
    )
    corpus = None if own_corpus else rows[::3]
    model = StupidBackoff(order, block_bytes=1_000, shard_bytes=20_000)
    scores_df = score_documents(
        documents(spark, rows), corpus and documents(spark, corpus), model
    )
    assert_same_scores(scores_df, reference_ngram_scores(rows, corpus, order))


@pytest.mark.parametrize("fan_out, own_corpus", [(2, True), (3, False)])
def test_multi_level_sharding_preserves_scores(spark, fan_out, own_corpus):
    rows = [(n, generate_text(n, n % 40, vocabulary=9)) for n in range(100)] + [
        (None, None),
        *[(7, "same " * 9)] * 30,
    ]
    corpus = None if own_corpus else rows[3:4]
    model = StupidBackoff(block_bytes=1_000, shard_bytes=1_000, fan_out=fan_out)
    assert model.shards_by_level(sum(len(text or "") for _, text in rows)) in (
        [2, 4, 8],
        [3, 9],
    )
    scores_df = score_documents(
        documents(spark, rows), corpus and documents(spark, corpus), model
    )
    assert_same_scores(scores_df, reference_ngram_scores(rows, corpus, 3))


def test_count_table_has_one_row_per_ngram(spark):
    expected = sum(
        (ngram_counts(tokenize_words(text), 3) for _, text in make_edge_case_rows()),
        Counter(),
    )
    actual = count_ngrams(
        documents(spark, make_edge_case_rows()), StupidBackoff(block_bytes=100)
    ).toArrow()
    assert sorted(actual["count"].to_pylist()) == sorted(expected.values())


def test_union_of_stored_counts_gives_same_scores_as_full_corpus(spark, tmp_path):
    rows = [(n, generate_text(n, n % 40, vocabulary=9)) for n in range(100)] + [
        (None, None),
        *[(7, "same " * 9)] * 30,
    ]
    model = StupidBackoff(block_bytes=1_000, shard_bytes=2_000, fan_out=3)
    corpus = rows[::3]
    first_df, second_df = (
        count_ngrams(documents(spark, half), model)
        for half in (corpus[:20], corpus[20:])
    )
    invalid_df = create_small_df(
        spark, [(None, 5), (0, None), (0, -1)], "ngram bigint, count bigint"
    )
    counts_df = write_table(
        first_df.union(second_df).union(invalid_df).selectExpr("*", "'extra' AS shard"),
        str(tmp_path),
        "lm",
    )
    assert_same_scores(
        score_with_counts(documents(spark, rows), counts_df, model),
        reference_ngram_scores(rows, corpus, 3),
    )


def test_empty_count_table_treats_words_as_out_of_vocabulary(spark):
    counts_df = count_ngrams(documents(spark, [(1, None), (2, "?")]))
    assert counts_df.collect() == []
    assert score_with_counts(documents(spark, [(1, "word")]), counts_df).first()[:] == (
        1,
        1,
        1,
        0.0,
        1.0,
    )


def test_shard_levels_respect_fan_out_limit():
    levels = [
        StupidBackoff().shards_by_level(size) for size in (0, 30 << 30, 100 << 40)
    ]
    assert levels == [[1], [3_841], [3_621, 3_621**2]]


def test_handles_empty_input_and_texts_without_words(spark):
    assert score_documents(documents(spark, [])).collect() == []
    assert score_documents(documents(spark, [(1, None)])).first()[:] == (
        1,
        0,
        0,
        0.0,
        None,
    )
    assert score_documents(
        documents(spark, [(1, "word")]), documents(spark, [])
    ).first()[:] == (1, 1, 1, 0.0, 1.0)


def test_job_matches_reference_and_shuffles_texts_and_ngrams_once(spark, tiny_dir):
    scores_df = language_model_scores(spark, tiny_dir)
    assert_same_scores(
        scores_df, reference_ngram_scores(read_stored_documents(tiny_dir), None, 3)
    )
    assert get_executed_plan(scores_df).count("ReusedExchange") == 2
