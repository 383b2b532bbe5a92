"""Test the suffix tree language model against a dict-based reference and on held-out text."""

import math
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from tallyhouse.llm.suffix_tree import (
    fit_suffix_tree,
    language_model_scores,
    score_texts,
)
from tests.llm.texts import (
    RandomTextGenerator,
    make_documents_df,
    collect_sorted_rows,
    with_edge_case_rows,
    words_of,
)
from tests.support import assert_same_rows

END = " "


def tokens_with_context(text):
    """Return (context, token) pairs, where the context is up to three preceding tokens."""
    tokens = [END, *words_of(text), END]
    return [
        (tuple(tokens[max(pos - 3, 0) : pos]), tokens[pos])
        for pos in range(1, len(tokens))
    ]


class ReferenceSuffixTree:
    def __init__(self, texts):
        next_token_counts = defaultdict(Counter)
        self.states = {}
        for history, token in (
            pair for text in texts for pair in tokens_with_context(text)
        ):
            for start in range(len(history) + 1):
                next_token_counts[history[start:]][token] += 1
        self.counts = next_token_counts.pop(())
        self.total = self.counts.total() + len(self.counts) + 1
        for context in sorted(next_token_counts, key=len):
            context_count, suffix = next_token_counts[context].total(), context[1:]
            allowed_tokens = (
                self.states.get(suffix, ({}, 0))[0] if suffix else self.counts
            )
            counts = next_token_counts[context].items()
            probs = {
                token: (n - 0.75) / context_count
                for token, n in counts
                if n >= 4 and token in allowed_tokens
            }
            if context_count >= 16 and probs:
                backoff_probs = {
                    token: self.probability(suffix, token) for token in probs
                }
                remaining_mass = 1 - sum(probs.values())
                backoff_weight = remaining_mass / (1 - sum(backoff_probs.values()))
                gain = sum(
                    p * math.log(p / backoff_probs[token]) for token, p in probs.items()
                )
                if 2 * context_count * (
                    gain + remaining_mass * math.log(backoff_weight)
                ) >= 6 * len(probs):
                    self.states[context] = probs, backoff_weight

    def probability(self, history, token):
        if not history:
            return (self.counts[token] + 1) / self.total
        probs, backoff_weight = self.states.get(history, ({}, 1))
        return probs.get(token) or backoff_weight * self.probability(history[1:], token)

    def score(self, history, token):
        """Return the log10 probability, rounding non-root log values to float32 as stored."""
        if not history:
            return math.log10(self.probability((), token))
        probs, backoff_weight = self.states.get(history, ({}, 1))
        log_value = float(np.float32(math.log10(probs.get(token, backoff_weight))))
        return (
            log_value if token in probs else log_value + self.score(history[1:], token)
        )


def is_held_out(doc_id):
    return doc_id is None or zlib.crc32(str(doc_id).encode()) % 7 == 2


def test_matches_reference_and_outperforms_unigram_baseline_on_held_out_text(
    spark, small_blocks, tmp_path
):
    rng = RandomTextGenerator(0)
    # The last word of a phrase depends on its first word, three tokens earlier.
    phrases = ["Red in the morning", "blue in the evening", "of the day", "in a while"]
    texts = [
        " ".join(
            f"{rng.choice(phrases)} {rng.prose(rng.randint(0, 2))}" for _ in range(n)
        )
        for n in [*range(1, 70), 3000]
    ]
    rows = with_edge_case_rows(texts)
    make_documents_df(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    tree = ReferenceSuffixTree(text for doc_id, text in rows if not is_held_out(doc_id))
    expected = [
        {
            "doc_id": doc_id,
            "held_out": is_held_out(doc_id),
            "n_tokens": len(tokens_with_context(text)),
            "n_known": sum(
                token in tree.counts for _, token in tokens_with_context(text)
            ),
            "train_tokens": tree.counts.total(),
            "base_score": sum(
                tree.score((), token) for _, token in tokens_with_context(text)
            ),
            "score": sum(tree.score(*pair) for pair in tokens_with_context(text)),
        }
        for doc_id, text in rows
    ]
    assert_same_rows(language_model_scores(spark, str(tmp_path)), expected)

    assert ("red", "in", "the") in tree.states
    for state in tree.states:
        probs = (
            tree.probability(state, token) for token in [*tree.counts, "never seen"]
        )
        assert sum(probs) == pytest.approx(1)
    held_out_rows = [row for row in expected if row["held_out"]]
    assert sum(row["score"] for row in held_out_rows) > 0.75 * sum(
        row["base_score"] for row in held_out_rows
    )


def test_empty_input(spark):
    tree = fit_suffix_tree(make_documents_df(spark, []))
    assert collect_sorted_rows(score_texts(make_documents_df(spark, []), tree)) == []
    assert collect_sorted_rows(
        score_texts(make_documents_df(spark, [(1, "a b")]), tree)
    ) == [(1, 3, 0, 0.0, 0.0)]
