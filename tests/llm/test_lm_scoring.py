import math
import random
import zlib
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from fundloom.llm import queries
from fundloom.llm.lm_scoring import DirichletSmoothing, score_documents
from tests.llm.support import TEXT_SCHEMA, run_named_query
from tests.support import assert_same_rows, make_df, collect_sorted_rows

BOUNDARY_TOKEN = " "


class ReferenceNgramModel:
    """Naive reference implementation of the interpolated n-gram model."""

    def __init__(self, texts: list[list[str]], order: int):
        self.order = order
        self.counts = Counter(
            ngram[start:]
            for text in texts
            for ngram in self._grams(text)
            for start in range(len(ngram))
        )
        self.histories = Counter(ngram[:-1] for ngram in self.counts.elements())
        self.vocabulary = [ngram[0] for ngram in self.counts if len(ngram) == 1]

    def chance(self, ngram: tuple) -> float:
        history_count = self.histories[ngram[:-1]]
        if len(ngram) == 1:
            return (self.counts[ngram] + 0.5) / (
                history_count + 0.5 * (len(self.vocabulary) + 1)
            )
        prior = DirichletSmoothing().prior_weight(history_count)
        return (self.counts[ngram] + prior * self.chance(ngram[1:])) / (
            history_count + prior
        )

    def score(self, text: list[str]) -> float:
        return sum(math.log10(self.chance(ngram)) for ngram in self._grams(text))

    def _grams(self, text: list[str]) -> list[tuple]:
        tokens = (BOUNDARY_TOKEN, *text, BOUNDARY_TOKEN)
        return [
            tokens[max(0, end - self.order) : end] for end in range(2, len(tokens) + 1)
        ]


@pytest.mark.parametrize(
    ("order", "block_bytes"), [(1, 999), (2, 999), (3, 999), (4, 1 << 20)]
)
def test_automaton_scores_match_reference_model(order, block_bytes):
    rng = random.Random(order)
    sizes = [0, 1, 700, *(rng.randint(0, 90) for _ in range(60))]
    texts = [[f"w{int(rng.paretovariate(0.7))}" for _ in range(size)] for size in sizes]
    docs = make_df(
        TEXT_SCHEMA, [(n, " ".join(text).upper()) for n, text in enumerate(texts)]
    )
    scores = score_documents(
        docs, F.expr("doc_id % 2 = 1"), order=order, block_bytes=block_bytes
    )
    reference = ReferenceNgramModel(texts[1::2], order)
    assert [
        row[1] for row in collect_sorted_rows(scores, "doc_id", "score")
    ] == pytest.approx([reference.score(text) for text in texts], rel=1e-12)
    history = ("w1", "w2", "w1")[: order - 1]
    probs = [
        reference.chance((*history, word)) for word in [*reference.vocabulary, "new"]
    ]
    assert sum(probs) == pytest.approx(1)


def test_base_scores_match_reference_sql(spark, corpus_dir):
    scores = queries.language_model_scores(spark, corpus_dir).toArrow()
    held_out_ids = [
        doc_id
        for doc_id in scores["doc_id"].to_pylist()
        if zlib.crc32(b"%d" % doc_id) % 5 == 1
    ]
    expected = run_named_query(
        "unigram_scores", corpus_dir, held_out=pa.table({"doc_id": held_out_ids})
    )
    assert_same_rows(scores.drop_columns("score"), expected)


def test_ngram_context_improves_held_out_likelihood(spark, sample_dir):
    held_out = (
        queries.language_model_scores(spark, sample_dir).where("held_out").toPandas()
    )
    assert (held_out.score < 0).all() and (
        held_out.score > held_out.base_score
    ).mean() > 0.9


def test_empty_training_set_yields_zero_scores():
    docs = make_df(
        f"{TEXT_SCHEMA}, score string", [(None, "a b"), (1, None), (1, None)]
    )
    scores = collect_sorted_rows(score_documents(docs, F.lit(None)))
    assert scores == [(None, 3, 0, 0, 0, 0), *[(1, 1, 0, 0, 0, 0)] * 2]
    assert score_documents(docs.limit(0)).isEmpty()
