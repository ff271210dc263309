"""Test the Kneser-Ney model against a pure-Python reference implementation of the textbook formulas."""

import math
import statistics
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pytest

from tablework.llm.kernels.hash_arrays import HashArrays, write_shard
from tablework.llm.language_model import (
    LanguageModel,
    score_documents,
    train_language_model,
)
from tablework.llm.queries import language_model_scores
from tests.llm.corpus import make_edge_case_rows, generate_text
from tests.support import assert_rows_equal, data_dir


def tokens(text):
    return [*(text or "").encode().lower().split(), "end"]


class ReferenceModel:
    def __init__(self, texts, order):
        raw_counts = Counter()
        for sequence in (["begin", *tokens(text)] for text in texts):
            raw_counts.update(
                tuple(sequence[max(0, end - order) : end])
                for end in range(2, len(sequence) + 1)
            )
        self.order = order
        self.words = Counter()
        self.adjusted = Counter(raw_counts)
        for ngram, count in raw_counts.items():
            self.words[ngram[-1]] += count
        for length in range(order, 1, -1):
            self.adjusted.update(
                [ngram[1:] for ngram in self.adjusted if len(ngram) == length]
            )
        self.discounts = {
            length: self._discounts(length) for length in range(1, order + 1)
        }
        self.seen = Counter()
        self.freed = defaultdict(float)
        for ngram, count in self.adjusted.items():
            self.seen[ngram[:-1]] += count
            self.freed[ngram[:-1]] += self.discounts[len(ngram)][min(count, 3)]

    def _discounts(self, length):
        n = Counter(
            count for ngram, count in self.adjusted.items() if len(ngram) == length
        )
        if all(n[count] for count in range(1, 5)):
            discounts = [
                k - (k + 1) * n[1] / (n[1] + 2 * n[2]) * n[k + 1] / n[k]
                for k in (1, 2, 3)
            ]
            if min(discounts) > 0:
                return [0, *discounts]
        return [0, 0.5, 1, 1.5]

    def probability(self, ngram):
        if not ngram:
            return 1 / (len(self.words) + 1)
        lower_order_prob = self.probability(ngram[1:])
        context = ngram[:-1]
        count = self.adjusted[ngram]
        if not self.seen[context]:
            return lower_order_prob
        return (
            count
            - self.discounts[len(ngram)][min(count, 3)]
            + self.freed[context] * lower_order_prob
        ) / self.seen[context]

    def score(self, text):
        sequence = ("begin", *tokens(text))
        return sum(
            math.log10(self.probability(sequence[max(0, end - self.order) : end]))
            for end in range(2, len(sequence) + 1)
        )


@pytest.mark.parametrize(
    ("order", "shard_tokens"), [(2, 10**9), (3, 4000), (5, 20_000)]
)
def test_scores_match_reference_model(spark, documents, tmp_path, order, shard_tokens):
    training_rows = [
        (n, f"{generate_text(n, 60, 300)} of the {generate_text(n + 999, 20)} of the")
        for n in range(300)
    ]
    training_rows += [
        row for row in make_edge_case_rows() if len(row[1] or "") < 10_000
    ]
    train_language_model(
        documents(training_rows), str(tmp_path), order, shard_tokens, scans=2
    )
    reference_model = ReferenceModel([text for _, text in training_rows], order)
    rows = [
        *training_rows[:50],
        *make_edge_case_rows(),
        (1, "Unknown words OF THE ka"),
        (2, generate_text(5000, 500)),
    ]

    scored_rows = score_documents(
        documents(rows), LanguageModel.load(spark, str(tmp_path))
    ).collect()
    assert len(scored_rows) == len(rows)
    smoothed_total = reference_model.words.total() + 0.1 * (
        len(reference_model.words) + 1
    )
    for row in scored_rows:
        counts = [reference_model.words[token] for token in tokens(row.text)]
        assert (row.n_tokens, row.n_known) == (len(counts), sum(map(bool, counts)))
        assert row.base_score == pytest.approx(
            sum(math.log10((count + 0.1) / smoothed_total) for count in counts)
        )
        assert row.score == pytest.approx(reference_model.score(row.text), rel=1e-9)
        assert row.perplexity == pytest.approx(10 ** (-row.score / row.n_tokens))


def test_model_is_distributed_to_executors_when_storage_does_not_support_mmap(
    spark, documents, tmp_path
):
    docs_df = documents([(n, generate_text(n, 30)) for n in range(20)])
    local_model = train_language_model(docs_df, str(tmp_path))
    spark._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.models.link./model", tmp_path.as_uri()
    )
    assert_rows_equal(
        score_documents(docs_df, LanguageModel.load(spark, "viewfs://models/model")),
        score_documents(docs_df, local_model),
    )


@pytest.mark.skipif(
    not Path("/proc/self/maps").exists(),
    reason="the system does not list a process's mappings",
)
def test_lookup_supports_more_shards_than_mmap_limit(tmp_path):
    hashes = np.random.default_rng(1).integers(0, 2**64, 600, np.uint64)
    values = np.arange(600)
    for shard in range(12):
        write_shard(
            tmp_path.as_uri(), shard, [(hashes[shard::12], values[shard::12, None])]
        )
    arrays = HashArrays(tmp_path.as_uri(), max_mapped=3)
    for _ in range(2):
        rows, row_indices = arrays.find(values % 12, hashes)
        assert rows[row_indices, 0].tolist() == values.tolist()
        assert Path("/proc/self/maps").read_text().count(str(tmp_path)) == 3


def test_reference_model_probabilities_sum_to_one():
    reference_model = ReferenceModel([generate_text(n, 50, 40) for n in range(60)], 3)
    for context in [("begin",), (b"re", b"to"), (b"new", b"re")]:
        assert sum(
            reference_model.probability((*context, word))
            for word in [*reference_model.words, b"new"]
        ) == pytest.approx(1)


def test_handles_empty_inputs(documents, tmp_path):
    model = train_language_model(documents([]), str(tmp_path))
    assert score_documents(documents([]), model).collect() == []
    row = score_documents(documents([(1, "two words")]), model).first()
    assert (row.n_tokens, row.n_known, row.base_score, row.score) == (3, 0, 0, 0)
    with pytest.raises(FileExistsError):
        train_language_model(documents([]), str(tmp_path))


def test_model_outperforms_unigram_baseline_on_held_out_documents(spark):
    held_out_rows = (
        language_model_scores(spark, data_dir("sf0.01")).filter("held_out").collect()
    )
    assert (
        statistics.median(
            (row.score - row.base_score) / row.n_tokens for row in held_out_rows
        )
        > 0
    )
