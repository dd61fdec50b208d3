"""Short-circuit cascade of quality rules, ordered by rejections per unit cost (Babu et al., 2004).

A document is kept if no rule rejects it. Metrics are computed lazily, so a document rejected by a cheap rule skips
the expensive ones. Rule order is estimated from a sample and affects cost, but not which documents are kept.
"""

import copy
import time
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardsieve.llm.frames import text_or_empty, unwrap_row

WHITE_SPACE = b" \t\n\v\f\r"
SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 8


class TextMetrics:
    """Lazily computed text metrics. The first access to ``name`` calls ``_name`` and caches the result."""

    def __init__(self, text: str):
        self.text = text

    def __getattr__(self, name: str):
        value = vars(self)[name] = getattr(type(self), f"_{name}")(self)
        return value

    def _raw(self) -> bytes:
        return self.text.encode()

    def _words(self) -> list[bytes]:
        return self.raw.split()

    def _word_counts(self) -> Counter:
        return Counter(self.words)

    def _lines(self) -> list[bytes]:
        return [line for line in self.raw.split(b"\n") if line.strip()]

    def _n_words(self) -> int:
        return len(self.words)

    def _word_chars(self) -> int:
        return (
            len(self.text) - len(self.raw) + len(self.raw.translate(None, WHITE_SPACE))
        )

    def _n_symbols(self) -> int:
        return len(self.raw) - len(self.raw.translate(None, SYMBOLS))

    def _n_dup_lines(self) -> int:
        return len(self.lines) - len(set(self.lines))

    def _n_repeat_words(self) -> int:
        """Count the words covered by repeated n-grams, including their first occurrences."""
        ngrams = list(zip(*(self.words[shift:] for shift in range(REPEAT_WINDOW))))
        counts = Counter(ngrams)
        if len(counts) == len(ngrams):
            return 0
        starts = [start for start, ngram in enumerate(ngrams) if counts[ngram] > 1]
        return REPEAT_WINDOW + int(np.minimum(np.diff(starts), REPEAT_WINDOW).sum())

    def _n_commonest_word(self) -> int:
        return max(self.word_counts.values(), default=0)

    def _n_capital_words(self) -> int:
        """Count the words with at least one ASCII uppercase letter and no ASCII lowercase letters."""
        return sum(map(bytes.isupper, self.words))

    def _n_letterless_words(self) -> int:
        candidates = (word for word in self.word_counts if not word.islower())
        return sum(
            self.word_counts[word]
            for word in candidates
            if not any(map(str.isalpha, word.decode()))
        )


@dataclass(frozen=True)
class QualityRule:
    """A named rejection predicate. ``rejects`` must handle any text, because rules can run in any order."""

    name: str
    rejects: Callable[[TextMetrics], bool]


MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
RULES = (
    QualityRule("too_short", lambda m: m.n_words < MIN_WORDS),
    QualityRule(
        "repeated_passages",
        lambda m: 100 * m.n_repeat_words > MAX_REPEAT_PERCENT * m.n_words,
    ),
    QualityRule("repeated_lines", lambda m: 2 * m.n_dup_lines > len(m.lines)),
    QualityRule("symbols", lambda m: 10 * m.n_symbols > m.n_words),
    QualityRule(
        "odd_word_length", lambda m: not 2 * m.n_words <= m.word_chars <= 15 * m.n_words
    ),
    QualityRule(
        "one_word_dominates", lambda m: 10 * m.n_commonest_word > 3 * m.n_words
    ),
    QualityRule("shouting", lambda m: 2 * m.n_capital_words > m.n_words),
    QualityRule("few_letters", lambda m: 10 * m.n_letterless_words > 3 * m.n_words),
)


def apply_quality_rules(
    docs_df: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    report: Sequence[str] = (),
    sample_rows: int = 2000,
    text_column: str = "text",
) -> DataFrame:
    """Add the integer metrics named in ``report``, a ``kept`` flag, and ``rejected_by`` (the first failing rule).

    Every text is evaluated in full; about ``sample_rows`` are profiled to order the rules. If several rules reject a
    text, the one reported depends on those timings. Words are split on ASCII whitespace and null text is treated as
    empty. Rows are evaluated independently, including duplicates, and empty input returns an empty result. Existing
    columns with the output names are overwritten.
    """
    cascade = plan_cascade(docs_df, rules, report, sample_rows, text_column)
    fields = {**dict.fromkeys(report, pa.int64()), "rejected_by": pa.string()}

    def evaluate_text(text: str) -> tuple:
        metrics = TextMetrics(text)
        rejected_by = next(
            (rule.name for rule in cascade if rule.rejects(metrics)), None
        )
        return *(getattr(metrics, name) for name in report), rejected_by

    @F.arrow_udf(
        ", ".join([*(f"{name} long" for name in report), "rejected_by string"])
    )
    def run_cascade(texts: pa.Array) -> pa.Array:
        return pa.array(
            [evaluate_text(text.as_py()) for text in texts], pa.struct(fields)
        )

    evaluated_df = docs_df.select(
        F.struct("*").alias("row"),
        run_cascade(text_or_empty(text_column)).alias("verdict"),
    )
    results = {name: F.col("verdict")[name] for name in fields}
    return unwrap_row(evaluated_df, **results, kept=results["rejected_by"].isNull())


def plan_cascade(
    docs_df: DataFrame,
    rules: Sequence[QualityRule],
    report: Sequence[str],
    sample_rows: int,
    text_column: str = "text",
) -> list[QualityRule]:
    """Profile each rule on a sample on the executors and return the rules in execution order.

    Metrics in ``report`` are always computed, so they are excluded from rule costs.
    """

    def profile_rules(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rejections = np.zeros((len(batch), len(rules)), bool)
            costs = np.zeros((len(batch), len(rules)))
            for row_idx, text in enumerate(batch[0]):
                cached_metrics = TextMetrics(text.as_py())
                for name in report:
                    getattr(cached_metrics, name)
                for rule_idx, rule in enumerate(rules):
                    metrics = copy.copy(cached_metrics)
                    start_time = time.thread_time()
                    rejections[row_idx, rule_idx] = rule.rejects(metrics)
                    costs[row_idx, rule_idx] = time.thread_time() - start_time
            yield pa.record_batch(
                {"rejections": list(rejections), "costs": list(costs)}
            )

    fraction = min(sample_rows / max(docs_df.count(), 1), 1.0)
    sample_df = docs_df.sample(fraction, seed=0).select(
        text_or_empty(text_column).alias("text")
    )
    profiles = sample_df.mapInArrow(
        profile_rules, "rejections array<boolean>, costs array<double>"
    ).collect()
    rejections, costs = (
        np.array(profiles, float)
        .reshape(len(profiles), 2, len(rules))
        .transpose(1, 0, 2)
    )
    return [
        rules[rule_idx]
        for rule_idx in order_by_rejection_per_cost(rejections > 0, costs)
    ]


def order_by_rejection_per_cost(rejections: np.ndarray, costs: np.ndarray) -> list[int]:
    """Return the rule (column) indices, ordered greedily by rejections per unit cost.

    Rules overlap, so each is scored only on the rows that pass all earlier rules.
    """
    remaining, order = list(range(costs.shape[1])), []
    while remaining:
        # A pseudocount of 0.5 ensures that rules with no rejections in the sample are ordered by cost.
        rates = (rejections[:, remaining].sum(axis=0) + 0.5) / (
            costs[:, remaining].sum(axis=0) + 1e-9
        )
        order.append(remaining.pop(rates.argmax()))
        passed = ~rejections[:, order[-1]]
        rejections = rejections[passed]
        costs = costs[passed]
    return order
