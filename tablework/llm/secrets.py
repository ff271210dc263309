"""Secret detection in documents, using a random forest to filter out false positives.

A high-recall regex extracts candidates: long unbroken strings and quoted values in assignments.
Most are words, paths, checksums or placeholders. A forest trained on labelled findings scores each
candidate by its length, character transitions, dictionary word coverage, document path and
surrounding context. The trees are compiled into a single SQL expression, so the whole scan uses
only built-in DataFrame functions.
"""

import re
import string
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    explode,
    expr,
    greatest,
    lit,
    lower,
    posexplode_outer,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    split,
    struct,
    when,
)

from tablework.functions.names import column
from tablework.llm.documents import (
    join_results,
    bounded_sample,
    row_key,
    temp_column_name,
    text_or_empty,
)
from tablework.llm.spans import merge_spans, replace_spans
from tablework.workspace import Scratch, stage

MAX_EXAMPLES = 20_000
NUM_TREES = 24
MAX_DEPTH = 6
CONTEXT_CHARACTERS = 40

# Common words in identifiers, paths and placeholders.
DICTIONARY = """
    access account admin api app application auth base build cache change class client code com config
    connection content create data database default demo dev doc dummy email env error example factory
    fake field file for from get handler header here home host http id index info insert key lib list
    local login main manager message model module name new none null number object pass password path
    placeholder private project provider public read replace request response sample secret server
    service session set setting src string system test text the this time token type update user util
    value version with word write your
""".split()

# Keywords before a candidate that suggest a credential or a harmless value, respectively.
_SECRET_WORDS = "auth|bearer|credential|key|pass|pwd|secret|token"
_HARMLESS_WORDS = "checksum|commit|digest|etag|hash|md5|revision|sha|uuid"
# Patterns that identify example data (by context or path) and config files (by path).
_EXAMPLE_WORDS = "demo|dummy|example|fake|fixture|mock|placeholder|readme|sample|test"
_CONFIG_PATH_PATTERN = (
    r"\.env|\.ini|\.pem|\.properties|\.ya?ml|config|credential|secret|settings"
)

# Java's regex engine matches character classes faster with explicit characters than with ranges.
_LONG_STRING_PATTERN = f"[{string.ascii_letters}{string.digits}+/_-]{{16,}}+=?=?"
_QUOTED_VALUE_PATTERN = r"""(?<=["'])(?<=[=:] ?.)[^\s"']{8,}+(?=["'])"""
_CANDIDATE_PATTERN = f"{_QUOTED_VALUE_PATTERN}|{_LONG_STRING_PATTERN}"
_FINDING_COLUMNS = ("value", "before", "after", "path")


def _build_features(dictionary: Sequence[str]) -> list[Column]:
    """Build the feature columns from `value`, `before`, `after` and `path`."""
    value, before, after, path = (
        coalesce(col(name), lit("")) for name in _FINDING_COLUMNS
    )
    length = greatest(F.length(value), lit(1))
    dictionary_pattern = "|".join(
        map(re.escape, sorted(map(str.lower, dictionary), key=len, reverse=True))
    )

    def match_rate(pattern: str) -> Column:
        return regexp_count(value, lit(pattern)) / length

    features = [
        length,
        match_rate("[a-z]+|[A-Z]+|[0-9]+|[^a-zA-Z0-9]+"),
        match_rate("[a-zA-Z](?=[0-9])|[0-9](?=[a-zA-Z])"),
        match_rate("[a-z](?=[A-Z])"),
        match_rate("(?i)[aeiou](?=[b-df-hj-np-tv-z])"),
        match_rate(r"(.)(?=\1)"),
        1 - F.length(regexp_replace(lower(value), dictionary_pattern, "")) / length,
        path.rlike(f"(?i){_EXAMPLE_WORDS}"),
        path.rlike(f"(?i){_CONFIG_PATH_PATTERN}"),
        before.rlike(rf"(?i)({_SECRET_WORDS})\w*\W*$"),
        before.rlike(rf"(?i)({_HARMLESS_WORDS})\d*\W*$"),
        before.rlike(r"""[=:]\s*["']?$"""),
        concat(before, after).rlike(f"(?i){_EXAMPLE_WORDS}"),
    ]
    return [
        feature.cast("double").alias(f"feature_{index}")
        for index, feature in enumerate(features)
    ]


def _tree_to_sql(lines: Iterator[str]) -> str:
    """Consume the next subtree from `lines` (Spark's `toDebugString` format) and convert it to SQL."""
    line = next(lines).strip()
    if line.startswith("Predict"):
        return f"{float(line.split()[-1])!r}D"
    feature, threshold = re.fullmatch(r"If \(feature (\d+) <= (\S+)\)", line).groups()
    left_sql = _tree_to_sql(lines)
    _ = next(lines)
    right_sql = _tree_to_sql(lines)
    return f"if(feature_{feature} <= {float(threshold)!r}D, {left_sql}, {right_sql})"


@dataclass(frozen=True)
class SecretForest:
    """A random forest compiled to SQL. Each tree returns the fraction of true secrets in the matching leaf."""

    trees: tuple[str, ...]
    dictionary: tuple[str, ...]

    def judge(self, findings: DataFrame) -> DataFrame:
        """Add the `probability` that each finding is a secret. Null fields are treated as empty strings."""
        featurised = findings.select(
            struct("*").alias("finding"), *_build_features(self.dictionary)
        )
        probability = expr(f"({' + '.join(self.trees)}) / {len(self.trees)}").alias(
            "probability"
        )
        passthrough_columns = [
            col("finding")[name].alias(name)
            for name in findings.columns
            if name != "probability"
        ]
        return featurised.select(*passthrough_columns, probability)


def train_secret_forest(
    findings: DataFrame,
    dictionary: Sequence[str] = DICTIONARY,
    max_examples: int = MAX_EXAMPLES,
    n_trees: int = NUM_TREES,
    max_depth: int = MAX_DEPTH,
) -> SecretForest:
    """Fit a random forest on a hash-based sample of at most `max_examples` findings.

    `findings` must have `value`, `before`, `after` and `path`, as returned by `find_candidates`, and
    the label `is_secret`. Unlabelled findings are ignored. If no examples remain, false positives
    cannot be identified, so the model assigns probability 1 to every candidate.
    """
    labelled = findings.select(
        *_FINDING_COLUMNS, col("is_secret").cast("double").alias("label")
    ).dropna(subset="label")
    with Scratch(findings.sparkSession) as scratch:
        examples = scratch.stage(
            bounded_sample(labelled, max_examples, *_FINDING_COLUMNS).select(
                "label", *_build_features(dictionary)
            )
        )
        if examples.isEmpty():
            return SecretForest(("1D",), tuple(dictionary))
        vectors = VectorAssembler(
            inputCols=examples.columns[1:], outputCol="features"
        ).transform(examples)
        # With 0/1 labels, regression splits are equivalent to Gini splits and the leaves hold probabilities.
        forest = RandomForestRegressor(
            numTrees=n_trees, maxDepth=max_depth, minInstancesPerNode=2, seed=1
        ).fit(vectors)
    tree_dumps = (iter(tree.toDebugString.splitlines()[1:]) for tree in forest.trees)
    return SecretForest(tuple(map(_tree_to_sql, tree_dumps)), tuple(dictionary))


def _path_or_null(path_column: str | None) -> Column:
    return (
        (column(path_column) if path_column else lit(None)).cast("string").alias("path")
    )


def _extract_candidates(docs: DataFrame, path_column: str | None) -> DataFrame:
    path = _path_or_null(path_column)
    split_docs = docs.select(
        row_key(path),
        path,
        regexp_extract_all(text_or_empty(), lit(_CANDIDATE_PATTERN), 0).alias("values"),
        split(text_or_empty(), _CANDIDATE_PATTERN).alias("gaps"),
    )
    # posexplode_outer stops Spark from evaluating the regex again to filter out texts without candidates.
    exploded = split_docs.select(
        "key", "path", "gaps", posexplode_outer("values").alias("number", "value")
    )
    candidates = exploded.filter("value IS NOT NULL").selectExpr(
        "key",
        "path",
        "number",
        "value",
        f"right(gaps[number], {CONTEXT_CHARACTERS}) AS before",
        f"left(gaps[number + 1], {CONTEXT_CHARACTERS}) AS after",
        "length(gaps[number]) + length(value) AS advance",
    )
    end = F.sum("advance").over(Window.partitionBy("key").orderBy("number")).cast("int")
    with_end_offsets = candidates.distinct().withColumn("end", end)
    return with_end_offsets.select(
        "key", (col("end") - F.length("value")).alias("start"), "end", *_FINDING_COLUMNS
    )


def _filter_candidates(
    candidates: DataFrame, forest: SecretForest, threshold: float
) -> DataFrame:
    # Filter with explode to avoid predicate pushdown, which would recompute a feature at every tree node.
    filter_array = when(col("probability") >= threshold, array(lit(True)))
    return (
        forest.judge(candidates)
        .withColumn("passes", explode(filter_array))
        .drop("passes")
    )


def find_candidates(docs: DataFrame, path_column: str | None = "source") -> DataFrame:
    """Return all candidate secrets for labelling or scoring.

    Each row has `doc_id`, the zero-based character offsets `start` and `end`, the `value`, the context
    `before` and `after` it, and the document's `path`. Null and empty texts have no candidates. Input
    rows with the same id, text and path are deduplicated.
    """
    return _extract_candidates(docs, path_column).select(
        "key.doc_id", "start", "end", *_FINDING_COLUMNS
    )


def scan_secrets(
    docs: DataFrame,
    forest: SecretForest,
    threshold: float = 0.5,
    path_column: str | None = "source",
) -> DataFrame:
    """Score the rows from `find_candidates` and return those with a `probability` of at least `threshold`."""
    return _filter_candidates(find_candidates(docs, path_column), forest, threshold)


def redact_secrets(
    docs: DataFrame,
    forest: SecretForest,
    threshold: float = 0.5,
    path_column: str | None = "source",
    mask: str = "<SECRET>",
) -> DataFrame:
    """Replace the secrets that `scan_secrets` finds in `text` with `mask`, keeping all rows. Null texts stay null."""
    spans_column = temp_column_name()
    secrets = _filter_candidates(
        _extract_candidates(docs, path_column), forest, threshold
    )
    marked = join_results(
        docs,
        stage(merge_spans(secrets, "key")).toDF("key", spans_column),
        row_key(_path_or_null(path_column)),
    )
    redacted_text = when(col(spans_column).isNull(), col("text")).otherwise(
        replace_spans(col("text"), col(spans_column), mask)
    )
    return marked.withColumn("text", redacted_text).drop(spans_column)
