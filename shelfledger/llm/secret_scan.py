"""Secret detection using three fixed regex rules and formats learned from labelled credentials.

A single scan finds rule matches and every long token that might be a credential. A probabilistic automaton
is inferred for each kind of labelled credential, plus a background automaton for ordinary tokens. A candidate
is reported when it is far more likely under a credential format than under the background model. The scan
outputs only the character-class shapes and hashes of secrets, never their values.
"""

import re
from collections import Counter, defaultdict
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    inline,
    length,
    lit,
    regexp_replace,
    struct,
    transform,
    translate,
    when,
    xxhash64,
)

from shelfledger.llm.automata import CHAR_CLASSES, Automaton, infer_automaton
from shelfledger.llm.corpus import map_texts, is_sample_candidate
from shelfledger.sources.scratch import materialize_as_parquet


class Rule(NamedTuple):
    """A regex detection rule with leftmost, non-overlapping matches.

    Matches whose capture ``group`` is shorter than ``min_length`` are dropped. A span covers the full match,
    so an assignment's span starts at its keyword. Formats are learned from ``group`` only.
    """

    kind: str
    pattern: str
    group: int
    min_length: int


RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        12,
    ),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 18),
    Rule("hex", r"[0-9a-f]{16,}", 0, 16),
)
LEARNED_KIND = "format"
KINDS = [*(rule.kind for rule in RULES), LEARNED_KIND]

_CANDIDATE_RULE = Rule(
    LEARNED_KIND, r"[A-Za-z0-9+/_][A-Za-z0-9+/_.-]{14,}[A-Za-z0-9+/_-]={0,2}", 0, 16
)
_LABELLING_KINDS = ["assign", "access"]
_MAX_EXAMPLE_LENGTH = 256
_SPAN_FIELDS = [("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]


class FormatModel(NamedTuple):
    """One automaton per credential format, plus a background automaton for ordinary tokens."""

    formats: dict[str, Automaton]
    ordinary: Automaton

    def best_format(self, shape: str) -> tuple[str | None, float | None]:
        """Return the most likely format for a shape and its log-likelihood ratio against the background model."""
        if not self.formats:
            return None, None
        log_likelihood, name = max(
            (automaton.log_likelihood(shape), name)
            for name, automaton in self.formats.items()
        )
        return name, log_likelihood - self.ordinary.log_likelihood(shape)


def scan_secrets(
    docs: DataFrame,
    credentials: DataFrame | None = None,
    min_log_ratio: float = 4.0,
    max_examples: int = 1000,
) -> DataFrame:
    """Return ``doc_id`` and ``secrets`` for each row of ``docs``, with secrets sorted by start, then ``KINDS`` order.

    Each secret has ``kind``, ``start`` and ``end`` (code points, end exclusive), its most likely ``format`` and
    that format's ``log_ratio``. Matches of ``RULES`` are always reported. Candidates are reported with
    kind ``format`` if their log-likelihood ratio is at least ``min_log_ratio``.

    Formats are learned from values matched by the assignment and access-key rules in these documents, and
    from ``credentials`` (format, value), if given. Each automaton is trained on a hash sample of ``max_examples``
    distinct values of up to 256 characters. Without labelled examples, only the fixed rules apply.

    Null and empty texts have no secrets, and texts are never truncated. Null ids and duplicate rows are
    preserved, other columns are ignored, and empty input gives an empty result.
    """
    matches = map_texts(
        "text",
        _match_rules,
        "array<struct<kind: string, start: long, end: long, value: string>>",
    )

    def redact_value(match: Column) -> Column:
        return struct(
            *(match[name].alias(name) for name, _ in _SPAN_FIELDS),
            *_shape_and_hash(match["value"]),
        )

    doc_matches = docs.select("doc_id", matches.alias("matches"))
    doc_matches = materialize_as_parquet(
        doc_matches.select(
            "doc_id", transform("matches", redact_value).alias("matches")
        )
    )

    label = when(col("kind").isin(_LABELLING_KINDS), col("kind"))
    examples = doc_matches.select(inline("matches")).select(
        label.alias("format"), "shape", "value_hash"
    )
    if credentials is not None:
        valid_credentials = credentials.select("format", "value").dropna()
        examples = examples.unionByName(
            valid_credentials.select("format", *_shape_and_hash(col("value")))
        )
    model = _learn_formats(examples, max_examples)

    @arrow_udf(
        "array<struct<kind: string, start: long, end: long, format: string, log_ratio: double>>"
    )
    def classify_batch(batch: pa.Array) -> pa.Array:
        fields = [*_SPAN_FIELDS, ("format", pa.string()), ("log_ratio", pa.float64())]
        return pa.array(
            [
                _classify_matches(row_matches, model, min_log_ratio)
                for row_matches in batch.to_pylist()
            ],
            pa.list_(pa.struct(fields)),
        )

    return doc_matches.select("doc_id", classify_batch("matches").alias("secrets"))


def _match_rules(texts: pa.Array) -> pa.Array:
    matches = [[] for _ in range(len(texts))]
    for kind, pattern, group, min_length in (*RULES, _CANDIDATE_RULE):
        regex = re.compile(pattern, re.ASCII)
        # Prefilter with Arrow: it cannot return match positions, but rejects most texts much faster than re.
        for row in np.flatnonzero(pc.match_substring_regex(texts, pattern)):
            for match in regex.finditer(texts[row].as_py()):
                if len(match[group]) >= min_length:
                    matches[row].append((kind, *match.span(), match[group]))
    return pa.array(
        matches, pa.list_(pa.struct([*_SPAN_FIELDS, ("value", pa.string())]))
    )


def _shape_and_hash(value: Column) -> list[Column]:
    alphabet = "".join(CHAR_CLASSES)
    normalized = regexp_replace(value, f"[^{re.escape(alphabet)}]", "?")
    shape = translate(
        normalized,
        alphabet,
        "".join(char_class[0] * len(char_class) for char_class in CHAR_CLASSES),
    )
    return [shape.alias("shape"), xxhash64(value).alias("value_hash")]


def _learn_formats(examples: DataFrame, max_examples: int) -> FormatModel:
    """Fit automata to deduplicated values. Only values that are never labelled train the background model."""
    short_examples = examples.filter(length("shape") <= _MAX_EXAMPLE_LENGTH)
    distinct_examples = short_examples.groupBy("value_hash", "shape").agg(
        F.max("format").alias("format")
    )
    is_candidate = lit(False)
    for name, count in distinct_examples.groupBy("format").count().collect():
        is_candidate |= col("format").eqNullSafe(name) & is_sample_candidate(
            col("value_hash"), max_examples, count
        )

    shapes = defaultdict(list)
    for _, shape, name in sorted(distinct_examples.filter(is_candidate).collect()):
        shapes[name].append(shape)
    automata = {
        name: infer_automaton(Counter(shapes[name][:max_examples]))
        for name in {None, *shapes}
    }
    background = automata.pop(None)
    return FormatModel(automata, background)


def _classify_matches(
    matches: list[dict], model: FormatModel, min_log_ratio: float
) -> list[tuple]:
    secrets = []
    for match in sorted(
        matches, key=lambda match: (match["start"], KINDS.index(match["kind"]))
    ):
        name, log_ratio = model.best_format(match["shape"])
        if match["kind"] != LEARNED_KIND or (
            name is not None and log_ratio >= min_log_ratio
        ):
            secrets.append(
                (match["kind"], match["start"], match["end"], name, log_ratio)
            )
    return secrets
