"""Detect credentials in text using only built-in DataFrame functions.

Three regex rules match well-known formats. Every other long token is scored by two character-level
Markov chains, one trained on random strings and one on ordinary identifiers, and is reported if it
is much more likely under the first.
"""

import math
import operator
import string
from collections import Counter
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelens.llm.columns import constant_array, let, text_or_empty


@dataclass(frozen=True)
class Rule:
    """A regex rule whose capture ``group`` holds the secret.

    The group must extend to the end of the match and have at least ``min_length`` characters.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 0


BASE_RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=8,
    ),
    Rule("access", r"AKIA[A-Z0-9]{12,}"),
    Rule("hex", r"[0-9a-f]{32,}"),
)
CANDIDATE_RULE = Rule("random", r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{16,}={0,2}")

MIN_LOG_RATIO = 10.0
TRAINING_TEXTS = 500
RANDOM_SAMPLES = 4_000

# States are 1-based alphabet indices. State 0 is both the start state and any other character.
_CHAR_CLASSES = (string.ascii_lowercase, string.ascii_uppercase, string.digits, "+/_-")
_ALPHABET = "".join(_CHAR_CLASSES)
_CLASS_OF_STATE = ("=", *(chars for chars in _CHAR_CLASSES for _ in chars))
_NUM_STATES = len(_CLASS_OF_STATE)
_CLASS_SMOOTHING_WEIGHT = 0.3

_FINDING_FIELDS = ("kind", "start", "end", "value_start")


@dataclass(frozen=True)
class MarkovRatio:
    """Per-transition log-likelihood ratios of random strings versus identifiers."""

    log_ratios: tuple[float, ...]

    def score(self, token: Column) -> Column:
        """Return a token's log-likelihood ratio; positive means it is more likely to be random."""
        log_ratios = constant_array(self.log_ratios, "double")
        return F.aggregate(
            _transitions(token),
            F.lit(0.0),
            lambda acc, transition: acc + log_ratios[transition],
        )


def train_markov_ratio(samples: DataFrame) -> MarkovRatio:
    """Fit both Markov chains on the ``sample`` column, labelled by the boolean ``is_random``.

    Rows with a null are ignored. A chain with no samples is uniform over character classes. Only
    the transition counts (fewer than 9,000 rows) are collected to the driver.
    """
    transitions_df = samples.select(
        "is_random", F.explode(_transitions(F.col("sample"))).alias("step")
    )
    count_rows = transitions_df.groupBy("is_random", "step").count().collect()
    random_log_probs, identifier_log_probs = (
        _transition_log_probabilities(
            Counter(
                {
                    transition: n
                    for label, transition, n in count_rows
                    if label is is_random
                }
            )
        )
        for is_random in (True, False)
    )
    return MarkovRatio(
        tuple(
            log_p - log_q
            for log_p, log_q in zip(random_log_probs, identifier_log_probs)
        )
    )


def generate_training_samples(
    documents: DataFrame,
    text_col: str = "text",
    training_texts: int = TRAINING_TEXTS,
    random_samples: int = RANDOM_SAMPLES,
) -> DataFrame:
    """Generate synthetic training samples for an unlabelled corpus.

    Identifiers are built in common naming conventions from the words of at most ``training_texts``
    texts, sampled by hash and stripped of base rule matches. Random strings are
    ``random_samples`` digests, each rendered in the common key encodings.
    """
    texts_df = documents.select(text_or_empty(text_col).alias("text"))
    hash_bucket = F.pmod(F.xxhash64("text"), F.lit(max(1, documents.count())))
    sampled_df = (
        texts_df.filter(hash_bucket < training_texts)
        .distinct()
        .orderBy(hash_bucket, "text")
    )
    redacted_text = F.regexp_replace(
        "text", "|".join(f"({rule.pattern})" for rule in BASE_RULES), " "
    )
    identifiers = let(
        F.regexp_extract_all(redacted_text, F.lit("[A-Za-z0-9]+"), 0),
        _generate_identifiers,
    )
    identifiers_df = sampled_df.limit(training_texts).select(
        F.explode(identifiers), F.lit(False)
    )

    digest = F.sha2(F.col("id").cast("string"), 256)
    base64 = F.base64(F.unhex(digest))
    base62 = F.translate(base64, "+/=", "")
    encodings = F.array(
        digest, base64, F.translate(base64, "+/=", "-_"), base62, F.upper(base62)
    )
    random_df = documents.sparkSession.range(random_samples).select(
        F.explode(encodings), F.lit(True)
    )
    return identifiers_df.union(random_df).toDF("sample", "is_random")


def scan_secrets(
    documents: DataFrame,
    model: MarkovRatio,
    text_col: str = "text",
    min_log_ratio: float = MIN_LOG_RATIO,
) -> DataFrame:
    """Add a ``secrets`` column with the ``kind, start, end, value_start`` of each finding.

    Offsets are in code points and ``end`` is exclusive. A finding spans the full match; to redact
    only the secret, start at ``value_start``. Each rule yields leftmost, non-overlapping matches,
    but findings of different kinds may overlap. Findings are sorted by start offset, then by
    ``BASE_RULES`` order. The model adds findings of kind ``random`` unless an earlier finding
    contains them. Rows are scanned independently, and null or empty texts have no findings.
    """
    text = text_or_empty(text_col)

    def apply_rule(rule_index: int, rule: Rule) -> Column:
        def is_secret(match: Column) -> Column:
            if rule is CANDIDATE_RULE:
                return model.score(match["value"]) >= min_log_ratio
            return F.length(match["value"]) >= rule.min_length

        return F.transform(
            F.filter(_find_matches(text, rule), is_secret),
            lambda match: F.struct(
                match["start"].alias("start"),
                F.lit(rule_index).alias("order"),
                F.lit(rule.kind).alias("kind"),
                match["end"].alias("end"),
                (match["end"] - F.length(match["value"])).alias("value_start"),
            ),
        )

    def drop_covered_candidates(spans: Column) -> Column:
        return let(
            _prefix_scan(F.greatest, spans["end"], F.size(spans)),
            lambda running_max_end: F.filter(
                spans,
                lambda span, i: (span["kind"] != CANDIDATE_RULE.kind)
                | (span["end"] > F.zeroifnull(F.get(running_max_end, i - 1))),
            ),
        )

    findings_by_rule = [
        apply_rule(rule_index, rule)
        for rule_index, rule in enumerate((*BASE_RULES, CANDIDATE_RULE))
    ]
    secrets = F.transform(
        let(F.sort_array(F.concat(*findings_by_rule)), drop_covered_candidates),
        lambda span: F.struct(*(span[name].alias(name) for name in _FINDING_FIELDS)),
    )
    return documents.withColumn("secrets", secrets)


def _find_matches(text: Column, rule: Rule) -> Column:
    """Return ``start, end, value`` for each match, deriving offsets from match and gap lengths."""

    def build_spans(matches: Column) -> Column:
        gaps = F.slice(F.split(text, rule.pattern), 1, F.size(matches))
        offset_deltas = F.zip_with(
            gaps, matches, lambda gap, match: F.length(gap) + F.length(match)
        )
        values = (
            F.regexp_extract_all(text, pattern, rule.group) if rule.group else matches
        )
        spans = F.zip_with(
            matches,
            _prefix_scan(operator.add, offset_deltas, F.size(matches)),
            lambda match, end: F.struct(
                (end - F.length(match)).alias("start"), end.alias("end")
            ),
        )
        spans_with_values = F.zip_with(
            spans, values, lambda span, value: span.withField("value", value)
        )
        return F.when(F.size(matches) > 0, spans_with_values).otherwise(F.array())

    pattern = F.lit(rule.pattern)
    return let(F.regexp_extract_all(text, pattern, 0), build_spans)


def _prefix_scan(
    combine: Callable[[Column, Column], Column], values: Column, count: Column
) -> Column:
    """Compute running sums or maxima with a Hillis-Steele scan, avoiding quadratic-time appends."""

    def scan_step(acc: Column, level: Column) -> Column:
        offset = F.call_function("shiftleft", F.lit(1), level)
        return F.transform(
            acc, lambda x, i: combine(x, F.zeroifnull(F.get(acc, i - offset)))
        )

    return F.aggregate(
        F.sequence(F.lit(0), F.log2(count).cast("int")), values, scan_step
    )


def _transitions(token: Column) -> Column:
    """Encode each (previous character, character) pair in a token as a transition index."""
    characters = F.array_remove(F.split(token, ""), "")
    return let(
        F.transform(
            characters, lambda character: F.position(character, F.lit(_ALPHABET))
        ),
        lambda states: F.transform(
            states,
            lambda state, i: F.zeroifnull(F.get(states, i - 1)) * _NUM_STATES + state,
        ),
    )


def _generate_identifiers(words: Column) -> Column:
    """Join each group of three words into an identifier, cycling through naming conventions."""

    def build_naming_variants(parts: Column) -> Column:
        return F.array(
            F.array_join(parts, ""),
            F.array_join(parts, "/"),
            F.lower(F.array_join(parts, "-")),
            F.lower(F.array_join(parts, "_")),
            F.upper(F.array_join(parts, "_")),
            F.array_join(F.transform(parts, lambda part: F.initcap(part)), ""),
        )

    return F.transform(
        F.sequence(F.lit(0), (F.size(words) / 3).cast("int")),
        lambda i: let(F.slice(words, i * 3 + 1, 3), build_naming_variants)[i % 6],
    )


def _transition_log_probabilities(counts: Counter[int]) -> list[float]:
    """Return transition log probabilities, smoothed by character class to handle unseen pairs."""
    state_pairs = [
        divmod(transition, _NUM_STATES) for transition in range(_NUM_STATES**2)
    ]
    source_totals = Counter()
    class_pair_counts = Counter()
    source_class_totals = Counter()
    for transition, (source, target) in enumerate(state_pairs):
        source_totals[source] += counts[transition]
        class_pair_counts[_CLASS_OF_STATE[source], _CLASS_OF_STATE[target]] += counts[
            transition
        ]
        source_class_totals[_CLASS_OF_STATE[source]] += counts[transition]

    log_probs = []
    for transition, (source, target) in enumerate(state_pairs):
        source_class = _CLASS_OF_STATE[source]
        target_class = _CLASS_OF_STATE[target]
        class_prob = (class_pair_counts[source_class, target_class] + 1) / (
            source_class_totals[source_class] + len(_CHAR_CLASSES) + 1
        )
        prior_prob = class_prob / len(target_class)
        char_prob = (counts[transition] + _NUM_STATES * prior_prob) / (
            source_totals[source] + _NUM_STATES
        )
        log_probs.append(
            math.log(
                _CLASS_SMOOTHING_WEIGHT * prior_prob
                + (1 - _CLASS_SMOOTHING_WEIGHT) * char_prob
            )
        )
    return log_probs
