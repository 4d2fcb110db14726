"""Pattern- and entropy-based secret detection using only Spark SQL functions.

A scan is a single column expression, so it processes each row independently without a shuffle.
"""

from __future__ import annotations

import math
import re
import string
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_repeat,
    coalesce,
    concat,
    concat_ws,
    get,
    instr,
    least,
    length,
    lit,
    log2,
    regexp_extract,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from wellmart.functions.binding import let


@dataclass(frozen=True)
class Rule:
    """A secret regex. ``group`` must end the match and have at least ``min_length`` characters."""

    kind: str
    pattern: str
    min_length: int
    group: int = 0


@dataclass(frozen=True)
class CharacterClass:
    """An alphabet whose runs are flagged if any ``window`` reaches ``min_bits`` per character."""

    kind: str
    alphabet: str
    window: int
    min_bits: float


RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        min_length=6,
        group=2,
    ),
    Rule("access", r"AKIA[A-Z0-9]{16,}", min_length=20),
    Rule("hex", r"[0-9a-f]{24,}", min_length=24),
)

# Over 90% of random strings one window long reach these thresholds, as do nearly all longer ones.
CHARACTER_CLASSES = (
    CharacterClass("entropy_hex", string.hexdigits, window=20, min_bits=3.0),
    CharacterClass(
        "entropy_base32", string.ascii_uppercase + "234567", window=24, min_bits=3.7
    ),
    CharacterClass(
        "entropy_base64",
        string.ascii_letters + string.digits + "+/_-",
        window=24,
        min_bits=4.0,
    ),
)

# High-entropy false positives: numbers, words, identifiers and paths made of words, UUIDs,
# placeholders and alphabet sequences.
ALLOW_LIST = (
    r"^[0-9_/-]+$",
    r"^[A-Z_/-]+$",
    r"^[_/-]?(?:(?:[A-Z]?[a-z]{2,}+|v?[0-9]{1,4}+(?![A-Za-z]))[_/-]?)++$",
    r"^\p{XDigit}{8}(?:-\p{XDigit}{4}){3}-\p{XDigit}{12}$",
    r"(?i)example|placeholder|changeme|abcdefgh|01234567",
)

# Fixed-point scale for entropy terms, so the sliding window accumulates no floating-point error.
_ENTROPY_SCALE = 2**32


def find_secrets(
    text: Column,
    rules: Sequence[Rule] = RULES,
    classes: Sequence[CharacterClass] = CHARACTER_CLASSES,
    allow_list: Sequence[str] = ALLOW_LIST,
    whole_matches: bool = False,
) -> Column:
    """Scan the full text and return its secrets as an array of ``(kind, start, end)`` spans.

    Positions are zero-based code point offsets with an exclusive end. Spans of the same kind are
    leftmost matches and never overlap; spans of different kinds may. Results are sorted by start,
    with ties in the order of ``rules`` and then ``classes``. The allow-list suppresses entropy
    findings only. A rule's span covers just its capture group, the secret itself. With
    ``whole_matches`` it covers the full match, so an assignment starts at its keyword.
    Null or empty text has no findings. Time and memory are roughly linear in the text length.
    """
    text = coalesce(text, lit(""))
    findings = [(rule.kind, _rule_matches(text, rule, whole_matches)) for rule in rules]
    findings += [
        (charset.kind, _high_entropy_runs(text, charset, allow_list))
        for charset in classes
    ]
    spans = [
        _as_spans(matches, kind, order)
        for order, (kind, matches) in enumerate(findings)
    ]
    return transform(
        sort_array(concat(*spans)),
        lambda span: struct(
            *(span[name].alias(name) for name in ("kind", "start", "end"))
        ),
    )


def format_spans(spans: Column) -> Column:
    """Format spans as a comma-separated string of ``kind:start:end`` entries."""
    formatted = transform(
        spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
    )
    return array_join(formatted, ",")


def peak_entropy(candidate: Column, charset: CharacterClass) -> Column:
    """Return the maximum Shannon entropy, in bits per character, over a sliding window.

    ``candidate`` must contain only characters from the alphabet. For character counts c in a window
    of size w, the entropy is log w - sum(c log c) / w. Each step changes two counts, so the sum is
    updated incrementally from a lookup table of the differences of c log c.
    """
    window = charset.window
    terms = [
        round(count * math.log2(count or 1) * _ENTROPY_SCALE)
        for count in range(window + 1)
    ]
    deltas = lit([curr - prev for prev, curr in zip(terms, terms[1:])])

    def make_state(counts: Column, total: Column, min_total: Column) -> Column:
        return struct(
            counts.alias("counts"), total.alias("total"), min_total.alias("least")
        )

    def slide_window(acc: Column, step: Column) -> Column:
        counts = acc["counts"]
        entering = step["entering"]
        leaving = step["leaving"]
        decrement = coalesce(get(deltas, get(counts, leaving) - 1), lit(0))
        total = (
            acc["total"]
            - decrement
            + deltas[counts[entering] - (entering == leaving).cast("int")]
        )
        counts = transform(
            counts,
            lambda n, code: n
            + (code == entering).cast("int")
            - (code == leaving).cast("int"),
        )
        return make_state(counts, total, least(acc["least"], when(step["full"], total)))

    def build_steps(codes: Column) -> Column:
        return transform(
            codes,
            lambda code, i: struct(
                code.alias("entering"),
                coalesce(get(codes, i - window), lit(-1)).alias("leaving"),
                (i >= window - 1).alias("full"),
            ),
        )

    alphabet = lit(charset.alphabet)
    codes = transform(split(candidate, ""), lambda char: instr(alphabet, char) - 1)
    zero_counts = array_repeat(lit(0), len(charset.alphabet))
    initial_state = make_state(zero_counts, lit(0).cast("long"), lit(None).cast("long"))
    min_total = aggregate(let(codes, build_steps), initial_state, slide_window)["least"]
    return math.log2(window) - min_total / (window * _ENTROPY_SCALE)


def _rule_matches(text: Column, rule: Rule, whole_matches: bool) -> Column:
    def extract_secret(match: Column) -> Column:
        return regexp_extract(match["value"], rule.pattern, rule.group)

    matches = _find_matches(text, rule.pattern)
    matches = F.filter(
        matches, lambda match: length(extract_secret(match)) >= rule.min_length
    )
    if whole_matches:
        return matches
    return transform(
        matches, lambda match: match.withField("value", extract_secret(match))
    )


def _high_entropy_runs(
    text: Column, charset: CharacterClass, allow_list: Sequence[str]
) -> Column:
    runs = _find_matches(text, f"[{re.escape(charset.alphabet)}]{{{charset.window},}}")
    if allow_list:
        allow_pattern = "|".join(f"(?:{pattern})" for pattern in allow_list)
        runs = F.filter(runs, lambda run: ~run["value"].rlike(allow_pattern))
    return F.filter(
        runs, lambda run: peak_entropy(run["value"], charset) >= charset.min_bits
    )


def _as_spans(matches: Column, kind: str, order: int) -> Column:
    return transform(
        matches,
        lambda match: struct(
            (match["end"] - length(match["value"])).alias("start"),
            lit(order).alias("order"),
            lit(kind).alias("kind"),
            match["end"].alias("end"),
        ),
    )


def _find_matches(text: Column, pattern: str) -> Column:
    """Return each match's ``value`` and ``end`` offset, a prefix sum of gap and match lengths."""

    def add_end_offsets(values: Column) -> Column:
        gaps = F.slice(split(text, pattern), 1, size(values))
        lengths = zip_with(gaps, values, lambda gap, value: length(gap) + length(value))
        matches = zip_with(
            values,
            _prefix_sums(lengths),
            lambda value, end: struct(value.alias("value"), end.alias("end")),
        )
        return when(size(values) > 0, matches).otherwise(array())

    return let(regexp_extract_all(text, lit(pattern), 0), add_end_offsets)


def _prefix_sums(numbers: Column) -> Column:
    """Compute prefix sums by doubling, since appending to an array would take quadratic time."""

    def add_shifted(sums: Column, power: Column) -> Column:
        distance = F.pow(lit(2), power).cast("int")
        return transform(
            sums, lambda n, i: n + coalesce(get(sums, i - distance), lit(0))
        )

    def scan(values: Column) -> Column:
        powers = sequence(lit(0), log2(size(values)).cast("int"))
        return aggregate(powers, values, add_shifted)

    return let(numbers, scan)
