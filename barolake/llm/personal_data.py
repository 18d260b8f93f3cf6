"""Detect and redact PII with built-in Spark functions; no Python runs on the executors.

A regex finds candidate spans, a validator confirms them, and context keywords adjust their score.
All operations are row-local, so there is no shuffle, and runtime is close to linear in the text
length regardless of the number of spans.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barolake.llm.corpus import text_or_empty

MIN_SCORE = 0.5

_CONTEXT_BEFORE, _CONTEXT_AFTER = 40, 20
_CUE_BONUS, _DOUBT_PENALTY = 0.35, 0.2
# Context keywords suggesting that a nearby number or address is not PII.
_NEGATIVE_CUES = (
    "example|sample|dummy|test|version|build|isbn|order|invoice|serial|tracking"
)
_SPANS_SCHEMA = "array<struct<kind: string, start: int, end: int, score: double>>"


def passes_luhn(digits: Column) -> Column:
    """Return whether the digits pass the Luhn checksum used by payment cards."""

    def apply_weight(digit: Column, index: Column) -> Column:
        return F.when(index % 2 == 0, digit).otherwise(
            F.translate(digit, "123456789", "246813579")
        )

    weighted = F.transform(F.split(F.reverse(digits), ""), apply_weight)
    return (
        F.aggregate(weighted, F.lit(0), lambda total, digit: total + digit.cast("int"))
        % 10
        == 0
    )


def passes_mod_97(iban: Column) -> Column:
    """Return whether an IBAN equals 1 mod 97 after moving its first four characters to the end."""

    def update_remainder(remainder: Column, character: Column) -> Column:
        value = F.conv(character, 36, 10).cast("int")
        return (remainder * F.when(value < 10, 10).otherwise(100) + value) % 97

    rotated = F.regexp_replace(F.replace(iban, F.lit(" ")), "^(.{4})(.*)", "$2$1")
    return F.aggregate(F.split(rotated, ""), F.lit(0), update_remainder) == 1


def _extract_digits(found: Column) -> Column:
    return F.regexp_replace(found, "[^0-9]", "")


def _make_digit_count_validator(
    min_digits: int, max_digits: int
) -> Callable[[Column], Column]:
    return lambda found: F.length(_extract_digits(found)).between(
        min_digits, max_digits
    )


def _make_card_validator(
    min_digits: int, max_digits: int
) -> Callable[[Column], Column]:
    return lambda found: _make_digit_count_validator(min_digits, max_digits)(
        found
    ) & passes_luhn(_extract_digits(found))


def _is_ipv4(found: Column) -> Column:
    octets = F.split(found, r"\.")
    return F.forall(
        octets, lambda octet: F.coalesce(octet.try_cast("int") <= 255, F.lit(False))
    )


def _is_ipv6(found: Column) -> Column:
    n_groups = F.regexp_count(found, F.lit("[^:]+"))
    is_compressed = found.rlike("^[^:]+(:[^:]+)*::[^:]+(:[^:]+)*$") & n_groups.between(
        3, 7
    )
    return is_compressed | (n_groups == 8)


def _is_valid_ssn(found: Column) -> Column:
    return ~found.rlike("^(000|666|9)|-00-|-0000$")


@dataclass(frozen=True)
class PiiDetector:
    """Detection rules for one kind of PII.

    Candidates are the leftmost non-overlapping matches of ``pattern``. A match that fails
    ``is_valid`` is dropped without retrying its substrings. ``score`` is the base confidence, which
    increases if one of the ``cues`` (a lowercase regex alternation) appears nearby. Every match
    must contain a character from ``needs``, a prefilter that is much faster than the regex.
    """

    kind: str
    pattern: str
    is_valid: Callable[[Column], Column]
    score: float
    cues: str
    needs: str = "0123456789"


_CARD_CUES = "card|visa|mastercard|amex|credit|debit|karte|kreditkarte|carte|tarjeta"
_PHONE_CUES = "phone|telephone|tel|call|mobile|fax|telefon|téléphone|teléfono|móvil"
_IP_CUES = "ip|ipv4|ipv6|address|host|client|login"

# Quantifiers are possessive and matches begin only at the start of a run, so long runs of digits
# or letters do not overflow the stack or get rescanned from every position.
# These kinds are distinctive enough that context never lowers a valid match below ``MIN_SCORE``.
HIGH_CONFIDENCE_DETECTORS = (
    PiiDetector(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda found: F.lit(True),
        0.85,
        "mail|email|contact|courriel|correo",
        needs="@",
    ),
    PiiDetector(
        "ip", r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}", _is_ipv4, 0.75, _IP_CUES
    ),
    PiiDetector(
        "card", r"[0-9](?:[ -]?+[0-9])++", _make_card_validator(16, 19), 0.8, _CARD_CUES
    ),
    PiiDetector(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        _make_digit_count_validator(8, 15),
        0.75,
        _PHONE_CUES,
        needs="+",
    ),
)
# These match unless the context is negative; those with a base score below ``MIN_SCORE`` need a cue.
HEURISTIC_DETECTORS = (
    PiiDetector(
        "iban",
        r"\b[A-Z]{2}[0-9]{2}(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: [A-Z0-9]{1,3})?)\b",
        passes_mod_97,
        0.65,
        "iban|account|bank|konto|compte|cuenta",
    ),
    PiiDetector(
        "ipv6",
        r"(?<![\w:])\p{XDigit}{1,4}+(?:::?+\p{XDigit}{1,4}+){2,7}+(?!\w|:\w)",
        _is_ipv6,
        0.6,
        _IP_CUES,
        needs=":",
    ),
    PiiDetector(
        "short_card",
        r"[3-6](?<![\w+].)(?<![0-9][ -].)(?:[ -]?+[0-9])++",
        _make_card_validator(13, 15),
        0.3,
        _CARD_CUES,
    ),
    PiiDetector(
        "local_phone",
        r"(?=[(0-9])(?<![\w+.-])(?<![0-9] )(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}\b",
        _make_digit_count_validator(10, 10),
        0.3,
        _PHONE_CUES,
    ),
    PiiDetector(
        "ssn",
        r"[0-9](?<![\w-].)[0-9]{2}-[0-9]{2}-[0-9]{4}(?![\w-])",
        _is_valid_ssn,
        0.3,
        "ssn|social security",
        needs="-",
    ),
)
DETECTORS = HIGH_CONFIDENCE_DETECTORS + HEURISTIC_DETECTORS


def find_spans(
    text: Column,
    detectors: Sequence[PiiDetector] = DETECTORS,
    min_score: float = MIN_SCORE,
) -> Column:
    """Return spans (``kind``, ``start``, ``end``, ``score``) ordered by detector, then by start.

    Offsets are zero-based code points, and the end is exclusive. Spans of different kinds may
    overlap. ``min_score`` is inclusive. Null or empty text returns an empty array.
    """
    text, empty_spans = text_or_empty(text), F.array().cast(_SPANS_SCHEMA)
    spans_by_detector = [
        F.when(
            _contains_any(text, detector.needs), _find_detector_spans(text, detector)
        ).otherwise(empty_spans)
        for detector in detectors
    ]
    return F.filter(
        F.concat(*spans_by_detector), lambda span: span["score"] >= min_score
    )


def redact(text: Column, spans: Column) -> Column:
    """Replace each span with a placeholder for its kind, such as ``[EMAIL]``.

    Overlapping spans are merged and take the label of the earliest span, or the longest on a tie.
    Text without spans, including null, is returned unchanged.
    """

    def sort_key(span: Column) -> Column:
        return F.struct(
            span["start"].alias("start"),
            (-span["end"]).alias("longest_first"),
            span["end"].alias("end"),
            span["kind"].alias("kind"),
        )

    def replace_spans(sorted_spans: Column) -> Column:
        # UTF-32 is fixed-width, so the text can be sliced without scanning from the start.
        bindings = (
            F.encode(text, "UTF-32"),
            _prefix_scan(sorted_spans["end"], F.greatest),
        )
        redacted = _let(
            bindings,
            lambda utf32_text, max_ends: _concat_uncovered_text(
                utf32_text, sorted_spans, max_ends
            ),
        )
        return F.when(F.size(sorted_spans) > 0, redacted).otherwise(text)

    return _let([F.sort_array(F.transform(spans, sort_key))], replace_spans)


def find_personal_data(
    docs: DataFrame,
    detectors: Sequence[PiiDetector] = DETECTORS,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Return ``doc_id``, the PII ``spans`` and the ``redacted`` text for each row of ``docs``.

    Texts are never truncated. Null text has no spans and stays null. Rows with null or duplicate
    ids are preserved, other columns are ignored, and empty input produces empty output.
    """
    text = F.col("text").cast("string")
    # A generator stops the optimizer from inlining the search into every column that references it.
    spans = F.explode(F.array(find_spans(text, detectors, min_score))).alias("spans")
    spans_df = docs.select("doc_id", "text", spans)
    return spans_df.select(
        "doc_id", "spans", redact(text, F.col("spans")).alias("redacted")
    )


def _contains_any(text: Column, characters: str) -> Column:
    found = F.lit(False)
    for character in characters:
        found |= text.contains(character)
    return found


def _find_detector_spans(text: Column, detector: PiiDetector) -> Column:
    """Find one detector's spans. Spark returns no match offsets, so derive them from the gaps."""

    def build_spans(matches: Column, gaps: Column) -> Column:
        def build_span(end: Column, i: Column) -> Column:
            before = F.right(gaps[i], F.lit(_CONTEXT_BEFORE))
            after = F.left(gaps[i + 1], F.lit(_CONTEXT_AFTER))
            fields = F.struct(
                F.lit(detector.kind).alias("kind"),
                (end - F.length(matches[i])).alias("start"),
                end.alias("end"),
                _score_match(detector, F.concat_ws(" ", before, after)).alias("score"),
            )
            return F.when(detector.is_valid(matches[i]), fields)

        offset_deltas = F.transform(
            matches, lambda found, i: F.length(gaps[i]) + F.length(found)
        )
        spans = F.transform(_prefix_scan(offset_deltas, lambda a, b: a + b), build_span)
        return F.filter(spans, lambda span: span.isNotNull())

    matches = F.regexp_extract_all(text, F.lit(detector.pattern), 0)
    return _let([matches, F.split(text, detector.pattern)], build_spans)


def _score_match(detector: PiiDetector, context: Column) -> Column:
    def has_cue(cues: str) -> Column:
        return context.rlike(rf"(?iu)(?<!\p{{L}})(?:{cues})(?!\p{{L}})").cast("int")

    adjustment = _CUE_BONUS * has_cue(detector.cues) - _DOUBT_PENALTY * has_cue(
        _NEGATIVE_CUES
    )
    return F.round(F.least(detector.score + adjustment, F.lit(1.0)), 6)


def _concat_uncovered_text(
    utf32_text: Column, spans: Column, max_ends: Column
) -> Column:
    """Join the text outside spans with their labels. ``max_ends`` is the running maximum end."""

    def slice_text(start: Column, end: Column) -> Column:
        # The decoder strips one byte-order mark, so prepend one to avoid losing a real character.
        chunk = F.substring(utf32_text, 4 * start + 1, 4 * (end - start))
        return F.decode(F.concat(F.unhex(F.lit("0000FEFF")), chunk), "UTF-32")

    def render_segment(span: Column, i: Column) -> Column:
        prev_end = F.coalesce(F.get(max_ends, i - 1), F.lit(0))
        label = F.concat(F.lit("["), F.upper(span["kind"]), F.lit("]"))
        return F.when(
            span["start"] >= prev_end,
            F.concat(slice_text(prev_end, span["start"]), label),
        )

    suffix = slice_text(
        F.element_at(max_ends, -1), (F.length(utf32_text) / 4).cast("int")
    )
    return F.concat(F.array_join(F.transform(spans, render_segment), ""), suffix)


def _prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an array's inclusive prefix scan (running sums or maxima) in O(log n) passes."""

    def scan_step(acc: Column, level: Column) -> Column:
        stride = F.pow(2, level).cast("int")
        return F.transform(
            acc,
            lambda x, i: F.when(i >= stride, combine(acc[i - stride], x)).otherwise(x),
        )

    def scan(initial: Column) -> Column:
        levels = F.sequence(F.lit(0), F.length(F.bin(F.size(initial))) - 1)
        return F.aggregate(levels, initial, scan_step)

    return _let([values.cast("array<int>")], scan)


def _let(values: Sequence[Column], body: Callable[..., Column]) -> Column:
    """Return ``body(*values)``, evaluating each value once no matter how often it is referenced."""
    bound = F.array(F.struct(*(value.alias(f"v{i}") for i, value in enumerate(values))))
    return F.transform(
        bound, lambda row: body(*(row[f"v{i}"] for i in range(len(values))))
    )[0]
