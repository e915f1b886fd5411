"""Detect and mask personally identifiable information (PII) by parsing around anchor matches.

A single Aho-Corasick pass finds the anchors: at-signs, plus signs, digits, URL schemes and keywords.
At each anchor, a small parser finds the candidate's boundaries and validates it. Parsers never rescan
input they have consumed, so the runtime is linear in the text length for any input.

Detected by format: ``email``, ``ip`` (IPv4), ``card`` (12 to 19 digits that pass the Luhn check) and
``phone`` (a plus sign and 9 to 15 digits). Detected by preceding context: ``login`` (the username and
password in a URL), ``local_phone``, ``iban``, ``account`` and ``secret``.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import cache
from string import ascii_lowercase, digits

import ahocorasick
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.llm.batches import apply_text_udf, sanitize_text

Span = tuple[str, int, int]
# A parser takes the text, the anchor's start and end offsets, and the end offset of its previous candidate.
# It returns the start and end of the consumed span, and whether that span is a valid match.
Candidate = tuple[int, int, bool]
Parser = Callable[[str, int, int, int], Candidate]

_DIGITS = frozenset(digits)
_ALPHANUMERIC = _DIGITS | frozenset(ascii_lowercase)
_EMAIL_LOCAL_CHARS = _ALPHANUMERIC | frozenset("._%+-")
_DOMAIN_LABEL_CHARS = _ALPHANUMERIC | frozenset("-")
_PHONE_CHARS = _DIGITS | frozenset(" ().-")
_USER_INFO_CHARS = _ALPHANUMERIC | frozenset("-._~%!$&*+=:")
_SECRET_CHARS = _ALPHANUMERIC | frozenset("-_+/=.~!@#$%^&*")
_QUOTES_AND_SPACES = frozenset("\"' ")
_KEYWORD_SEPARATORS = _QUOTES_AND_SPACES | frozenset(":=#.")


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Add a ``spans`` column with each PII match's ``kind``, ``start`` and exclusive ``end``, in code points.

    Spans are sorted by start, then by ``PII_KINDS`` order. Only spans of different kinds can overlap.
    Null or empty text has no spans. Rows are processed independently, without a shuffle.
    """

    def detect_batch(texts: pa.Array) -> pa.Array:
        arrow_type = pa.list_(
            pa.struct(
                [("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]
            )
        )
        return pa.array(detect_pii_spans(texts), arrow_type)

    data_type = "array<struct<kind string, start int, end int>>"
    return docs.withColumn(
        "spans",
        apply_text_udf(docs.sparkSession, detect_batch, data_type, sanitize_text()),
    )


def mask_personal_data(docs: DataFrame) -> DataFrame:
    """Replace each PII match in ``text`` with a placeholder for its kind, such as ``<EMAIL>``.

    Overlapping matches are merged and use the first match's kind. Null text stays null.
    """

    def mask_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            map(_mask_spans, texts.to_pylist(), detect_pii_spans(texts)), pa.string()
        )

    masked = apply_text_udf(docs.sparkSession, mask_batch, "string", sanitize_text())
    return docs.withColumn("text", F.when(F.col("text").isNotNull(), masked))


def detect_pii_spans(texts: pa.Array) -> list[list[Span]]:
    return [_scan_text(text) for text in pc.ascii_lower(texts).to_pylist()]


def _scan_text(text: str) -> list[Span]:
    consumed = [0] * len(_DETECTORS)
    matches = []
    for last, (length, detector_indices) in _build_anchor_automaton().iter(text):
        anchor = last + 1 - length
        for index in detector_indices:
            if anchor >= consumed[index]:
                start, consumed[index], is_valid = _DETECTORS[index].parse(
                    text, anchor, last + 1, consumed[index]
                )
                if is_valid:
                    matches.append((start, index, consumed[index]))
    return [(PII_KINDS[index], start, end) for start, index, end in sorted(matches)]


def _mask_spans(text: str, spans: list[Span]) -> str:
    parts, cursor = [], 0
    for kind, start, end in spans:
        if start >= cursor:
            parts += [text[cursor:start], f"<{kind.upper()}>"]
        cursor = max(cursor, end)
    return "".join(parts) + text[cursor:]


def _skip_chars(text: str, position: int, allowed: frozenset[str]) -> int:
    size = len(text)
    while position < size and text[position] in allowed:
        position += 1
    return position


def _scan_groups(
    text: str, start: int, allowed: frozenset[str], separators: str, most: int = -1
) -> tuple[int, int]:
    """Scan groups of allowed characters delimited by single separators. Return the end offset and group count."""
    end, count = start, 0
    while count != most and (group_end := _skip_chars(text, start, allowed)) > start:
        end = group_end
        count = count + 1
        start = group_end + 1
        if end == len(text) or text[end] not in separators:
            break
    return end, count


def _extract_digits(text: str) -> list[int]:
    return [int(character) for character in text if character in _DIGITS]


def _is_word_start(text: str, position: int) -> bool:
    return position == 0 or not text[position - 1].isalnum()


def _read_phone_number(text: str, start: int) -> str:
    return text[start : _skip_chars(text, start, _PHONE_CHARS)].rstrip(" ().-")


def _parse_email(text: str, anchor: int, after: int, consumed: int) -> Candidate:
    start = anchor
    while start > consumed and text[start - 1] in _EMAIL_LOCAL_CHARS:
        start -= 1
    end, n_labels = _scan_groups(text, after, _DOMAIN_LABEL_CHARS, ".")
    return (
        (start, end, True)
        if start < anchor and n_labels > 1
        else (anchor, after, False)
    )


def _parse_ip(text: str, anchor: int, _after: int, _consumed: int) -> Candidate:
    end, n_octets = _scan_groups(text, anchor, _DIGITS, ".", most=4)
    octets = (octet.lstrip("0").zfill(3) for octet in text[anchor:end].split("."))
    return (
        anchor,
        end,
        n_octets == 4 and all(len(octet) == 3 and octet <= "255" for octet in octets),
    )


def _parse_card(text: str, anchor: int, _after: int, _consumed: int) -> Candidate:
    end, n_groups = _scan_groups(text, anchor, _DIGITS, " -")
    if not 12 <= end - anchor - (n_groups - 1) <= 19:
        return anchor, end, False
    card_digits = _extract_digits(text[anchor:end])
    luhn_sum = sum(card_digits[-1::-2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in card_digits[-2::-2]
    )
    return anchor, end, luhn_sum % 10 == 0


def _parse_phone(text: str, anchor: int, after: int, _consumed: int) -> Candidate:
    number = _read_phone_number(text, after)
    return (
        anchor,
        after + len(number),
        number[:1] in _DIGITS and 9 <= len(_extract_digits(number)) <= 15,
    )


def _parse_url_credentials(
    text: str, _anchor: int, after: int, _consumed: int
) -> Candidate:
    end = _skip_chars(text, after, _USER_INFO_CHARS)
    return (
        (after, end, True)
        if end > after and text.startswith("@", end)
        else (after, after, False)
    )


def _parse_local_phone(text: str, anchor: int, after: int, _consumed: int) -> Candidate:
    start = _skip_chars(text, after, _KEYWORD_SEPARATORS)
    number = _read_phone_number(text, start)
    return (
        start,
        start + len(number),
        _is_word_start(text, anchor) and 7 <= len(_extract_digits(number)) <= 15,
    )


def _parse_iban(text: str, anchor: int, after: int, _consumed: int) -> Candidate:
    """Parse an IBAN group by group until the checksum passes, since trailing words look like more groups."""
    start = end = _skip_chars(text, after, _KEYWORD_SEPARATORS)
    lookahead = text[start : start + 64]
    iban = ""
    for group in lookahead[: _scan_groups(lookahead, 0, _ALPHANUMERIC, " ")[0]].split():
        end, iban = end + bool(iban) + len(group), iban + group
        if 15 <= len(iban) <= 34 and iban[:2].isalpha() and iban[2:4].isdigit():
            if (
                int(
                    "".join(
                        str(int(character, 36)) for character in iban[4:] + iban[:4]
                    )
                )
                % 97
                == 1
            ):
                return start, end, _is_word_start(text, anchor)
    return anchor, after, False


def _parse_account(text: str, anchor: int, after: int, _consumed: int) -> Candidate:
    start = _skip_chars(text, after, _KEYWORD_SEPARATORS)
    end, _ = _scan_groups(text, start, _DIGITS, " -")
    return (
        start,
        end,
        _is_word_start(text, anchor)
        and 6 <= len(_extract_digits(text[start:end])) <= 20,
    )


def _parse_secret(text: str, anchor: int, after: int, _consumed: int) -> Candidate:
    """Parse an assigned value, requiring at least 8 characters and a digit to exclude prose after a colon."""
    operator_pos = _skip_chars(text, after, _QUOTES_AND_SPACES)
    if not text.startswith(("=", ":"), operator_pos):
        return anchor, after, False
    start = _skip_chars(text, operator_pos + 1, _QUOTES_AND_SPACES)
    value = text[start : _skip_chars(text, start, _SECRET_CHARS)].rstrip(".")
    return start, start + len(value), len(value) >= 8 and not _DIGITS.isdisjoint(value)


@dataclass(frozen=True)
class _Detector:
    kind: str
    anchors: tuple[str, ...]
    parse: Parser


_DETECTORS = (
    _Detector("email", ("@",), _parse_email),
    _Detector("ip", tuple(digits), _parse_ip),
    _Detector("card", tuple(digits), _parse_card),
    _Detector("phone", ("+",), _parse_phone),
    _Detector("login", ("://",), _parse_url_credentials),
    _Detector(
        "local_phone",
        ("tel:", "tel.", "phone", "telephone", "mobile:", "fax"),
        _parse_local_phone,
    ),
    _Detector("iban", ("iban",), _parse_iban),
    _Detector(
        "account",
        ("account number", "account no", "account #", "account:", "acct"),
        _parse_account,
    ),
    _Detector(
        "secret",
        ("password", "passwd", "secret", "token", "api_key", "apikey", "access_key"),
        _parse_secret,
    ),
)
PII_KINDS = tuple(detector.kind for detector in _DETECTORS)


@cache
def _build_anchor_automaton() -> ahocorasick.Automaton:
    """Build an automaton that maps each anchor to its length and the indices of the detectors it triggers."""
    automaton = ahocorasick.Automaton()
    for anchor in {anchor for detector in _DETECTORS for anchor in detector.anchors}:
        detector_indices = [
            index
            for index, detector in enumerate(_DETECTORS)
            if anchor in detector.anchors
        ]
        automaton.add_word(anchor, (len(anchor), detector_indices))
    automaton.make_automaton()
    return automaton
