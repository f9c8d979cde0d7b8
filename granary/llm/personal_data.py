"""Detect personal data (PII) using anchor expansion.

A single Aho-Corasick pass over the text finds the *anchors*: at-signs, URL schemes, digits and keywords. Parsers run
only at those positions, expanding each anchor to the boundaries of an address or number and validating the result.
Text without anchors costs one automaton step per character, and no shuffle is needed.
"""

import re
import string
from collections import defaultdict
from collections.abc import Callable, Sequence
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when

from granary.llm.batches import make_text_udf
from granary.llm.corpus import sanitized_text
from granary.llm.spans import SPANS_SCHEMA, SPANS_ARROW_TYPE, replace_spans


class Candidate(NamedTuple):
    """A span parsed from an anchor. Invalid candidates are dropped, and the parser does not retry their text."""

    start: int
    end: int
    is_valid: bool


# Parser arguments: ASCII-lowercased text, anchor start, anchor end, and the leftmost allowed offset (``reach``).
Parser = Callable[[str, int, int, int], Candidate | None]

_LOCAL_PART_CHARACTERS = frozenset(string.ascii_lowercase + string.digits + "._%+-")
_DOMAIN = re.compile(r"[a-z0-9-]++(?:\.[a-z0-9-]++)+")
_OBFUSCATED_DOMAIN = re.compile(
    r" ?[a-z0-9-]++(?:(?:\.| ?[\[(]dot[\])] ?)[a-z0-9-]++)+"
)
_STREET_NUMBER_AND_NAME = re.compile(
    r"(?<![\w.,/-])[0-9]{1,5}[a-z]?,? (?:(?:[^\W\d_]+\.?|[0-9]+(?:st|nd|rd|th)) ){1,3}\Z"
)
_MAX_STREET_NAME_LENGTH = 80
_NUMBER_PREFIX = r"(?: (?:number|no\.?|nr\.?|id))?(?: is)?[ :#=]{1,4}"


def _extract_digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def _is_ip_address(text: str) -> bool:
    octets = [octet.lstrip("0") for octet in text.split(".")]
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_card_number(text: str) -> bool:
    if len(text) < 16 or not 16 <= len(digits := _extract_digits(text)) <= 19:
        return False
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def _is_iban(text: str) -> bool:
    iban = text.replace(" ", "")
    return (
        len(iban) >= 15
        and int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97 == 1
    )


def _is_social_security_number(text: str) -> bool:
    return (
        re.fullmatch("(?!000|666|9)...(?!00)..(?!0000)....", _extract_digits(text))
        is not None
    )


def _make_digit_count_validator(
    min_digits: int, max_digits: int
) -> Callable[[str], bool]:
    return lambda text: min_digits <= len(_extract_digits(text)) <= max_digits


def _make_anchor_parser(pattern: str, is_valid: Callable[[str], bool]) -> Parser:
    """Build a parser for a value that starts with its anchor."""
    regex = re.compile(pattern)

    def parse(text: str, start: int, end: int, reach: int) -> Candidate | None:
        match = regex.match(text, start)
        return match and Candidate(*match.span(), is_valid(match[0]))

    return parse


def _make_keyword_parser(
    prefix: str, pattern: str, is_valid: Callable[[str], bool] = bool
) -> Parser:
    """Build a parser for a value that follows its anchor and ``prefix``. The anchor must start a word."""
    regex = re.compile(rf"{prefix}({pattern})(?!\w)")

    def parse(text: str, start: int, end: int, reach: int) -> Candidate | None:
        match = None if text[start - 1 : start].isalnum() else regex.match(text, end)
        return match and Candidate(*match.span(1), is_valid(match[1]))

    return parse


def _make_email_parser(domain_regex: re.Pattern, gap: str = "") -> Parser:
    """Build a parser that expands an at-sign left over the local part and right over the domain."""

    def parse(text: str, start: int, end: int, reach: int) -> Candidate | None:
        local_start = local_end = start - len(gap) * text.endswith(gap, reach, start)
        while local_start > reach and text[local_start - 1] in _LOCAL_PART_CHARACTERS:
            local_start -= 1
        match = domain_regex.match(text, end) if local_start < local_end else None
        return match and Candidate(local_start, match.end(), True)

    return parse


_parse_iban_candidate = _make_keyword_parser(
    _NUMBER_PREFIX, "[a-z]{2}[0-9]{2}(?: ?[a-z0-9]){11,30}"
)


def _parse_iban(text: str, start: int, end: int, reach: int) -> Candidate | None:
    """Parse an IBAN. Short words look like IBAN groups, so trim trailing groups until the checksum passes."""
    if candidate := _parse_iban_candidate(text, start, end, reach):
        iban = text[candidate.start : candidate.end]
        while iban and not _is_iban(iban):
            iban = iban.rpartition(" ")[0]
        return Candidate(candidate.start, candidate.start + len(iban), bool(iban))
    return None


def _parse_street_address(
    text: str, start: int, end: int, reach: int
) -> Candidate | None:
    """Expand a suffix such as "street" to include the preceding street name and house number."""
    if text[end : end + 1].isalnum():
        return None
    match = _STREET_NUMBER_AND_NAME.search(
        text, max(reach, start - _MAX_STREET_NAME_LENGTH), start
    )
    return match and Candidate(match.start(), end, True)


# Anchors and parser for each kind of PII, in span output order. Only the first digit of a number is an anchor.
DETECTORS: dict[str, tuple[Sequence[str], Parser]] = {
    "email": (["@"], _make_email_parser(_DOMAIN)),
    "ip": (
        string.digits,
        _make_anchor_parser(r"[0-9]++(?:\.[0-9]++){3}", _is_ip_address),
    ),
    "card": (
        string.digits,
        _make_anchor_parser(r"[0-9](?:[ -]?[0-9])++", _is_card_number),
    ),
    "phone": (
        ["+"],
        _make_anchor_parser(
            r"\+[0-9][ ().0-9-]+[0-9]", _make_digit_count_validator(8, 15)
        ),
    ),
    "spelled_email": (
        ["[at]", "(at)"],
        _make_email_parser(_OBFUSCATED_DOMAIN, gap=" "),
    ),
    "local_phone": (
        ["tel:", "tel.", "telephone", "phone", "mobile", "fax"],
        _make_keyword_parser(
            f"(?:{_NUMBER_PREFIX})?",
            r"\(?[0-9][ ()./0-9-]{5,22}[0-9]",
            _make_digit_count_validator(7, 15),
        ),
    ),
    "login": (
        [
            f"{scheme}://"
            for scheme in (
                "http",
                "https",
                "ftp",
                "sftp",
                "ssh",
                "mysql",
                "postgresql",
                "mongodb",
            )
        ],
        _make_keyword_parser("", r"[^\s/?#@]++(?=@[a-z0-9\[])"),
    ),
    "iban": (["iban"], _parse_iban),
    "account": (
        ["account", "acct", "konto"],
        _make_keyword_parser(
            _NUMBER_PREFIX, "[0-9][0-9-]{4,24}[0-9]", _make_digit_count_validator(6, 20)
        ),
    ),
    "ssn": (
        ["ssn", "social security"],
        _make_keyword_parser(
            _NUMBER_PREFIX,
            "[0-9]{3}[ -]?[0-9]{2}[ -]?[0-9]{4}",
            _is_social_security_number,
        ),
    ),
    "passport": (
        ["passport"],
        _make_keyword_parser(
            _NUMBER_PREFIX, "[a-z0-9]{6,9}", _make_digit_count_validator(5, 9)
        ),
    ),
    "address": (["street", "avenue", "road", "boulevard"], _parse_street_address),
}


def _build_automaton() -> ahocorasick.Automaton:
    parsers_by_anchor = defaultdict(list)
    for kind_idx, (anchors, parser) in enumerate(DETECTORS.values()):
        for anchor in anchors:
            parsers_by_anchor[anchor].append((kind_idx, parser))
    automaton = ahocorasick.Automaton()
    for anchor, indexed_parsers in parsers_by_anchor.items():
        automaton.add_word(anchor, (len(anchor), anchor.isdigit(), indexed_parsers))
    automaton.make_automaton()
    return automaton


def _scan_text(
    text: str, automaton: ahocorasick.Automaton
) -> list[tuple[str, int, int]]:
    kinds = list(DETECTORS)
    last_ends = [0] * len(DETECTORS)
    spans = []
    for last_idx, (length, is_digit, parsers) in automaton.iter(text):
        start = last_idx + 1 - length
        if is_digit and start and text[start - 1] in string.digits:
            continue
        for kind_idx, parse in parsers:
            if start >= last_ends[kind_idx] and (
                candidate := parse(text, start, last_idx + 1, last_ends[kind_idx])
            ):
                last_ends[kind_idx] = candidate.end
                if candidate.is_valid:
                    spans.append((kind_idx, candidate.start, candidate.end))
    return [(kinds[kind_idx], start, end) for kind_idx, start, end in sorted(spans)]


def personal_data_spans(text: Column) -> Column:
    """Return the PII spans in non-null text, sorted by kind (in :data:`DETECTORS` order), then start offset.

    Spans of the same kind are the leftmost non-overlapping matches. Spans of different kinds may overlap.
    """

    def scan_batch(texts: pa.Array) -> pa.Array:
        automaton = _build_automaton()
        return pa.array(
            [_scan_text(text, automaton) for text in pc.ascii_lower(texts).to_pylist()],
            SPANS_ARROW_TYPE,
        )

    return make_text_udf(scan_batch, SPANS_SCHEMA)(text)


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Return ``doc_id`` and ``spans`` for each row, including duplicates. Null or empty text yields an empty list.

    Texts are scanned in full, in linear time. Empty input yields empty output.
    """
    return docs.select("doc_id", personal_data_spans(sanitized_text()).alias("spans"))


def redact_personal_data(docs: DataFrame, replacement: str = "<{kind}>") -> DataFrame:
    """Replace every PII span in ``text``, leaving null text and all other columns unchanged."""
    redacted = replace_spans(
        sanitized_text(), personal_data_spans(sanitized_text()), replacement
    )
    return docs.withColumn("text", when(col("text").isNotNull(), redacted))
