"""Patterns that extract candidate PII spans, and the labeling functions that vote on them.

Quantifiers are possessive and anchored at the start of a run, so a very long run of letters or
digits is matched in linear time without overflowing the stack.
"""

from collections.abc import Callable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from curbline.llm.columns import let

# Well-formed matches of these kinds are always reported, regardless of the votes.
BASE_PATTERNS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
PATTERNS = BASE_PATTERNS | {
    "secret": r"(?<![\w-])(?=[A-Za-z_-]*+[0-9])[\w-]{20,}+",
    "ssn": r"[0-9](?<![0-9-]{2})[0-9]{2}-[0-9]{2}-[0-9]{4}(?![0-9-])",
    "tel": r"(?=[(0-9])(?<![0-9+(][ .-]?)\(?[0-9]{3}[).-] ?[0-9]{3}[.-][0-9]{4}(?![0-9])",
    "mailbox": r"(?<![\w.])[\w.]++ ?[\[(]at[\])] ?[\w-]++(?:(?: ?[\[(]dot[\])] ?|\.)[\w-]++)++",
    "name": r"\p{Lu}(?<!\p{L}.)\p{Ll}++ \p{Lu}\p{Ll}++(?! \p{Lu}\p{Ll})",
    "address": r"[0-9](?<![0-9]{2})[0-9]{0,4}(?: \p{Lu}\p{Ll}++){2,3}",
}
KINDS = list(PATTERNS)
MIN_CARD_DIGITS = 14

# Gazetteers: common given and family names, street types, top-level domains, file extensions,
# card issuer prefixes, country calling codes and well-known access token prefixes.
GIVEN_NAMES = """ahmed alice ana andrea anna antonio barbara carlos carmen charles chen daniel david
    elena elizabeth emma fatima francisco hans james jane jean jennifer jessica john jose joseph
    juan julia karen klaus laura linda luis maria marie mark mary michael mohammed nicolas patricia
    paul peter pierre priya richard robert sarah sofia sophie susan thomas ursula wei william"""
FAMILY_NAMES = """ali anderson becker bernard brown davis dubois fernandez fischer garcia gonzalez
    hernandez jackson johnson jones khan kim kumar lee li lopez martin martinez meyer miller moore
    moreau müller nguyen patel perez rodriguez rossi sanchez schmidt schneider silva singh smith
    taylor wagner wang weber williams wilson zhang"""
STREET_TYPES = (
    "avenue ave boulevard blvd court drive lane place road rd square street st way"
)
DOMAINS = "au br ca ch cn co com de edu es eu fr gov in info io it jp me mx net nl org ru uk us"
EXTENSIONS = "css gif html jpeg jpg js pdf png svg webp"
PREFIXES = {
    "card": r"^(?:2[2-7]|3[04-8]|4|5[1-5]|6[025])",
    "phone": r"^\+(?:1|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|7|8[1246]|9[0-58])",
    "secret": r"^(?:AIza|AKIA|gh[oprsu]_|glpat-|sk[-_]|xox[abp]-)",
}

# Context keywords just before a span: CUES suggest a kind of PII, NEGATIVE_CUES a false positive.
CUES = {
    "email": "contact|e-?mail|mailto|write to",
    "ip": "address|client|host|ip|server",
    "card": "amex|card|carte|credit|karte|mastercard|tarjeta|visa",
    "phone": "call|fax|mobile|phone|tel|telefon",
    "secret": "api_?key|bearer|key|passw(?:or)?d|secret|token",
    "ssn": "social security|ssn",
    "tel": "call|fax|mobile|phone|tel|telefon",
    "mailbox": "contact|e-?mail|write to",
    "name": "author|dear|dr|frau|herr|mr|mrs|ms|name|prof|signed",
    "address": "address|lives at|ship to",
}
NEGATIVE_CUES = (
    "build|checksum|commit|invoice|isbn|md5|order|release|serial|sha-?[0-9]*|version"
)

FORMAT_PATTERNS = {
    "email": r"^[a-z][a-z0-9._]*+@[a-z0-9.-]++$",
    "ip": r"^[1-9][0-9]{1,2}\.",
    "card": r"^[0-9]{4}([ -])[0-9]{4}\1[0-9]{4}\1[0-9]{4}$",
    "phone": r"^\+[0-9]{1,3}[ .-]",
    "secret": r"^(?=.*[a-z])(?=.*[A-Z])[^_-]{24}|^[0-9a-f]{32,}$",
    "tel": r"^\([0-9]{3}\) |^[0-9]{3}-[0-9]{3}-",
}
PLACEHOLDER = (
    r"(?i)([0-9x])\1{6}|1234567|^(?:0|127)\.0\.0\.|changeme|dummy|placeholder|\bdoe$"
)
OCTET = r"0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"


def is_well_formed(span: Column) -> Column:
    """Return whether a candidate passes validation for its kind, or null if it has no checks."""
    value = span["value"]
    digits = F.regexp_replace(value, "[^0-9]", "")
    checks = {
        "email": F.lit(True),
        "ip": value.rlike(rf"^(?>{OCTET}\.){{3}}{OCTET}$"),
        "card": F.length(digits).between(MIN_CARD_DIGITS, 19) & _passes_luhn(digits),
        "phone": F.length(digits).between(10, 15),
        "secret": F.regexp_count(value, F.lit("[0-9][A-Za-z]")) >= 2,
        "ssn": ~value.rlike("^(?:000|666|9)|-00-|0000$"),
        "tel": value.rlike(r"^\(?[2-9]"),
        "mailbox": F.lit(True),
    }
    return _by_kind(span, checks)


def shape(span: Column) -> list[Column]:
    """Return additional classifier features that no labeler covers."""
    value = span["value"]
    return [
        F.length(value) > 24,
        value.contains(" "),
        span["before"].rlike(r"(?:^|\n|\. )\z"),
    ]


def _passes_luhn(digits: Column) -> Column:
    def weight_digit(digit: Column, position: Column) -> Column:
        value = digit.cast("int") * (position % 2 + 1)
        return F.when(value > 9, value - 9).otherwise(value)

    values = F.transform(
        F.regexp_extract_all(F.reverse(digits), F.lit("."), 0), weight_digit
    )
    return F.aggregate(values, F.lit(0), lambda total, value: total + value) % 10 == 0


def _by_kind(span: Column, values: Mapping[str, Column]) -> Column:
    return F.coalesce(
        *(F.when(span["kind"] == KINDS.index(k), v) for k, v in values.items())
    )


def _in_gazetteer(value: Column, gazetteer: str) -> Column:
    return F.lower(value).isin(gazetteer.split())


def _follows_cue(span: Column, cues: str) -> Column:
    return span["before"].rlike(
        rf"(?i)(?<!\p{{L}})(?:{cues})(?: is| no| number)?\P{{L}}{{0,6}}\z"
    )


def _vote(in_favour: Column | None = None, against: Column | None = None) -> Column:
    positive, negative = (
        F.lit(False) if cond is None else cond for cond in (in_favour, against)
    )
    return F.when(positive, 1).when(negative, -1).otherwise(0)


def _label_by_validity(span: Column) -> Column:
    return let(is_well_formed(span), lambda is_valid: _vote(is_valid, ~is_valid))


def _label_by_format(span: Column) -> Column:
    return _vote(
        _by_kind(
            span,
            {k: span["value"].rlike(regex) for k, regex in FORMAT_PATTERNS.items()},
        )
    )


def _label_by_placeholder(span: Column) -> Column:
    return _vote(against=span["value"].rlike(PLACEHOLDER))


def _label_by_prefix(span: Column) -> Column:
    return _vote(
        _by_kind(span, {k: span["value"].rlike(regex) for k, regex in PREFIXES.items()})
    )


def _label_by_first_word(span: Column) -> Column:
    is_given_name = _by_kind(
        span,
        {"name": _in_gazetteer(F.substring_index(span["value"], " ", 1), GIVEN_NAMES)},
    )
    return _vote(is_given_name, ~is_given_name)


def _label_by_last_word(span: Column) -> Column:
    def vote(word: Column) -> Column:
        is_tld = _in_gazetteer(word, DOMAINS)
        is_street = _in_gazetteer(word, STREET_TYPES)
        in_favour = {
            "email": is_tld,
            "mailbox": is_tld,
            "name": _in_gazetteer(word, FAMILY_NAMES),
        }
        against = {"email": _in_gazetteer(word, EXTENSIONS), "address": ~is_street}
        return _vote(
            _by_kind(span, in_favour | {"address": is_street}), _by_kind(span, against)
        )

    return let(
        F.regexp_extract(F.right(span["value"], F.lit(20)), r"\p{L}*+$", 0), vote
    )


def _label_by_cue(span: Column) -> Column:
    """Vote for spans that follow a cue, and otherwise against numbers that fail validation."""
    cue_matches = {kind: _follows_cue(span, cues) for kind, cues in CUES.items()}
    is_invalid_number = ~span["value"].rlike("[A-Za-z]") & ~is_well_formed(span)
    return _vote(_by_kind(span, cue_matches), is_invalid_number)


def _label_by_negative_cue(span: Column) -> Column:
    return _vote(against=_follows_cue(span, NEGATIVE_CUES))


def _label_by_word_boundary(span: Column) -> Column:
    return _vote(
        against=span["before"].rlike(r"[\p{L}_/]\z") | span["after"].rlike(r"[\p{L}_/]")
    )


# Each labeler returns 1 for PII, -1 for non-PII, or 0 to abstain.
LABELERS: dict[str, Callable[[Column], Column]] = {
    "regex: checks": _label_by_validity,
    "regex: layout": _label_by_format,
    "regex: placeholder": _label_by_placeholder,
    "gazetteer: prefix": _label_by_prefix,
    "gazetteer: first word": _label_by_first_word,
    "gazetteer: last word": _label_by_last_word,
    "context: cue": _label_by_cue,
    "context: counter cue": _label_by_negative_cue,
    "context: glued": _label_by_word_boundary,
}
