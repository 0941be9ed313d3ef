"""High-recall PII candidate generation and per-span feature extraction, implemented entirely in SQL."""

from __future__ import annotations

from typing import NamedTuple

from foldsmith.functions.sql import array_expr, literal, struct_expr
from foldsmith.llm.expressions import exclusive_scan, let

PII_TYPES = ("email", "ip", "card", "phone", "ssn", "iban")

# Number of characters on each side of a span used for context features.
_CONTEXT_CHARS = 40


class CandidateGenerator(NamedTuple):
    """Generates the leftmost non-overlapping matches of a pattern in texts that pass the ``needs`` prefilter.

    A match of a ``strict`` pattern that also passes validation for its PII type is always treated as PII.
    """

    kind: str
    pattern: str
    needs: str
    strict: bool = False


_OBFUSCATED_AT_PATTERN = r"(?: ?[\[({<](?:at|AT)[\])}>] ?| AT | @ )"
_DOT_PATTERN = r"(?: ?[\[({<](?:dot|DOT)[\])}>] ?| (?:dot|DOT) |\.)"

# Lookbehinds and possessive quantifiers keep matching linear and avoid stack overflows on very long character runs.
CANDIDATE_GENERATORS = (
    CandidateGenerator(
        "email",
        r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        "has.at",
        True,
    ),
    CandidateGenerator(
        "ip", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", "has.digit", True
    ),
    CandidateGenerator("card", r"[0-9](?:[ -]?[0-9])++", "has.digit", True),
    CandidateGenerator("phone", r"\+[0-9][ ().0-9-]+[0-9]", "has.digit", True),
    CandidateGenerator(
        "email",
        rf"(?<![\w.%+-])[\w.%+-]{{1,64}}+{_OBFUSCATED_AT_PATTERN}[\w-]{{1,63}}+(?:{_DOT_PATTERN}[\w-]{{1,63}}+){{1,5}}",
        "has.spelt_at",
    ),
    CandidateGenerator(
        "ip",
        r"(?<![\w:])(?:\p{XDigit}{0,4}+:){2,7}+\p{XDigit}{1,4}+(?!\w)",
        "has.colon",
    ),
    CandidateGenerator(
        "card",
        r"(?<![0-9])[0-9]{4}([ .-]?)(?:[0-9]{4}\1[0-9]{4}\1[0-9]{1,7}|[0-9]{6}\1[0-9]{4,5})(?![0-9])",
        "has.digit",
    ),
    CandidateGenerator(
        "phone",
        r"(?<![\w+])(?:\+[0-9]{1,3}[ .-]?)?(?:\([0-9]{2,5}\) ?|[0-9]{2,5}[ ./-]?)"
        r"(?:[0-9]{3,4}[ .-]?[0-9]{3,4}|[0-9]{2}(?:[ .][0-9]{2}){3})(?!\w)",
        "has.digit",
    ),
    CandidateGenerator(
        "ssn", r"(?<![\w-])[0-9]{3}([ -]?)[0-9]{2}\1[0-9]{4}(?![\w-])", "has.digit"
    ),
    CandidateGenerator(
        "iban",
        r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b",
        "has.digit",
    ),
)

# Cheap checks on the full text that let most texts skip most patterns.
_PREFILTERS = {
    "at": "contains(whole, '@')",
    "digit": "whole RLIKE '[0-9]'",
    "colon": "contains(whole, ':')",
    "spelt_at": f"whole RLIKE {literal(r'[\[({<@]|AT ')}",
}

# Keywords that typically precede each PII type, and keywords that precede non-PII numbers.
CONTEXT_KEYWORDS = {
    "email": ("email", "e-mail", "mail", "contact", "write", "courriel", "correo"),
    "ip": ("ip", "ipv6", "address", "host", "client", "login"),
    "card": (
        "card",
        "visa",
        "mastercard",
        "amex",
        "credit",
        "payment",
        "karte",
        "carte",
        "tarjeta",
    ),
    "phone": (
        "phone",
        "tel",
        "telephone",
        "call",
        "mobile",
        "cell",
        "fax",
        "telefon",
        "téléphone",
        "teléfono",
    ),
    "ssn": ("ssn", "social security", "taxpayer"),
    "iban": ("iban", "account", "bank", "transfer", "konto", "compte", "cuenta"),
}
NON_PII_KEYWORDS = (
    "order",
    "invoice",
    "isbn",
    "version",
    "build",
    "serial",
    "tracking",
    "part",
    "ref",
    "total",
    "time",
)

_LUHN_SQL = (
    "aggregate(sequence(1, length(digits)), 0, (total, at) -> total + "
    "int(substring(if(at % 2 = 1, '0123456789', '0246813579'), int(substring(digits, -at, 1)) + 1, 1))) % 10 = 0"
)
_MOD_97_SQL = (
    "aggregate(split(replace(concat(substring(found.text, 5), left(found.text, 4)), ' '), ''), 0, (rest, sign) -> "
    "int(concat(rest, conv(sign, 36, 10))) % 97) = 1"
)
_IPV6_PATTERN = literal(r"^(?:(?:[^:]+:){7}[^:]+|(?:[^:]+:)*[^:]+::(?:[^:]+:)*[^:]+)$")

# SQL predicates that validate a span's format for each PII type.
_VALIDATION_RULES = {
    "email": "contains(found.text, '@') AND NOT contains(found.text, ' ')"
    f" OR found.text RLIKE {literal(r'\W[a-z]{2,6}$')}",
    "ip": f"if(contains(found.text, ':'), found.text RLIKE {_IPV6_PATTERN},"
    " forall(split(found.text, '[.]'), part -> coalesce(try_cast(part AS INT), 256) <= 255))",
    "card": f"if(length(digits) BETWEEN if(found.strict, 14, 13) AND 19, {_LUHN_SQL}, false)",
    "phone": "length(digits) BETWEEN 10 AND 15",
    "ssn": "digits RLIKE '^(?!000|666|9)...(?!00)..(?!0000)'",
    "iban": _MOD_97_SQL,
}


def _case_by_type_sql(sql_by_type: dict[str, str]) -> str:
    return f"CASE found.kind {' '.join(f'WHEN {PII_TYPES.index(pii_type)} THEN {sql}' for pii_type, sql in sql_by_type.items())} END"


def _preceded_by_keyword_sql(keywords: tuple[str, ...]) -> str:
    return f"found.before RLIKE {literal(rf'(?iU)\b(?:{'|'.join(keywords)})\b')}"


_FEATURES = (
    # Format features.
    "found.generator",
    "int(valid)",
    "length(found.text)",
    "length(digits)",
    "regexp_count(found.text, '[0-9A-Za-z]+')",
    "ascii(digits)",
    "length(regexp_extract(right(found.text, 8), '[0-9]*$', 0))",
    *(
        f"int(found.text RLIKE {literal(pattern)})"
        for pattern in (r"^\+", r"[\[({<]", "-", r"\.", " ")
    ),
    # Context features.
    f"int({_case_by_type_sql({pii_type: _preceded_by_keyword_sql(keywords) for pii_type, keywords in CONTEXT_KEYWORDS.items()})})",
    f"int({_preceded_by_keyword_sql(NON_PII_KEYWORDS)})",
    *(
        f"int(found.before RLIKE {literal(pattern)})"
        for pattern in (r"[\w#/=-]\z", r"[0-9][ .,]\z")
    ),
    *(
        f"int(found.after RLIKE {literal(pattern)})"
        for pattern in (r"^\w|^[.,/-][0-9]", r"^ [0-9]")
    ),
)


def _generator_matches_sql(generator_id: int, generator: CandidateGenerator) -> str:
    """Build SQL for one generator's matches. Offsets come from match and gap lengths; the gaps also supply context."""
    match_struct = struct_expr(
        {
            "generator": str(generator_id),
            "kind": str(PII_TYPES.index(generator.kind)),
            "strict": str(generator.strict),
            "start": "passed[at] + length(gaps[at])",
            "text": "hit",
            "before": f"right(gaps[at], {_CONTEXT_CHARS})",
            "after": f"left(gaps[at + 1], {_CONTEXT_CHARS})",
        }
    )
    matches_with_offsets = let(
        f"transform(hits, (hit, at) -> {match_struct})",
        gaps=f"split(whole, {literal(generator.pattern)})",
        passed=exclusive_scan(
            "transform(hits, (hit, at) -> length(gaps[at]) + length(hit))"
        ),
    )
    matches = f"if({generator.needs}, regexp_extract_all(whole, {literal(generator.pattern)}, 0), array())"
    return let(f"if(size(hits) > 0, {matches_with_offsets}, array())", hits=matches)


def candidates_sql(text_expr: str) -> str:
    """Build SQL that extracts all candidate spans from a text; spans from different generators may overlap.

    Each candidate has ``start`` and ``end`` offsets in code points, an index into :data:`PII_TYPES` (``kind``), a
    flag for rule-based matches (``certain``) and an array of ``features``.
    """
    candidate_struct = struct_expr(
        {
            "start": "found.start",
            "kind": "found.kind",
            "end": "found.start + length(found.text)",
            "certain": "found.strict AND valid",
            "features": array_expr(_FEATURES),
        }
    )
    candidate_expr = let(
        candidate_struct,
        digits="regexp_replace(found.text, '[^0-9]', '')",
        valid=_case_by_type_sql(_VALIDATION_RULES),
    )
    all_matches = f"concat({', '.join(_generator_matches_sql(generator_id, generator) for generator_id, generator in enumerate(CANDIDATE_GENERATORS))})"
    return f"transform({let(all_matches, whole=text_expr, has=struct_expr(_PREFILTERS))}, found -> {candidate_expr})"
