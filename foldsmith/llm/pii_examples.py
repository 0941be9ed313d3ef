"""Labelled sentences for training the span model when no annotated text is available. All values are synthetic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from foldsmith.functions.sql import array_literal
from foldsmith.llm.pii_candidates import CONTEXT_KEYWORDS, NON_PII_KEYWORDS

# Value templates by PII type. "#" is any digit, "%" a digit from 2 to 9, "~" a hexadecimal digit, "*" a letter,
# "$" a Luhn check digit and "??" the IBAN check digits.
_PII_TEMPLATES = {
    "email": (
        "*****.##@****.com",
        "****** [at] ***** [dot] org",
        "****.*****(at)*****.de",
        "***** AT **** DOT net",
    ),
    "ip": (
        "1##.##.1##.#",
        "2001:db8:~~~~:~~:~~~~:~~~:~~~~:~~~~",
        "2a0#:~~~~::~~~~:~~",
        "fe80::~~~~:~~~:~~~~:~~~~",
    ),
    "card": (
        "4##############$",
        "5### #### #### ###$",
        "4###-####-####-###$",
        "6011.####.####.###$",
        "37## ###### ####$",
        "###############$",
        "4###########$",
    ),
    "phone": (
        "+1 (%##) 555-####",
        "+44 ## #### ####",
        "(%##) %##-####",
        "%##-%##-####",
        "%##.%##.####",
        "0%# #### ####",
        "0%##/#######",
        "0% ## ## ## ##",
    ),
    "ssn": ("1##-%#-%###", "4##-%#-%###", "0%#-#%-###%", "5## %# %###"),
    "iban": (
        "DE?? #### #### #### #### ##",
        "FR??#######################",
        "GB?? BANK #### #### #### ##",
    ),
}

# Templates that count as PII only when preceded by a context keyword.
_AMBIGUOUS_TEMPLATES = {
    "phone": ("%##%######", "%## %## ####", "%## ### ###"),
    "ssn": ("1##%#%###", "4##%#%###"),
}

# Hard negatives: templates for non-PII numbers and phrases that resemble PII.
_NON_PII_TEMPLATES = (
    "################",
    "#### #### #### ####",
    "####-####-####-####",
    "978##########",
    "17###########",
    "##########",
    "#########",
    "########",
    "%# ### ###",
    "%## ### ###",
    "% ### ### ###",
    "%#.###.###",
    "##.######",
    "19##-20##",
    "19## 19## 20##",
    "#####-####",
    "20##-0%-1#",
    "1#:%#:%#",
    "~~:~~:~~:~~:~~:~~",
    "std::~~~",
    "~~~::~~~",
    "%.#.####.##",
    "+% ###",
    "~~~~~~~~~~~~~~~~~~~~~~~~~~~~~~~~",
    "~~~~~~~~-####-####-####-~~~~~~~~~~~~",
    "AB## #### #### ####",
    "XK################",
    "*****-###-###-####",
    "% @ %.##",
)

_PREFIXES = (
    "",
    "It is ",
    "As we said before, ",
    "Bitte beachten: ",
    "voici ",
    "See the note.\n",
    "y luego ",
)
_CONNECTORS = (" ", ": ", " number ", " is ", " me on ")
_SUFFIXES = (
    "",
    ".",
    ", thank you.",
    " and so on",
    "\nNext line",
    " 24 hours a day",
    ")",
)


def generate_synthetic_examples(
    spark: SparkSession, n_examples: int = 6_000, seed: int = 42
) -> DataFrame:
    """Generate ``n_examples`` rows of ``text``, each with one templated value, labelled in ``spans`` if it is PII."""
    cases = [
        (pii_type, template, (*CONTEXT_KEYWORDS[pii_type], *[""] * 6))
        for pii_type, templates in _PII_TEMPLATES.items()
        for template in templates
    ]
    cases += [
        (pii_type, template, CONTEXT_KEYWORDS[pii_type])
        for pii_type, templates in _AMBIGUOUS_TEMPLATES.items()
        for template in templates
    ]
    cases += [
        (None, template, (*NON_PII_KEYWORDS, *[""] * 12))
        for template in _NON_PII_TEMPLATES
    ]
    cases += [
        (None, template, NON_PII_KEYWORDS)
        for template in ("###-###-####", "###-##-####", "###.###.####")
    ]
    cases_sql = array_literal(
        (dict(zip(("kind", "shape", "cues"), case)) for case in cases),
        "struct<kind: string, shape: string, cues: array<string>>",
    )

    def random_index_sql(n_choices: str, salt: object) -> str:
        return f"int(pmod(xxhash64(id, {seed}, {salt}), {n_choices}))"

    def random_choice_sql(options: tuple[str, ...], salt: int) -> str:
        return f"{array_literal(options, 'string')}[{random_index_sql(str(len(options)), salt)}]"

    alphabet = "decode(sign, '#', '0123456789', '%', '23456789', '~', '0123456789abcdef', '*', 'aeiloprstm', sign)"
    random_char = (
        f"substring({alphabet}, {random_index_sql(f'length({alphabet})', 'at')} + 1, 1)"
    )
    filled_template = (
        f"array_join(transform(split(shape, ''), (sign, at) -> {random_char}), '')"
    )
    luhn_check_digit = (
        "pmod(-aggregate(transform(reverse(regexp_extract_all(value, '[0-9]', 0)), (digit, at) -> "
        "int(if(at % 2 = 1, digit, translate(digit, '0123456789', '0246813579')))), "
        "0, (total, one) -> total + one), 10)"
    )
    iban_check_digits = (
        "98 - aggregate(regexp_extract_all(concat(substring(value, 5), left(value, 2), '00'), '[0-9A-Z]', 0), 0, "
        "(rest, sign) -> int(concat(rest, conv(sign, 36, 10))) % 97)"
    )
    return (
        spark.range(n_examples)
        .selectExpr("id", f"inline(array({cases_sql}[int(id % {len(cases)})]))")
        .selectExpr(
            "id",
            "kind",
            f"{filled_template} AS value",
            f"cues[{random_index_sql('size(cues)', -1)}] AS cue",
        )
        .selectExpr(
            "kind",
            f"concat({random_choice_sql(_PREFIXES, -2)}, if(cue = '', '', concat(cue, {random_choice_sql(_CONNECTORS, -3)}))) AS opening",
            f"replace(replace(value, '$', string({luhn_check_digit})), '??', lpad(string({iban_check_digits}), 2, '0')) AS value",
            f"{random_choice_sql(_SUFFIXES, -4)} AS closing",
        )
        .selectExpr(
            "concat(opening, value, closing) AS text",
            "filter(array(struct(kind, length(opening) AS start, length(opening) + length(value) AS end)),"
            " span -> span.kind IS NOT NULL) AS spans",
        )
    )
