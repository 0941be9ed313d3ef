"""All addresses and numbers in these tests are synthetic."""

import hashlib
import random
import re

import pytest

from foldsmith.llm.pii import find_personal_data, redact, train_span_model
from foldsmith.llm.pii_examples import generate_synthetic_examples
from foldsmith.llm.queries import personal_data_spans
from tests.llm.support import documents, read_supplied_texts
from tests.support.compare import collect_records


def passes_luhn(digits):
    return (
        sum(
            sum(divmod(int(digit) * (1 + i % 2), 10))
            for i, digit in enumerate(reversed(digits))
        )
        % 10
        == 0
    )


# Reference PII rules: a regex and a validator that takes the matched text and its digits.
RULES = {
    "email": (
        r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        lambda text, digits: True,
    ),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda text, digits: max(map(int, text.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([\x20-]?[0-9])+",
        lambda text, digits: 14 <= len(digits) <= 19 and passes_luhn(digits),
    ),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda text, digits: 10 <= len(digits) <= 15,
    ),
}


def by_rule(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0], re.sub("[^0-9]", "", match[0]))
    ]
    return sorted(spans, key=lambda span: span[1])


def as_tuples(spans):
    return [(span["kind"], span["start"], span["end"]) for span in spans]


@pytest.fixture(scope="module")
def model(spark):
    return train_span_model(generate_synthetic_examples(spark))


def test_spans_flagged_certain_match_reference_rules(spark, model):
    fragments = [
        "a@b.c",
        "@",
        ".",
        "_",
        "-",
        " ",
        "+",
        "1",
        "25",
        "256",
        "0000000000001",
        "1.2.3.4",
        "x",
        "😀",
        "\n",
    ]
    fragments += ["(555)", "4111111111111111", "+1 555 123 4567"]
    rng = random.Random(1)
    texts = [
        "".join(rng.choices(fragments, k=rng.randint(0, 14))) for _ in range(1_500)
    ]
    rows = collect_records(find_personal_data(documents(spark, texts), model))
    assert [
        as_tuples(span for span in row["spans"] if span["certain"]) for row in rows
    ] == list(map(by_rule, texts))
    assert all(len(set(as_tuples(row["spans"]))) == len(row["spans"]) for row in rows)


def test_model_detects_additional_spans_by_format_and_context(spark, model):
    cases = {
        "Write to kim [at] example [dot] org today": "Write to [EMAIL] today",
        "Reach the desk on (212) 555-0188.": "Reach the desk on [PHONE].",
        "Please call 2125550188 soon": "Please call [PHONE] soon",
        "SSN: 123-45-6789": "SSN: [SSN]",
        "Pay to DE89 3704 0044 0532 0130 00 by Friday": "Pay to [IBAN] by Friday",
        "from 2001:db8::8a2e:370:7334 at noon": "from [IP] at noon",
        "both 4111111111111111 5500005555555559 failed": "both [CARD] [CARD] failed",
    }
    clean_texts = [
        "Order 2125550188 has left",
        "ticket 4111111111111112",
        "at 12:30:45",
        "from 1999-2004",
        "version 4.0.",
    ]
    redacted_df = redact(
        find_personal_data(documents(spark, [*cases, *clean_texts]), model)
    )
    assert [row["text"] for row in collect_records(redacted_df)] == [
        *cases.values(),
        *clean_texts,
    ]


def test_precision_and_recall_on_unseen_examples(spark, model):
    examples_df = generate_synthetic_examples(spark, 1_500, seed=7).withColumnRenamed(
        "spans", "truth"
    )
    true_spans = set()
    detected_spans = set()
    model_spans = set()
    for i, row in enumerate(collect_records(find_personal_data(examples_df, model))):
        true_spans |= {(i, span) for span in as_tuples(row["truth"])}
        detected_spans |= {(i, span) for span in as_tuples(row["spans"])}
        model_spans |= {
            (i, span)
            for span in as_tuples(span for span in row["spans"] if not span["certain"])
        }
    assert len(true_spans & detected_spans) >= 0.97 * len(true_spans)
    assert len(true_spans & model_spans) >= 0.97 * len(model_spans) > 300


def test_redaction_handles_edge_cases_and_very_long_texts(spark, model):
    bom = "\N{ZERO WIDTH NO-BREAK SPACE}"
    edge_case_texts = [
        None,
        "",
        "7" * 100_000,
        "a" * 100_000 + "@",
        "+1" + " " * 100_000,
        "1." * 50_000 + "x",
    ]
    cases = {
        **{text: text for text in edge_case_texts[:-1]},
        edge_case_texts[-1]: "[IP]." * 12_500 + "x",
        f"{bom}😀 a@b.co{bom}é": f"{bom}😀 [EMAIL]{bom}é",
        "root@10.0.0.1.example.org!": "[EMAIL]!",
        "a@b" + ".c" * 50_000: "[EMAIL]",
    }
    docs_df = documents(spark, cases)
    redacted_df = redact(
        find_personal_data(docs_df.unionByName(docs_df.limit(2)), model)
    )
    assert [row["text"] for row in collect_records(redacted_df.drop("spans"))] == [
        *cases.values(),
        None,
        "",
    ]


def test_handles_empty_tables_and_plan_has_no_python_udf_or_shuffle(spark, model):
    assert (
        collect_records(redact(find_personal_data(documents(spark, []), model))) == []
    )
    with pytest.raises(ValueError, match="too few"):
        train_span_model(generate_synthetic_examples(spark, 0))
    query_execution = redact(
        find_personal_data(spark.range(9).selectExpr("string(id) AS text"), model)
    )._jdf.queryExecution()
    assert not re.search(
        "Python|Arrow|Exchange", query_execution.executedPlan().toString()
    )


def test_job_matches_rules_and_reports_no_spans_for_clean_documents(supplied):
    texts = read_supplied_texts(supplied)
    rows = supplied.result(personal_data_spans)
    assert len(rows) == len(texts) and any(row["n_email"] for row in rows)
    for row in rows:
        spans = by_rule(texts[row["doc_id"]])
        span_strings = [":".join(map(str, span)) for span in spans]
        assert [row[f"n_{kind}"] for kind in RULES] == [
            sum(span[0] == kind for span in spans) for kind in RULES
        ]
        assert (
            row["base_sha256"]
            == hashlib.sha256(",".join(span_strings).encode()).hexdigest()
        )
        assert set(span_strings) <= set(row["spans"].split(",")) and bool(
            span_strings
        ) == bool(row["spans"])
