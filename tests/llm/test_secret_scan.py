"""Tests for secret scanning. All credentials in this file are fake."""

from __future__ import annotations

import hashlib
import random
import re
import string

import pytest

from gaintree.llm import queries
from gaintree.llm.secret_samples import training_samples
from gaintree.llm.secret_scan import fit_secret_model, redact_secrets, scan_secrets
from tests.llm.rows import documents, generate_text, add_conflicting_columns

ACCESS_KEY = "AKIA" + "MADEUPFORTEST0000"
HEX_KEY = "0123456789abcdef" * 2
RANDOM_KEY = "q8ZrT2xKv9LmW4bYc7NsJ1dH"

TEXTS = [
    None,
    "",
    generate_text(1, 300),
    f'\U0001f600 é Token = "{HEX_KEY}" and {ACCESS_KEY}, API_KEY\':x-y.z_1',
    "password=short passwd :  'longer' secret=secret=abcdef token=token: abcdef",
    "to\u212aen=abcdefgh pa\u017fsword=abcdefgh token\t=abcdefgh AKIA"
    + "A" * 15
    + " "
    + "f" * 23,
    f"{generate_text(2, 200_000)} {RANDOM_KEY} {HEX_KEY}",
]


def by_pattern(text):
    assignment_pattern = "(password|passwd|secret|token|api_?key)"
    assignment_pattern += r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    matches = [
        *(
            ("assign", m, len(m[2]) >= 6)
            for m in re.finditer(assignment_pattern, text or "", re.I | re.A)
        ),
        *(
            ("access", m, len(m[0]) >= 20)
            for m in re.finditer("AKIA[A-Z0-9]+", text or "")
        ),
        *(("hex", m, len(m[0]) >= 24) for m in re.finditer("[0-9a-f]+", text or "")),
    ]
    spans = [
        (kind, *match.span())
        for kind, match, is_long_enough in matches
        if is_long_enough
    ]
    return sorted(spans, key=lambda span: span[1])


@pytest.fixture(scope="module")
def model(spark):
    return fit_secret_model(
        training_samples(documents(spark, [generate_text(i, 90) for i in range(200)]))
    )


def test_document_secrets_matches_regex_reference(spark, tmp_path):
    add_conflicting_columns(documents(spark, TEXTS)).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    rows = sorted(queries.document_secrets(spark, str(tmp_path)).collect())
    for row, spans in zip(rows, map(by_pattern, TEXTS), strict=True):
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        kinds = [kind for kind, _, _ in spans]
        assert row[1:4] == tuple(map(kinds.count, ("assign", "access", "hex")))
        assert row.base_sha256 == hashlib.sha256(serialized_spans.encode()).hexdigest()
        assert (
            ",".join(x for x in row.spans.split(",") if "random" not in x)
            == serialized_spans
        )
    assert [row.n_random for row in rows] == [0, 0, 0, 0, 0, 0, 1]


@pytest.mark.parametrize(
    "letters", [string.ascii_letters, "ABCDEF", string.ascii_lowercase]
)
def test_detects_unseen_random_keys(model, letters):
    rng = random.Random(0)
    alphabet = letters + string.digits
    bits = [
        model.bits_per_char("".join(rng.choices(alphabet, k=32))) for _ in range(500)
    ]
    assert sum(x >= model.min_bits for x in bits) >= 490


def test_does_not_flag_unseen_identifiers_or_long_words(model):
    non_secrets = """AbstractSingletonProxyFactoryBean getElementsByTagName internationalization
        MAXIMUM_RETRY_ATTEMPTS Donaudampfschifffahrtsgesellschaft usr/local/share/applications
        quarterly-report-2024-03-31 12345678901234567890123 wspolodpowiedzialnosc""".split()
    assert [
        word for word in non_secrets if model.bits_per_char(word) >= model.min_bits
    ] == []


def test_redaction_merges_overlapping_spans_and_preserves_other_text(spark, model):
    docs = add_conflicting_columns(documents(spark, TEXTS))
    redacted_df = redact_secrets(docs.union(docs), model)
    texts = [row.text for row in redacted_df.orderBy("doc_id").collect()]
    assert texts[::2] == texts[1::2] and texts[:6:2] == TEXTS[:3]
    assert (
        texts[6] == '\U0001f600 é Token = "[SECRET]" and [SECRET], API_KEY\':[SECRET]'
    )
    assert texts[12] == f"{generate_text(2, 200_000)} [SECRET] [SECRET]"
    assert scan_secrets(redacted_df, model).where("size(secrets) > 0").isEmpty()


def test_scan_secrets_handles_empty_input(spark):
    docs = documents(spark, [])
    assert scan_secrets(docs, fit_secret_model(training_samples(docs))).collect() == []
