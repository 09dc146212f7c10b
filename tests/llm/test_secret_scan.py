"""Tests that known secret formats match their regexes exactly and that the model separates keys from identifiers.

All keys and passwords in this module are fake.
"""

import hashlib
import random
import re
import string

import numpy as np
import pytest

from tests.llm.corpus import (
    assert_extra_columns_unchanged,
    make_documents_df,
    make_edge_case_rows,
    generate_text,
)
from tests.support import collect_sorted_rows
from wardlake.llm.queries import secret_spans
from wardlake.llm.secret_model import fit_secret_model, generate_labelled_samples
from wardlake.llm.secret_scan import mask_secrets, scan_secrets
from wardlake.operators.frames import create_small_dataframe
from wardlake.sources.inputs import load

HEX = string.digits + "abcdef"
BASE62 = string.ascii_letters + string.digits
PATTERNS = [
    (
        "assign",
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        8,
    ),
    ("access", r"AKIA[A-Z0-9]+", 0, 16),
    ("hex", r"[0-9a-f]+", 0, 32),
]
IDENTIFIERS = """
AbstractSingletonProxyFactoryBean getElementsByClassName MAXIMUM_RETRY_ATTEMPTS internationalization
src/main/java/org/example/widgets customer_shipping_address_2 state-of-the-art-results 2024-03-15-release-notes
Donaudampfschifffahrtsgesellschaft XMLHttpRequestUpload 4000-1234-5678-9010 convertUtf8ToUtf16String
x86_64-unknown-linux-gnu TLS_ECDHE_RSA_WITH_AES_128_GCM_SHA256 photos/2024/IMG_20240115_103000 utf8mb4_0900_ai_ci
""".split()


@pytest.fixture(scope="module")
def model(spark, tables):
    return fit_secret_model(generate_labelled_samples(load(spark, tables, "documents")))


def generate_fake_key(seed: int, alphabet: str = BASE62, length: int = 32) -> str:
    return "".join(random.Random(seed).choices(alphabet, k=length))


def reference_secret_spans(text: str, whole_match: bool = False) -> list[tuple]:
    spans = [
        (kind, *match.span(0 if whole_match else group))
        for kind, pattern, group, min_length in PATTERNS
        for match in re.finditer(pattern, text)
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def collect_secret_spans(spark, model, texts) -> list[list[tuple]]:
    rows = (
        scan_secrets(make_documents_df(spark, texts), model).orderBy("doc_id").collect()
    )
    return [[tuple(span) for span in row.secrets] for row in rows]


def test_known_formats_match_reference_regexes(spark, model):
    parts = [
        "token",
        "ToKeN",
        "to\N{KELVIN SIGN}en",
        "ſecret",
        "API_key",
        "=",
        ": ",
        '"',
        " ",
        "\n",
        "😀",
    ]
    parts += ["AKIA", "AB12CD", "short", generate_fake_key(1, HEX, 16), "passwd="]
    texts = ["".join(random.Random(seed).choices(parts, k=60)) for seed in range(400)]
    actual = [
        [span for span in spans if span[0] != "random"]
        for spans in collect_secret_spans(spark, model, texts)
    ]
    assert actual == [reference_secret_spans(text) for text in texts]
    assert {span[0] for spans in actual for span in spans} == {
        "assign",
        "access",
        "hex",
    }


@pytest.mark.parametrize(
    ("alphabet", "length"),
    [(BASE62 + "+/", 40), (BASE62, 24), (HEX, 20)],
    ids=["base64", "base62", "short_hex"],
)
def test_detects_unseen_random_strings_without_keywords(spark, model, alphabet, length):
    actual = collect_secret_spans(
        spark,
        model,
        [f"é {generate_fake_key(seed, alphabet, length)}." for seed in range(200)],
    )
    assert np.mean([spans == [("random", 2, 2 + length)] for spans in actual]) >= 0.95


@pytest.mark.parametrize(
    "form",
    [
        "https://hooks.example.com/services/incoming/{0}",
        "MY_SERVICE_PRODUCTION_CREDENTIAL_{0}",
        "example.org/download/attachments/{0}/original/document/signature/{1}/preview",
    ],
    ids=["path", "prefix", "two_in_one_path"],
)
def test_masks_keys_embedded_in_urls_and_identifiers(spark, model, form):
    pairs = [
        (generate_fake_key(seed, length=40), generate_fake_key(-seed - 1, length=24))
        for seed in range(200)
    ]
    masked_df = mask_secrets(
        scan_secrets(
            make_documents_df(spark, [form.format(*keys) for keys in pairs]), model
        ),
        mask="*",
    )
    texts = [row.text for row in sorted(masked_df.collect())]
    assert (
        np.mean(
            [
                any(key in text for key in keys)
                for keys, text in zip(pairs, texts, strict=True)
            ]
        )
        <= 0.02
    )


def test_reports_only_the_key_in_a_long_path(spark, model):
    prefix = "é example.org/settings/" + "account/database/session/" * 3
    key = generate_fake_key(1)
    actual = collect_secret_spans(
        spark,
        model,
        [f"{prefix}{key}/content/list", f"{prefix}{key}== x", prefix * 20_000],
    )
    assert actual == [
        [("random", len(prefix), len(prefix) + length)] for length in (32, 34)
    ] + [[]]


def test_unseen_identifiers_are_not_flagged(spark, model):
    assert collect_secret_spans(spark, model, IDENTIFIERS) == [[]] * len(IDENTIFIERS)


def test_model_learns_from_training_labels(spark):
    rows = [
        ("abababab", True),
        ("aabbaabb", False),
        (None, True),
        ("", False),
        ("é😀x", False),
        ("abab", None),
    ] * 9
    samples_df = create_small_dataframe(spark, rows, "token string, is_random boolean")
    fitted_model = fit_secret_model(samples_df)
    assert fitted_model.log_ratio("bababa") > 0 > fitted_model.log_ratio("aaabbb")
    assert fit_secret_model(samples_df.limit(0)).log_ratio(generate_fake_key(1)) == 0


def test_masks_each_secret_once_and_preserves_other_text(spark, model):
    filler = generate_text(1, 60_000)
    texts = [
        f'😀 token="{generate_fake_key(1, HEX)}" and {generate_fake_key(2)}',
        f"{filler} {generate_fake_key(3)}!",
        "",
        None,
    ]
    masked_df = mask_secrets(
        scan_secrets(make_documents_df(spark, texts), model), mask="*"
    )
    assert [row.text for row in sorted(masked_df.collect())] == [
        '😀 token="*" and *',
        f"{filler} *!",
        "",
        None,
    ]


def test_masks_every_key_in_a_long_list(spark, model):
    text = "".join(f"é {generate_fake_key(n, HEX)}\n" for n in range(30_000))
    masked_df = mask_secrets(
        scan_secrets(make_documents_df(spark, [text]), model), mask="*"
    )
    assert masked_df.first().text == "é *\n" * 30_000


def test_detects_no_secrets_in_edge_case_rows(odd_documents, no_documents):
    input_df = odd_documents.withColumnRenamed("lang", "secrets")
    result_df = scan_secrets(
        input_df,
        fit_secret_model(
            generate_labelled_samples(input_df, max_documents=5, random_strings=300)
        ),
    )
    assert [row.secrets for row in result_df.select("secrets").collect()] == [[]] * len(
        make_edge_case_rows()
    )
    assert_extra_columns_unchanged(result_df)
    assert (
        scan_secrets(
            no_documents,
            fit_secret_model(generate_labelled_samples(no_documents, random_strings=9)),
        ).count()
        == 0
    )


def test_query_reports_known_formats_with_few_false_positives(spark, tables):
    def build_expected_row(row) -> tuple:
        spans = reference_secret_spans(row.text, whole_match=True)
        counts = (sum(span[0] == kind for span in spans) for kind, *_ in PATTERNS)
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        return (
            row.doc_id,
            *counts,
            hashlib.sha256(serialized_spans.encode()).hexdigest(),
        )

    rows = collect_sorted_rows(secret_spans(spark, tables))
    assert [row[:5] for row in rows] == sorted(
        map(build_expected_row, load(spark, tables, "documents").collect())
    )
    assert sum("random" in row[5] for row in rows) <= 0.01 * len(rows)


def test_query_assignment_spans_start_at_the_keyword(spark, tmp_path):
    # These credentials are fake.
    cases = [
        ('😀 PassWord = "aaaaaaaa"', 1, 0, 0, "assign:2:22"),
        ("password = aaaaaaa", 0, 0, 0, ""),
        (f"token={'a' * 32}", 1, 0, 1, "assign:0:38,hex:6:38"),
        (f"api_key: AKIA{'A' * 12} AKIA{'A' * 11}", 1, 1, 0, "assign:0:25,access:9:25"),
        (None, 0, 0, 0, ""),
    ]
    make_documents_df(spark, [text for text, *_ in cases]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert collect_sorted_rows(secret_spans(spark, str(tmp_path))) == [
        (doc_id, *counts, hashlib.sha256(spans.encode()).hexdigest(), spans)
        for doc_id, (_, *counts, spans) in enumerate(cases)
    ]
