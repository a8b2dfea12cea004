"""Tests for secret detection using rules and learned formats. All credentials are fake."""

import hashlib
import math
import random
import re
import string

import pyarrow as pa

from shelfledger.llm import queries
from shelfledger.llm.automata import infer_automaton
from shelfledger.llm.secret_scan import scan_secrets
from tests.builders import values
from tests.llm.rows import (
    collect_by_doc_id,
    create_documents_df,
    create_edge_case_documents_df,
    generate_text,
    table,
)


def collect_spans(scanned_df, learned=False):
    return [
        [
            (secret["kind"], secret["start"], secret["end"])
            for secret in doc_secrets
            if (secret["kind"] == "format") == learned
        ]
        for doc_secrets in collect_by_doc_id(scanned_df, "secrets")
    ]


def generate_fake_key(seed):
    return "demo_" + "".join(
        random.Random(seed).choices(string.ascii_letters + string.digits, k=30)
    )


def test_rule_boundary_conditions(spark):
    texts = [
        "😀 API_Key' :  \"" + "0a" * 8,
        "passwd=" + "z" * 11 + " secret:" + "z" * 12,
        "token=secret: " + "z" * 12,
        "AKIA" + "Z" * 13 + " AKIA" + "Z" * 14,
        "f" * 15 + " " + "F" * 16 + " to\u212aen=" + "z" * 12 + " token\t=" + "z" * 12,
    ]
    assert collect_spans(scan_secrets(create_documents_df(spark, texts))) == [
        [("assign", 2, 31), ("hex", 15, 31)],
        [("assign", 19, 38)],
        [],
        [("access", 18, 36)],
        [],
    ]


def test_format_learned_from_corpus_detects_unlabelled_secret(spark):
    clean_texts = [
        generate_text(seed, 4).replace(" ", "-") + f" {4000_0000_0000_0000 + seed**5}"
        for seed in range(100)
    ]
    labelled_texts = [f"token = {generate_fake_key(seed)}" for seed in range(100)]
    spans = collect_spans(
        scan_secrets(
            create_documents_df(
                spark,
                [f"use {generate_fake_key(-500)}.", *clean_texts, *labelled_texts],
            )
        ),
        learned=True,
    )
    assert spans[0] == [("format", 4, 39)]
    assert not any(spans[1:101])


def test_matches_use_format_names_from_supplied_credentials(spark):
    credential_rows = [("demo", generate_fake_key(seed)) for seed in range(80)] + [
        ("demo", None),
        (None, "x"),
    ]
    credential_rows += [
        ("serial", f"{seed * 7919:08}-QZ-{seed**3:08}") for seed in range(80)
    ]
    credentials_df = table(
        spark, {"format": pa.string(), "value": pa.string()}, credential_rows
    )
    docs_df = create_documents_df(
        spark, [f"{generate_fake_key(500)} 12345678-XY-87654321 incomprehensibilities"]
    )
    (secrets,) = collect_by_doc_id(
        scan_secrets(docs_df, credentials_df, min_log_ratio=-math.inf), "secrets"
    )
    assert [secret["format"] for secret in secrets[:2]] == ["demo", "serial"]


def test_state_merging_infers_loop_and_preserves_distinct_states():
    automaton = infer_automaton(
        {"A-" + "0" * length: 2 ** (12 - length) for length in range(1, 13)}
    )
    assert len(automaton.successors) == 5
    assert math.isclose(
        automaton.log_likelihood("A-" + "0" * 30), 30 * math.log(0.5), rel_tol=0.01
    )
    assert automaton.log_likelihood("-A000") < automaton.log_likelihood("A-000") - 10


def test_handles_edge_case_rows_and_empty_input(spark):
    spans = collect_spans(
        scan_secrets(create_edge_case_documents_df(spark, "password=" + "z" * 100_000))
    )
    assert spans[:3] == [[], [], []] and spans[4:] == [[("assign", 0, 100_009)]] * 3
    assert [kind for kind, *_ in spans[3]] == ["assign"]
    assert scan_secrets(create_documents_df(spark, [])).isEmpty()


def test_counts_and_digests_match_reference_regexes_on_random_texts(spark, tmp_path):
    rules = [
        (
            "assign",
            r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
            2,
            12,
        ),
        ("access", "AKIA[A-Z0-9]+", 0, 18),
        ("hex", "[0-9a-f]+", 0, 16),
    ]
    fragments = [
        "PassWord=",
        "passwd",
        "SECRET: ",
        "token",
        "api_key' = \"",
        "ApiKey:",
        "to\u212aen=",
        "\u017fecret=",
    ]
    fragments += ["AKIA", "akia", "QZ70123", "0123abcd", "0123456", "x+/_.-"] * 3
    fragments += " \"':=\t\r\n\0é😀\u0130\u0301\u00a0\u2028\ufeff\ufffd\uffff\U0010ffff"
    rng = random.Random(1)
    texts = [
        "".join(rng.choices(fragments, k=size)) for size in [*range(600), 400_000]
    ] + [None]
    expected = []
    for text in texts:
        findings = sorted(
            (match.start(), rule_index, f"{kind}:{match.start()}:{match.end()}")
            for rule_index, (kind, pattern, group, min_length) in enumerate(rules)
            for match in re.finditer(pattern, text or "", re.ASCII)
            if len(match[group]) >= min_length
        )
        digest = hashlib.sha256(
            ",".join(span for *_, span in findings).encode()
        ).hexdigest()
        expected.append(
            (
                *(
                    sum(finding[1] == rule_index for finding in findings)
                    for rule_index in range(3)
                ),
                digest,
            )
        )

    create_documents_df(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    rows = values(
        queries.secret_spans(spark, tmp_path),
        "doc_id",
        "n_assign",
        "n_access",
        "n_hex",
        "base_sha256",
    )
    assert [row[1:] for row in rows] == expected
