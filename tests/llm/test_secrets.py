import hashlib
import re
from functools import cache

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from playmart.llm import queries
from playmart.llm.guess_cost import SEGMENT_BITS, GuessCostEstimator, brute_force_bits
from playmart.llm.secrets import find_secrets, get_frequent_words, redact_secrets
from tests.compare import assert_same_rows
from tests.llm.rows import table, with_conflicting_columns

# All passwords and keys in this module are fake test values.
ACCESS_KEY = "AKIA" + "MADEUP" * 3
GUESS_COST = GuessCostEstimator(["horse", "staple"])


@pytest.mark.parametrize(
    ("value", "kinds"),
    [
        ("H0rsestaple", ["word", "word"]),
        ("dragon1999-12-31", ["word", "date"]),
        ("k7k7k7k7k7", ["repeat"]),
        ("qwertyuiop", ["keyboard"]),
        ("horse1qazxcvbJ#8", ["word", "keyboard", "brute_force"]),
        ("", []),
    ],
)
def test_segments_values_into_patterns(value, kinds):
    assert GUESS_COST.cheapest(value)[1] == kinds


@settings(database=None, deadline=None)
@given(
    st.lists(
        st.sampled_from(
            ["horse", "key", "asd", "f", "20", "19", "0101", "aa", "İ", "!", "Q"]
        ),
        max_size=7,
    )
)
def test_guess_cost_is_minimum_over_all_segmentations(fragments):
    value = "".join(fragments)
    patterns = list(GUESS_COST.patterns(value))

    @cache
    def compute_min_cost(start):
        candidates = [
            (end, bits)
            for _, match_start, end, bits in patterns
            if match_start == start
        ]
        candidates += [
            (end, sum(map(brute_force_bits, value[start:end])))
            for end in range(start + 1, len(value) + 1)
        ]
        return min(
            (SEGMENT_BITS + bits + compute_min_cost(end) for end, bits in candidates),
            default=0,
        )

    assert GUESS_COST.cheapest(value)[0] == pytest.approx(compute_min_cost(0))


def test_detection_and_redaction_handle_edge_cases(spark):
    cases = {
        None: [],
        "": [],
        "The password is required. Set token = ${TOKEN}, pwd: ******** or secret=read_secret(path)": [],
        "api-key: your-api-key-here, passcode is unremarkable, 0123456789abcde and AKIA0123456789ABC": [],
        "😀 My password is Summer2019!": [("weak", "Summer2019!")],
        "db://admin:vR8$kq2!Zp#w9Lx@example.net": [("strong", "vR8$kq2!Zp#w9Lx")],
        "API_KEY': 'aaaaaaaaaaaaaaaa'": [("assign", "a" * 16), ("hex", "a" * 16)],
        "word " * 300_000 + ACCESS_KEY: [("access", ACCESS_KEY)],
        "token=" + "z" * 100_000: [("assign", "z" * 100_000), ("weak", "z" * 100_000)],
    }
    docs = with_conflicting_columns(
        table(spark, [(None, text) for text in [*cases, *cases]])
    )
    findings_df = find_secrets(
        docs.withColumnRenamed("row", "secrets"), ["unremarkable"]
    )
    rows = findings_df.collect()
    assert len(rows) == 2 * len(cases)
    assert {
        row.text: [(span.kind, row.text[span.start : span.end]) for span in row.secrets]
        for row in rows
    } == cases
    expected = [
        (text.replace(secrets[0][1], "[SECRET]") if secrets else text,)
        for text, secrets in cases.items()
    ]
    assert_same_rows(redact_secrets(findings_df).select("text").collect(), 2 * expected)


def test_ranks_words_by_corpus_frequency(spark):
    docs = table(
        spark,
        [
            (1, "Pear, pear. (apple) fig"),
            (2, "PEAR fig to 1234 apple"),
            (3, None),
            (4, "plum"),
        ],
    )
    assert get_frequent_words(docs, size=3) == ["pear", "apple", "fig"]


def test_empty_table(spark):
    docs = table(spark, [])
    assert not find_secrets(docs, get_frequent_words(docs)).collect()


def test_query_reports_all_fixed_pattern_matches(spark, large_data):
    patterns = [
        (
            "assign",
            r"""(?ai)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
            12,
        ),
        ("access", r"(AKIA[A-Z0-9]+)", 18),
        ("hex", r"([0-9a-f]+)", 16),
    ]
    texts = dict(
        queries.read_table(spark, large_data, "documents")
        .select("doc_id", "text")
        .collect()
    )
    rows = queries.leaked_secrets(spark, large_data).collect()
    assert len(rows) == len(texts) and any("strong" in row.spans for row in rows)
    for row in rows:
        spans = sorted(
            (match.start(), pattern_index, f"{kind}:{match.start()}:{match.end()}")
            for pattern_index, (kind, pattern, min_length) in enumerate(patterns)
            for match in re.finditer(pattern, texts[row.doc_id])
            if len(match[1]) >= min_length
        )
        labels = [label for _, _, label in spans]
        assert row.base_sha256 == hashlib.sha256(",".join(labels).encode()).hexdigest()
        assert row.n_assign + row.n_access + row.n_hex == len(labels) and set(
            labels
        ) <= set(row.spans.split(","))
        assert labels or not row.spans


def test_assignment_span_starts_at_key_name(spark, tmp_path):
    table(spark, [(1, "😀 Token = '" + "a" * 16 + "'"), (2, None)]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    rows = (
        queries.leaked_secrets(spark, str(tmp_path))
        .select("doc_id", "spans", "base_sha256")
        .collect()
    )
    expected = {1: "assign:2:27,hex:11:27", 2: ""}
    assert_same_rows(
        rows,
        [
            (doc_id, spans, hashlib.sha256(spans.encode()).hexdigest())
            for doc_id, spans in expected.items()
        ],
    )
