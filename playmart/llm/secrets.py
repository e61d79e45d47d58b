"""Find and redact credentials in texts.

Three fixed patterns match common credential formats. In addition, every value in a credential context is scored by
``GuessCostEstimator``: placeholders and ordinary words are easy to guess and are ignored, while anything harder to
guess is reported. Texts are scanned map-side. Only the word counts used to build the dictionary are shuffled.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, desc, when
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from playmart.llm.arrays import iter_text_slices
from playmart.llm.columns import sanitize_text
from playmart.llm.guess_cost import COMMON_WORDS, GuessCostEstimator

# Maps each kind to (pattern, capture group of the secret, minimum secret length).
_FIXED_PATTERNS = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        12,
    ),
    "access": (r"AKIA[A-Z0-9]+", 0, 18),
    "hex": (r"[0-9a-f]{16,}", 0, 16),
}
_CREDENTIAL_PATTERN = r"pass(?:word|wd|phrase|code)|pwd|secret|token|(?:api|access|auth|private|secret)[_-]?key"
# Captures a credential value in an assignment, a sentence, a command-line option, a header or a URL.
_CONTEXT_PATTERN = (
    rf"""(?ai)(?:(?:{_CREDENTIAL_PATTERN})["']?[ \t]*(?:=>|:=|[:=])[ \t]*|pass(?:word|phrase|code) is:? +"""
    rf"""|--(?:{_CREDENTIAL_PATTERN}) +|authorization: *(?:bearer|basic) +)"""
    r"""(?:"([^"\n]+)"|'([^'\n]+)'|([^\s"',;&]*[^\s"',;&.]))|://[^\s/:@]*:([^\s/@]+)@"""
)
# Matches a variable, template field or function call, which refers to a secret without containing it.
_PLACEHOLDER_PATTERN = (
    r"\$\{.*\}|\$[A-Z_]+|\{.*\}|<.*>|%\(?\w+(?:%|\)s)|[A-Za-z_][\w.]*[(\[](?:.*[)\]])?"
)
# Matches every text that has a finding. Arrow evaluates this much faster than Python can run the full patterns.
_PREFILTER_PATTERN = (
    rf"(?i:{_CREDENTIAL_PATTERN}|authorization:)|AKIA|[0-9a-f]{{16}}|://[^/@]*@"
)

_FINDINGS_SCHEMA = "array<struct<kind: string, start: long, end: long, bits: double, segments: array<string>, match_start: long>>"


def get_frequent_words(
    docs: DataFrame, size: int = 30_000, text_column: str = "text"
) -> list[str]:
    """Return the ``size`` most frequent words of 3 to 24 letters, lowercased. Ties are broken by code point order."""

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text_slice in iter_text_slices(batch["text"], megabytes=8):
                tokens, counts = (
                    pc.ascii_split_whitespace(text_slice)
                    .flatten()
                    .value_counts()
                    .flatten()
                )
                words = pc.utf8_lower(pc.ascii_trim(tokens, ".,;:!?\"'()"))
                length = pc.utf8_length(words).to_numpy()
                is_valid = pc.and_(
                    pc.utf8_is_alpha(words), (length >= 3) & (length <= 24)
                )
                yield pa.record_batch({"word": words, "uses": counts}).filter(is_valid)

    counts = docs.select(sanitize_text(text_column).alias("text")).mapInArrow(
        count_words, "word string, uses long"
    )
    ranked = (
        counts.groupBy("word")
        .agg(F.sum("uses").alias("uses"))
        .orderBy(desc("uses"), "word")
    )
    return ranked.limit(size).toArrow()["word"].to_pylist()


def find_secrets(
    docs: DataFrame,
    words: Sequence[str] = (),
    min_bits: float = 18.0,
    strong_bits: float = 60.0,
    text_column: str = "text",
) -> DataFrame:
    """Scan each row's full text and add the findings as ``secrets``, replacing any existing column of that name.

    Each finding has a ``kind`` and spans the code points from ``start`` to ``end`` (exclusive). Findings may overlap,
    and are sorted by start and then by kind, in the order below. Null and empty texts have no findings. Duplicate rows
    each get their own findings, other columns pass through, and empty input produces empty output.

    - ``assign``: twelve or more characters assigned to a password, secret, token or API key.
    - ``access``: a cloud access key id.
    - ``hex``: sixteen or more lowercase hexadecimal digits.
    - ``strong``: a value in a credential context with a guess cost of at least ``strong_bits``.
    - ``weak``: such a value with a guess cost of at least ``min_bits``, unless it consists only of placeholder words.

    ``strong`` and ``weak`` findings also include their guess cost in ``bits``, and the segment kinds of their
    lowest-cost segmentation in ``segments``. For ``assign``, ``match_start`` is the offset of the name preceding the
    secret; for all other kinds it equals ``start``.

    Args:
        words: The dictionary that an attacker would try, most frequent first; see ``get_frequent_words``.
    """
    return docs.withColumn(
        "secrets",
        _scan_for_secrets(docs.sparkSession, words, min_bits, strong_bits, text_column),
    )


def redact_secrets(
    df: DataFrame, replacement: str = "[SECRET]", text_column: str = "text"
) -> DataFrame:
    """Replace the findings in the output of ``find_secrets`` with ``replacement``.

    Overlapping or adjacent findings are redacted as a single span. Null texts remain null.
    """

    def redact_text(text: str, secrets: list[dict]) -> str:
        parts, cursor = [], 0
        for secret in secrets:
            if secret["start"] > cursor or not parts:
                parts += [text[cursor : secret["start"]], replacement]
            cursor = max(cursor, secret["end"])
        return "".join([*parts, text[cursor:]])

    def redact_batch(texts: pa.Array, secrets: pa.Array) -> pa.Array:
        return pa.array(
            map(redact_text, texts.to_pylist(), secrets.to_pylist()), pa.string()
        )

    has_secrets = F.size("secrets") > 0
    redacted = arrow_udf(redact_batch, "string")(
        when(has_secrets, sanitize_text(text_column)).otherwise(""), "secrets"
    )
    return df.withColumn(
        text_column, when(has_secrets, redacted).otherwise(col(text_column))
    ).drop("secrets")


def _scan_for_secrets(
    spark: SparkSession,
    words: Sequence[str],
    min_bits: float,
    strong_bits: float,
    column: str,
) -> Column:
    broadcast_words = spark.sparkContext.broadcast(list(words))
    arrow_type = to_arrow_type(DataType.fromDDL(_FINDINGS_SCHEMA))

    def scan_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        estimator = GuessCostEstimator(broadcast_words.value)
        for texts in batches:
            findings: list[list[tuple]] = [[] for _ in range(len(texts))]
            for row_index in np.flatnonzero(
                pc.match_substring_regex(texts, _PREFILTER_PATTERN)
            ):
                text = texts[row_index].as_py()
                row_findings = [
                    *_find_by_pattern(text),
                    *_find_by_guess_cost(text, estimator, min_bits, strong_bits),
                ]
                findings[row_index] = sorted(
                    row_findings, key=lambda finding: finding[1]
                )
            yield pa.array(findings, arrow_type)

    return arrow_udf(scan_batches, _FINDINGS_SCHEMA)(sanitize_text(column))


def _find_by_pattern(text: str) -> Iterator[tuple]:
    for kind, (pattern, group, min_length) in _FIXED_PATTERNS.items():
        for match in re.finditer(pattern, text):
            if len(match[group]) >= min_length:
                yield kind, *match.span(group), None, None, match.start()


def _find_by_guess_cost(
    text: str, estimator: GuessCostEstimator, min_bits: float, strong_bits: float
) -> Iterator[tuple]:
    for match in re.finditer(_CONTEXT_PATTERN, text):
        value = match[match.lastindex]
        if not _is_placeholder(value):
            bits, segments = estimator.cheapest(value)
            if bits >= min_bits:
                start, end = match.span(match.lastindex)
                yield (
                    "strong" if bits >= strong_bits else "weak"
                ), start, end, bits, segments, start


def _is_placeholder(value: str) -> bool:
    return bool(re.fullmatch(_PLACEHOLDER_PATTERN, value)) or set(
        re.split("[-_ ]", value.lower())
    ) <= set(COMMON_WORDS)
