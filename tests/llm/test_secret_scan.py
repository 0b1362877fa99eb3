"""Test secret detection against a Python regex reference. All keys are fake test data."""

import hashlib
import math
import random
import re
import string
from collections import Counter
from itertools import pairwise

import pytest

from chargelake.llm.randomness import run_randomness_tests, flag_random_tokens
from chargelake.llm.reports import build_secrets_report
from tests.llm.corpus import get_physical_plan, read_sample_rows
from tests.support import assert_rows_equal, frame

ASSIGNMENT_PATTERN = (
    r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([\w+/.=-]+)"""
)
SECRET_PATTERNS = [
    ("assign", ASSIGNMENT_PATTERN, 2, 6),
    ("access", "AKIA[A-Z0-9]+", 0, 20),
    ("hex", "[0-9a-f]+", 0, 24),
]
FAKE_SECRET = "q7Zk2PfW9xLm4TbV8cHs1NdY6gRj"
NOT_SECRETS = [
    "donaudampfschifffahrtsgesellschaft",
    "AbstractSingletonProxyFactoryBean2",
    "the-quick-brown-fox-jumps-over-2-dogs",
    "usr/local/share/applications/v2",
    "abcdefghijklmnopqrstuvwxyz0123456789",
    "Ab1Ab1Ab1Ab1Ab1Ab1Ab1Ab1Ab1Ab1",
    "-" * 40,
    "7" * 23,
]


def find_expected_spans(text: str | None) -> list[tuple[str, int, int]]:
    matches = [
        (match.start(), priority, kind, match.end())
        for priority, (kind, pattern, group, min_length) in enumerate(SECRET_PATTERNS)
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return [(kind, start, end) for start, _, kind, end in sorted(matches)]


def test_sample_spans_match_regex_reference(spark, sample):
    expected = []
    for doc_id, text in read_sample_rows(sample, "documents", "doc_id", "text"):
        spans = find_expected_spans(text)
        counts = Counter(kind for kind, *_ in spans)
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans).encode()
        ordered_counts = (counts[kind] for kind, *_ in SECRET_PATTERNS)
        expected.append(
            (doc_id, *ordered_counts, hashlib.sha256(serialized_spans).hexdigest())
        )
    report_df = build_secrets_report(spark, sample)
    assert_rows_equal(report_df.drop("spans"), expected)
    assert report_df.where("contains(spans, 'random')").isEmpty()
    assert not re.search("Python|Pandas|Arrow", get_physical_plan(report_df))


def test_randomness_p_values_match_reference_formulas(spark):
    token = "00112233445566778899aabbccddeeff0123"
    battery = (
        run_randomness_tests(frame(spark, "token string", [(token,)])).first().battery
    )
    centered_values = [int(symbol, 16) - 7.5 for symbol in token]
    n = len(token)
    products = [a * b for a, b in pairwise(centered_values)]
    runs_z = (
        abs(2 * sum(product < 0 for product in products) - (n - 1)) - 1
    ) / math.sqrt(n - 1)
    serial_z = sum(products) / (255 / 12) / math.sqrt(n - 1)
    assert battery.encoding == "hex" and battery.p_symbols > 0.99
    assert battery.p_runs == pytest.approx(math.erfc(runs_z / math.sqrt(2)), rel=0.01)
    assert battery.p_serial == pytest.approx(
        math.erfc(serial_z / math.sqrt(2)), rel=0.01
    )
    assert battery.p_value == pytest.approx(
        4 * min(battery.p_runs, battery.p_serial), rel=0.01
    )


def test_p_values_are_calibrated_on_random_tokens(spark):
    rng = random.Random(0)
    alphabet = string.ascii_letters + string.digits
    tokens = ["".join(rng.choices(alphabet, k=64)) for _ in range(3000)]
    tokens_df = frame(spark, "token string", zip(tokens))
    p_values = (
        run_randomness_tests(tokens_df).select("battery.*").toPandas().filter(like="p_")
    )
    assert (p_values < 0.05).mean().between(0.025, 0.075).all()


def test_controls_false_discovery_rate_per_length_class(spark):
    short_p_values = [0.001] * 8 + [0.03, 0.5]
    long_p_values = [0.03] + [0.5] * 9
    rows = [(0, p) for p in short_p_values] + [(1, p) for p in long_p_values]
    battery_rows = [
        (row_id, {"encoding": "hex", "length_class": length_class, "p_value": p})
        for row_id, (length_class, p) in enumerate(rows)
    ]
    schema = (
        "id int, battery struct<encoding: string, length_class: int, p_value: double>"
    )
    flagged_df = flag_random_tokens(
        frame(spark, schema, battery_rows + [battery_rows[10]] * 50), "id", 0.05
    )
    assert_rows_equal(
        flagged_df.where("NOT is_random").select("id"),
        [(row_id,) for row_id in range(9)],
    )
