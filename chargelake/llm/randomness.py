"""Statistical randomness tests for tokens, implemented with built-in Spark functions.

The null hypothesis of every test is that a token is drawn uniformly from its encoding's alphabet.
A small p-value is evidence of structure: a name, a path or a counter rather than a secret key.
"""

import math
import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chargelake.llm.tables import let

_ALPHANUMERIC = string.ascii_uppercase + string.ascii_lowercase + string.digits

# Alphabets of common encodings, smallest first. Symbols are listed in order of their value.
ENCODINGS = (
    ("hex", string.digits + "abcdef"),
    ("hex", string.digits + "ABCDEF"),
    ("base32", string.ascii_uppercase + "234567"),
    ("base32", string.ascii_lowercase + "234567"),
    ("base36", string.digits + string.ascii_lowercase),
    ("base36", string.digits + string.ascii_uppercase),
    ("base62", _ALPHANUMERIC),
    ("base64", _ALPHANUMERIC + "+/"),
    ("base64", _ALPHANUMERIC + "-_"),
)
P_VALUE_FIELDS = ("p_symbols", "p_classes", "p_runs", "p_serial")

_WORD_OR_NUMBER_PATTERN = "^([A-Z]?[a-z]+|[A-Z]+|[0-9]+)$"
_CHAR_CLASS_PATTERNS = ("[A-Z]", "[a-z]", "[^A-Za-z]")
# P-values are binned on a log scale with this many bins per power of ten.
_GRID_STEPS = 50
_MIN_P_VALUE = 1e-15


def run_randomness_tests(tokens: DataFrame) -> DataFrame:
    """Add ``battery``, a struct of each ``token``'s encoding, length class and p-values.

    The encoding is the one with the smallest alphabet that covers the token. The struct is null for
    plain words, plain numbers, nulls and tokens that match no encoding. Four tests are run: two
    chi-squared tests, on symbols and on character classes (uppercase, lowercase, other); a runs
    test around the alphabet's midpoint; and a lag-one serial correlation test. ``p_value`` is the
    minimum of the four with the Sidak correction applied. There are two length classes per
    doubling of token length.
    """
    unpadded = F.rtrim("token", F.lit("="))
    encoding = F.when(
        unpadded.rlike(_WORD_OR_NUMBER_PATTERN) | (F.length(unpadded) < 2), None
    )
    for name, alphabet in ENCODINGS:
        candidate = F.struct(
            F.lit(name).alias("name"), F.lit(alphabet).alias("alphabet")
        )
        escaped_alphabet = alphabet.replace("-", r"\-")
        encoding = encoding.when(
            unpadded.rlike(f"^[{escaped_alphabet}]+$"),
            candidate.withField("token", unpadded),
        )
    battery = let(
        encoding,
        lambda detected: F.when(detected.isNotNull(), _build_test_battery(detected)),
    )
    return tokens.withColumn("battery", battery)


def flag_random_tokens(
    tested_tokens: DataFrame, id_col: str, false_discovery_rate: float
) -> DataFrame:
    """Add ``is_random``: true if a token has an encoding and the tests do not reject randomness.

    Rejections use the Benjamini-Hochberg procedure over all distinct tokens, as identified by
    ``id_col``. Of the tokens classified as structured, at most about ``false_discovery_rate`` are
    therefore actually random. The tests have less power on short tokens than on long ones, so each
    encoding and length class gets its own cutoff.
    """
    stratum = F.struct("battery.encoding", "battery.length_class")
    p_value_bin = F.ceil(
        F.log10(F.greatest("battery.p_value", F.lit(_MIN_P_VALUE))) * _GRID_STEPS
    )
    bin_counts = (
        tested_tokens.where("battery IS NOT NULL")
        .groupBy(stratum.alias("_stratum"), p_value_bin.alias("step"))
        .agg(F.count_distinct(id_col).alias("n"))
    )
    stratum_window = Window.partitionBy("_stratum")
    cumulative_fraction = F.sum("n").over(stratum_window.orderBy("step")) / F.sum(
        "n"
    ).over(stratum_window)
    meets_threshold = (
        F.pow(F.lit(10.0), F.col("step") / _GRID_STEPS)
        <= false_discovery_rate * cumulative_fraction
    )
    cutoffs = (
        bin_counts.withColumn("holds", meets_threshold)
        .where("holds")
        .groupBy("_stratum")
    )
    # Small enough to broadcast: five encodings times at most 62 length classes.
    cutoffs = F.broadcast(cutoffs.agg(F.max("step").alias("_cut")))
    is_structured = F.coalesce(p_value_bin <= F.col("_cut"), F.lit(False))
    return (
        tested_tokens.join(cutoffs, stratum == F.col("_stratum"), "left")
        .withColumn("is_random", F.isnotnull("battery") & ~is_structured)
        .drop("_stratum", "_cut")
    )


def _build_test_battery(encoding: Column) -> Column:
    token = encoding["token"]
    alphabet = encoding["alphabet"]
    n = F.length(token).cast("double")
    k = F.length(alphabet)

    def chi_squared_term(observed: Column, prob: Column) -> Column:
        return F.pow(observed - n * prob, 2) / (n * prob)

    def symbol_term(symbol: Column) -> Column:
        return chi_squared_term(n - F.length(F.replace(token, symbol)), 1 / k)

    class_probs = [
        F.regexp_count(alphabet, F.lit(pattern)) / k for pattern in _CHAR_CLASS_PATTERNS
    ]
    class_statistic = sum(
        F.when(
            prob > 0, chi_squared_term(F.regexp_count(token, F.lit(pattern)), prob)
        ).otherwise(0.0)
        for pattern, prob in zip(_CHAR_CLASS_PATTERNS, class_probs)
    )
    centred_values = F.transform(
        F.split(token, ""), lambda symbol: F.instr(alphabet, symbol) - (k + 1) / 2
    )

    def multiply_adjacent(values: Column) -> Column:
        left, right = (F.slice(values, start, F.size(values) - 1) for start in (1, 2))
        return F.zip_with(left, right, lambda x, y: x * y)

    def compute_p_values(products: Column) -> Column:
        sign_changes = F.size(F.filter(products, lambda product: product < 0))
        p_values = (
            _chi_squared_tail(
                _array_sum(F.transform(F.split(alphabet, ""), symbol_term)), k - 1
            ),
            _chi_squared_tail(
                class_statistic, sum((prob > 0).cast("int") for prob in class_probs) - 1
            ),
            2 * _normal_tail((F.abs(2.0 * sign_changes - (n - 1)) - 1) / F.sqrt(n - 1)),
            2
            * _normal_tail(
                F.abs(_array_sum(products)) * 12 / (k * k - 1) / F.sqrt(n - 1)
            ),
        )
        return F.array(*(F.least(p, F.lit(1.0)) for p in p_values))

    def build_result(p_values: Column) -> Column:
        return F.struct(
            encoding["name"].alias("encoding"),
            F.floor(2 * F.log2(n)).alias("length_class"),
            *(p_values[i].alias(name) for i, name in enumerate(P_VALUE_FIELDS)),
            (1 - F.pow(1 - F.array_min(p_values), len(P_VALUE_FIELDS))).alias(
                "p_value"
            ),
        )

    return let(
        let(let(centred_values, multiply_adjacent), compute_p_values), build_result
    )


def _array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda total, value: total + value)


def _chi_squared_tail(statistic: Column, dof: Column) -> Column:
    """Approximate the upper-tail probability with the Wilson-Hilferty cube-root transformation."""
    variance = 2 / (9 * dof)
    return _normal_tail((F.cbrt(statistic / dof) - 1 + variance) / F.sqrt(variance))


def _normal_tail(z_score: Column) -> Column:
    """Approximate the upper-tail probability (Borjesson-Sundberg), within 0.3% for any z-score."""

    def upper_tail(z: Column) -> Column:
        scale = (0.661 * F.abs(z) + 0.339 * F.sqrt(z * z + 5.51)) * math.sqrt(
            2 * math.pi
        )
        tail_prob = F.exp(-z * z / 2) / scale
        return F.when(z >= 0, tail_prob).otherwise(1 - tail_prob)

    return let(z_score, upper_tail)
