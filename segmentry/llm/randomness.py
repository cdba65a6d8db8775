"""Statistical randomness tests for short strings, implemented as column expressions.

The characters of a generated key are independent and uniform over its encoding's alphabet.
Words and identifiers are not: they favour some symbols (chi-squared), have long runs of one
character class (runs test), and alternate vowels with consonants (serial correlation).
"""

from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase, digits
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F


class Encoding(NamedTuple):
    """An alphabet split into character classes. ``shape`` is the regex its strings must match."""

    name: str
    shape: str
    classes: tuple[str, ...]


# Ordered by alphabet size. Digit-only strings (numbers) and single-case letters (words) never match.
ENCODINGS = (
    Encoding("base16", r"(?=.*\d)(?=.*\D)([0-9a-f]+|[0-9A-F]+)", (digits, "abcdef")),
    Encoding("base32", r"(?=.*\d)(?=.*\D)[A-Z2-7]+", (ascii_uppercase, "234567")),
    Encoding(
        "base36", r"(?=.*\d)(?=.*\D)([0-9a-z]+|[0-9A-Z]+)", (digits, ascii_lowercase)
    ),
    Encoding(
        "base62",
        r"(?=.*[A-Z])(?=.*[a-z])[0-9A-Za-z]+",
        (digits, ascii_uppercase, ascii_lowercase),
    ),
    Encoding(
        "base64",
        r"(?=.*[A-Z])(?=.*[a-z])([0-9A-Za-z+/]+|[0-9A-Za-z_-]+)",
        (digits, ascii_uppercase, ascii_lowercase, "+/"),
    ),
)

_VOWELS = "aeiouAEIOU"

# Minimum effect size of a non-random string across the three tests combined, in standard
# deviations per square root of its length. Camel-case identifiers average 1.0.
_NON_RANDOM_EFFECT_SIZE = 0.75

# A single test rejects randomness when its absolute z-score exceeds this threshold.
_REJECTION_THRESHOLD = 4.0


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even inside a higher-order function."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def infer_encoding(token: Column) -> Column:
    """Return the ``name`` and statistics of the smallest encoding matching ``token``, or null."""
    cases = []
    for encoding in ENCODINGS:
        alphabet = "".join(encoding.classes)
        class_probs = [
            len(char_class) / len(alphabet) for char_class in encoding.classes
        ]
        stats = {
            "name": encoding.name,
            "symbols": float(len(alphabet)),
            "two_in_a_class": sum(prob**2 for prob in class_probs),
            "three_in_a_class": sum(prob**3 for prob in class_probs),
            "vowel": sum(symbol in _VOWELS for symbol in alphabet) / len(alphabet),
        }
        stats_struct = F.struct(
            *(F.lit(value).alias(name) for name, value in stats.items())
        )
        cases.append(F.when(token.rlike(f"^{encoding.shape}$"), stats_struct))
    return F.coalesce(*cases)


def deviations(token: Column, encoding: Column) -> Column:
    """Return the three tests' z-scores: near 0 for a random string, high for a non-random one."""
    length = F.length(token).cast("double")
    tests = (_uniformity_score, _runs_test_score, _serial_correlation_score)
    return F.array(*(test(token, length, encoding) for test in tests))


def randomness_p_value(scores: Column, length: Column) -> Column:
    """Return the probability that a non-random string of this length looks at least as random.

    The p-value is 1 if any single test rejects randomness, e.g. for a counting sequence.
    """
    combined_score = (scores[0] + scores[1] + scores[2]) / 3**0.5
    is_rejected = F.exists(scores, lambda score: F.abs(score) > _REJECTION_THRESHOLD)
    centred_score = combined_score - _NON_RANDOM_EFFECT_SIZE * F.sqrt(length)
    return F.when(is_rejected, 1.0).otherwise(let(centred_score, _normal_cdf))


def _uniformity_score(token: Column, length: Column, encoding: Column) -> Column:
    """Return Pearson's chi-squared of the symbol counts as a z-score (Wilson-Hilferty transform)."""
    sum_squares = F.aggregate(
        F.array_distinct(F.split(token, "")),
        F.lit(0.0),
        lambda acc, symbol: acc + (length - F.length(F.replace(token, symbol))) ** 2,
    )
    chi_squared = sum_squares * encoding["symbols"] / length - length
    dof = encoding["symbols"] - 1
    return (F.cbrt(chi_squared / dof) - 1 + 2 / (9 * dof)) / F.sqrt(2 / (9 * dof))


def _runs_test_score(token: Column, length: Column, encoding: Column) -> Column:
    """Return the z-score of the deficit in runs of digits, uppercase, lowercase and punctuation."""
    num_runs = F.regexp_count(token, F.lit("[0-9]+|[A-Z]+|[a-z]+|[^0-9A-Za-z]+"))
    p_pair = encoding["two_in_a_class"]
    p_triple = encoding["three_in_a_class"]
    variance = (length - 1) * p_pair * (1 - p_pair) + 2 * (length - 2) * (
        p_triple - p_pair**2
    )
    return (1 + (length - 1) * (1 - p_pair) - num_runs) / F.sqrt(variance)


def _serial_correlation_score(
    token: Column, length: Column, encoding: Column
) -> Column:
    """Return the z-score for negative lag-1 autocorrelation of the vowel indicator."""
    num_vowels = F.regexp_count(token, F.lit(f"[{_VOWELS}]")).cast("double")
    num_pairs = num_vowels - F.regexp_count(token, F.lit(f"[{_VOWELS}]+"))
    p_vowel = (num_vowels + encoding["vowel"]) / (length + 1)
    return (num_vowels * (num_vowels - 1) / length - num_pairs) / (
        p_vowel * (1 - p_vowel) * F.sqrt(length)
    )


def _normal_cdf(score: Column) -> Column:
    """Approximate the standard normal CDF to within 0.0002 with Page's (1977) logistic formula."""
    return 1 / (1 + F.exp(-1.5976 * score * (1 + 0.04417 * score**2)))
