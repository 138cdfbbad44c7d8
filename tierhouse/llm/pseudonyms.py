"""Replace PII in text with keyed, format-preserving pseudonyms, using only built-in Spark functions."""

import functools
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierhouse.errors import ConfigError
from tierhouse.llm.feistel import FeistelCipher
from tierhouse.llm.personal_formats import FORMATS, PiiFormat

_VALUE_START = r"(?<![0-9A-Za-z])(?<!\d\.)"
_PII_PREFILTER_PATTERN = "[0-9@]"


def pseudonymize(
    docs: DataFrame, secret: str, formats: Sequence[PiiFormat] = FORMATS
) -> DataFrame:
    """Replace each valid PII value in the ``text`` column with its pseudonym.

    The default formats cover card numbers (Luhn check), IBANs (mod 97), social security and phone
    numbers, IPv4 addresses, dates and email local parts. Each pseudonym is itself a valid value with the
    same separators. It depends only on the value and the secret, so equal values map consistently across
    documents, formatting variants and runs, and distinct values never collide. As with any permutation,
    a value occasionally maps to itself (one in 73,049 for dates). Candidates that fail validation are
    left unchanged.

    This is a single projection with no shuffle. A hash of the secret appears in the query plan, so
    Spark event logs must be protected like the secret itself.

    Null and empty texts are unchanged, and long texts are scanned in full. Duplicate rows, null ids and
    all other columns pass through. Empty input produces empty output.
    """
    return docs.withColumn(
        "text", _replace_pii(F.col("text"), FeistelCipher(secret), formats)
    )


def restore(
    docs: DataFrame, secret: str, formats: Sequence[PiiFormat] = FORMATS
) -> DataFrame:
    """Reverse ``pseudonymize``, given the same secret and formats."""
    return docs.withColumn(
        "text",
        _replace_pii(F.col("text"), FeistelCipher(secret, inverse=True), formats),
    )


def detect_pii_types(text: Column, formats: Sequence[PiiFormat] = FORMATS) -> Column:
    """Return the type of each valid PII value in ``text``, in order. Pseudonyms have the same type as the original."""
    candidates = F.regexp_extract_all(text, F.lit(_candidate_pattern(formats)), 0)
    pii_types = F.transform(
        candidates,
        lambda value: _apply_if_valid(value, formats, lambda fmt: F.lit(fmt.kind)),
    )
    return F.when(
        text.rlike(_PII_PREFILTER_PATTERN), F.array_compact(pii_types)
    ).otherwise(F.array())


def _replace_pii(
    text: Column, cipher: FeistelCipher, formats: Sequence[PiiFormat]
) -> Column:
    if not cipher.secret:
        raise ConfigError("pseudonyms need a secret")

    def append_pseudonym(prefix: Column, value: Column) -> Column:
        pseudonym = _apply_if_valid(
            value, formats, lambda fmt: fmt.permuted(value, cipher)
        )
        return F.concat_ws("", prefix, F.coalesce(pseudonym, value))

    pattern = _candidate_pattern(formats)
    parts = F.zip_with(
        F.split(text, pattern),
        F.regexp_extract_all(text, F.lit(pattern), 0),
        append_pseudonym,
    )
    return F.when(
        text.rlike(_PII_PREFILTER_PATTERN), F.array_join(parts, "")
    ).otherwise(text)


def _candidate_pattern(formats: Sequence[PiiFormat]) -> str:
    return f"{_VALUE_START}(?:{'|'.join(fmt.pattern for fmt in formats)})"


def _apply_if_valid(
    value: Column,
    formats: Sequence[PiiFormat],
    result_fn: Callable[[PiiFormat], Column],
) -> Column:
    """Apply ``result_fn`` to the first format that matches ``value``, or return null if its validation fails."""

    def add_case(cases: Column, fmt: PiiFormat) -> Column:
        return cases.when(
            value.rlike(f"^(?:{fmt.pattern})$"),
            F.when(fmt.valid(value), result_fn(fmt)),
        )

    return functools.reduce(add_case, formats, F.when(value.isNull(), None))
