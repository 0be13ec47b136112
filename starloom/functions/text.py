"""Unicode-aware trimming, casing and folding."""

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode whitespace plus the separators U+001C to U+001F. The highest such code point is U+3000.
_WHITESPACE = "".join(filter(str.isspace, map(chr, range(0x3001))))
_CASED_CHARS = r"\p{IsLowercase}\p{IsUppercase}\p{Lt}"


def strip(text: Column) -> Column:
    """Remove leading and trailing Unicode whitespace. Spark's ``trim`` removes only plain spaces."""
    return F.btrim(text, F.lit(_WHITESPACE))


def title_case(text: Column) -> Column:
    """Title-case the first letter of each run of cased letters and lowercase the rest, as in ``Guinea-Bissau``.

    ``initcap`` only splits words on spaces, so a temporary space is inserted after other separators and real spaces are
    escaped by doubling. It is also slow, so it is skipped for ASCII text that is already title-cased or a single word.
    """
    escaped = F.replace(text, F.lit(" "), F.lit("  "))
    spaced = F.regexp_replace(escaped, f"[^{_CASED_CHARS} ](?=[{_CASED_CHARS}])", "$0 ")
    capitalized = F.overlay(F.lower(text), F.upper(F.substring(text, 1, 1)), 1)
    return (
        F.when(text.rlike(r"\A(?:[A-Z][a-z]*+(?:[ -]|\z))*+\z"), text)
        .when(text.rlike(r"\A[A-Za-z]++\z"), capitalized)
        .when(text.rlike(r"\A[A-Za-z ]*+\z"), F.initcap(text))
        .otherwise(F.regexp_replace(F.initcap(spaced), " ( ?)", "$1"))
    )


def _normalize_nfd(texts: pa.Array) -> pa.Array:
    return pc.utf8_normalize(texts, "NFD")


def fold(text: Column) -> Column:
    """Lowercase the text, strip accents, and keep only letters and digits."""
    return F.regexp_replace(
        F.lower(F.arrow_udf(_normalize_nfd, "string")(text)), r"[^\p{L}\p{Nd}]++", ""
    )
