"""Catalogue code validation, file name matching and label normalization."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    coalesce,
    lit,
    lower,
    nullif,
    regexp_extract_all,
    regexp_replace,
    translate,
    trim,
)

# SQL predicate: ``codigo`` is six digits, a hyphen and a digit; never null. The anchors
# are \A and \z because $ would allow a trailing newline.
IS_VALID_CODE = r"coalesce(codigo RLIKE r'\A[0-9]{6}-[0-9]\z', false)"

# Accented Latin letters and their ASCII equivalents.
_ACCENTED = "áàâãäåçéèêëíìîïñóòôõöúùûüýÿšž"
_UNACCENTED = "aaaaaaceeeeiiiinooooouuuuyysz"


def is_merged_asset(asset_name: Column) -> Column:
    """Return whether an asset is a snapshot with historical labels replaced by current ones."""
    return asset_name.rlike("(?i)merged")


def normalize_whitespace(label: Column) -> Column:
    """Trim a label and collapse each run of whitespace to a single space."""
    return trim(regexp_replace(label, r"\p{IsWhite_Space}+", " "))


def normalize_label(label: Column | str) -> Column:
    """Normalize a label's case, accents and punctuation so that spelling variants match.

    Word order is preserved, and alphanumeric tokens such as 4x4 are not split.
    """
    unaccented = translate(
        regexp_replace(lower(label), r"\p{M}", ""), _ACCENTED, _UNACCENTED
    )
    token_pattern = r"(?:\p{L}++|\p{N}++(?:[.,]\p{N}++)?)++|\+"
    normalized = translate(
        array_join(regexp_extract_all(unaccented, lit(token_pattern), 0), " "), ",", "."
    )
    return coalesce(nullif(normalized, lit("")), label)
