"""Column functions for names: trimming, LGA name cleaning and matching keys."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from staylake.functions.parse import _col, is_missing


def trim_spaces(c: Column | str) -> Column:
    """Leading and trailing space characters removed; tabs and inner spaces kept."""
    return F.btrim(_col(c), F.lit(" "))


def clean_lga_name(c: Column | str) -> Column:
    """Every ')' removed, then surrounding spaces: 'Hill (C)' gives 'Hill (C'."""
    return trim_spaces(F.replace(_col(c), F.lit(")"), F.lit("")))


def area_key(c: Column | str) -> Column:
    """Matching key for an area name.

    Trimmed, upper-cased, a trailing qualifier such as ' (C)', ' (C' or ' (NSW)'
    removed, trimmed again; so 'Hill (C)', 'Hill (C' and 'HILL ' all give 'HILL'.
    """
    upper = F.upper(trim_spaces(c))
    return trim_spaces(F.regexp_replace(upper, r" \(\p{L}+\)?$", ""))


def default_text(c: Column | str, value: str) -> Column:
    """The cell, or ``value`` when it is missing."""
    c = _col(c)
    return F.when(is_missing(c), F.lit(value)).otherwise(c)


def upper_name(c: Column | str, default: str = "UNKNOWN") -> Column:
    """Upper-cased (Unicode) after defaulting a missing value."""
    return F.upper(default_text(c, default))


def fold_text_udf():
    """Pandas UDF normalising text for comparison.

    Unicode NFKC normalisation, full case folding, white space trimmed and
    inner runs collapsed to one space. Spark has no built-in NFKC or case
    folding, so this is a vectorised Arrow UDF over a small per-value helper.
    """
    import unicodedata

    import pandas as pd
    from pyspark.sql.functions import pandas_udf

    def fold(value):
        if value is None:
            return None
        return " ".join(unicodedata.normalize("NFKC", value).casefold().split())

    @pandas_udf("string")
    def fold_text(values: pd.Series) -> pd.Series:
        return values.map(fold, na_action="ignore")

    return fold_text
