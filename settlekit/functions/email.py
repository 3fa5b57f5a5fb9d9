"""Email well-formedness check as a native regular expression."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

# Local part, '@', domain, '.', top-level domain of two or more ASCII letters.
# (?d) makes '\n' the only line terminator, so '$' accepts one trailing line
# feed but not '\r\n'.
EMAIL_PATTERN = r"(?d)^[a-zA-Z0-9._%+-]+@[a-zA-Z0-9.-]+\.[a-zA-Z]{2,}$"


def is_valid_email(email: str | Column = "email") -> Column:
    """True when the whole value is a well-formed address; NULL gives false."""
    c = F.col(email) if isinstance(email, str) else email
    return F.coalesce(c.rlike(EMAIL_PATTERN), F.lit(False))


def flag_valid_emails(df: DataFrame, column: str = "email",
                      output: str = "is_valid_email") -> DataFrame:
    """Adds a boolean column flagging well-formed addresses in ``column``."""
    return df.withColumn(output, is_valid_email(column))
