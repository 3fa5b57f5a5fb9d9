"""Surrogate hash keys added on the way to the silver tables."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

# Separator placed between user_id and user_name before hashing.
USER_KEY_SEPARATOR = "||"


def hash_key(*cols: str | Column, sep: str) -> Column:
    """Lowercase hex SHA-256 of the values joined by ``sep``.

    ``concat_ws`` skips NULL parts, so ``(a, NULL)`` and ``(NULL, a)`` hash
    alike, and all-NULL input hashes the empty string.
    """
    return F.sha2(F.concat_ws(sep, *cols), 256)


def user_key(user_id: str | Column = "user_id", user_name: str | Column = "user_name") -> Column:
    """``user_key``: SHA-256 of user_id and user_name joined by ``||``."""
    return hash_key(user_id, user_name, sep=USER_KEY_SEPARATOR)


def merchant_key(merchant_id: str | Column = "merchant_id") -> Column:
    """``merchant_key``: SHA-256 of merchant_id alone (NULL hashes the empty string)."""
    return hash_key(merchant_id, sep=":")
