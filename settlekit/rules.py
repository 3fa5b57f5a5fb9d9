"""Matching rules and per-table load specifications."""

from __future__ import annotations

from dataclasses import dataclass, field
from decimal import Decimal


@dataclass(frozen=True)
class MatchRules:
    """Thresholds and statuses of the reconciliation.

    ``tolerance`` bounds the absolute amount difference of a pair (inclusive);
    a larger difference is no pair at all. ``mismatch_threshold`` separates
    MATCHED from AMOUNT_MISMATCH (strictly above is a mismatch).
    ``delay_limit_days`` separates in-time from DELAYED_SETTLEMENT (strictly
    above is delayed). ``dim_versions`` is ``"all"`` to join every version of
    the user and merchant dimensions, or ``"current"`` to join open versions.
    """

    tolerance: Decimal = Decimal("0.05")
    mismatch_threshold: Decimal = Decimal("0.01")
    delay_limit_days: int = 2
    success_status: str = "SUCCESS"
    settled_status: str = "SETTLED"
    dim_versions: str = "all"

    def with_dim_versions(self, mode: str) -> "MatchRules":
        if mode not in ("all", "current"):
            raise ValueError(f"dim_versions must be 'all' or 'current', got {mode!r}")
        return MatchRules(self.tolerance, self.mismatch_threshold, self.delay_limit_days,
                          self.success_status, self.settled_status, mode)


DEFAULT_RULES = MatchRules()


@dataclass(frozen=True)
class TableSpec:
    """How one feed is keyed, sequenced and versioned.

    ``keys`` identify an entity; ``cursor`` is the source's change column used
    by incremental extraction; ``tracked`` are the columns whose change opens
    a new type 2 version (empty for type 1 facts); ``hash_key`` names the
    surrogate key column added on the way to silver, if any.
    """

    name: str
    keys: tuple[str, ...]
    cursor: str
    scd_type: int
    tracked: tuple[str, ...] = ()
    hash_key: str | None = None
    stamp_columns: tuple[str, ...] = field(default=("landed_at", "run_label"))


TABLE_SPECS = {
    "user_feed": TableSpec("user_feed", ("user_id",), "created_date", 2,
                           ("user_name", "email", "created_date", "country"), "user_key"),
    "merchant_feed": TableSpec("merchant_feed", ("merchant_id",), "created_date", 2,
                               ("merchant_name", "category", "created_date"), "merchant_key"),
    "txn_feed": TableSpec("txn_feed", ("transaction_id",), "created_at", 1),
    "settlement_feed": TableSpec("settlement_feed", ("settlement_id", "transaction_id"),
                                 "created_at", 1),
}
