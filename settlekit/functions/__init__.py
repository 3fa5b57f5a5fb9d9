"""Column expressions used across the jobs; all run inside the JVM."""

from settlekit.functions.keys import hash_key, user_key, merchant_key, USER_KEY_SEPARATOR
from settlekit.functions.email import EMAIL_PATTERN, is_valid_email, flag_valid_emails
from settlekit.functions.temporal import (
    whole_days_between, whole_hours_between, exact_hours_between, ntz, run_label,
    with_processing_time, calendar_date,
)
from settlekit.functions.arithmetic import amount_variance, percentage, dec

__all__ = [
    "hash_key", "user_key", "merchant_key", "USER_KEY_SEPARATOR",
    "EMAIL_PATTERN", "is_valid_email", "flag_valid_emails",
    "whole_days_between", "whole_hours_between", "exact_hours_between", "ntz", "run_label",
    "with_processing_time", "calendar_date",
    "amount_variance", "percentage", "dec",
]
