"""Role-based masking of customer data. A role not listed in any policy gets the same masks as ``PUBLIC``."""

import datetime as dt

from pyspark.sql import DataFrame

from weirhouse.functions.masking import (
    MaskedColumns,
    MaskingPolicy,
    constant_mask,
    keep_domain,
    keep_prefix,
    reveal,
    sha256,
)

FULL_ANALYST, ADMIN, MASKED_ANALYST, PUBLIC = ROLES = (
    "ANALYST_FULL",
    "ACCOUNTADMIN",
    "ANALYST_MASKED",
    "PUBLIC",
)

# Each policy has a default mask and per-role overrides.
PHONE_POLICY = MaskingPolicy(
    constant_mask("##-###-##"), {FULL_ANALYST: reveal, ADMIN: reveal}
)
NAME_POLICY = MaskingPolicy(
    keep_prefix(2, "*******"), {FULL_ANALYST: reveal, ADMIN: reveal}
)
EMAIL_POLICY = MaskingPolicy(
    constant_mask("********"),
    {FULL_ANALYST: reveal, MASKED_ANALYST: keep_domain("*****")},
)
PSEUDONYM_POLICY = MaskingPolicy(sha256, {FULL_ANALYST: reveal})
DATE = MaskingPolicy(constant_mask(dt.date(1, 1, 1)), {FULL_ANALYST: reveal})

CUSTOMER_MASKS = MaskedColumns(
    {
        "first_name": NAME_POLICY,
        "last_name": PSEUDONYM_POLICY,
        "email": EMAIL_POLICY,
        "phone": PHONE_POLICY,
        "registration_date": DATE,
    }
)


def release_customers(customers: DataFrame, role: str) -> DataFrame:
    """Return customer ids and contact details masked for ``role``. All other columns are dropped."""
    return CUSTOMER_MASKS.release(
        customers.select("customer_id", *CUSTOMER_MASKS.policies), role
    )
