"""Role-based column masking. Masks prepare data for sharing and are not a substitute for access control."""

import datetime as dt
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    concat,
    lit,
    locate,
    sha2,
    substring,
    substring_index,
    when,
)

Mask = Callable[[Column], Column]


def reveal(value: Column) -> Column:
    """Return the value unmasked."""
    return value


def constant_mask(replacement: str | dt.date) -> Mask:
    """Create a mask that replaces every value, including null, with a constant."""
    data_type = "date" if isinstance(replacement, dt.date) else "string"
    return lambda value: lit(str(replacement)).cast(data_type)


def keep_prefix(prefix_length: int, placeholder: str) -> Mask:
    """Create a mask that keeps a prefix and replaces the rest with a fixed placeholder, hiding its length."""
    return lambda value: concat(substring(value, 1, prefix_length), lit(placeholder))


def keep_domain(placeholder: str) -> Mask:
    """Create a mask for email addresses that replaces everything before the last ``@``."""

    def mask(value: Column) -> Column:
        masked = concat(lit(f"{placeholder}@"), substring_index(value, "@", -1))
        return when(locate("@", value, 2) > 0, masked).otherwise(value)

    return mask


def sha256(value: Column) -> Column:
    """Replace the value with its SHA-256 hex digest, so that equal values can still be joined and counted."""
    return sha2(value, 256)


@dataclass(frozen=True)
class MaskingPolicy:
    """Per-role masks, with a default mask for all other roles."""

    default: Mask
    by_role: Mapping[str, Mask] = field(default_factory=dict)

    def apply(self, value: Column, role: str) -> Column:
        """Apply the mask for ``role`` to the value."""
        return self.by_role.get(role, self.default)(value)


@dataclass(frozen=True)
class MaskedColumns:
    """Mapping from a table's column names to their masking policies."""

    policies: Mapping[str, MaskingPolicy] = field(default_factory=dict)

    def set(self, policy: MaskingPolicy, *columns: str) -> "MaskedColumns":
        """Return a copy with ``policy`` assigned to the given columns."""
        return MaskedColumns({**self.policies, **dict.fromkeys(columns, policy)})

    def unset(self, *columns: str) -> "MaskedColumns":
        """Return a copy with the policies for the given columns removed."""
        return MaskedColumns(
            {
                name: policy
                for name, policy in self.policies.items()
                if name not in columns
            }
        )

    def release(self, df: DataFrame, role: str) -> DataFrame:
        """Return ``df`` masked for ``role``. Raise an error if a column with a policy is missing from ``df``."""
        return df.withColumns(
            {
                name: policy.apply(df[name], role)
                for name, policy in self.policies.items()
            }
        )
