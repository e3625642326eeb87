"""Which source column plays each canonical role, and renaming to those roles.

Roles come from operator overrides first, then from column names, then, for
the id and the amount, from data statistics. On request time, card number and
product code are also found by what columns hold. Name matching looks only
at the schema; the statistics are single aggregate scans.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnscope.operators.content_roles import roles_by_content
from txnscope.operators.profiling import accepts_as_category, detect_amount_column, detect_unique_key

# Canonical roles in the order they are resolved, each with the substrings
# that mark a column name (lower-cased) as a candidate.
ROLE_KEYWORDS: dict[str, tuple[str, ...]] = {
    "transaction_id": ("id", "txn", "trans"),
    "amount": ("amt", "amount", "price", "total", "value", "sum"),
    "timestamp": ("date", "time", "dt", "timestamp"),
    "card_number": ("card", "pan", "account"),
    "address_1": ("addr1", "address1", "city", "state"),
    "address_2": ("addr2", "address2", "zip", "postal"),
    "product_code": ("product", "category", "merchant", "type"),
}
ROLES = tuple(ROLE_KEYWORDS)
REQUIRED_ROLES = ("transaction_id", "amount")


class RoleError(ValueError):
    """An override or rename that cannot be applied to the table."""


@dataclass
class RoleMap:
    """Role to source column, and how each role was found."""

    columns: dict[str, str] = field(default_factory=dict)
    methods: dict[str, str] = field(default_factory=dict)

    def has(self, role: str) -> bool:
        return role in self.columns

    def rename_map(self) -> dict[str, str]:
        """Source column to canonical name, for columns whose name changes."""
        return {src: role for role, src in self.columns.items() if src != role}

    def missing_required(self) -> list[str]:
        return [r for r in REQUIRED_ROLES if r not in self.columns]

    def as_rows(self, source_name: str) -> list[tuple[str, str, str, str]]:
        return [(source_name, r, self.columns[r], self.methods[r]) for r in ROLES if r in self.columns]


def overrides_for(overrides: DataFrame, source_name: str, limit: int = 1000) -> dict[str, str]:
    """The operator's role overrides for one source, as a small dict.

    The override table is configuration, a handful of rows; more than
    ``limit`` rows for one source is rejected rather than collected.
    """
    rows = (
        overrides.filter(F.col("source_name") == source_name)
        .select("role", "column_name")
        .distinct()
        .limit(limit + 1)
        .collect()
    )
    if len(rows) > limit:
        raise RoleError(f"more than {limit} role overrides for {source_name}")
    out: dict[str, str] = {}
    for r in rows:
        if r["role"] in out and out[r["role"]] != r["column_name"]:
            raise RoleError(f"two overrides for role {r['role']} of {source_name}")
        out[r["role"]] = r["column_name"]
    return out


def candidates_by_name(columns: list[str]) -> dict[str, list[str]]:
    """For each role the columns whose names mark them as candidates, in schema order."""
    found: dict[str, list[str]] = {role: [] for role in ROLES}
    for column in columns:
        name = column.lower()
        for role, marks in ROLE_KEYWORDS.items():
            if any(mark in name for mark in marks):
                found[role].append(column)
    return found


def infer_column_roles(df: DataFrame, overrides: dict[str, str] | None = None, *, by_content: bool = False) -> RoleMap:
    """Assign the seven roles.

    Overrides are checked and reserved first, so name matching can never
    hand an overridden column to another role. A role then takes the first
    free column, in schema order, whose lower-cased name contains one of its
    keywords. Without a match the id falls back to the first unique column
    and the amount to the first mostly-positive numeric column. The product
    code must also pass the category cardinality test, unless overridden.

    With ``by_content``, a time, card number or product code that no name tells is
    the first free column whose values look like it.
    """
    overrides = dict(overrides or {})
    columns = df.columns
    for role, col in overrides.items():
        if role not in ROLE_KEYWORDS:
            raise RoleError(f"unknown role {role!r}")
        if col not in columns:
            raise RoleError(f"override for {role} names unknown column {col!r}")
    if len(set(overrides.values())) != len(overrides):
        raise RoleError("one column overrides two roles")
    roles = RoleMap()
    used = set(overrides.values())
    named = candidates_by_name(columns)
    held = roles_by_content(df) if by_content else {}
    for role in ROLES:
        if role in overrides:
            roles.columns[role] = overrides[role]
            roles.methods[role] = "override"
            continue
        col = next((c for c in named[role] if c not in used), None)
        method = "name"
        if role == "product_code" and col is not None and not accepts_as_category(df, col):
            col = None
        if col is None and role == "transaction_id":
            col, method = detect_unique_key(df, exclude=used), "unique_key"
        if col is None and role == "amount":
            col, method = detect_amount_column(df, exclude=used), "positive_share"
        if col is None and role in held:
            free = (c for c in held[role] if c not in used)
            col = next((c for c in free if role != "product_code" or accepts_as_category(df, c)), None)
            method = "content"
        if col is not None:
            roles.columns[role] = col
            roles.methods[role] = method
            used.add(col)
    return roles


def rename_to_roles(df: DataFrame, roles: RoleMap) -> DataFrame:
    """Rename role columns to their canonical names in one projection.

    Every other column keeps its name, type and position. A rename onto a
    name that another column keeps is an error.
    """
    renames = roles.rename_map()
    final = [renames.get(c, c) for c in df.columns]
    seen: set[str] = set()
    for name in final:
        if name in seen:
            raise RoleError(f"renaming would create two columns named {name!r}")
        seen.add(name)
    return df.select([F.col(f"`{c}`").alias(renames.get(c, c)) for c in df.columns])
