"""Row-level security and column masking policies, applied at read time.

Policies apply to every report, metric, SQL view and export derived from :class:`GovernedTables`,
and to every stored table that contains a policy's column. They only control the data that a
service returns to its callers; direct access to the underlying files must be restricted with
storage permissions.
"""

import logging
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, regexp_replace

from tillsight.sources.journal import Registry
from tillsight.sources.literals import create_local_dataframe
from tillsight.sources.raw import RawTables
from tillsight.sources.schemas import SCHEMAS

log = logging.getLogger(__name__)

# Default role for callers that do not specify one. No policy grants it anything.
PUBLIC = "PUBLIC"


@dataclass(frozen=True)
class RowPolicy:
    """A row filter that allows only the ``column`` values granted to a role (deny by default)."""

    name: str
    table: str
    column: str
    exempt_roles: Sequence[str]
    grants: Mapping[str, Sequence[str]]

    kind = "row_policy"

    def restrict(self, df: DataFrame, role: str) -> DataFrame:
        allowed_values = list(self.grants.get(role, ()))
        return df.filter(
            col(self.column).isin(allowed_values) if allowed_values else lit(False)
        )


@dataclass(frozen=True)
class MaskPolicy:
    """A column mask that replaces regular expression matches in ``column``."""

    name: str
    table: str
    column: str
    exempt_roles: Sequence[str]
    pattern: str
    replacement: str

    kind = "column_mask"

    def restrict(self, df: DataFrame, role: str) -> DataFrame:
        masked = regexp_replace(self.column, self.pattern, self.replacement)
        return df.withColumn(self.column, masked)


Policy = RowPolicy | MaskPolicy
_POLICY_TYPES = {
    policy_type.kind: policy_type for policy_type in (RowPolicy, MaskPolicy)
}


class GovernedTables(RawTables):
    """Tables with access policies applied for a given role."""

    def __init__(self, tables: RawTables, policies: Iterable[Policy], role: str):
        super().__init__(tables.spark, tables.__getitem__)
        self.role = role
        self._ungoverned = tables
        applicable = [policy for policy in policies if role not in policy.exempt_roles]
        # Apply row policies first so that they filter on unmasked values.
        self._policies = sorted(
            applicable, key=lambda policy: isinstance(policy, MaskPolicy)
        )

    def __getitem__(self, name: str) -> DataFrame:
        return self.restrict(name, super().__getitem__(name))

    @property
    def is_restricted(self) -> bool:
        """Whether any policy applies to the role."""
        return bool(self._policies)

    def restrict(self, name: str, df: DataFrame) -> DataFrame:
        """Apply the role's row filters and column masks for the named table to ``df``."""
        for policy in self._policies:
            if (
                policy.table == name
                or name not in SCHEMAS
                and policy.column in df.columns
            ):
                df = policy.restrict(df, self.role)
        return df

    def replacing(self, **overrides: DataFrame) -> "GovernedTables":
        return GovernedTables(
            self._ungoverned.replacing(**overrides), self._policies, self.role
        )

    def hides_rows_of(self, name: str) -> bool:
        return any(isinstance(p, RowPolicy) and p.table == name for p in self._policies)

    def create_views(self, *names: str) -> None:
        """Register the named tables as temporary SQL views with the policies applied."""
        for name in names:
            self[name].createOrReplaceTempView(name)


class PolicyRegistry:
    """A registry of a warehouse's access policies. Attaching a policy does not rewrite data."""

    def __init__(self, spark: SparkSession, registry: Registry):
        self._spark = spark
        self._registry = registry

    def attach(self, *policies: Policy) -> list[Policy]:
        """Attach policies and return the new ones. A column can have one policy of each kind."""
        added_keys = self._registry.add(
            {
                _policy_key(policy): {"kind": policy.kind, **asdict(policy)}
                for policy in policies
            }
        )
        for policy in policies:
            status = (
                "attached" if _policy_key(policy) in added_keys else "already attached"
            )
            log.info("%s as %s: %s", policy.name, _policy_key(policy), status)
        return [policy for policy in policies if _policy_key(policy) in added_keys]

    def detach(self, policy: Policy) -> bool:
        """Detach a policy and return whether it was attached."""
        return self._registry.discard(_policy_key(policy))

    def attached(self) -> list[Policy]:
        entries = self._registry.entries().values()
        return [_POLICY_TYPES[entry.pop("kind")](**entry) for entry in entries]

    def listing(self) -> DataFrame:
        """Return the name, kind, table and column of each attached policy."""
        return create_local_dataframe(
            self._spark,
            [
                (policy.name, policy.kind, policy.table, policy.column)
                for policy in self.attached()
            ],
            "policy_name string, policy_kind string, table_name string, column_name string",
        )

    def as_role(self, tables: RawTables, role: str) -> GovernedTables:
        """Return the tables with the currently attached policies applied for ``role``."""
        return GovernedTables(tables, self.attached(), role)

    def stand_ins(self) -> dict[str, str]:
        """Map each role named in a policy to a canonical role with identical permissions."""
        policies = self.attached()
        grants = [getattr(policy, "grants", {}) for policy in policies]
        roles = sorted(
            set().union(*grants, *(policy.exempt_roles for policy in policies))
        )

        def get_permissions(role: str) -> list:
            return [
                role in p.exempt_roles or grant.get(role)
                for p, grant in zip(policies, grants)
            ]

        return {
            role: next(r for r in roles if get_permissions(r) == get_permissions(role))
            for role in roles
        }


def _policy_key(policy: Policy) -> str:
    return f"{policy.kind}({policy.table}.{policy.column})"
