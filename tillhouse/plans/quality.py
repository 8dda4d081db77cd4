"""Data quality checks for warehouse constraints and natural keys."""

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame

from tillhouse.operators import constraints
from tillhouse.plans.job_log import read_log
from tillhouse.schemas import (
    CONSTRAINT_VIOLATIONS,
    EXPORTED_TABLES,
    JOB_LOG,
    KEY_FINDINGS,
    WAREHOUSE_TABLES,
)
from tillhouse.sources.warehouse import Warehouse

AUDITED_TABLES = (*EXPORTED_TABLES, JOB_LOG)


def _tables(warehouse: Warehouse, table_names: Collection[str]) -> dict[str, DataFrame]:
    specs = [spec for spec in WAREHOUSE_TABLES if spec.name in table_names]
    warehouse.require(*specs)
    return {
        spec.name: read_log(warehouse) if spec == JOB_LOG else warehouse[spec].read()
        for spec in specs
    }


def check_constraints(
    warehouse: Warehouse,
    rules: Sequence[constraints.Rule] = constraints.WAREHOUSE_RULES,
) -> DataFrame:
    """Overwrite `constraint_violations` with the current violations and return counts per rule and marketplace."""
    tables = _tables(warehouse, {rule.table for rule in rules})
    violations_df = (
        warehouse[CONSTRAINT_VIOLATIONS]
        .create()
        .replace(constraints.find_violations(tables, rules))
    )
    return constraints.violation_counts(tables, rules, violations_df)


def audit_natural_keys(warehouse: Warehouse) -> DataFrame:
    """Overwrite `key_findings` with rows whose natural key is duplicated or has a null, and return counts per table."""
    keys_by_table = {spec.name: spec.key for spec in AUDITED_TABLES}
    tables = _tables(warehouse, keys_by_table)
    findings_df = (
        warehouse[KEY_FINDINGS]
        .create()
        .replace(constraints.key_findings(tables, keys_by_table))
    )
    return constraints.key_finding_counts(tables, findings_df)
