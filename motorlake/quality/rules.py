"""Data quality rule definitions."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from motorlake.functions.money import PRICE_TEXT_MATCHES
from motorlake.functions.text import IS_VALID_CODE
from motorlake.schema import SOURCE_COLUMNS


@dataclass(frozen=True)
class Rule:
    """A data quality rule and the action to take when it is violated.

    ``broken_when`` is a SQL predicate that is true for violating rows and never evaluates to
    null. It is set only for row-level rules.
    """

    id: str
    message: str
    broken_when: str | None = None
    severity: str = "ERROR"
    action: str = "QUARANTINE"

    @property
    def column(self) -> str:
        """Name of the column that flags or counts violations, e.g. ``null_001`` for DQ-NULL-001."""
        return self.id.removeprefix("DQ-").replace("-", "_").lower()


SCHEMA_RULE = Rule(
    "DQ-SCHEMA-001", "All source columns must be delivered.", action="FAIL_PIPELINE"
)
ROW_RULES = (
    Rule(
        "DQ-NULL-001",
        "Only the model year may be null.",
        " OR ".join(
            f"{name} IS NULL" for name in SOURCE_COLUMNS if name != "ano_modelo"
        ),
    ),
    Rule(
        "DQ-NULL-002",
        "New vehicles have no model year, and all others have one.",
        "zero_km <=> (ano_modelo IS NOT NULL)",
    ),
    Rule(
        "DQ-TIME-001",
        "The month must lie in 1..12.",
        "(mes_referencia BETWEEN 1 AND 12) IS NOT TRUE",
    ),
    Rule(
        "DQ-TIME-002",
        "A model year may be at most one year ahead of its price.",
        "(ano_modelo > ano_referencia + 1L) IS TRUE",
    ),
    Rule(
        "DQ-CODE-001",
        "A code is six digits, a hyphen and a digit.",
        f"NOT {IS_VALID_CODE}",
    ),
    Rule(
        "DQ-PRICE-001",
        "A price must be above zero.",
        "(valor_centavos > 0) IS NOT TRUE",
    ),
    Rule(
        "DQ-PRICE-002",
        "The price text must spell the price.",
        f"NOT {PRICE_TEXT_MATCHES}",
    ),
)
DUPLICATE_RULE = Rule(
    "DQ-DUP-001",
    "A row should be delivered only once.",
    severity="WARNING",
    action="DEDUPLICATE",
)
GRAIN_RULE = Rule("DQ-GRAIN-001", "A code, model year and fuel have one row per month.")
FUEL_RULE = Rule("DQ-FUEL-001", "A fuel code must have a single name.")

# Defines the rule order in the quality report.
RULES = (SCHEMA_RULE, *ROW_RULES, DUPLICATE_RULE, GRAIN_RULE, FUEL_RULE)
# Defines the order of failure reasons on a quarantined row.
QUARANTINE_RULES = (*ROW_RULES, FUEL_RULE, GRAIN_RULE)

ANY_ROW_RULE_VIOLATED = (
    "(" + " OR ".join(f"({rule.broken_when})" for rule in ROW_RULES) + ")"
)


def with_row_rule_flags(df: DataFrame) -> DataFrame:
    """Add a boolean violation flag for each row-level rule. Supports streaming DataFrames."""
    return df.selectExpr(
        "*", *(f"{rule.broken_when} AS {rule.column}" for rule in ROW_RULES)
    )
