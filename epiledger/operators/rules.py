"""Case validation rules shared by loads, corrections and audits."""

from collections.abc import Callable, Sequence
from functools import cache
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat_ws,
    explode,
    length,
    lit,
    nullif,
    split,
    when,
)

from epiledger.functions.evaluation import isolate_codegen, prevent_filter_pushdown
from epiledger.functions.labels import CURE, DEATHS
from epiledger.operators.records import parse_field
from epiledger.operators.repair import repair_records
from epiledger.schema import FORM_COLUMN_MAPPING, MAX_LENGTHS

BLOCKING, WARNING = "blocking", "warning"
FINDING_COLUMNS = {BLOCKING: "broken_rules", WARNING: "warnings"}

# Allowed codes for each clinical field. Null is also allowed.
DOMAINS = {
    "classi_fin": (0, 1, 2, 8),
    "criterio": (0, 1, 2),
    "evolucao": (0, 1, 2, 3, 9),
}


class ValidationRule(NamedTuple):
    """A named rule that is violated when ``broken`` is true; null is not a violation."""

    name: str
    broken: Column
    severity: str = BLOCKING


def build_clinical_rules(
    get_column: Callable[[str], Column] = col,
) -> list[ValidationRule]:
    """Build the domain and consistency rules; ``get_column`` resolves clinical columns by name."""
    outcome = get_column("evolucao")
    death_date = get_column("dt_obito")
    closed_before_investigation = get_column("dt_encerramento") < get_column(
        "dt_investigacao"
    )
    return [
        *(
            ValidationRule(f"{name}_domain", ~get_column(name).isin(*codes))
            for name, codes in DOMAINS.items()
        ),
        ValidationRule(
            "death_without_date", outcome.isin(*DEATHS) & death_date.isNull()
        ),
        ValidationRule("cure_with_death", death_date.isNotNull() & (outcome == CURE)),
        ValidationRule("death_before_onset", death_date < get_column("dt_sin_pri")),
        ValidationRule(
            "closure_before_investigation", closed_before_investigation, WARNING
        ),
    ]


@cache
def build_load_rules() -> tuple[ValidationRule, ...]:
    """Build the clinical and maximum-length rules for repaired, still unparsed records."""
    length_rules = (
        ValidationRule(
            f"{name}_too_long",
            (length(name) > limit) & (length(parse_field(name)) > limit),
        )
        for name, limit in MAX_LENGTHS.items()
    )
    clinical_rules = build_clinical_rules(
        lambda name: isolate_codegen(parse_field(FORM_COLUMN_MAPPING.get(name, name)))
    )
    return (*clinical_rules, *length_rules)


def violated_rule_names(
    rules: Sequence[ValidationRule], severity: str = BLOCKING
) -> Column:
    """Return the sorted, comma-separated names of violated rules at ``severity``; null if none."""
    conditions = {rule.name: rule.broken for rule in rules if rule.severity == severity}
    names = concat_ws(
        ",", *(when(conditions[name], name) for name in sorted(conditions))
    )
    return nullif(isolate_codegen(names), lit(""))


def with_findings(df: DataFrame, rules: Sequence[ValidationRule]) -> DataFrame:
    """Add ``broken_rules`` (blocking) and ``warnings`` columns listing each row's violations."""
    violation_columns = {
        name: violated_rule_names(rules, severity)
        for severity, name in FINDING_COLUMNS.items()
    }
    return prevent_filter_pushdown(df.withColumns(violation_columns), "broken_rules")


def explode_findings(validated_df: DataFrame, key: str) -> DataFrame:
    """Explode ``with_findings`` output into one row per ``key`` and rule, with its severity."""
    violations_df = validated_df.select(
        key, *(col(name).alias(severity) for severity, name in FINDING_COLUMNS.items())
    )
    return violations_df.unpivot(
        key, list(FINDING_COLUMNS), "severity", "names"
    ).select(key, explode(split("names", ",")).alias("rule_name"), "severity")


def repair_and_validate(raw_df: DataFrame, strict: bool = False) -> DataFrame:
    """Repair and validate raw records. Rows with null ``broken_rules`` can be stored."""
    return with_findings(repair_records(raw_df, strict), build_load_rules())
