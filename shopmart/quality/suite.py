"""Run the declared data tests against the models, by test kind or as a combined report."""

from __future__ import annotations

import json
from collections.abc import Iterator, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, from_json, inline, lit

from shopmart.models.star import DIMENSIONS, Star
from shopmart.operators.combine import union_all
from shopmart.quality import checks
from shopmart.quality.expectations import ALL_EXPECTATIONS, Expectations
from shopmart.session import map_concurrently
from shopmart.sources.scratch import materialize

Suite = Mapping[str, Expectations]

# The only cross-model test, as (model, kind, target).
ITEM_COUNT_TEST = ("fct_orders", "item_count", "num_of_item")


class DataTestsFailed(Exception):
    """Raised when at least one data test fails."""


def iter_declared_tests(
    suite: Suite = ALL_EXPECTATIONS,
) -> Iterator[tuple[str, str, str]]:
    """Yield (model, kind, target) for every test in the suite."""
    for model, expectations in suite.items():
        composite_key = ",".join(expectations.unique_combination)
        targets_by_kind = {
            "unique": expectations.unique,
            "unique_combination": [composite_key] if composite_key else [],
            "not_null": expectations.not_null,
            "accepted_values": expectations.accepted_values,
            "relationships": expectations.relationships,
            "expression": expectations.expressions,
        }
        yield from (
            (model, kind, target)
            for kind, targets in targets_by_kind.items()
            for target in targets
        )


def count_nulls(star: Star, suite: Suite = ALL_EXPECTATIONS) -> DataFrame:
    """Count the nulls in each required column."""
    return _count_rule_violations(star, suite, "not_null").withColumnRenamed(
        "target", "column_name"
    )


def count_expression_failures(star: Star, suite: Suite = ALL_EXPECTATIONS) -> DataFrame:
    """Count the rows that violate each row-level rule."""
    return _count_rule_violations(star, suite, "expression").withColumnRenamed(
        "target", "rule"
    )


def repeated_values(star: Star, suite: Suite = ALL_EXPECTATIONS) -> DataFrame:
    return union_all(
        _with_model_and_column(
            checks.find_duplicate_values(star[model], column), model, column
        )
        for model, expectations in suite.items()
        for column in expectations.unique
    )


def unexpected_values(star: Star, suite: Suite = ALL_EXPECTATIONS) -> DataFrame:
    return union_all(
        _with_model_and_column(
            checks.find_unexpected_values(star[model], column, accepted), model, column
        )
        for model, expectations in suite.items()
        for column, accepted in expectations.accepted_values.items()
    )


def repeated_combinations(star: Star, suite: Suite = ALL_EXPECTATIONS) -> DataFrame:
    """Find duplicate composite keys. Key columns that only apply to other models are null."""
    return union_all(
        checks.find_duplicate_combinations(star[model], columns).selectExpr(
            f"'{model}' as model", f"'{','.join(columns)}' as column_names", "*"
        )
        for model, expectations in suite.items()
        if (columns := expectations.unique_combination)
    )


def orphans(star: Star, suite: Suite = ALL_EXPECTATIONS) -> DataFrame:
    """Find foreign keys missing from their dimension, scanning each model once for all its keys."""
    key_counts = union_all(
        checks.count_foreign_keys(star[model], expectations.relationships).withColumn(
            "model", lit(model)
        )
        for model, expectations in suite.items()
        if expectations.relationships
    )
    dimension_keys = {name: star[name].select(key) for name, key in DIMENSIONS.items()}
    return checks.find_orphan_keys(key_counts, dimension_keys).select(
        "model", "column_name", "value", "row_count"
    )


def item_count_mismatches(star: Star) -> DataFrame:
    return checks.find_item_count_mismatches(star.order_headers, star.sold_lines())


def run_data_tests(star: Star) -> DataFrame:
    """Run all tests and return one row per test with its `failures` and whether it `passed`.

    `failures` counts distinct failing values for uniqueness and accepted-values tests, and
    failing rows for all other tests.
    """
    model, kind, target = ITEM_COUNT_TEST
    check_fns = [
        lambda: _find_rule_violations(
            star, ALL_EXPECTATIONS, ["not_null", "expression"]
        ),
        lambda: _format_failures(repeated_values(star), "unique", "column_name"),
        lambda: _format_failures(
            repeated_combinations(star), "unique_combination", "column_names"
        ),
        lambda: _format_failures(
            unexpected_values(star), "accepted_values", "column_name"
        ),
        lambda: _format_failures(
            orphans(star), "relationships", "column_name", failures="row_count"
        ),
        lambda: _format_failures(
            item_count_mismatches(star), kind, f"'{target}'", model=f"'{model}'"
        ),
    ]
    results = map_concurrently(
        star.spark, lambda check_fn: materialize(_sum_failures(check_fn())), check_fns
    )
    summary = _summarize_tests(
        union_all(results), [*iter_declared_tests(), ITEM_COUNT_TEST]
    )
    return summary.withColumn("passed", col("failures") == 0)


def assert_all_passed(test_report: DataFrame) -> None:
    """Raise `DataTestsFailed` if any test in the report failed."""
    failed = sorted(test_report.filter("not passed").collect())
    if failed:
        lines = [
            f"{test.model} {test.kind} {test.target}: {test.failures}"
            for test in failed
        ]
        raise DataTestsFailed("\n".join([f"{len(failed)} data tests failed", *lines]))


def _with_model_and_column(
    value_counts: DataFrame, model: str, column: str
) -> DataFrame:
    return value_counts.selectExpr(
        f"'{model}' as model",
        f"'{column}' as column_name",
        "string(value) as value",
        "row_count",
    )


def _format_failures(
    violations: DataFrame,
    kind: str,
    target: str,
    model: str = "model",
    failures: str = "1L",
) -> DataFrame:
    """Map violations to the report schema. `target`, `model` and `failures` are SQL expressions."""
    return violations.selectExpr(
        f"{model} as model",
        f"'{kind}' as kind",
        f"{target} as target",
        f"{failures} as failures",
    )


def _find_rule_violations(star: Star, suite: Suite, kinds: Sequence[str]) -> DataFrame:
    """Return one violation per failing row and row-level test, scanning each model once."""
    violations = []
    for model, expectations in suite.items():
        rules_by_kind = {
            "not_null": checks.build_not_null_rules(expectations.not_null),
            "expression": expectations.expressions,
        }
        rules = {
            f"{kind}:{name}": rule
            for kind in kinds
            for name, rule in rules_by_kind[kind].items()
        }
        if rules:
            violations.append(
                checks.find_rule_violations(star[model], rules).withColumn(
                    "model", lit(model)
                )
            )
    return union_all(violations).selectExpr(
        "model",
        "substring_index(rule, ':', 1) as kind",
        "substring_index(rule, ':', -1) as target",
        "1L as failures",
    )


def _count_rule_violations(star: Star, suite: Suite, kind: str) -> DataFrame:
    tests = [test for test in iter_declared_tests(suite) if test[1] == kind]
    return _summarize_tests(_find_rule_violations(star, suite, [kind]), tests).drop(
        "kind"
    )


def _summarize_tests(
    violations: DataFrame, tests: Sequence[tuple[str, str, str]]
) -> DataFrame:
    """Sum the failures per test, reporting 0 for tests with no violations."""
    zero_counts = [
        dict(zip(violations.columns, (*test, 0), strict=True)) for test in tests
    ]
    zero_counts_array = from_json(
        lit(json.dumps(zero_counts)), f"array<{violations.schema.simpleString()}>"
    )
    zero_counts_df = violations.sparkSession.range(1, numPartitions=1).select(
        inline(zero_counts_array)
    )
    return _sum_failures(violations.unionByName(zero_counts_df))


def _sum_failures(violations: DataFrame) -> DataFrame:
    return violations.groupBy("model", "kind", "target").agg(
        F.sum("failures").alias("failures")
    )
