"""Read and write the sidecar file that records which rule set produced the stored results."""

from pyspark.sql import SparkSession

from triplint.errors import InputError
from triplint.functions.rules import RuleSet
from triplint.runtime import storage

# Table readers skip names that begin with an underscore.
_RULES_FILE = "_rules.json"


def write_rules(spark: SparkSession, folder: str, rules: RuleSet) -> None:
    """Record ``rules`` as the rule set for all results in a folder."""
    storage.write_bytes(
        spark,
        storage.join_path(folder, _RULES_FILE),
        rules.to_json().encode(),
        replace=True,
    )


def read_rules(spark: SparkSession, folder: str) -> RuleSet | None:
    """Return the rule set recorded for a folder, or None if there is none."""
    path = storage.join_path(folder, _RULES_FILE)
    return (
        RuleSet.from_json(storage.read_text(spark, path))
        if storage.exists(spark, path)
        else None
    )


def enforce_unchanged_rules(spark: SparkSession, folder: str, rules: RuleSet) -> None:
    """Record the rules on the first run and raise if they later change. For jobs that never recompute their results."""
    recorded_rules = read_rules(spark, folder)
    if recorded_rules is None:
        write_rules(spark, folder, rules)
    elif recorded_rules != rules:
        raise InputError(
            f"{folder} holds results of other rules. Use a new folder, or the rules in its {_RULES_FILE}"
        )
