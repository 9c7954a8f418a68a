"""Data-quality audits of monthly taxi trip files on Spark. Rows are flagged, never deleted."""

from triplint.errors import InputError, VerificationError
from triplint.functions.rules import RuleSet
from triplint.operators.flagging import add_flags, to_flagged_dataset
from triplint.plans.audit import run_audit
from triplint.plans.diagnostics import diagnose_null_pattern, inspect_schemas
from triplint.runtime.session import build_session
from triplint.sources.delivery import open_delivery, read_trips

__all__ = [
    "InputError",
    "RuleSet",
    "VerificationError",
    "add_flags",
    "build_session",
    "diagnose_null_pattern",
    "inspect_schemas",
    "open_delivery",
    "read_trips",
    "run_audit",
    "to_flagged_dataset",
]
