"""Envelope, lookup and report operators over DataFrames."""

from record_bridge.operators.envelope import (
    FLAT_COLUMNS,
    OUTCOMES,
    append_error,
    conform_column,
    conform_schema,
    error_texts,
    filter_errors,
    filter_successes,
    flatten_dead_letters,
    flatten_documents,
    init_envelope,
    outcome,
    project_document,
)
from record_bridge.operators.joins import BroadcastLimit, bounded_size, lookup_side
from record_bridge.operators.translators import (
    BRANCH_CODE_RULE,
    Split,
    Translator,
    adapt_and_split,
    branch_code_present_rule,
    branch_decoder,
    insurance_resolver,
    lookup_translator,
    rule_translator,
    translator_chain,
)

__all__ = [
    "BRANCH_CODE_RULE",
    "FLAT_COLUMNS",
    "OUTCOMES",
    "BroadcastLimit",
    "Split",
    "Translator",
    "adapt_and_split",
    "append_error",
    "bounded_size",
    "branch_code_present_rule",
    "branch_decoder",
    "conform_column",
    "conform_schema",
    "error_texts",
    "filter_errors",
    "filter_successes",
    "flatten_dead_letters",
    "flatten_documents",
    "init_envelope",
    "insurance_resolver",
    "lookup_side",
    "lookup_translator",
    "outcome",
    "project_document",
    "rule_translator",
    "translator_chain",
]
