"""Column expressions used by the extraction and audit jobs."""

from linkrank.functions.triples import (
    LINK_PREDICATE,
    is_link_predicate,
    local_name,
    triple_object,
    triple_predicate,
    triple_subject,
)

__all__ = [
    "LINK_PREDICATE",
    "is_link_predicate",
    "local_name",
    "triple_object",
    "triple_predicate",
    "triple_subject",
]
