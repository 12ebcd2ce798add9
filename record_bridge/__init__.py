"""record_bridge: translate flat legacy records into nested documents on Spark.

Records are enriched through a chain of described lookups and rules. A miss
never drops a record: it appends an error to the record's envelope, so each
record ends as a document (delivered over HTTP) or a dead letter (written as
JSON lines) carrying its input, whatever resolved and every reason it failed.
The same DataFrame operators serve batch jobs and Structured Streaming.
"""

from record_bridge.model import ADMINISTRATIVE, BRANCH, BRANCH_ERROR, INSURANCE, INSURANCE_ERROR, LEGACY_RECORD, EnvelopeModel, Slot

__all__ = [
    "ADMINISTRATIVE",
    "BRANCH",
    "BRANCH_ERROR",
    "INSURANCE",
    "INSURANCE_ERROR",
    "LEGACY_RECORD",
    "EnvelopeModel",
    "Slot",
]
