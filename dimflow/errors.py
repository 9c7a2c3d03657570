"""Error codes for rejected rows, and exceptions for statement-level failures."""

NEGATIVE_MEASURE = "NEGATIVE_MEASURE"
TOTAL_OVERFLOW = "TOTAL_OVERFLOW"
NON_POSITIVE_YEAR = "NON_POSITIVE_YEAR"
AIR_BEFORE_1903 = "AIR_BEFORE_1903"
NULL_REQUIRED = "NULL_REQUIRED"
DUPLICATE_KEY = "DUPLICATE_KEY"
UNKNOWN_COUNTRY = "UNKNOWN_COUNTRY"
NO_SUCH_FACT = "NO_SUCH_FACT"
SAME_YEAR = "SAME_YEAR"
YEAR_OUT_OF_RANGE = "YEAR_OUT_OF_RANGE"
UNKNOWN_MEMBER = "UNKNOWN_MEMBER"
UNKNOWN_PARENT = "UNKNOWN_PARENT"
DUPLICATE_NAME = "DUPLICATE_NAME"


class ConstraintViolation(ValueError):
    """An atomic statement violated a constraint and nothing was written."""

    def __init__(self, code: str, detail: str):
        super().__init__(f"{code}: {detail}")
        self.code = code


class ConcurrentCommit(RuntimeError):
    """Another writer committed first. Reopen the warehouse and retry the statement."""
