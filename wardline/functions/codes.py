"""Diagnosis code rules for the hypertension and diabetes cohort."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ICD-10 codes of the cohort: hypertensive diseases I10-I15 and diabetes
# mellitus E10-E14, each followed by at most two more digits, matched against
# the whole stored text (case-sensitive, no trimming, no dot).  ``\z`` anchors at
# the true end of the text, so a trailing line break does not slip through.
COHORT_PATTERN = r"^(I1[0-5]|E1[0-4])[0-9]{0,2}\z"


def qualifies(code: str | Column) -> Column:
    """True when a single code belongs to the cohort."""
    c = F.col(code) if isinstance(code, str) else code
    return c.rlike(COHORT_PATTERN)


def in_cohort(codes: str | Column) -> Column:
    """True when any code of an array belongs to the cohort."""
    arr = F.col(codes) if isinstance(codes, str) else codes
    return F.exists(arr, lambda c: c.rlike(COHORT_PATTERN))


def cohort_codes(codes: str | Column) -> Column:
    """The qualifying codes of an array, keeping its order."""
    arr = F.col(codes) if isinstance(codes, str) else codes
    return F.filter(arr, lambda c: c.rlike(COHORT_PATTERN))


def repaired_code(code: str | Column) -> Column:
    """A code upper-cased, trimmed of white space at both ends and stripped of dots."""
    c = F.col(code) if isinstance(code, str) else code
    trimmed = F.regexp_replace(c, r"(?U)^\s+|\s+$", "")
    return F.regexp_replace(F.upper(trimmed), r"\.", "")
