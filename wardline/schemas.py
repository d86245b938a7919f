"""Declared schemas of the source tables and of the two report contracts.

Codes are text everywhere: facility, patient, visit and drug codes keep their
leading zeros.  Reading with a declared schema (never inference) keeps it so.
Times are wall-clock times at the site, without a zone, whatever the session's zone is.
"""

from __future__ import annotations

from pyspark.sql import types as T

S, D, L, DB, TS = T.StringType(), T.DateType(), T.LongType(), T.DoubleType(), T.TimestampNTZType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


OVST = _struct(
    ("vn", S), ("hn", S), ("vstdate", D), ("hcode", S), ("ovstist", S),
    ("pttype", S), ("main_dep", S), ("last_update", TS),
)
OPITEMRECE = _struct(
    ("hn", S), ("vn", S), ("vstdate", D), ("icode", S), ("qty", L),
    ("unitprice", DB), ("last_modified", TS),
)
OVSTDIAG = _struct(("ovst_diag_id", L), ("vn", S), ("icd10", S), ("diagtype", S))
DOCTOR_OPERATION = _struct(
    ("doctor_operation_id", L), ("vn", S), ("icd9", S), ("doctor", S), ("begin_datetime", TS),
)
DRUGITEMS = _struct(
    ("icode", S), ("name", S), ("strength", S), ("units", S), ("unitprice", DB), ("istatus", S),
)
OVSTIST = _struct(("ovstist", S), ("name", S), ("export_code", S))
OPDCONFIG = _struct(("hospitalcode", S), ("hospitalname", S))
HOSPITAL = _struct(("hospcode", S), ("name", S), ("hostype", S), ("province_code", S))
PAYLOADS = _struct(("payload_id", L), ("received_at", TS), ("source_ip", S), ("body", S))
VISIT_TYPE_DAILY = _struct(
    ("hoscode", S), ("visit_date", D), ("visit_type_2", L), ("visit_type_3", L),
    ("visit_type_5", L), ("updated_at", TS),
)

TABLES: dict[str, T.StructType] = {
    "ovst": OVST,
    "opitemrece": OPITEMRECE,
    "ovstdiag": OVSTDIAG,
    "doctor_operation": DOCTOR_OPERATION,
    "drugitems": DRUGITEMS,
    "ovstist": OVSTIST,
    "opdconfig": OPDCONFIG,
    "hospital": HOSPITAL,
    "payloads": PAYLOADS,
    "visit_type_daily": VISIT_TYPE_DAILY,
}


class Contract:
    """A record contract: the fields sent to the receiver, in order."""

    def __init__(self, name: str, keys: tuple[str, ...], counts: tuple[str, ...]):
        self.name = name
        self.keys = keys
        self.counts = counts

    @property
    def fields(self) -> tuple[str, ...]:
        return self.keys + self.counts

    def __repr__(self) -> str:
        return f"Contract({self.name!r}, fields={self.fields})"


# Field order of the two record contracts, as the receiver expects them.
VISIT_TYPE_CONTRACT = Contract(
    "visit_type", ("hoscode", "visit_date"), ("visit_type_2", "visit_type_3", "visit_type_5"),
)
REMED_CONTRACT = Contract(
    "remed_summary", ("hoscode", "visit_date"), ("count_case_dx_rx_same_prev_vst",),
)

# The stored per-facility daily table on the receiving side.
STORED_VISIT_TYPE = _struct(
    ("hoscode", S), ("visit_date", D), ("visit_type_2", L), ("visit_type_3", L), ("visit_type_5", L),
)
STORED_REMED = _struct(("hoscode", S), ("visit_date", D), ("count_case_dx_rx_same_prev_vst", L))
