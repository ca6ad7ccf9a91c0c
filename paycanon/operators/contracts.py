"""Contract checks of canonical (v2) and legacy (v1) event tables.

A check adds ``violations``: the sorted list of every broken rule of a
row, empty when the row is valid.  Codes:

* ``missing:<column>``  a required column is null (a null column gets only this);
* ``enum:<column>``     a closed-vocabulary column holds another value;
* ``version``           schema_version is not the table's version;
* ``range:<column>``    the amount is negative;
* ``length:currency``   currency is not exactly three characters;
* ``json:<column>``     a bag is not a JSON object;
* ``type:<column>``     a value does not convert to the column's type;
* ``extra:<column>``    the table has a column the contract does not know.

A required column absent from the table fails every row; an absent
optional column takes its default.  Matching is exact: ``V1`` and
``Settled`` are violations.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .. import schemas as S
from ..functions.bags import is_json_object


@dataclass(frozen=True)
class ContractSpec:
    fields: tuple  # (name, type, required)
    version: str
    amount_column: str
    enums: dict
    defaults: dict
    check_currency: bool


V2 = ContractSpec(
    fields=S.CANONICAL_FIELDS,
    version=S.SCHEMA_VERSION,
    amount_column="amount_minor",
    enums={
        "source_squad": S.SOURCE_SQUADS,
        "payment_type": S.PAYMENT_TYPES,
        "counterparty_type": S.COUNTERPARTY_TYPES,
        "status": S.STATUSES,
    },
    defaults={"schema_version": S.SCHEMA_VERSION, "counterparty_metadata": "{}",
              "payment_method_details": "{}"},
    check_currency=True,
)

V1 = ContractSpec(
    fields=S.LEGACY_FIELDS,
    version=S.LEGACY_SCHEMA_VERSION,
    amount_column="amount",
    enums=V2.enums,
    defaults={"schema_version": S.LEGACY_SCHEMA_VERSION, "counterparty_metadata": "{}",
              "payment_method_details": "{}"},
    check_currency=False,
)


def _conform(df: DataFrame, spec: ContractSpec, ignore: tuple) -> tuple[DataFrame, list[Column]]:
    """Bring the contract's columns into the frame; return table-level violations."""
    present = set(df.columns)
    known = {name for name, _, _ in spec.fields}
    table_level = [F.lit(f"extra:{c}") for c in df.columns if c not in known and c not in ignore]
    added = {}
    for name, dtype, required in spec.fields:
        if name in present:
            continue
        if name in spec.defaults:
            added[name] = F.lit(spec.defaults[name]).cast(dtype)
        else:
            added[name] = F.lit(None).cast(dtype)
            if required:
                table_level.append(F.lit(f"missing:{name}"))
    return (df.withColumns(added) if added else df), table_level


def _violations(df: DataFrame, spec: ContractSpec, table_level: list[Column],
                built_json: tuple = (), null_with: Mapping[str, tuple[str, ...]] | None = None) -> Column:
    dtypes = dict(df.dtypes)
    codes: list[Column] = list(table_level)
    for name, dtype, required in spec.fields:
        raw = F.col(name)
        value = raw if dtypes[name] == dtype.simpleString() else raw.try_cast(dtype)
        if value is not raw:
            codes.append(F.when(raw.isNotNull() & value.isNull(), F.lit(f"type:{name}")))
        if required:
            deciding = (null_with or {}).get(name, (name,))
            missing = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in deciding])
            codes.append(F.when(missing, F.lit(f"missing:{name}")))
        if name in spec.enums:
            codes.append(F.when(value.isNotNull() & ~value.isin(*spec.enums[name]),
                                F.lit(f"enum:{name}")))
        if name == "schema_version":
            codes.append(F.when(value.isNotNull() & (value != spec.version), F.lit("version")))
        if name == spec.amount_column:
            codes.append(F.when(value < 0, F.lit(f"range:{name}")))
        if name == "currency" and spec.check_currency:
            codes.append(F.when(F.char_length(value) != 3, F.lit("length:currency")))
        if name in S.JSON_COLUMNS and name not in built_json:
            codes.append(F.when(value.isNotNull() & ~is_json_object(value), F.lit(f"json:{name}")))
    return F.array_sort(F.array_distinct(F.array_compact(F.array(*codes))))


def check_contract(df: DataFrame, ignore: tuple = (), built_json: tuple = (),
                   null_with: Mapping[str, tuple[str, ...]] | None = None) -> DataFrame:
    """Add ``violations`` for the canonical v2 contract.

    Columns in ``ignore`` (for example the store's ``event_date``) are
    neither checked nor extra.  ``built_json`` names bag columns the caller
    has just produced with ``to_json`` of a struct, which are JSON objects by
    construction and need not be parsed again.  ``null_with`` names columns that are
    null exactly when one of some others is; these are looked at instead, so that
    a step that needs only the violations need not compute the columns.
    """
    conformed, table_level = _conform(df, V2, ignore)
    return conformed.withColumn("violations", _violations(conformed, V2, table_level, built_json, null_with))


def check_legacy_contract(df: DataFrame, ignore: tuple = ()) -> DataFrame:
    """Add ``violations`` for the legacy v1 contract."""
    conformed, table_level = _conform(df, V1, ignore)
    return conformed.withColumn("violations", _violations(conformed, V1, table_level))


def contract_message(violations: Column) -> Column:
    """Error text of a contract failure: ``N validation error(s)`` then the codes."""
    n = F.size(violations)
    return F.concat(
        n.cast("string"), F.lit(" validation error"),
        F.when(n > 1, F.lit("s")).otherwise(F.lit("")),
        F.lit(" for canonical event\n"), F.array_join(violations, "\n"),
    )


# A routing filter must run on the routed rows.  Pushed further down, it
# would be rewritten in terms of every parser and contract rule below it,
# which multiplies both planning and per-row work.  The optimizer does not
# push filters through a projection with a non-deterministic column, so the
# routing projection carries one (the partition id, free to compute) and the
# routing filters reference it.
ROUTE_FENCE = "_route_fence"


def fenced_where(routed: DataFrame, condition: Column) -> DataFrame:
    """Filter a routed frame on its routing columns, above the routing projection."""
    return routed.where(condition & (F.col(ROUTE_FENCE) >= 0))


def routed_where(routed: DataFrame, valid: bool) -> DataFrame:
    """The valid (or the rejected) rows of a routed frame."""
    ok = F.col("error_stage").isNull() if valid else F.col("error_stage").isNotNull()
    return fenced_where(routed, ok)


def route_rows(adapted_and_checked: DataFrame) -> DataFrame:
    """Add ``error``, ``error_stage`` and ``error_codes`` (all null when valid).

    An adapter error hides contract errors: the event was never built.
    """
    adapter_err = F.col("adapter_error")
    contract_bad = F.size("violations") > 0
    return adapted_and_checked.withColumns({
        ROUTE_FENCE: F.spark_partition_id(),
        "error_stage": F.when(adapter_err.isNotNull(), F.lit("adapter"))
                        .when(contract_bad, F.lit("contract")),
        "error": F.when(adapter_err.isNotNull(), adapter_err)
                  .when(contract_bad, contract_message(F.col("violations"))),
        "error_codes": F.when(adapter_err.isNotNull(), F.array(F.col("adapter_error_code")))
                        .when(contract_bad, F.col("violations")),
    })


def split_quarantine(routed: DataFrame, run_ts: str) -> tuple[DataFrame, DataFrame]:
    """Two complementary filters: valid canonical events, and quarantine rows.

    Every row lands in exactly one of them; a rejected row keeps its raw
    record, error text, stage and codes.
    """
    events = routed_where(routed, True).select(*S.CANONICAL_COLUMNS)
    quarantine = routed_where(routed, False).select(
        F.lit(run_ts).alias("run_ts"),
        F.col("source_squad").alias("squad"),
        F.col("raw_payload").alias("raw"),
        "error", "error_stage", "error_codes",
    )
    return events, quarantine
