"""Flatten nested issue records into rows.

A record's ``assignee`` array lists its analysts, and its ``timestamps`` array holds a (created,
resolved) pair for each time it was opened. A null or empty array is treated as one null element,
so no record is dropped.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dueline.functions.dates import parse_timestamp
from dueline.operators.rows import compute_once

TIME_COLUMNS = ("created_at", "resolved_at")

_ASSIGNEE_FIELDS = {
    "assignee_id": "id",
    "assignee_name": "name",
    "assignee_email": "email",
}


def unnest_pairs(df: DataFrame, time_cols: Sequence[str] = TIME_COLUMNS) -> DataFrame:
    """Return one row per timestamp pair, with ``pair_pos`` and the raw and parsed ``time_cols``."""
    fields = {f"raw_{name}": name for name in time_cols}
    pairs_df = _explode_fields(
        _split_fields(df, "timestamps", fields), "pair_pos", fields
    )
    return compute_once(
        pairs_df, **{name: parse_timestamp(F.col(f"raw_{name}")) for name in time_cols}
    )


def unnest_assignees(df: DataFrame) -> DataFrame:
    """Return one row per assignee, with ``assignee_pos`` and the assignee's id, name and email."""
    return _explode_fields(
        _split_fields(df, "assignee", _ASSIGNEE_FIELDS),
        "assignee_pos",
        _ASSIGNEE_FIELDS,
    )


def unnest(
    df: DataFrame,
    time_cols: Sequence[str] = TIME_COLUMNS,
    per_pair: Callable[[DataFrame], DataFrame] = lambda pairs_df: pairs_df,
) -> DataFrame:
    """Return one row per combination of a record's timestamp pairs and assignees.

    ``per_pair`` transforms the pair rows before the assignees are exploded.
    """
    pairs_df = unnest_pairs(_split_fields(df, "assignee", _ASSIGNEE_FIELDS), time_cols)
    return _explode_fields(per_pair(pairs_df), "assignee_pos", _ASSIGNEE_FIELDS)


def _split_fields(
    df: DataFrame, array_col: str, fields: Mapping[str, str]
) -> DataFrame:
    """Add one array per struct field. Doing so before any explode allows nested column pruning."""
    return df.selectExpr(
        "*", *(f"{array_col}.{fields[name]} AS _{name}" for name in fields)
    )


def _explode_fields(
    df: DataFrame, pos_col: str, fields: Mapping[str, str]
) -> DataFrame:
    first_col, *other_cols = fields
    return df.selectExpr(
        "*", f"posexplode_outer(_{first_col}) AS (_pos, {first_col})"
    ).selectExpr(
        f"* EXCEPT (_pos, {', '.join(f'_{name}' for name in fields)})",
        *(f"_{name}[_pos] AS {name}" for name in other_cols),
        f"coalesce(_pos, 0) + 1 AS {pos_col}",
    )


def parsed_pairs() -> Column:
    """Parse both times in each element of the ``timestamps`` array without exploding it."""
    return F.transform(
        "timestamps",
        lambda pair: F.struct(
            *(parse_timestamp(pair[name]).alias(name) for name in TIME_COLUMNS)
        ),
    )


def pending_starts() -> Column:
    """Return the distinct creation times of a record's pairs that have no valid resolution time."""
    unresolved_pairs = F.filter(
        parsed_pairs(),
        lambda pair: pair["created_at"].isNotNull() & pair["resolved_at"].isNull(),
    )
    return F.array_distinct(unresolved_pairs["created_at"])


def assignee_ids() -> Column:
    """Return the distinct non-null ids in the ``assignee`` array; empty if there are none."""
    return F.expr("coalesce(array_distinct(array_compact(assignee.id)), array())")
