"""Insert, upsert and update keyed tables from query results."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame

from tablework.errors import DuplicateKeyError
from tablework.functions.names import Names, as_list, column
from tablework.operators import merge
from tablework.operators.columns import get_string_columns
from tablework.sinks.tables import Batch, Table


def copy_into(
    target: Table,
    source: DataFrame,
    keys: Names,
    update_columns: Names = (),
    ignore: bool = False,
    order_by: Names = (),
    defaults: Mapping[str, object] | None = None,
    errors: Table | None = None,
    batch: Batch | None = None,
    collation: Callable[[Column], Column] | None = None,
) -> DataFrame:
    """Copy `source` into `target` by column name, and return the table with each row's `outcome`.

    Key conflicts are handled by the first applicable strategy:

    1. Ignore: `ignore` keeps the existing row, or the first source row by `order_by` for a new key.
    2. Upsert: `update_columns` are set from the last source row, and `defaults` fill in new rows.
    3. Reject: conflicting source rows go to `errors` if given; otherwise the copy fails before writing.

    Only upsert rewrites the table; the others append. Copies are idempotent, and a `batch` that
    has already been committed is skipped.

    String keys are compared exactly unless a `collation` such as `fold_key` is given. The stored
    key always retains the original value from its first row.
    """
    if batch and target.has_taken(batch):
        return merge.marked(target.read(), "kept")
    existing, keys = target.read(), as_list(keys)
    collated_keys = [
        key
        for key in keys
        if collation and key in get_string_columns(existing) and key in source.columns
    ]
    collated_columns = {
        f"_collated_{key}": collation(column(key)) for key in collated_keys
    }
    collated_target, source = existing.withColumns(
        collated_columns
    ), source.withColumns(collated_columns)
    keys = [key for key in keys if key not in collated_keys] + list(collated_columns)
    if ignore:
        inserts = merge.new_rows(collated_target, source, keys, order_by)
    elif update_columns:
        merged = merge.upsert(
            collated_target, source, keys, update_columns, order_by, defaults
        )
        return target.replace(
            merged.drop(*collated_columns), notes=[merge.OUTCOME], batch=batch
        )
    else:
        inserts, conflicts, conflict_count = merge.split_clashes(
            collated_target, source, keys
        )
        if errors is not None:
            errors.replace(conflicts.drop(*collated_columns))
        elif conflict_count:
            raise DuplicateKeyError(
                f"{conflict_count} source rows have a key that is taken or repeated"
            )
    return merge.marked(existing, "kept").union(
        merge.marked(target.append(inserts.drop(*collated_columns), batch), "inserted")
    )


def update_table(
    target: Table, source: DataFrame, keys: Names, skip_nulls: bool = True
) -> DataFrame:
    """Update matching rows of `target` from `source`, and return the table with each row's `outcome`."""
    return target.replace(
        merge.update_from(target.read(), source, keys, skip_nulls),
        notes=[merge.OUTCOME],
    )
