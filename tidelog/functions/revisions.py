"""Column expressions for revision strings of the form `<generation>-<suffix>`."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat_ws,
    instr,
    lit,
    md5,
    named_struct,
    startswith,
    substr,
    substring_index,
    when,
    xxhash64,
)

from tidelog.functions.expressions import is_true, coalesce_zero, parse_unsigned_long


def parse_generation(rev: Column | str) -> Column:
    """Parse the number before the first dash, returning null unless it is 1 to 18 ASCII digits."""
    return parse_unsigned_long(substring_index(rev, "-", 1))


def is_well_formed(rev: Column | str) -> Column:
    """Check whether the revision has a valid generation. Never returns null."""
    return parse_generation(rev).isNotNull()


def generation(rev: Column | str) -> Column:
    """Return the revision's generation, or 0 if the revision is malformed or null."""
    return coalesce_zero(parse_generation(rev))


def suffix(rev: Column | str) -> Column:
    """Return the text after the first dash, or null if the revision is malformed or has no dash."""
    dash_pos = instr(rev, "-")
    return when(is_well_formed(rev) & (dash_pos > 0), substr(rev, dash_pos + 1))


def rev_sort_key(rev: Column | str) -> Column:
    """Build a key that sorts revisions by generation, then by text, so 10-a sorts after 9-z."""
    return named_struct(lit("generation"), generation(rev), lit("rev"), rev)


def mint(new_generation: Column | str, *hash_cols: Column | str) -> Column:
    """Generate a deterministic revision from a generation and a 128-bit hash of `hash_cols`.

    A random suffix would change whenever Spark retries a task or a job is rerun.
    """
    hashes = [xxhash64(lit(salt), new_generation, *hash_cols) for salt in (0, 1)]
    return concat_ws("-", new_generation, md5(concat_ws(":", *hashes)))


def operation_type(rev: Column | str, deleted: Column | str) -> Column:
    """Classify a revision as an application-level 'delete', 'create' or 'update'."""
    return (
        when(is_true(deleted), "delete")
        .when(startswith(rev, lit("1-")), "create")
        .otherwise("update")
    )
