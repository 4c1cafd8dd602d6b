"""Column expressions shared by the jobs; all run inside the JVM."""

from reelframe.functions.columns import (
    DECIMAL,
    WHOLE_NUMBER,
    array_dot,
    format_genres,
    format_tuple,
    full_match,
    hash_fraction,
    is_decimal,
    is_whole_number,
    literal_split,
    strip_trailing,
)
