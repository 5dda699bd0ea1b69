"""Column expressions that clean feed text: playing time, names, sizes, dates.

All of these are built-in Spark expressions, so they run inside whole-stage
code generation with no Python in the task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtline.functions.numeric import round_nearest

# White space: spaces, tabs and line breaks.
WS = "\\s"

INTEGER_TEXT = f"^{WS}*[+-]?[0-9]+{WS}*$"
DECIMAL_TEXT = f"^{WS}*[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?{WS}*$"
NAN_TEXT = f"^{WS}*[+-]?[nN][aA][nN]{WS}*$"
ISO_DATE_TEXT = "^[0-9]{4}-[0-9]{2}-[0-9]{2}$"

# Minutes texts that mean the player did not take the floor (after trimming).
NOT_PLAYED_MINUTES = ("", "0", "0:00", "PT00M00.00S")


def strip_ws(c: Column) -> Column:
    """Remove leading and trailing white space of any kind."""
    return F.btrim(c, F.lit(" \t\n\x0b\f\r"))


def integer_or_null(c: Column) -> Column:
    """The integer a text spells (white space around it allowed), else NULL."""
    return F.when(c.rlike(INTEGER_TEXT), c.try_cast("bigint"))


def decimal_or_null(c: Column) -> Column:
    """The decimal number a text spells (white space allowed), else NULL."""
    return F.when(c.rlike(DECIMAL_TEXT), c.try_cast("double"))


def is_played(player_id: Column, minutes_text: Column) -> Column:
    """A box-score row counts as played when it names a player and its
    trimmed minutes text is not one of the did-not-play markers."""
    trimmed = strip_ws(minutes_text)
    return (player_id.isNotNull() & minutes_text.isNotNull()
            & ~trimmed.isin(*NOT_PLAYED_MINUTES))


def with_minutes(df: DataFrame, text_col: str, out: str) -> DataFrame:
    """Add ``out``, the decimal minutes of the playing-time text column.

    NULL text gives 0. ISO-like text takes the whole minutes before the
    first ``M`` and the seconds up to the next ``S``; when either part is
    not a number it gives 0. Text without a colon is read as a plain
    number (0 when it is none). Colon text needs two integers, otherwise
    the value is unknown (NULL). ``nan`` text is unknown as well.

    The text is cut into its minutes and seconds first, then both are parsed,
    then rounded once. That keeps the code that Spark generates small: the JVM
    never compiles a method of more than 8,000 bytes, and interpreting it takes
    several times as long.
    """
    c = F.col(text_col)
    after_m = F.regexp_extract(c, "^PT[^M]*M(.*)$", 1)
    iso, colon = F.col("__kind") == 1, F.col("__kind") == 3
    cut = df.withColumn("__kind", F.when(c.isNull(), 0).when(c.startswith("PT") & c.contains("M"), 1)
                        .when(~c.contains(":"), 2).otherwise(3)).withColumns({
        "__m": F.when(iso, F.substr(F.substring_index(c, "M", 1), F.lit(3))).when(colon, F.substring_index(c, ":", 1)),
        "__s": F.when(iso, F.when(after_m.contains("S"), F.substring_index(after_m, "S", 1)).otherwise("0"))
                .when(colon, F.substr(c, F.instr(c, ":") + 1)).otherwise(c),
    })
    parsed = cut.withColumns({
        "__m": integer_or_null(F.col("__m")),
        "__s": F.when(colon, integer_or_null(F.col("__s")).cast("double")).otherwise(decimal_or_null(F.col("__s"))),
    }).withColumn("__raw", F.col("__m") + F.col("__s") / 60.0)
    plain = F.when(~c.rlike(NAN_TEXT), F.coalesce("__s", F.lit(0.0)))
    value = F.when(F.col("__kind") == 2, plain).otherwise(
        F.coalesce(round_nearest(F.col("__raw"), 2), F.when(~colon, F.lit(0.0))))
    return parsed.withColumn(out, value).drop("__kind", "__m", "__s", "__raw")


def has_bad_minutes(c: Column) -> Column:
    """Whether :func:`with_minutes` gives no value for a playing-time text:
    colon text without two integers, and ``nan``. Filters on this test stay
    small, where one on the value would repeat its whole calculation."""
    whole = integer_or_null(F.substring_index(c, ":", 1)).isNotNull() & \
        integer_or_null(F.substr(c, F.instr(c, ":") + 1)).isNotNull()
    iso = c.startswith("PT") & c.contains("M")
    return F.coalesce(~iso & F.when(c.contains(":"), ~whole).otherwise(c.rlike(NAN_TEXT)), F.lit(False))


def name_tokens(c: Column) -> Column:
    """Tokens of a name split at runs of white space; NULL when blank."""
    stripped = strip_ws(c)
    return F.when(stripped != "", F.split(stripped, f"{WS}+"))


def first_name_of(c: Column) -> Column:
    return F.get(name_tokens(c), 0)


def last_name_of(c: Column) -> Column:
    tokens = name_tokens(c)
    return F.when(tokens.isNotNull(), F.array_join(F.slice(tokens, F.lit(2), F.size(tokens)), " "))


def height_inches_of(c: Column) -> Column:
    """``F-I`` feet and inches as inches; NULL unless both parts are integers."""
    feet = F.substring_index(c, "-", 1)
    inches = F.substr(c, F.instr(c, "-") + 1)
    return F.when(
        (F.instr(c, "-") > 0) & integer_or_null(feet).isNotNull() & integer_or_null(inches).isNotNull(),
        integer_or_null(feet) * 12 + integer_or_null(inches),
    )


def iso_date_or_null(c: Column) -> Column:
    """A valid ``YYYY-MM-DD`` text as a date, anything else NULL."""
    return F.when(c.rlike(ISO_DATE_TEXT), F.try_to_date(c, "yyyy-MM-dd"))


def empty_to_null(c: Column) -> Column:
    return F.when(c != "", c)


def game_key(c: Column) -> Column:
    """A zero-padded game id text as its integer value (NULL if it is not
    an integer). A plain cast: the ids are digit strings, and this runs on
    every box-score row."""
    return c.try_cast("bigint")


def counter_value(c: Column) -> Column:
    """A feed counter as an integer: NULL or NaN give 0, others truncate."""
    return F.coalesce(F.nanvl(c, F.lit(None).cast("double")), F.lit(0.0)).cast("bigint")


def metric_value(c: Column) -> Column:
    """A feed metric as a double: NULL or NaN give 0."""
    return F.coalesce(F.nanvl(c, F.lit(None).cast("double")), F.lit(0.0))


def truncated_or_null(c: Column) -> Column:
    """A double truncated toward zero; NULL or NaN give NULL."""
    return F.nanvl(c, F.lit(None).cast("double")).cast("bigint")
